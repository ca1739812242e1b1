"""Token files: what is read back equals what the tokenizer gives for whole texts."""

import io
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from fareflow.llm import token_files as tf


@pytest.mark.parametrize("sizes", [[], [0], [3, 0, 5], [tf.BLOCK_IDS], [10, 3 * tf.BLOCK_IDS + 7, 0, 2 * tf.BLOCK_IDS, 1]])
def test_files_give_back_every_document(sizes):
    rng = np.random.default_rng(0)
    docs = [(i or None, rng.integers(0, 1 << 32, n, dtype=np.uint32)) for i, n in enumerate(sizes)]
    out = io.BytesIO()
    writer = tf.PlaneWriter(out)
    for doc_id, ids in docs:
        writer.add(doc_id, ids)
    assert writer.close() == sum(sizes)
    reader = tf.PlaneReader(Sized(out.getvalue()))
    found = list(reader)
    assert [d for d, _ in found] == [d for d, _ in docs]
    assert all(np.array_equal(a, b) for (_, a), (_, b) in zip(found, docs))
    if sum(sizes) > 2 * tf.BLOCK_IDS:
        every = np.concatenate([ids for _, ids in docs])
        assert np.array_equal(reader.block(1), every[tf.BLOCK_IDS : 2 * tf.BLOCK_IDS])
    with pytest.raises(ValueError):
        tf.PlaneReader(Sized(out.getvalue()[:-1] + b"?"))


class Sized(io.BytesIO):
    """A byte stream that knows its size, as the streams of file systems do."""

    def size(self):
        return len(self.getvalue())


def odd_texts():
    rng = random.Random(2)
    words = ["The", "naïve", "CAFÉ", "don't", "I'LL", "...", "!!x", "42nd", "42nd).", "it's!'", "Café.", "x|.", "日本", "é", "ΟΔΟΣ", "İ", "<|endoftext|>", "<|ENDOFTEXT|>", "a<|startoftext|>b"]
    gaps = [" ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", ", "]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(1, 40))) for _ in range(80)]
    return [None, "", " \n", *texts, "long " * 50_000]


def test_a_corpus_reads_back_in_order(spark, tmp_root):
    texts = odd_texts()
    rng = random.Random(3)
    keys = rng.sample(range(-1000, 1000), len(texts))
    docs = spark.createDataFrame([(k, t, "x") for k, t in zip(keys, texts)], "doc_id long, text string, part string")
    vocabulary = tf.read_vocabulary()
    folder = f"file:{tmp_root}/ids"
    written = tf.write_token_files(docs, folder, vocabulary, 5)
    assert written.count() > 1
    found = {r["doc_id"]: r for r in tf.read_token_files(written, folder).collect()}
    tokenizer, start = Tokenizer.from_str(vocabulary), 0
    for key, text in sorted(zip(keys, texts)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[key]["start"], found[key]["n_tokens"]) == (start, len(ids))
        assert found[key]["ids_crc32"] == crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_documents_without_an_id_and_empty_tables(spark, tmp_root):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (7, "c"), (7, "c")], "doc_id long, text string")
    folder = f"file:{tmp_root}/ids"
    found = tf.read_token_files(tf.write_token_files(docs, folder, tf.read_vocabulary(), 4), folder).orderBy("start").collect()
    assert [(r["doc_id"], r["n_tokens"]) for r in found] == [(None, 1), (None, 3), (7, 2), (7, 2)]
    none = tf.write_token_files(docs.limit(0), folder, tf.read_vocabulary(), 4)
    assert tf.read_token_files(none, folder).count() == 0
