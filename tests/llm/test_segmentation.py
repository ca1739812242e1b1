"""Sampled segmentations: exact round trips, reproducibility, and the distribution they are drawn from."""

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from fareflow.llm import segmentation as sg


@pytest.fixture(scope="module")
def model():
    return sg.read_model()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    odd = ["", " ", "  two  spaces ", "line\nbreak\r\n\ttab", "▁ itself", "日本語 текст ελληνικά", "🎈 á \x00 ​", "x" * 3000, " " * 500]
    words = ["".join(rng.choices("abcdeéß,.! ", k=rng.randrange(1, 12))) for _ in range(3000)]
    return [None, *odd, " ".join(words), *[" ".join(rng.choices(words, k=30)) for _ in range(50)], odd[2]]


def test_decoding_gives_the_text_back(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "i long, text string").repartition(3)
    rows = docs.select("i", "text", sg.sampled_pieces(F.col("text"), F.xxhash64("i"), model).alias("found"))
    rows = rows.select("i", "text", "found.*").withColumn("again", sg.decoded(F.col("ids"), model)).collect()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in rows:
        assert r["again"] == r["text"] and r["lossless"] and (r["ids"] is None) == (r["text"] is None)
        if r["text"]:
            assert processor.decode(r["ids"]) == r["text"]


def test_a_row_is_segmented_alike_wherever_it_stands(model, texts):
    pieces = sg.Pieces(model)
    own = [t or "" for t in texts]
    keys = np.arange(len(own)).astype(np.uint64)
    ids, rows = sg._encode(own, keys, pieces)
    for i in range(0, len(own), 7):
        alone, _ = sg._encode(own[i : i + 1], keys[i : i + 1], pieces)
        assert np.array_equal(alone, ids[rows[i] : rows[i + 1]])
    other, _ = sg._encode(own, keys + np.uint64(1), pieces)
    assert len(other) != len(ids) or (other != ids).any()


def test_segmentations_are_drawn_by_their_probability(model):
    """All ways to write one short word, weighed by the product of their pieces' shares."""
    pieces, word, draws = sg.Pieces(model), "then", 20_000
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    share = {int(i): float(s) for i, s in zip(pieces.ids, pieces.shares) if i >= 0}

    def ways(text):
        if not text:
            return {(): 1.0}
        out = {}
        for n in range(1, len(text) + 1):
            i = processor.piece_to_id(text[:n])
            if i in share and i != processor.unk_id():
                out |= {(i, *rest): share[i] * p for rest, p in ways(text[n:]).items()}
        return out

    expected = ways(sg.SPACE + word)
    total = sum(expected.values())
    ids, rows = sg._encode([word] * draws, np.arange(draws).astype(np.uint64), pieces)
    found = Counter(tuple(ids[a:b].tolist()) for a, b in zip(rows, rows[1:]))
    assert set(found) <= set(expected)
    for way, p in expected.items():
        p /= total
        assert abs(found[way] / draws - p) < 5 * (p * (1 - p) / draws) ** 0.5 + 1e-3


def test_stage_keeps_every_document(spark):
    docs = spark.createDataFrame([(1, "a b", 3), (1, "a b", 3), (None, None, None)], "doc_id long, text string, ids long")
    rows = sg.with_pieces(spark, docs, "").collect()
    assert len(rows) == 3 and rows[0]["ids"] == rows[1]["ids"] and rows[2]["n_pieces"] == 0
    assert sg.with_pieces(spark, docs.limit(0), "").count() == 0
