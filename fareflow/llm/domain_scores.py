"""How much a document reads like a target corpus: the difference of two language models' losses.

One bigram model is made from target documents, another from all documents. They
share the vocabulary, the order and the smoothing, and the background's counts are
scaled to the target's size, so the two differ in nothing but what they have read.
A token's loss is the negative logarithm of its probability after the token before
it. The score is the mean, over all tokens, of the background's loss less the
target's: above 0 the target explains the document better.

Neither model knows the document that it scores: the document's own words are taken
off the counts first. So a document of the target has no advantage over one that
reads alike but is not part of it.

Every word and every pair of words is counted exactly. The documents are dealt out
into lots. Each lot passes on its counts in packed blocks, gets back what the other
lots have counted for the same words and pairs, and scores its documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import bound_batches, read_table
from fareflow.llm.tallies import BLOCKS_TYPE, BUCKET_BYTES, added, blocks, cuts, pack, parts_of, unpack, unpack_keys
from fareflow.llm.text import chunks, mix, row_of, text_bytes, words_of
from fareflow.operators.joins import broadcast_if_small

# Bytes of text that a task scores together.
LOT_BYTES = 8 << 20
# Weight of the pair against that of the token alone.
PAIR_WEIGHT = 0.5
# The token that stands before each text.
START = np.uint64(0)


class Tokens(NamedTuple):
    """Each word of a lot with the token before it, a hash of both, and its row."""

    before: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    row: np.ndarray


class Sizes(NamedTuple):
    """Words of the target documents, of all documents, and different words."""

    target: int
    background: int
    vocabulary: int


def _tokens(texts: pa.Array) -> Tokens:
    found, at = [], 0
    for part in chunks(texts):
        words = words_of(*text_bytes(part))
        row = row_of(words.rows, len(words.hashes))
        before = np.full(len(row), START)
        before[1:] = np.where(row[1:] == row[:-1], words.hashes[:-1], START)
        found.append((before, words.hashes, mix(mix(before + np.uint64(1)) + words.hashes), row + at))
        at += len(part)
    return Tokens(*(np.concatenate(c) for c in zip(*found))) if found else Tokens(*[np.zeros(0, np.uint64)] * 3, np.zeros(0, np.int64))


def _read(lot: pa.Table) -> tuple[Tokens, np.ndarray]:
    """The tokens of a lot, and whether each of its rows is a target document."""
    lot = lot.combine_chunks()
    texts = lot["text"].chunk(0) if lot["text"].num_chunks else pa.array([], pa.string())
    return _tokens(texts), lot["target"].to_numpy().astype(np.int64)


def _counted(tokens: Tokens, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The different words, starts and pairs of a lot, and how often target documents and all have them.

    The second result is the place of each token's word, of the token before it and of its pair.
    """
    starts = np.flatnonzero(tokens.before == START)
    keys = np.concatenate([tokens.word, tokens.pair, tokens.before[starts]])
    own = target[np.concatenate([tokens.row, tokens.row, tokens.row[starts]])]
    found, place, counts = added(keys, [own, np.ones(len(keys))])
    word, pair = place[: len(tokens.word)], place[len(tokens.word) : 2 * len(tokens.word)]
    before = np.append(0, word)[: len(word)]
    before[starts] = place[2 * len(word) :]
    return found, np.stack([word, before, pair]), counts


def corpus_sizes(docs: DataFrame, buckets: int) -> Sizes:
    """The sizes of both corpora and of their vocabulary, all exact."""

    def count(batches):
        for batch in batches:
            tokens, target = _read(pa.Table.from_batches([batch]))
            words, _, counts = added(tokens.word, [target[tokens.row], np.ones(len(tokens.word))])
            yield from blocks(words, counts, buckets).to_batches()

    def add(bucket: pa.Table) -> pa.Table:
        counts = [[int(unpack(c[i]).sum()) for c in bucket["counts"].to_pylist()] for i in (0, 1)]
        words = np.unique(np.concatenate([unpack_keys(k) for k in bucket["keys"].to_pylist()]))
        return pa.table({"target": [sum(counts[0])], "background": [sum(counts[1])], "words": [len(words)]})

    found = docs.select("text", "target").mapInArrow(count, BLOCKS_TYPE).groupBy("bucket").applyInArrow(add, "target long, background long, words long")
    return Sizes(*[x or 0 for x in found.agg(F.sum("target"), F.sum("background"), F.sum("words")).first()])


def _times_in_document(tokens: Tokens, places: np.ndarray) -> np.ndarray:
    """How often each token's word, token before it and pair occur in its own document."""
    rows = int(tokens.row.max(initial=0)) + 1
    starts = tokens.before == START
    out = np.ones(places.shape)
    for kind in (0, 2):
        _, at, n = np.unique(places[kind] * rows + tokens.row, return_inverse=True, return_counts=True)
        out[kind] = n[at]
    out[1, 1:] = out[0, :-1]
    out[1, starts] = 1
    return out


def document_losses(docs: DataFrame, lot_bytes: int = LOT_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id``, ``n_tokens`` and both models' mean loss per token, for each row of ``docs`` (``doc_id``, ``text``, ``target``).

    The models are made from the same rows, without the row at hand. Repeated rows
    count as often as they occur and know each other. A text without words has null
    losses. Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    lots, buckets = parts_of(docs, "text", lot_bytes), parts_of(docs, "text", bucket_bytes)
    kind = docs.schema["doc_id"].dataType.simpleString()
    sizes = corpus_sizes(docs, buckets)
    lot = F.pmod(F.xxhash64("doc_id", "text"), F.lit(lots)).cast("int")
    texts = docs.select(lot.alias("lot"), "doc_id", "text", F.col("target").cast("boolean").alias("target"))

    def count(lot: pa.Table) -> pa.Table:
        keys, _, counts = _counted(*_read(lot))
        found = blocks(keys, counts, buckets)
        return found.append_column("lot", pa.array(np.full(len(found), lot["lot"][0].as_py()), pa.int32()))

    def answer(bucket: pa.Table) -> pa.Table:
        """For each lot's block, what all other lots have counted for its keys."""
        keys = [unpack_keys(k) for k in bucket["keys"].to_pylist()]
        own = [[unpack(c) for c in row] for row in bucket["counts"].to_pylist()]
        _, place, sums = added(np.concatenate(keys), [np.concatenate([c[i] for c in own]) for i in (0, 1)])
        at = np.cumsum([0, *map(len, keys)])
        others = [[pack(s[place[a:b]] - c.astype(np.int64)) for s, c in zip(sums, row)] for a, b, row in zip(at, at[1:], own)]
        return pa.table({"lot": bucket["lot"], "bucket": bucket["bucket"], "others": pa.array(others, pa.list_(pa.binary()))})

    def score(lot: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, target = _read(lot)
        keys, places, own = _counted(tokens, target)
        counts = [c.astype(np.float64) for c in own]
        at = cuts(keys, buckets)
        for bucket, others in zip(answers["bucket"].to_pylist(), answers["others"].to_pylist()):
            for c, packed in zip(counts, others):
                c[at[bucket] : at[bucket + 1]] += unpack(packed)
        n, times = np.bincount(tokens.row, minlength=len(target)), _times_in_document(tokens, places)
        size = (sizes.target - n * target)[tokens.row]
        scale = size / np.maximum(1, sizes.background - n)[tokens.row]
        losses = []
        for model, factor, mine in ((counts[0], 1.0, target[tokens.row]), (counts[1], scale, 1)):
            word, before, pair = ((model[p] - t * mine) * factor for p, t in zip(places, times))
            after, alone = np.minimum(1.0, pair / np.maximum(1.0, before)), (word + 1) / (size + sizes.vocabulary)
            loss = -np.log(PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * alone)
            mean = np.bincount(tokens.row, loss, len(target)) / np.maximum(1, n)
            losses.append(pa.array(mean, mask=n == 0))
        return pa.table({"doc_id": lot["doc_id"], "n_tokens": n, "target_loss": losses[0], "background_loss": losses[1]})

    counted = texts.groupBy("lot").applyInArrow(count, f"{BLOCKS_TYPE}, lot int")
    answers = counted.groupBy("bucket").applyInArrow(answer, "lot int, bucket int, others array<binary>")
    return texts.groupBy("lot").cogroup(answers.groupBy("lot")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, target_loss double, background_loss double"
    )


def score_against_good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by how much more it reads like those labelled good than like the corpus at large.

    ``score`` is null for a document without words.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    good = read_table(spark, tables_dir, "labels").where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    marked = docs.join(broadcast_if_small(good.withColumn("good", F.lit(True))), "doc_id", "left")
    found = document_losses(marked.select("doc_id", "text", F.coalesce("good", F.lit(False)).alias("target")))
    return found.withColumn("score", F.col("background_loss") - F.col("target_loss"))
