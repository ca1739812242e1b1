"""Document quality from gradient-boosted trees over statistics of the text.

The trees are grown on histograms: every statistic is cut into bins once, and a
node's best split is read off the sums of its bins. All trees have the same depth
and are kept as flat arrays, in which the children of node ``i`` are ``2i + 1`` and
``2i + 2``, so a batch of documents walks down all trees together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import read_table, text_udf
from fareflow.llm.text import chunks, row_of, text_bytes, words_of
from fareflow.session import checkpoint_root

# Labelled documents, at most on average, that the trees are fitted on.
TRAINING_ROWS = 50_000

TREES = 60
DEPTH = 4
BINS = 64
RATE = 0.15
# Weight that keeps leaves of few documents near 0.
SMOOTHING = 2.0

GOOD = 0.7

# Kinds of characters whose share in the text is a statistic.
_CLASSES = {
    "lower": "abcdefghijklmnopqrstuvwxyz", "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789",
    "space": " \t", "line": "\n\r", "stop": ".,;:?", "shout": "!", "markup": "<>{}[]()|/\\=_", "symbol": "#$%&*@^~+-\"'`"
}
STATISTICS = [
    *_CLASSES, "bytes", "words", "word_length", "distinct_words", "commonest_word", "distinct_pairs", "words_per_line"
]


class Trees(NamedTuple):
    """Flat trees, one to a row: the statistic and threshold of each inner node and the value of each leaf."""

    start: float
    statistic: np.ndarray
    threshold: np.ndarray
    value: np.ndarray


def _share_distinct(row: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each row's items, the share of distinct ones and that of the commonest."""
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    most = np.zeros(len(counts))
    np.maximum.at(most, row[at], np.diff(np.append(at, len(row))))
    total = np.maximum(counts, 1)
    return np.bincount(row[at], minlength=len(counts)) / total, most / total


def text_statistics(texts: pa.Array) -> np.ndarray:
    """``STATISTICS`` of each text, one row each; all but 0 only where the text has any bytes."""
    data, offsets = text_bytes(texts)
    sizes, n = np.diff(offsets), len(texts)
    row = row_of(offsets, len(data))
    kinds = np.zeros(256, dtype=np.int64)
    for i, chars in enumerate(_CLASSES.values(), 1):
        kinds[list(chars.encode())] = i
    kind = np.bincount(row * 16 + kinds[data], minlength=n * 16).reshape(n, 16)[:, 1 : len(_CLASSES) + 1]
    words = words_of(data, offsets)
    counts = np.diff(words.rows)
    of = row_of(words.rows, len(words.hashes))
    length = np.bincount(of, weights=words.ends - words.starts, minlength=n) / np.maximum(counts, 1)
    distinct, commonest = _share_distinct(of, words.hashes, counts)
    pairs, _ = _share_distinct(of[1:], words.hashes[1:] ^ (words.hashes[:-1] << np.uint64(1)), counts)
    lines = counts / (kind[:, list(_CLASSES).index("line")] + 1)
    share = kind / np.maximum(sizes, 1)[:, None]
    return np.column_stack([share, np.log1p(sizes), np.log1p(counts), length, distinct, commonest, pairs, np.log1p(lines)])


def statistics(text: Column) -> Column:
    """``STATISTICS`` of each text as an array. A null text counts as empty."""

    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.concatenate([text_statistics(part) for part in chunks(texts)] or [np.zeros((0, len(STATISTICS)))])
            yield pa.FixedSizeListArray.from_arrays(rows.ravel(), len(STATISTICS)).cast(pa.list_(pa.float64()))

    return text_udf(describe, "array<double>")(text)


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boosted trees for the probability that ``y`` is 1, by the statistics ``x``.

    Labels of one kind only, or none, give a constant near that kind, or one half.
    """
    rate = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(rate / (1 - rate)))
    inner = (1 << depth) - 1
    statistic = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if len(y) == 0:
        return Trees(start, statistic, threshold, value)
    edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in x.T]
    bins = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
    score = np.full(len(y), start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        pull, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, n = (1 << level) - 1, 1 << level
            best = np.full(n, 1e-6)
            for k, own in enumerate(edges):
                cell = (node - first) * BINS + bins[:, k]
                g, h = (np.bincount(cell, w, n * BINS).reshape(n, BINS).cumsum(axis=1) for w in (pull, weight))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + SMOOTHING) + rest_g**2 / (rest_h + SMOOTHING) - g[:, -1:] ** 2 / (h[:, -1:] + SMOOTHING)
                at = gain[:, : len(own)].argmax(axis=1) if len(own) else np.zeros(n, dtype=np.int64)
                top = gain[np.arange(n), at] if len(own) else np.zeros(n)
                for i in np.flatnonzero(top > best):
                    best[i], statistic[tree, first + i], threshold[tree, first + i] = top[i], k, own[at[i]]
            node = 2 * node + 1 + (x[np.arange(len(y)), statistic[tree, node]] > threshold[tree, node])
        leaf = node - inner
        value[tree] = RATE * np.bincount(leaf, pull, inner + 1) / (np.bincount(leaf, weight, inner + 1) + SMOOTHING)
        score += value[tree, leaf]
    return Trees(start, statistic, threshold, value)


def probabilities(trees: Trees, x: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each row of statistics, walking all trees at once."""
    tree = np.arange(len(trees.statistic))
    node = np.zeros((len(x), len(tree)), dtype=np.int64)
    row = np.arange(len(x))[:, None]
    while node.size and node[0, 0] < trees.statistic.shape[1]:
        node = 2 * node + 1 + (x[row, trees.statistic[tree, node]] > trees.threshold[tree, node])
    score = trees.start + trees.value[tree, node - trees.statistic.shape[1]].sum(axis=1)
    return 1 / (1 + np.exp(-score))


def quality_score(found: Column, trees: Trees) -> Column:
    """The probability of good quality for each array of statistics."""

    def score(lists: pa.Array) -> pa.Array:
        return pa.array(probabilities(trees, lists.flatten().to_numpy().reshape(-1, len(STATISTICS))))

    return text_udf(score, "double")(found)


def fit_quality(described: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Trees:
    """Trees fitted on documents (``doc_id``, ``statistics``) with a ``quality`` in ``labels``.

    Of more than ``training_rows`` labelled documents, a share chosen by a hash of
    the ID is used, so that about so many remain.
    """
    labelled = described.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id").checkpoint()
    share = min(1.0, training_rows / max(1, labelled.count()))
    rows = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    found = rows.select("doc_id", "quality", "statistics").toArrow().combine_chunks().sort_by("doc_id")
    x = found["statistics"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    return fit_trees(x, found["quality"].to_numpy().astype(float))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones.

    Documents whose crc32 of the ID, as text, leaves 2 when divided by 4 are held
    out. A document without an ID is neither held out nor learned from.
    """
    checkpoint_root(spark)
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    described = docs.select("doc_id", held_out.alias("held_out"), statistics(F.col("text")).alias("statistics")).checkpoint()
    trees = fit_quality(described.where("not held_out"), read_table(spark, tables_dir, "labels"))
    scored = described.select("doc_id", "held_out", quality_score(F.col("statistics"), trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
