"""Benchmark decontamination: find the words of documents that repeat a benchmark passage.

Documents and benchmark items are winnowed: of the k-word grams in each sliding
window, the one with the least hash is kept. Two texts that share a span of
``SPAN`` words share at least one kept gram, so only kept grams are looked up, and
each match is extended to every ``SPAN``-word window around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import read_table, text_udf
from fareflow.llm.text import Words, chunks, gram_hashes, row_of, running_min, text_bytes, words_of

# Words in a row that count as a repeated passage.
SPAN = 10
GRAM = 5

# Benchmark text that one pass over the documents looks for; a larger benchmark
# takes several passes.
BLOCK_BYTES = 32 << 20

HITS_TYPE = "struct<n_words: bigint, spans: array<struct<begin: int, end: int>>, items: array<string>>"


class Windows(NamedTuple):
    """Hashes of benchmark windows of one length, ascending, with the item each belongs to, and the kept grams."""

    length: int
    hashes: np.ndarray
    items: np.ndarray
    kept: np.ndarray


def kept_grams(hashes: np.ndarray) -> np.ndarray:
    """Positions of the grams that are the least of some window of ``SPAN - GRAM + 1`` consecutive ones."""
    width = SPAN - GRAM + 1
    if len(hashes) < width:
        return np.zeros(0, dtype=np.int64)
    least = running_min(hashes, width)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    # A gram is kept if the largest of the minima of the windows around it is the gram itself.
    return np.flatnonzero(~running_min(~padded, width) == hashes)


def benchmark_windows(items: list[tuple[str, str]]) -> list[Windows]:
    """The windows of (ID, text) items: ``SPAN`` words each, or all words of a shorter item."""
    data, offsets = text_bytes(pa.array([text for _, text in items], pa.string()))
    words = words_of(data, offsets)
    found: dict[int, list[tuple[np.ndarray, int, np.ndarray]]] = {}
    for i in range(len(items)):
        own = words.hashes[words.rows[i] : words.rows[i + 1]]
        if length := min(SPAN, len(own)):
            grams = gram_hashes(own, GRAM) if length == SPAN else own[:0]
            found.setdefault(length, []).append((np.unique(gram_hashes(own, length)), i, grams[kept_grams(grams)]))
    out = []
    for length, own in sorted(found.items()):
        hashes = np.concatenate([h for h, _, _ in own])
        of = np.repeat([i for _, i, _ in own], [len(h) for h, _, _ in own])
        order = np.lexsort((of, hashes))
        out.append(Windows(length, hashes[order], of[order], np.unique(np.concatenate([k for _, _, k in own]))))
    return out


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    at = np.searchsorted(table, values)
    return table[np.minimum(at, len(table) - 1)] == values if len(table) else np.zeros(len(values), dtype=bool)


def _matches(words: Words, row: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """First words of the document windows that occur in the benchmark, ascending, and the windows' hashes."""
    length = windows.length
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    if length == SPAN:
        grams = gram_hashes(words.hashes, GRAM)
        at = kept_grams(grams)
        at = at[_among(grams[at], windows.kept)]
        around = (at[:, None] - np.arange(SPAN - GRAM + 1)).ravel()
        at = np.unique(around[(around >= 0) & (around < n)])
        spans = words.hashes[at[:, None] + np.arange(SPAN)]
        hashes = gram_hashes(spans.ravel(), SPAN)[::SPAN] if len(at) else np.zeros(0, np.uint64)
    else:
        at, hashes = np.arange(n), gram_hashes(words.hashes, length)
    found = _among(hashes, windows.hashes) & (row[at] == row[at + length - 1])
    return at[found], hashes[found]


def _find(texts: pa.Array, names: list[str], tables: list[Windows]) -> pa.StructArray:
    words = words_of(*text_bytes(texts))
    row = row_of(words.rows, len(words.hashes))
    counts = np.diff(words.rows)
    marks = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    found: dict[int, set[str]] = {}
    for windows in tables:
        at, hashes = _matches(words, row, windows)
        marks[at] += 1
        marks[at + windows.length] -= 1
        first = np.searchsorted(windows.hashes, hashes)
        many = np.searchsorted(windows.hashes, hashes, side="right") - first
        item = windows.items[np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())]
        for i, k in set(zip(np.repeat(row[at], many).tolist(), item.tolist())):
            found.setdefault(i, set()).add(names[k])
    hit = np.cumsum(marks)[:-1] > 0
    # Runs of hit words, cut where a row begins.
    first = hit & np.concatenate([[True], ~hit[:-1] | (row[1:] != row[:-1])]) if len(hit) else hit
    last = hit & np.concatenate([~hit[1:] | (row[1:] != row[:-1]), [True]]) if len(hit) else hit
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    base = words.rows[row[begin]] if len(begin) else begin
    spans = pa.StructArray.from_arrays(
        [pa.array(begin - base, pa.int32()), pa.array(end - base, pa.int32())], names=["begin", "end"]
    )
    edges = pa.array(np.searchsorted(begin, words.rows), pa.int32())
    return pa.StructArray.from_arrays(
        [
            pa.array(counts, pa.int64()),
            pa.ListArray.from_arrays(edges, spans),
            pa.array([sorted(found.get(i, ())) for i in range(len(texts))], pa.list_(pa.string())),
        ],
        names=["n_words", "spans", "items"],
    )


def benchmark_hits(text: Column, items: list[tuple[str, str]]) -> Column:
    """For each text its number of words, the word spans that repeat a benchmark passage, and those items' IDs.

    Spans are half-open, ascending and apart from each other; IDs are distinct
    and sorted. Null and empty texts have no words, and items without words
    never match.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(([name for name, _ in items], benchmark_windows(items)))

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, tables = shared.value
        for texts in batches:
            found = [_find(part, names, tables) for part in chunks(texts)]
            yield pa.concat_arrays(found) if found else _find(texts, names, tables)

    return text_udf(find, HITS_TYPE)(text)


def with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, name: str, text: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add column ``name`` as ``benchmark_hits`` returns it, for a benchmark of any size.

    ``benchmark`` has ``item_id`` and ``text``; rows without an ID are known by an
    empty one. Past ``block_bytes`` of text the items are looked for in blocks, one
    pass over the documents each, and the hits are united.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(total / block_bytes))
    for i in range(blocks):
        own = [tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == i).collect()]
        found = benchmark_hits(F.col(text), own)
        if i == 0:
            docs = docs.withColumn(name, found)
        else:
            docs = docs.withColumn(name, _united(F.col(name), found)).checkpoint()
    return docs


def _united(a: Column, b: Column) -> Column:
    """Two hits of the same text as one."""

    def unite(old: pa.Array, new: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(old.to_pylist(), new.to_pylist()):
            spans: list[dict] = []
            for s in sorted(x["spans"] + y["spans"], key=lambda s: (s["begin"], s["end"])):
                if spans and s["begin"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], s["end"])
                else:
                    spans.append(s)
            out.append({"n_words": x["n_words"], "spans": spans, "items": sorted({*x["items"], *y["items"]})})
        return pa.array(out, old.type)

    return text_udf(unite, HITS_TYPE)(a, b)


def hit_words(hits: Column) -> Column:
    """The number of words inside the spans of ``hits``."""
    return F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its words, how many of them repeat a benchmark passage, and a digest of the items met."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"), "hits")
    n_hit = hit_words(F.col("hits"))
    return found.select(
        "doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that repeat no benchmark passage."""
    name = "hits"
    while name in docs.columns:
        name += "_"
    found = with_benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"), name)
    return found.where(F.size(F.col(name)["spans"]) == 0).drop(name)
