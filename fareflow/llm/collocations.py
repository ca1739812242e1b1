"""Collocations: phrases whose words stand together far more often than their parts alone explain.

A phrase counts as frequent in a language if it occurs ``SUPPORT`` times. Most phrases
of a corpus occur once or twice, so they are not all counted together. The documents
are dealt out into ``SHARDS`` shards. A phrase that is frequent in the corpus occurs
at least ``SUPPORT / SHARDS`` times in one of them, so each shard is searched
completely for phrases with that lower support. What any shard finds is a candidate.
Candidates are first counted in all shards by their hashes, and those that are frequent
then exactly, by their words, over all documents.

Parts of a frequent phrase are frequent as well. So only phrases of frequent words
are looked at, and those of three and more words only where all their word pairs are
frequent. Bitmaps of fixed size tell tasks which those are. A bit that is set by
chance lets a needless phrase through, but never costs one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.tables import bitmap, bound_batches, is_set, read_table, spread_join
from fareflow.llm.tallies import BLOCKS_TYPE, added, blocks, cuts, parts_of, unpack, unpack_keys
from fareflow.llm.text import chunks, gram_hashes, mix, row_of, span_hashes, text_bytes, words_of
from fareflow.session import checkpoint_root

LONGEST = 5
SUPPORT = 100
SHARDS = 16
TOP = 2000

# Bits of each bitmap that tasks get: 8 MB.
SLOTS = 1 << 26
# Phrases that a task adds up before it passes them on.
LOT = 1 << 21

_IS_CUT = np.zeros(256, dtype=bool)
_IS_CUT[list(b".,;:!?\n\x0b\x0c\r")] = True
_IS_WORD = ~_IS_CUT
_IS_WORD[list(b" \t")] = False


class Words(NamedTuple):
    """The words of a batch: a hash of word and language, first and end byte, row, and whether the next word continues the piece."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    joined: np.ndarray


def _words(texts: pa.Array, langs: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    words = words_of(data, offsets, _IS_WORD)
    row = row_of(words.rows, len(words.hashes))
    piece = np.append(0, np.cumsum(_IS_CUT[data]))[words.starts]
    joined = (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])
    names, at = text_bytes(langs)
    own = span_hashes(names, at[:-1], at[1:])
    return Words(data, mix(words.hashes + own[row]), words.starts, words.ends, row, joined)


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(SLOTS - 1)).astype(np.int64)


def _runs(words: Words, size: int, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``size`` words begin all of whose neighbours are linked, and their hashes."""
    whole = np.ones(max(0, len(words.hashes) - size + 1), dtype=bool)
    for i in range(size - 1):
        whole &= links[i : i + len(whole)]
    at = np.flatnonzero(whole)
    return at, gram_hashes(words.hashes, size)[at]


class Search(NamedTuple):
    """What is known before a pass: bitmaps of frequent words, of frequent word pairs, and of all frequent phrases and their words."""

    words: np.ndarray | None = None
    pairs: np.ndarray | None = None
    phrases: np.ndarray | None = None

    def links(self, words: Words) -> np.ndarray:
        """Whether a phrase may hold each word and the next."""
        known = is_set(self.words, _slots(mix(words.hashes)))
        links = words.joined & known[1:] & known[:-1]
        if self.pairs is not None:
            at = np.flatnonzero(links)
            links[at] = is_set(self.pairs, _slots(gram_hashes(words.hashes, 2)[at]))
        return links


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    for batch in batches:
        at = 0
        for part in chunks(batch["text"]):
            yield part, batch["lang"].slice(at, len(part))
            at += len(part)


def _tally(batches: Iterator[pa.RecordBatch], keys: Callable[[Words], list[np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    """How often each key occurs, added up by lots, in blocks."""
    lot, held = [], 0
    for texts, langs in _parts(batches):
        found = keys(_words(texts, langs))
        lot += found
        held += sum(map(len, found))
        if held > LOT:
            yield from blocks(*_times(lot), buckets).to_batches()
            lot, held = [], 0
    if held:
        yield from blocks(*_times(lot), buckets).to_batches()


def _times(keys: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    own, n = np.unique(np.concatenate(keys), return_counts=True)
    return own, [n]


def _frequent(bucket: pa.Table, support: int, shards: int) -> pa.Table:
    """Slots of the keys that some shard has found often enough, and that are frequent in all shards together."""
    shard = bucket["shard"].to_numpy()
    keys = [unpack_keys(k) for k in bucket["keys"].to_pylist()]
    counts = [unpack(c[0]) for c in bucket["counts"].to_pylist()]
    candidates, times = [], []
    for own in np.unique(shard):
        at = np.flatnonzero(shard == own)
        found, _, (n,) = added(np.concatenate([keys[i] for i in at]), [np.concatenate([counts[i] for i in at])])
        candidates.append(found[n >= ceil(support / shards)])
        times.append((found, n))
    union = np.unique(np.concatenate(candidates))
    total = np.zeros(len(union), dtype=np.int64)
    for found, n in times:
        place = np.minimum(np.searchsorted(found, union), len(found) - 1)
        total += np.where(found[place] == union, n[place], 0)
    return pa.table({"slot": _slots(union[total >= support])})


PHRASES = ["lang", "phrase", "size"]
PHRASES_TYPE = "bucket int, lang array<string>, phrase array<string>, size array<bigint>, n array<bigint>"


def _phrases(batches: Iterator[pa.RecordBatch], known: Search, buckets: int) -> Iterator[pa.RecordBatch]:
    """How often each frequent phrase and each word of one occurs, and each language's number of words as phrase of no words.

    Counts are added up by lots and passed on in one row for each bucket.
    """
    lot: list[pa.Table] = []

    def added() -> pa.RecordBatch:
        sums = pa.concat_tables(lot).group_by(PHRASES).aggregate([("n", "sum"), ("key", "min")]).sort_by("key_min").combine_chunks()
        at = cuts(sums["key_min"].to_numpy(), buckets)
        full = np.flatnonzero(np.diff(at))
        offsets = pa.array(np.append(at[full], len(sums)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, sums[c].chunk(0)) for c in (*PHRASES, "n_sum")]
        return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *lists], names=["bucket", *PHRASES, "n"])

    held = 0
    for texts, langs in _parts(batches):
        words = _words(texts, langs)
        raw = words.data.tobytes().lower()
        links = known.links(words)
        for size in range(1, LONGEST + 1):
            at, keys = _runs(words, size, links)
            own = at[is_set(known.phrases, _slots(keys))]
            keys, first, n = np.unique(gram_hashes(words.hashes, size)[own], return_index=True, return_counts=True)
            own = own[first]
            spans = zip(words.starts[own].tolist(), words.ends[own + size - 1].tolist())
            phrases = pa.array([b" ".join(raw[a:b].split()) for a, b in spans], pa.binary()).cast(pa.string())
            lot.append(pa.table([langs.take(pa.array(words.row[own])), phrases, np.full(len(own), size), n, keys], names=[*PHRASES, "n", "key"]))
            held += len(own)
        every = pc.value_counts(langs.take(pa.array(words.row)))
        none = np.zeros(len(every), np.int64)
        empty = pa.array([""] * len(every), pa.string())
        lot.append(pa.table([every.field("values"), empty, none, every.field("counts"), none.view(np.uint64)], names=[*PHRASES, "n", "key"]))
        if held > LOT:
            yield added()
            lot, held = [], 0
    if sum(map(len, lot)):
        yield added()


def _summed(bucket: pa.Table, support: int) -> pa.Table:
    """The counts of a bucket's frequent phrases over all lots."""
    rows = pa.table({c: pc.list_flatten(bucket[c]) for c in (*PHRASES, "n")}).group_by(PHRASES).aggregate([("n", "sum")])
    rows = rows.rename_columns([*PHRASES, "n"])
    return rows.filter(pc.or_(pc.greater_equal(rows["n"], support), pc.equal(rows["size"], 0)))


def phrase_counts(docs: DataFrame, support: int = SUPPORT, shards: int = SHARDS) -> DataFrame:
    """Every phrase of up to ``LONGEST`` words that occurs ``support`` times in a language's documents, and the words of all such phrases.

    ``docs`` has ``text`` and ``lang``; a null language counts as ``und``. Returns
    ``lang``, ``phrase``, its number of words ``size`` and how often it occurs, ``n``.
    The phrase of no words tells how many words a language has in all.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    bound_batches(spark)
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))

    buckets = parts_of(docs, "text")

    def frequent(known: Search, keys: Callable[[Search, Words], list[np.ndarray]]) -> np.ndarray:
        """Bitmap of the frequent ones among the keys."""
        shared = spark.sparkContext.broadcast(known)
        tallied = docs.mapInArrow(lambda batches: _tally(batches, lambda words: keys(shared.value, words), buckets), BLOCKS_TYPE)
        tallied = tallied.withColumn("shard", F.spark_partition_id() % shards)
        slots = tallied.groupBy("bucket").applyInArrow(lambda bucket: _frequent(bucket, support, shards), "slot long")
        return bitmap(slots, F.col("slot"), SLOTS)

    def longer(known: Search, words: Words) -> list[np.ndarray]:
        """Phrases of three and more words, and the words of frequent pairs, which are all that scores ask for."""
        links = known.links(words)
        paired = np.append(links, False) | np.append(False, links) if len(links) else np.zeros(len(words.hashes), dtype=bool)
        return [mix(words.hashes[paired]), *[_runs(words, size, links)[1] for size in range(3, LONGEST + 1)]]

    known = Search(words=frequent(Search(), lambda _, words: [mix(words.hashes)]))
    known = known._replace(pairs=frequent(known, lambda known, words: [_runs(words, 2, known.links(words))[1]]))
    known = known._replace(phrases=known.pairs | frequent(known, longer))
    shared = spark.sparkContext.broadcast(known)
    counted = docs.mapInArrow(lambda batches: _phrases(batches, shared.value, buckets), PHRASES_TYPE)
    return counted.groupBy("bucket").applyInArrow(lambda bucket: _summed(bucket, support), "lang string, phrase string, size long, n long")


def collocations(docs: DataFrame, support: int = SUPPORT, top: int = TOP, shards: int = SHARDS) -> DataFrame:
    """The ``top`` collocations of each language, by how much more often they occur than their parts suggest.

    A phrase is cut after its first k words into two parts that occur l and r times.
    Its score is 1000 * a * n / (l * r), rounded down, where a counts the phrase and n
    all words of the language. The cut with the lowest score counts, the first of equal
    ones. A phrase that always occurs inside the same longer phrase is left out.
    """
    counts = phrase_counts(docs, support, shards).checkpoint()
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    inner = [part(F.lit(1), F.col("size").cast("int") - 1), part(F.lit(2), F.col("size").cast("int") - 1)]
    wider = phrases.where("size > 2").select("lang", F.explode(F.array(*inner)).alias("phrase"), "a")
    wider = wider.groupBy("lang", "phrase").agg(F.max("a").alias("wider"))
    own = phrases.join(wider, ["lang", "phrase"], "left").where("wider is null or wider < a").drop("wider")

    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size").cast("int")).alias("rest"))
    for name, count in (("first", "l"), ("rest", "r")):
        known = counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
        cuts = spread_join(cuts, known, ["lang", name], count)
    totals = F.broadcast(counts.where("size = 0").select("lang", "n"))
    wide = {c: F.col(c).cast("decimal(20,0)") for c in "anlr"}
    cuts = cuts.join(totals, "lang").withColumns({"above": 1000 * wide["a"] * wide["n"], "below": wide["l"] * wide["r"]})
    scored = cuts.withColumn("score", F.expr("above div below"))
    least = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    found = least.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of each language of the corpus, best first."""
    return collocations(read_table(spark, tables_dir, "documents"))
