"""Removal of passages that occur more than once in a corpus, found with suffix arrays.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts
anywhere else, in the same document or another. Strings never cross documents.

No single machine can sort the suffixes of a whole corpus, and it need not. Every
window of ``LENGTH`` bytes has an anchor: the 32-byte gram with the least hash in
it. Equal windows have equal anchors, so windows are dealt out by anchor and only
those whose anchor occurs again are looked at. A run of windows with one anchor is
a stretch of text; stretches that differ but share their anchor are sorted by
suffix array, and common prefixes of neighbours tell which windows repeat.

The suffix array is built in two stages: suffixes smaller than their successors
are sorted directly, and the order of all others follows from scanning the buckets
of first bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import may_be_among, read_table, spread_join, text_udf
from fareflow.llm.text import chunks, running_min, span_hashes, text_bytes
from fareflow.session import checkpoint_root

LENGTH = 400
GRAM = 32

# Different stretches with one anchor that a task sorts together. Beyond it their
# windows are compared by hash, spread over all tasks.
TOGETHER = 3_000
# Bytes sorted at a time, unless the stretches of one anchor need more.
SORT_BYTES = 128 << 10

# No UTF-8 text contains this byte.
SEPARATOR = b"\xff"

ANCHORS_TYPE = "array<struct<gram: bigint, stretch: binary, start: int, end: int>>"
SPANS_TYPE = "array<struct<start: int, end: int>>"
RESULT_TYPE = "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string, text: string>"


def suffix_array(data: np.ndarray, asked: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """The suffixes of ``data`` that ``asked`` marks, in the order of their first ``depth`` bytes.

    Suffixes that agree so far may stand in any order. The end of the data counts
    as smaller than any byte. Other suffixes are only placed where an asked one
    follows from them.
    """
    n = len(data)
    step = np.sign(np.diff(data.astype(np.int16), append=-1))
    # In a run of one byte the first difference after it decides.
    decides = np.minimum.accumulate(np.where(step != 0, np.arange(n), n)[::-1])[::-1]
    rises = step[decides] > 0
    # A suffix is needed if it is asked for, or if the one before it is needed and follows from it.
    at = np.arange(n)
    last_asked, last_rise = (np.maximum.accumulate(np.where(x, at, -1)) for x in (asked, rises))
    needed = asked.copy()
    needed[1:] |= last_asked[:-1] > last_rise[:-1]
    raw = data.tobytes()
    direct = np.array(sorted(np.flatnonzero(rises & needed).tolist(), key=lambda i: raw[i : i + depth]), dtype=np.int64)
    bounds = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]

    def place(before: np.ndarray) -> None:
        """Put suffixes at the next free places of their buckets, in the order given."""
        first = data[before]
        order = np.argsort(first, kind="stable")
        bytes_, starts = np.unique(first[order], return_index=True)
        for byte, own in zip(bytes_, np.split(before[order], starts[1:])):
            induced[byte].append(own)

    def preceding(found: np.ndarray) -> np.ndarray:
        before = found[found > 0] - 1
        return before[~rises[before] & needed[before]]

    place(np.flatnonzero(needed[-1:]) + n - 1)
    out = [np.zeros(0, dtype=np.int64)]
    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        while len(wave):
            out.append(wave)
            before = preceding(wave)
            same = data[before] == byte
            place(before[~same])
            wave = before[same]
        own = direct[bounds[byte] : bounds[byte + 1]]
        out.append(own)
        place(preceding(own))
    found = np.concatenate(out)
    return found[asked[found]]


def repeated_starts(pieces: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each piece the places at which a string of ``length`` bytes starts that occurs again in any of them."""
    data = np.frombuffer(SEPARATOR.join(pieces) + SEPARATOR + bytes(8), dtype=np.uint8)
    sizes = np.array([len(p) for p in pieces])
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    full = np.zeros(first[-1] + 1, dtype=np.int64)
    long = sizes >= length
    full[first[:-1][long]] += 1
    full[first[:-1][long] + sizes[long] - length + 1] -= 1
    order = suffix_array(data[: first[-1]], np.cumsum(full)[:-1] > 0, length)
    # Common prefixes of neighbours, eight bytes at a time; the last step overlaps the one before.
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    a, b = order[:-1], order[1:]
    equal = np.arange(len(a))
    for i in [*range(0, length - 7, 8), max(0, length - 8)]:
        equal = equal[(words[a[equal] + i] == words[b[equal] + i]).all(axis=1)]
    found = np.unique(np.concatenate([a[equal], b[equal]]))
    cuts = np.searchsorted(found, first)
    return [found[x:y] - at for x, y, at in zip(cuts, cuts[1:], first)]


def spans_of(starts: np.ndarray, length: int = LENGTH) -> list[dict[str, int]]:
    """Maximal stretches covered by strings of ``length`` bytes at ascending ``starts``."""
    if not len(starts):
        return []
    new = np.flatnonzero(np.diff(starts) > length) + 1
    return [{"start": int(s[0]), "end": int(s[-1]) + length} for s in np.split(starts, new)]


def _anchors(texts: pa.Array) -> tuple[list[dict], np.ndarray]:
    data, offsets = text_bytes(texts)
    n = len(data)
    if n < LENGTH:
        return [], np.zeros(len(texts) + 1, dtype=np.int64)
    at = np.arange(n - GRAM + 1)
    grams = span_hashes(data, at, at + GRAM)
    place_bits = np.uint64(max(24, n.bit_length()))
    least = running_min((grams >> place_bits << place_bits) | at.astype(np.uint64), LENGTH - GRAM + 1)
    anchor = (least & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    start = np.arange(len(anchor))
    row = np.searchsorted(offsets, start, side="right") - 1
    own = start + LENGTH <= offsets[row + 1]
    first = own.copy()
    first[1:] &= ~own[:-1] | (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    last = own.copy()
    last[:-1] &= first[1:] | ~own[1:]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + LENGTH
    view = memoryview(data.tobytes())
    digests = [xxhash.xxh3_128_digest(view[a:b]) for a, b in zip(begin.tolist(), end.tolist())]
    base = offsets[row[begin]]
    found = pa.StructArray.from_arrays(
        [
            pa.array(grams[anchor[begin]].view(np.int64)), pa.array(digests, pa.binary()),
            pa.array(begin - base, pa.int32()), pa.array(end - base, pa.int32()),
        ],
        names=["gram", "stretch", "start", "end"],
    )
    return found, np.searchsorted(begin, offsets)


def anchors(text: Column) -> Column:
    """The stretches of each text whose windows share an anchor: the anchor's hash, a digest of the stretch, and its place.

    Stretches overlap, but every window of ``LENGTH`` bytes is in exactly one.
    """

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("gram", pa.int64()), ("stretch", pa.binary()), ("start", pa.int32()), ("end", pa.int32())])
        for texts in batches:
            parts = []
            for part in chunks(texts):
                found, rows = _anchors(part)
                found = found if len(found) else pa.array([], kind)
                parts.append(pa.ListArray.from_arrays(pa.array(rows, pa.int32()), found))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(kind))

    return text_udf(find, ANCHORS_TYPE)(text)


def _sorted_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of stretches (``gram``, ``stretch``, ``piece``) that come in order of their anchor."""
    held: list[tuple[int, bytes, bytes]] = []
    size = 0
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("gram", "stretch", "piece"))):
            if size > SORT_BYTES and row[0] != held[-1][0]:
                yield _spans(held)
                held, size = [], 0
            held.append(row)
            size += len(row[2])
    if held:
        yield _spans(held)


def _spans(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    starts = repeated_starts([piece for _, _, piece in rows])
    found = [(stretch, spans_of(own)) for (_, stretch, _), own in zip(rows, starts) if len(own)]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.RecordBatch.from_arrays(
        [pa.array([s for s, _ in found], pa.binary()), pa.array([x for _, x in found], kind)], names=["stretch", "spans"]
    )


def _compared_by_hash(pieces: DataFrame) -> DataFrame:
    """The same spans as ``_sorted_together`` gives, from a hash of every window, which no task gathers."""

    def windows(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        n = np.diff(offsets) - LENGTH + 1
        rows = np.concatenate([[0], np.cumsum(n)])
        starts = np.arange(rows[-1]) + np.repeat(offsets[:-1] - rows[:-1], n)
        return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(span_hashes(data, starts, starts + LENGTH).view(np.int64)))

    def join(starts: pa.Array) -> pa.Array:
        return pa.array([spans_of(np.sort(s.values.to_numpy())) for s in starts])

    hashes = text_udf(windows, "array<bigint>")(F.col("piece"))
    every = pieces.select("gram", "stretch", F.posexplode(hashes).alias("start", "window"))
    again = every.groupBy("gram", "window").count().where("count > 1")
    starts = spread_join(every, again, ["gram", "window"], "count").groupBy("stretch").agg(F.collect_list("start").alias("starts"))
    return starts.select("stretch", text_udf(join, SPANS_TYPE)(F.col("starts")).alias("spans"))


def repeated_spans(texts: DataFrame, together: int = TOGETHER) -> DataFrame:
    """``id``, the ``spans`` to remove and the number ``n`` of equal texts for each text of ``texts`` (``id``, ``text``) that has any.

    Equal texts have equal IDs and count as often as they occur. Spans are half-open
    byte ranges that may touch and overlap.
    """
    checkpoint_root(texts.sparkSession)
    found = texts.select("id", F.explode(anchors(F.col("text"))).alias("at")).select("id", "at.*")
    again = found.groupBy("gram").count().where("count > 1").select("gram")
    # A stretch whose anchor occurs once may pass, and then finds no other.
    shared = found.where(may_be_among(again, "gram")).groupBy("gram", "stretch", "id", "start", "end").count().checkpoint()
    stretches = shared.groupBy("gram", "stretch").agg(F.sum("count").alias("n"), F.min(F.struct("id", "start", "end")).alias("at"))
    stretches = stretches.checkpoint()
    differ = stretches.groupBy("gram").agg(F.count("*").alias("crowd"), F.min("n").alias("least")).where("crowd > 1 and least = 1")
    asked = spread_join(stretches, differ, ["gram"], "crowd").groupBy(F.col("at.id").alias("id"))
    asked = asked.agg(F.collect_list(F.struct("gram", "stretch", "crowd", "at.start", "at.end")).alias("asked"))
    asked = asked.checkpoint()
    pieces = (
        texts.where(may_be_among(asked, "id")).join(asked, "id").dropDuplicates(["id"])
        .select(F.col("text").cast("binary").alias("data"), F.explode("asked").alias("of"))
        .select("of.gram", "of.stretch", "of.crowd", F.expr("substring(data, of.start + 1, of.end - of.start)").alias("piece"))
        .checkpoint()
    )
    alone = pieces.where(F.col("crowd") <= together).select("gram", "stretch", "piece").repartition("gram").sortWithinPartitions("gram")
    partly = alone.mapInArrow(_sorted_together, f"stretch binary, spans {SPANS_TYPE}")
    crowded = pieces.where(F.col("crowd") > together)
    if not crowded.isEmpty():
        partly = partly.union(_compared_by_hash(crowded))
    wholly = stretches.where("n > 1").select("stretch", F.expr(f"cast(null as {SPANS_TYPE})").alias("spans"), "n")
    whole = F.array(F.struct("start", "end"))
    moved = F.transform("spans", lambda s: F.struct((s["start"] + F.col("start")).alias("start"), (s["end"] + F.col("start")).alias("end")))
    every = wholly.union(partly.withColumn("n", F.lit(1))).checkpoint()
    spans = spread_join(shared, every, ["stretch"], "n").select("id", "count", F.explode(F.coalesce(moved, whole)).alias("span"))
    return spans.groupBy("id").agg(F.collect_set("span").alias("spans"), F.max("count").alias("n"))


def _kept(text: bytes, spans: list[dict[str, int]]) -> tuple[bytes, int]:
    """``text`` without the spans, and the number of maximal stretches removed."""
    kept, at, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def without_spans(text: Column, spans: Column) -> Column:
    """Each text without its ``spans``, with its sizes and digest. Null spans remove nothing; a null text counts as empty.

    The digest is that of all bytes left. A character that lost some of its bytes is not in the ``text``.
    """

    def remove(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts.to_pylist(), lists.to_pylist()):
            data = (text or "").encode()
            kept, runs = _kept(data, own or [])
            rows.append((len(data), len(data) - len(kept), runs, sha256(kept).hexdigest(), kept.decode(errors="ignore")))
        columns = zip(*rows) if rows else [()] * 5
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return text_udf(remove, RESULT_TYPE)(text, spans)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur again in the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    texts = docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("id"), "text")
    spans = repeated_spans(texts.select("id", "text")).checkpoint()
    # Documents that surely keep all their bytes need not be moved to where the spans are.
    touched = may_be_among(spans, "id")
    joined = spread_join(texts.where(touched), spans, ["id"], "n", "left").select("doc_id", "text", "spans")
    whole = texts.where(~touched).select("doc_id", "text", F.lit(None).cast(SPANS_TYPE).alias("spans"))
    found = joined.union(whole)
    return found.select("doc_id", without_spans(F.col("text"), F.col("spans")).alias("found")).select("doc_id", "found.*")
