"""Document fingerprints made of improbable features.

Every 64-byte window of a text is a feature. Its byte entropy says how common
windows of its kind are in the corpus, and in each neighbourhood the rarest one
counts. Features that stay the rarest of many neighbourhoods are put into a chain
of Bloom filters, which is the fingerprint. Two fingerprints are as alike as their
filters overlap, beyond what chance explains.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import key_bounds, read_table, with_range
from fareflow.llm.text import chunks, mix, running_min, span_hashes, text_bytes

WINDOW = 64
# A feature is selected if it is the rarest in at least so many of the 64
# neighbourhoods, each of 64 windows, that it belongs to.
NEIGHBOURHOOD = 64
POPULAR = 16

FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5

# Overlap, between chance and identity, from which two filters count as alike.
CUTOFF = 0.3

# Entropies are told apart in so many steps; those of the lowest steps belong to
# repeated characters, which many unrelated texts share, and are chosen last.
ENTROPY_STEPS = 1000
WEAK_STEPS = 100

CHUNK = 256 << 10

_UNIT = 1 << 16
_COUNTS = np.arange(WINDOW + 1)
_WEIGHT = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * _UNIT).astype(np.int64)
_GAIN = np.diff(_WEIGHT)
_NONE = np.uint64(2**64 - 1)


def entropy_steps(data: np.ndarray) -> np.ndarray:
    """The entropy of each 64-byte window of ``data``, from 0 to ``ENTROPY_STEPS``.

    A window's entropy follows from the last one's by the byte that leaves and the
    byte that enters, given how often each occurs in the 63 bytes beside it.
    """
    n = len(data)
    if n < WINDOW:
        return np.zeros(0, dtype=np.int64)
    before, after = np.zeros(n, dtype=np.uint8), np.zeros(n, dtype=np.uint8)
    for step in range(1, WINDOW):
        same = (data[step:] == data[:-step]).view(np.uint8)
        before[step:] += same
        after[:-step] += same
    entered, left = np.cumsum(_GAIN[before]), np.zeros(n, dtype=np.int64)
    np.cumsum(_GAIN[after[:-1]], out=left[1:])
    order = entered[WINDOW - 1 :] - left[: n - WINDOW + 1]
    return ENTROPY_STEPS - order * ENTROPY_STEPS // _WEIGHT[WINDOW]


def _own_windows(offsets: np.ndarray, n: int) -> np.ndarray:
    """Whether the window from each byte on lies within one text."""
    marks = np.zeros(n + 1, dtype=np.int64)
    long = np.diff(offsets) >= WINDOW
    marks[offsets[:-1][long]] += 1
    marks[offsets[1:][long] - WINDOW + 1] -= 1
    return np.cumsum(marks)[: max(0, n - WINDOW + 1)] > 0


def rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """For each entropy step its rank among all windows of all texts, the rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ENTROPY_STEPS + 1, dtype=np.int64)
        for batch in batches:
            for part in chunks(batch.column(0), CHUNK):
                data, offsets = text_bytes(part)
                total += np.bincount(entropy_steps(data)[_own_windows(offsets, len(data))], minlength=len(total))
        step = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(step, pa.int64()), pa.array(total[step])], names=["step", "n"])

    counts = np.zeros(ENTROPY_STEPS + 1, dtype=np.int64)
    for step, n in docs.select(text).mapInArrow(count, "step long, n long").groupBy("step").agg(F.sum("n")).collect():
        counts[step] = n
    order = np.lexsort((np.arange(len(counts)), counts, np.arange(len(counts)) < WEAK_STEPS))
    ranks = np.empty(len(counts), dtype=np.uint64)
    ranks[order] = np.arange(len(counts), dtype=np.uint64)
    return ranks


def fingerprints(texts: pa.Array, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Bloom filters of all texts, one to a row, and where each text's begin.

    A text shorter than a window is one feature, an empty or null one has no filter.
    """
    data, offsets = text_bytes(texts)
    own = _own_windows(offsets, len(data))
    keys = np.where(own, (ranks[entropy_steps(data)] << np.uint64(32)) | np.arange(len(own), dtype=np.uint64), _NONE)
    edge = np.full(NEIGHBOURHOOD - 1, _NONE)
    least = running_min(np.concatenate([edge, keys, edge]), NEIGHBOURHOOD)
    least = (least[least != _NONE] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    at = np.flatnonzero(np.bincount(least, minlength=1) >= POPULAR)
    hashes = np.zeros(len(at), dtype=np.uint64)
    if len(at):
        for i in range(0, WINDOW, 8):
            piece = data[at[:, None] + np.arange(i, i + 8)].view("<u8")[:, 0]
            hashes = mix(hashes ^ piece) + np.uint64(i)
    sizes = np.diff(offsets)
    short = np.flatnonzero((sizes > 0) & (sizes < WINDOW))
    row = np.concatenate([np.searchsorted(offsets, at, side="right") - 1, short])
    hashes = np.concatenate([hashes, span_hashes(data, offsets[short], offsets[short + 1])])
    order = np.argsort(row, kind="stable")
    row, hashes = row[order], mix(hashes[order])
    features = np.bincount(row, minlength=len(texts))
    first = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum(-(-features // FILTER_FEATURES), out=first[1:])
    nth = np.arange(len(row)) - np.repeat(np.cumsum(features) - features, features)
    base = (first[row] + nth // FILTER_FEATURES) * FILTER_BITS
    bits = np.zeros(first[-1] * FILTER_BITS, dtype=bool)
    for i in range(HASHES):
        bits[base + ((hashes >> np.uint64(11 * i)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    return np.packbits(bits).reshape(-1, FILTER_BITS // 8), first


def likeness(a: np.ndarray, first_a: np.ndarray, b: np.ndarray, first_b: np.ndarray) -> np.ndarray:
    """How alike the fingerprints of two lists of texts are, pair by pair, from 0 to 1.

    Each filter of the shorter fingerprint is held against its best match in the
    longer one, and the mean counts. Two empty fingerprints are alike, an empty one
    and another are not.
    """
    na, nb = np.diff(first_a), np.diff(first_b)
    out = np.where((na == 0) & (nb == 0), 1.0, 0.0)
    ones_a, ones_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    for i in np.flatnonzero((na > 0) & (nb > 0)):
        x, y = slice(first_a[i], first_a[i + 1]), slice(first_b[i], first_b[i + 1])
        most = np.minimum(ones_a[x, None], ones_b[None, y])
        chance = ones_a[x, None] * ones_b[None, y] / FILTER_BITS
        floor = chance + CUTOFF * (most - chance)
        both = np.bitwise_count(a[x, None] & b[None, y]).sum(axis=2, dtype=np.int64)
        score = np.clip((both - floor) / np.maximum(most - floor, 1e-9), 0, 1)
        out[i] = score.max(axis=int(na[i] <= nb[i])).mean()
    return out


def _encoded(filters: np.ndarray, first: np.ndarray) -> list[str]:
    return [base64.b64encode(filters[a:b].tobytes()).decode() for a, b in zip(first, first[1:])]


def _compared(rows: pa.RecordBatch, following: pa.Array, ranks: np.ndarray) -> pa.RecordBatch:
    """Fingerprints of ``rows``' texts and their edited forms, held against the texts that follow."""
    texts = [t or "" for t in rows["text"].to_pylist()]
    edited = [t[: len(t) - len(t) // 4] + (n or "")[: len(t) // 4] for t, n in zip(texts, following.to_pylist())]
    own, changed, after = (fingerprints(t, ranks) for t in (rows["text"], pa.array(edited, pa.string()), following))
    return pa.RecordBatch.from_arrays(
        [
            rows["doc_id"],
            pa.array([len(t) for t in texts], pa.int64()),
            pa.array([sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(_encoded(*own), pa.string()),
            pa.array(_encoded(*changed), pa.string()),
            pa.array(likeness(*own, *changed)),
            pa.array(likeness(*own, *after)),
        ],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )


def in_order_with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Documents dealt out by ranges of ``doc_id``, ascending within each, with the row that follows at its end.

    Columns are ``part``, ``turn``, ``doc_id`` and ``text``. The first document of a
    range also closes the range before it, and the very first closes the last, with
    ``turn`` 1 there; closing rows are marked by ``guest``. Documents without an ID
    have no neighbours and stand in parts of their own, below 0.
    """
    bounds = key_bounds(docs, "doc_id", ranges)
    rows = with_range(docs.select("doc_id", "text"), "doc_id", bounds, "part")
    last = max(0, len(bounds) - 1)
    opens = F.col("doc_id").cast("double") == F.element_at(F.lit(bounds or [0.0]), F.col("part") + 1)
    place = lambda part, turn, guest: F.struct(part.alias("part"), F.lit(turn).alias("turn"), F.lit(guest).alias("guest"))
    own = F.array(place(F.col("part"), 0, False))
    shared = F.array(
        place(F.col("part"), 0, False),
        F.when(F.col("part") > 0, place(F.col("part") - 1, 0, True)).otherwise(place(F.lit(last), 1, True)),
    )
    lone = F.array(place((-1 - F.pmod(F.xxhash64("text"), F.lit(ranges))).cast("int"), 0, False))
    places = F.when(F.col("doc_id").isNull(), lone).when(opens, shared).otherwise(own)
    rows = rows.select(F.explode(places).alias("at"), "doc_id", "text").select("at.*", "doc_id", "text")
    return rows.repartition("part").sortWithinPartitions("part", "turn", "doc_id", "text")


def fingerprint_documents(docs: DataFrame, ranges: int) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and that of the next document.

    The edited text has its last quarter replaced by the start of the next
    document, by ascending ``doc_id`` and then text; the last is followed by the
    first. A null text counts as empty. A document without an ID is followed by an
    empty text.
    """
    ranks = rarity(docs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            at = 0
            for part in chunks(batch["text"], CHUNK):
                rows = batch.slice(at, len(part))
                at += len(part)
                if held is not None:
                    rows = pa.concat_batches([held, rows])
                if len(rows) > 1:
                    yield finished(rows.slice(0, len(rows) - 1), rows["text"].slice(1))
                held = rows.slice(len(rows) - 1)
        if held is not None:
            yield finished(held, pa.array([""], pa.string()))

    def finished(rows: pa.RecordBatch, following: pa.Array) -> pa.RecordBatch:
        own = pc.invert(rows["guest"])
        following = pc.if_else(pc.is_null(rows["doc_id"]), "", following)
        return _compared(rows.filter(own), following.filter(own), ranks)

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return in_order_with_next(docs, ranges).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they hold up when a quarter of the text changes."""
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprint_documents(read_table(spark, tables_dir, "documents"), ranges)
