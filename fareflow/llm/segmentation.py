"""Sampled SentencePiece segmentations, reproducible for each row, and lossless decoding.

A text has many segmentations into the pieces of a vocabulary. All of them form a
lattice, and one is drawn from it in two passes: the forward pass sums the
probability of every way to reach a position, the backward pass draws the piece
that ends there in proportion. The random numbers follow from the row's key and
the position alone, so a row is segmented the same way whatever batch, task or
retry it is in.

The vocabulary is a SentencePiece model's. Its pieces are weighted by their place
in the vocabulary, which lists frequent ones first. Characters without a piece are
written as bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import read_table, text_udf
from fareflow.llm.text import chunks, mix

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
CHUNK = 64 << 10
# Steps after which the forward sums are scaled anew, so that they never vanish.
RESCALE = 16

RESULT_TYPE = "struct<ids: array<int>, lossless: boolean>"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 18


class Pieces:
    """A vocabulary as arrays: a hash table of all pieces and their beginnings, and the bytes of each piece."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.byte_ids = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        written = [b""] * size
        for b, i in enumerate(self.byte_ids):
            written[i] = bytes([b])
        nodes: dict[int, list] = {}
        plain = [
            i for i in range(size)
            if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))
        ]
        shares = 1 / np.arange(1, len(plain) + 1)
        self.longest = 1
        for i, share in zip(plain, shares / shares.sum()):
            text = processor.id_to_piece(i).replace(SPACE, " ")
            written[i] = text.encode()
            self.longest = max(self.longest, len(text))
            key = 0
            for n, c in enumerate(text, 1):
                key = (key * int(_BASE) + ord(c) + 1) % (1 << 64)
                node = nodes.setdefault(key, [-1, 0.0, False])
                if n == len(text):
                    node[:2] = i, share
                else:
                    node[2] = True
        self.rarest = float(shares[-1] / shares.sum())
        self.keys = np.zeros((1 << _SLOT_BITS) + 64, dtype=np.uint64)
        self.ids = np.full(len(self.keys), -1, dtype=np.int32)
        self.shares = np.zeros(len(self.keys), dtype=np.float32)
        self.goes_on = np.zeros(len(self.keys), dtype=bool)
        for key, (i, share, goes_on) in nodes.items():
            at = int(self._slots(np.array([key], dtype=np.uint64))[0])
            while self.keys[at]:
                at += 1
            self.keys[at], self.ids[at], self.shares[at], self.goes_on[at] = key, i, share, goes_on
        self.bytes = np.frombuffer(b"".join(written), dtype=np.uint8)
        self.ends = np.cumsum([len(w) for w in written])

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (mix(keys) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or an empty slot."""
        at = self._slots(keys)
        found = self.keys[at]
        other = np.flatnonzero((found != keys) & (found != 0))
        while len(other):
            at[other] += 1
            found = self.keys[at[other]]
            other = other[(found != keys[other]) & (found != 0)]
        return at


def _segments(longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches that no piece crosses, the longest first."""
    n = len(longest)
    reach = np.maximum.accumulate(np.arange(n) + longest)
    starts = np.concatenate([[0], np.flatnonzero(reach[:-1] == np.arange(1, n)) + 1])
    sizes = np.diff(np.append(starts, n))
    order = np.argsort(-sizes, kind="stable")
    return starts[order], sizes[order]


def _draw(lattice: np.ndarray, longest: np.ndarray, random: np.ndarray) -> np.ndarray:
    """For each position the length of the drawn piece that begins there, or 0.

    ``lattice[l - 1, i]`` is the probability of the piece of ``l`` characters at
    ``i``. Stretches that no piece crosses are independent of each other, so all of
    them advance together, one character at a time.
    """
    starts, sizes = _segments(longest)
    drawn = np.zeros(len(longest) + 1, dtype=np.int64)
    sums = [np.ones(len(starts))]
    for step in range(1, sizes[0] + 1):
        active = int(np.searchsorted(-sizes, -step, side="right"))
        ends = starts[:active] + step
        width = min(len(lattice), len(sums))
        ways = np.empty((width, active))
        for back in range(1, width + 1):
            np.multiply(sums[-back][:active], lattice[back - 1, ends - back], out=ways[back - 1])
        np.cumsum(ways, axis=0, out=ways)
        drawn[ends] = (ways < random[ends - 1] * ways[-1]).sum(axis=0) + 1
        sums = [*sums[-len(lattice) + 1 :], ways[-1].copy()] if len(lattice) > 1 else [ways[-1].copy()]
        if step % RESCALE == 0:
            scale = sums[-1]
            sums = [s[:active] / scale for s in sums]
    begins = np.zeros(len(longest), dtype=np.int64)
    at, first = starts + sizes, starts
    while len(at):
        length = drawn[at]
        at = at - length
        begins[at] = length
        left = at > first
        at, first = at[left], first[left]
    return begins


def _encode(texts: list[str], keys: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The piece IDs of all texts, and where each text's begin. As in SentencePiece, a space is put before each text."""
    rows = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=rows[1:])
    chars = np.frombuffer("".join(" " + t for t in texts).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    row = np.repeat(np.arange(len(texts)), np.diff(rows))
    end = rows[1:][row]
    lattice = np.zeros((pieces.longest, len(chars)), dtype=np.float32)
    longest = np.ones(len(chars), dtype=np.int64)
    found = []
    at, hashes = np.arange(len(chars)), chars + np.uint64(1)
    for length in range(1, pieces.longest + 1):
        slots = pieces.find(hashes)
        own = pieces.ids[slots] >= 0
        lattice[length - 1, at[own]] = pieces.shares[slots[own]]
        longest[at[own]] = length
        found.append((at[own], pieces.ids[slots[own]]))
        more = pieces.goes_on[slots] & (at + length < end[at])
        at = at[more]
        hashes = hashes[more] * _BASE + chars[at + length] + np.uint64(1)
    lattice[0, lattice[0] == 0] = pieces.rarest
    place = (np.arange(len(chars)) - rows[row]).astype(np.uint64)
    random = ((mix(mix(keys.astype(np.uint64))[row] + place * _BASE) >> np.uint64(11)) + np.uint64(1)) * 2.0**-53
    begins = _draw(lattice, longest, random)
    ids = np.full(len(chars), -1, dtype=np.int32)
    for length, (where, piece) in enumerate(found, 1):
        chosen = begins[where] == length
        ids[where[chosen]] = piece[chosen]
    begin = np.flatnonzero(begins)
    ids = ids[begin]
    code = chars[begin[ids < 0]]
    counts = np.ones(len(ids), dtype=np.int64)
    counts[ids < 0] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
    out = np.repeat(ids, counts)
    out[out < 0] = pieces.byte_ids[np.frombuffer(code.astype("<u4").tobytes().decode("utf-32-le").encode(), dtype=np.uint8)]
    return out, np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(begin, rows)]


def _decode(ids: np.ndarray, rows: np.ndarray, pieces: Pieces) -> list[str]:
    """The texts that lists of IDs were made from; the space before each is taken off again."""
    ends = pieces.ends[ids]
    sizes = ends - np.where(ids > 0, pieces.ends[ids - 1], 0)
    total = np.concatenate([[0], np.cumsum(sizes)])
    data = pieces.bytes[np.repeat(ends - total[1:], sizes) + np.arange(total[-1])].tobytes()
    cuts = total[rows]
    return [data[a:b].decode(errors="replace")[1:] for a, b in zip(cuts, cuts[1:])]


def sampled_pieces(text: Column, key: Column, model: bytes) -> Column:
    """Struct of one segmentation of each text, as piece ``ids``, and whether it decodes to the same text.

    ``key`` is a 64-bit integer: the same key and text give the same segmentation.
    A null text has null ``ids``; an empty one is a single space piece.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(Pieces(model))

    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        pieces = shared.value
        for texts, keys in batches:
            ids, sizes, same, at = [], [], [], 0
            for part in chunks(texts, CHUNK):
                own = [t or "" for t in part.to_pylist()]
                found, first = _encode(own, keys.slice(at, len(part)).to_numpy().view(np.uint64), pieces)
                same += [a == b for a, b in zip(own, _decode(found, first, pieces))]
                present = part.is_valid().to_numpy(zero_copy_only=False)
                ids.append(found[np.repeat(present, np.diff(first))])
                sizes.append(np.diff(first) * present)
                at += len(part)
            absent = np.append(texts.is_null().to_numpy(zero_copy_only=False), False)
            offsets = pa.array(np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32), mask=absent)
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids) if ids else [], pa.int32()))
            yield pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], names=["ids", "lossless"])

    return text_udf(encode, RESULT_TYPE)(text, key)


def decoded(ids: Column, model: bytes) -> Column:
    """The text of each list of piece IDs; null for null."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(Pieces(model))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            texts = _decode(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]), shared.value)
            yield pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return text_udf(decode, "string")(ids)


def read_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def with_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and the sampled piece IDs of every document, drawn by its ID."""
    found = sampled_pieces(F.col("text"), F.xxhash64("doc_id"), read_model())
    rows = docs.select("doc_id", found.alias("found"))
    return rows.select("doc_id", F.greatest(F.size("found.ids"), F.lit(0)).alias("n_pieces"), "found.ids", "found.lossless")


def segment_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sampled segmentation of every document."""
    return with_pieces(spark, read_table(spark, tables_dir, "documents"), tables_dir)
