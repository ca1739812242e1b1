"""Token IDs in binary files: byte planes, each compressed on its own.

IDs are stored in blocks of a fixed size. A block's 32-bit IDs are transposed into
four byte planes: the high bytes of a small vocabulary are nearly all zero and
vanish under compression, and the low ones compress better among themselves. A
file ends with an index of its blocks, by which any of them can be read alone, and
with the documents it holds.

    magic | planes of block 0 | planes of block 1 | ... | index | documents | two lengths | magic

Index and documents are Arrow streams. Documents stand in ascending order of their
ID, across the files of a corpus as well as within each.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from fareflow.llm.tables import key_bounds, read_table, with_range
from fareflow.llm.text import chunks, text_bytes
from fareflow.session import scratch_folder

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2

MAGIC = b"IDPLANES"
BLOCK_IDS = 1 << 16
PLANES = 4
LEVEL = 3

# Words whose IDs a process remembers before it starts afresh.
KNOWN_WORDS = 1_500_000
# New words that are encoded in one call.
LOT = 500
# How the vocabulary marks the last token of a word.
WORD_END = "</w>"
# Punctuation after a word, which has IDs of its own.
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{}~"


def open_folder(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    scheme, colon, rest = uri.partition(":")
    if colon and scheme == "file":
        return pa.fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pa.fs.FileSystem.from_uri(uri)


class PlaneWriter:
    """Writes the IDs of one document after another to an open binary stream."""

    def __init__(self, stream) -> None:
        self.stream, self.at = stream, len(MAGIC)
        self.waiting: list[np.ndarray] = []
        self.held = 0
        self.blocks: list[tuple[int, int, list[int]]] = []
        self.documents: list[tuple[int | None, int]] = []
        self.compressor = zstandard.ZstdCompressor(level=LEVEL)
        stream.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id, len(ids)))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK_IDS:
            ids = np.concatenate(self.waiting)
            full = len(ids) - len(ids) % BLOCK_IDS
            for i in range(0, full, BLOCK_IDS):
                self._write_block(ids[i : i + BLOCK_IDS])
            self.waiting, self.held = [ids[full:]], len(ids) - full

    def _write_block(self, ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T)
        packed = [self.compressor.compress(plane.tobytes()) for plane in planes]
        self.blocks.append((self.at, len(ids), [len(p) for p in packed]))
        self.stream.write(b"".join(packed))
        self.at += sum(map(len, packed))

    def close(self) -> int:
        """Write what is left, the index and the documents; the number of IDs in the file."""
        if self.held:
            self._write_block(np.concatenate(self.waiting))
        at, sizes, packed = zip(*self.blocks) if self.blocks else ((), (), ())
        index = {"at": pa.array(at, pa.int64()), "n_ids": pa.array(sizes, pa.int64()), "planes": pa.array(packed, pa.list_(pa.int64()))}
        doc_ids, counts = zip(*self.documents) if self.documents else ((), ())
        documents = {"doc_id": pa.array(doc_ids, pa.int64()), "n_ids": pa.array(counts, pa.int64())}
        tails = []
        for columns in (index, documents):
            table, sink = pa.table(columns), pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(table)
            tails.append(sink.getvalue().to_pybytes())
        self.stream.write(b"".join(tails) + np.array([len(t) for t in tails], "<u8").tobytes() + MAGIC)
        return sum(counts)


class PlaneReader:
    """Reads a file of ID planes from a seekable stream."""

    def __init__(self, stream) -> None:
        self.stream = stream
        end = stream.size() - len(MAGIC)
        sizes = np.frombuffer(self._read(end - 16, 16), "<u8").astype(int)
        if self._read(0, len(MAGIC)) != MAGIC or self._read(end, len(MAGIC)) != MAGIC:
            raise ValueError("not a complete file of ID planes")
        tables = [self._read(end - 16 - sizes.sum(), sizes[0]), self._read(end - 16 - sizes[1], sizes[1])]
        self.index, self.documents = (pa.ipc.open_stream(t).read_all() for t in tables)

    def _read(self, at: int, size: int) -> bytes:
        self.stream.seek(int(at))
        return self.stream.read(int(size))

    def block(self, i: int) -> np.ndarray:
        """The IDs of block ``i``."""
        at, n, sizes = (self.index[c][i].as_py() for c in ("at", "n_ids", "planes"))
        data, planes = self._read(at, sum(sizes)), np.empty((PLANES, n), dtype=np.uint8)
        for plane, size, end in zip(planes, sizes, np.cumsum(sizes)):
            plane[:] = np.frombuffer(zstandard.decompress(data[end - size : end]), dtype=np.uint8)
        return np.ascontiguousarray(planes.T).view("<u4").ravel()

    def __iter__(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each document's ID and token IDs, block by block."""
        held, i = np.zeros(0, dtype="<u4"), 0
        for doc_id, n in zip(self.documents["doc_id"].to_pylist(), self.documents["n_ids"].to_pylist()):
            parts = [held]
            while sum(map(len, parts)) < n:
                parts.append(self.block(i))
                i += 1
            held = np.concatenate(parts) if len(parts) > 1 else held
            yield doc_id, held[:n]
            held = held[n:]


class WordEncoder:
    """Token IDs of whole texts, encoding every distinct word once.

    The vocabulary's rules split texts at white space and compare ASCII letters in
    lower case, so a text's IDs are those of its words. They never join a letter or
    digit to punctuation, so a word and the marks after it are encoded apart. Texts
    with special tokens, which are told apart by case, keep theirs.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[bytes, bytes] = {}
        (self.bar,) = self.tokenizer.encode("|", add_special_tokens=False).ids
        # Words of a to z alone need no rules but white space, and their last ID shows where they end.
        self.letters = Tokenizer.from_str(vocabulary)
        self.letters.normalizer, self.letters.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
        self.ends = np.zeros(self.letters.get_vocab_size(), dtype=bool)
        self.ends[[i for token, i in self.letters.get_vocab().items() if token.endswith(WORD_END)]] = True

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The IDs of each text; none for a null or empty one."""
        data, offsets = text_bytes(texts)
        raw = data.tobytes()
        split = []
        for a, b in zip(offsets, offsets[1:]):
            text = raw[a:b]
            split.append((text if b"<|" in text else text.lower()).split())
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = set(chain.from_iterable(split)).difference(self.known)
        with_bar = [w for w in new if b"|" in w]
        new.difference_update(with_bar)
        marked = [w for w in new if w[-1] in MARKS]
        stems = [w.rstrip(MARKS) for w in marked]
        ended = [(w, stem, w[len(stem) :]) for w, stem in zip(marked, stems) if stem[-1:].isalnum()]
        new.difference_update([w for w, _, _ in ended])
        new.update([stem for _, stem, _ in ended], [marks for _, _, marks in ended])
        new = new.difference(self.known)
        simple = [w for w in new if w.isalpha() and w.islower()]
        other = list(new.difference(simple))
        for i in range(0, len(simple), LOT):
            self.known.update(zip(simple[i : i + LOT], self._encode_letters(simple[i : i + LOT])))
        for lot in [*([w] for w in with_bar), *(other[i : i + LOT] for i in range(0, len(other), LOT))]:
            self.known.update(zip(lot, self._encode_lot(lot)))
        self.known.update((w, self.known[stem] + self.known[marks]) for w, stem, marks in ended)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4") for words in split]

    def _encode_letters(self, words: list[bytes]) -> list[bytes]:
        """The IDs of each word, for words of a to z alone."""
        ids = np.array(self.letters.encode(b" ".join(words).decode(), add_special_tokens=False).ids, "<u4")
        raw, cuts = ids.tobytes(), (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        return [raw[a:b] for a, b in zip([0, *cuts], cuts)]

    def _encode_lot(self, words: list[bytes]) -> list[bytes]:
        """The IDs of each word. Several are encoded as one text, with bars between them, which costs less than one by one."""
        ids = np.array(self.tokenizer.encode(b" | ".join(words).decode(), add_special_tokens=False).ids, "<u4")
        raw = ids.tobytes()
        if len(words) == 1:
            return [raw]
        cuts = [*(4 * np.flatnonzero(ids == self.bar)).tolist(), len(raw)]
        return [raw[a:b] for a, b in zip([0, *(c + 4 for c in cuts)], cuts)]


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder for all tasks that a Python process runs, so that it keeps the words it knows."""
    return WordEncoder(vocabulary)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, ranges: int) -> DataFrame:
    """Write the token IDs of all documents to ``folder``, ``END_ID`` after each document.

    The result has one row per file: ``part``, its place in the order, ``path`` and
    ``n_ids``. Every attempt at a task writes files of its own, and only those that
    the result names belong to the corpus. Null texts count as empty. Documents
    without an ID come first.
    """
    placed = with_range(docs.select("doc_id", "text"), "doc_id", key_bounds(docs, "doc_id", ranges), "part")
    ordered = placed.select("part", "doc_id", "text").repartition("part").sortWithinPartitions("part", "doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        encoder, part, writer, path = word_encoder(vocabulary), None, None, ""
        end = np.array([END_ID], "<u4")

        def finished() -> pa.RecordBatch:
            n = writer.close()
            writer.stream.close()
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "n_ids": [n]})

        for batch in batches:
            at = 0
            for texts in chunks(batch["text"]):
                rows = batch.slice(at, len(texts))
                at += len(texts)
                for own, doc_id, ids in zip(rows["part"].to_pylist(), rows["doc_id"].to_pylist(), encoder.encode(texts)):
                    if own != part:
                        if writer:
                            yield finished()
                        part, path = own, f"{root}/{own:08d}-{uuid.uuid4().hex}.ids"
                        writer = PlaneWriter(files.open_output_stream(path))
                    writer.add(doc_id, np.concatenate([ids, end]))
        if writer:
            yield finished()

    return ordered.mapInArrow(write, "part int, path string, n_ids long").checkpoint()


def read_token_files(written: DataFrame, folder: str) -> DataFrame:
    """Per document of the files that ``written`` lists: where its IDs start in the corpus, how many there are, and their crc32."""
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    listed = written.select("path", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_folder(folder)
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with files.open_input_file(path) as stream:
                    reader = PlaneReader(stream)
                    sums = [crc32(ids.tobytes()) for _, ids in reader]
                n = reader.documents["n_ids"].to_numpy()
                starts = start + np.cumsum(n) - n
                yield pa.RecordBatch.from_arrays(
                    [reader.documents["doc_id"].combine_chunks(), pa.array(starts), pa.array(n), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = listed.repartition(max(1, written.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files in the shared checkpoint folder and report what the files hold."""
    folder = scratch_folder(spark, "token-ids")
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = read_table(spark, tables_dir, "documents")
    return read_token_files(write_token_files(docs, folder, read_vocabulary(), ranges), folder)
