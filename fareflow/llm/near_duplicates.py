"""Near-duplicate documents: a Jaccard join over word shingles, found with a MinHash LSH forest.

Every distinct text has a MinHash signature. Each tree of the forest reads its own
stretch of the signature and groups texts by a prefix of it. One length serves all
trees: the longest at which a pair at the threshold shares a node of at least one
tree with the target recall.

All texts that share a node are compared exactly, each pair in the first tree where
it meets. Pairs of small nodes are joined to their texts. A crowded node is cut into
blocks, and a task compares all texts of two blocks at once. It passes on how many
partners each text has and only those links that hold its groups together, so what is
passed on grows with the texts and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.components import components
from fareflow.llm.tables import read_table, text_udf
from fareflow.llm.text import chunks, mix, row_of, shingles, text_bytes, words_of
from fareflow.session import checkpoint_root

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 20
RECALL = 0.9999

# Texts of a node whose pairs are joined to their texts; a larger node is compared in blocks.
SMALL_NODE = 10
# Texts of a block, and bytes of text on average.
BLOCK_ROWS = 2048
BLOCK_BYTES = 8 << 20
# Shingles of a block that are compared at a time, and the number of texts up to which
# those that share one are paired directly.
COLUMNS = 1024
RARE = 8

_RNG = np.random.default_rng(20)
_MULTIPLIERS = _RNG.integers(1 << 31, 1 << 32, 256, dtype=np.uint32) | np.uint32(1)
_MASKS = _RNG.integers(0, 1 << 32, 256, dtype=np.uint32)


def prefix_length(threshold: float = THRESHOLD, trees: int = TREES, recall: float = RECALL) -> int:
    """The longest prefix at which a pair at ``threshold`` still meets in some tree with probability ``recall``."""
    length = 16
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _signatures(texts: pa.Array, size: int) -> np.ndarray:
    """The least hash of each text's shingles under ``size`` hash functions; -1 throughout for a text without words."""
    found, first = shingles(words_of(*text_bytes(texts)), SHINGLE_WORDS)
    out = np.full((len(texts), size), -1, dtype=np.int64)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        low, high = found.astype(np.uint32), (found >> np.uint64(32)).astype(np.uint32)
        for i in range(size):
            x = (low ^ _MASKS[i]) * _MULTIPLIERS[i] + high
            x ^= x >> np.uint32(15)
            x *= _MULTIPLIERS[-1 - i]
            out[full, i] = np.minimum.reduceat(x, first[full])
    return out


def signature(text: Column, size: int) -> Column:
    """The MinHash signature of a text's word shingles, as an array of ``size`` integers; null for a text without words."""

    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.concatenate([_signatures(part, size) for part in chunks(texts)] or [np.zeros((0, size), np.int64)])
            none = rows[:, 0] < 0
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * size, mask=np.append(none, False))
            yield pa.ListArray.from_arrays(offsets, pa.array(rows.ravel().astype(np.uint32).view(np.int32)))

    return text_udf(sign, "array<int>")(text)


def _jaccard(a: pa.Array, b: pa.Array) -> list[float]:
    (x, fx), (y, fy) = (shingles(words_of(*text_bytes(t)), SHINGLE_WORDS) for t in (a, b))
    out = []
    for i in range(len(a)):
        own, other = np.unique(x[fx[i] : fx[i + 1]]), np.unique(y[fy[i] : fy[i + 1]])
        shared = len(own) + len(other) - len(np.unique(np.concatenate([own, other])))
        out.append(shared / max(1, len(own) + len(other) - shared))
    return out


def similarity(a: Column, b: Column) -> Column:
    """The Jaccard similarity of two texts' sets of word shingles; 0 where neither has words."""

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        step = 256
        return pa.array(
            [s for i in range(0, len(left), step) for s in _jaccard(left.slice(i, step), right.slice(i, step))], pa.float64()
        )

    return text_udf(compare, "double")(a, b)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``place``, in batches that do not part rows of one place."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        place = batch["place"].to_numpy()
        last = int(np.searchsorted(place, place[-1]))
        if held and (last or held[-1]["place"][0].as_py() != place[0]):
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield batch.slice(0, last)
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def _prefixes(rows: pa.RecordBatch, trees: int) -> np.ndarray:
    """A hash of each text's prefix in each tree, one row a tree."""
    values = rows["signature"].flatten().to_numpy().view(np.uint32).reshape(len(rows), trees, -1)
    out = np.zeros((len(rows), trees), dtype=np.uint64)
    for i in range(values.shape[2]):
        out = mix(out + values[:, :, i] + np.uint64(1))
    return np.ascontiguousarray(out.T)


def _small_nodes(batches: Iterator[pa.RecordBatch], trees: int) -> Iterator[pa.RecordBatch]:
    """All pairs ``a``, ``b`` of texts that share a node and none of an earlier tree."""
    for rows in _whole_groups(batches):
        place, tree, prefixes = rows["place"].to_numpy(), rows["tree"].to_numpy(), _prefixes(rows, trees)
        for apart in range(1, SMALL_NODE):
            i = np.flatnonzero(place[apart:] == place[:-apart])
            for earlier in range(trees):
                i = i[(tree[i] <= earlier) | (prefixes[earlier, i] != prefixes[earlier, i + apart])]
            yield pa.RecordBatch.from_arrays([rows["id"].take(pa.array(i)), rows["id"].take(pa.array(i + apart))], names=["a", "b"])


def _similar(texts: pa.Array, threshold: float) -> np.ndarray:
    """For each two of the texts, whether their sets of shingles are similar by at least ``threshold``."""
    n, found, row, at = len(texts), [], [], 0
    for part in chunks(texts):
        own, first = shingles(words_of(*text_bytes(part)), SHINGLE_WORDS)
        found.append(own)
        row.append(row_of(first, len(own)) + at)
        at += len(part)
    _, code = np.unique(np.concatenate(found), return_inverse=True)
    code, row = np.divmod(np.unique(code * n + np.concatenate(row)), n)
    sizes = np.bincount(row, minlength=n)
    seen = np.bincount(code)[code]
    shared = np.zeros((n, n), dtype=np.float32)
    few, few_row = code[seen <= RARE], row[seen <= RARE]
    for apart in range(1, RARE):
        i = np.flatnonzero(few[apart:] == few[:-apart])
        np.add.at(shared, (few_row[i], few_row[i + apart]), 1)
    shared += shared.T
    _, many = np.unique(code[seen > RARE], return_inverse=True)
    many_row = row[seen > RARE]
    for start in range(0, many[-1] + 1 if len(many) else 0, COLUMNS):
        low, high = np.searchsorted(many, [start, start + COLUMNS])
        has = np.zeros((n, COLUMNS), dtype=np.float32)
        has[many_row[low:high], many[low:high] - start] = 1
        shared += has @ has.T
    out = np.zeros((n, n), dtype=bool)
    for i in range(n):
        out[i] = shared[i] / np.maximum(1.0, sizes + sizes[i] - shared[i].astype(np.float64)) >= threshold
    np.fill_diagonal(out, False)
    return out


def _joining(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same rows into groups as all of ``linked`` do, one fewer than a group has rows."""
    out, left = [], np.ones(len(linked), dtype=bool)
    for start in range(len(linked)):
        ahead = [start] if left[start] else []
        left[start] = False
        while ahead:
            i = ahead.pop()
            new = np.flatnonzero(linked[i] & left).tolist()
            left[new] = False
            out += [(i, j) for j in new]
            ahead += new
    return out


def _crowded_nodes(batches: Iterator[pa.RecordBatch], trees: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """For two blocks of a node at a time: links ``a``, ``b`` that join its groups, and the number of partners ``n`` of each ``a``.

    Only pairs that share no node of an earlier tree count.
    """
    for rows in _whole_groups(batches):
        edges = [0, *(np.flatnonzero(np.diff(rows["place"].to_numpy())) + 1).tolist(), len(rows)]
        for start, end in zip(edges, edges[1:]):
            group = rows.slice(start, end - start)
            linked, block = _similar(group["text"], threshold), group["block"].to_numpy()
            if group["across"][0].as_py():
                linked &= block[:, None] != block
            for prefix in _prefixes(group, trees)[: group["tree"][0].as_py()]:
                linked &= prefix[:, None] != prefix
            pairs, partners = np.array(_joining(linked), dtype=np.int64).reshape(-1, 2), linked.sum(axis=1)
            some = np.flatnonzero(partners)
            a, b = (group["id"].take(pa.array(x)) for x in (np.concatenate([pairs[:, 0], some]), pairs[:, 1]))
            b = pa.concat_arrays([b, pa.nulls(len(some), b.type)])
            n = pa.array(np.concatenate([np.zeros(len(pairs), np.int64), partners[some]]))
            yield pa.RecordBatch.from_arrays([a, b, n], names=["a", "b", "n"])


def near_duplicate_links(
    texts: DataFrame,
    threshold: float = THRESHOLD,
    trees: int = TREES,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Links between distinct texts (``id``, ``text``) that are similar by at least ``threshold``.

    The first table has links ``a``, ``b`` that join all texts of a group of
    near-duplicates. The second has ``id`` and ``n_links``, the number of all other
    texts that a text is similar to. Texts without words have none.
    """
    checkpoint_root(texts.sparkSession)
    length = prefix_length(threshold, trees, recall)
    signed = texts.select("id", signature(F.col("text"), trees * length).alias("signature"), F.octet_length("text").alias("bytes"))
    signed = signed.where("signature is not null").dropDuplicates(["id"]).checkpoint()
    nodes = [
        F.xxhash64(F.lit(tree), *[F.col("signature")[i] for i in range(tree * length, (tree + 1) * length)])
        for tree in range(trees)
    ]
    entries = signed.select("id", "bytes", F.posexplode(F.array(*nodes)).alias("tree", "node"))
    shared = entries.groupBy("node").agg(F.count("*").alias("count"), F.sum("bytes").alias("all_bytes")).where("count > 1")
    blocks = F.ceil(F.greatest(F.col("count") / block_rows, F.col("all_bytes") / BLOCK_BYTES)).cast("int")
    shared = shared.select("node", F.when(F.col("count") > SMALL_NODE, blocks).alias("blocks"))
    members = entries.drop("bytes").join(shared, "node").checkpoint()

    small = members.where("blocks is null").join(signed, "id").select(F.col("node").alias("place"), "tree", "id", "signature")
    pairs = small.repartition("place").sortWithinPartitions("place").mapInArrow(
        lambda batches: _small_nodes(batches, trees), "a binary, b binary"
    ).checkpoint()
    crowded = members.where("blocks is not null")
    needed = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(crowded.select("id")).distinct()
    read = texts.join(needed, "id", "left_semi").dropDuplicates(["id"])
    left = pairs.join(read.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = left.join(read.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    links = both.where(similarity(F.col("text_a"), F.col("text_b")) >= threshold).select("a", "b").checkpoint()

    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = crowded.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    place = F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other"))
    met = placed.withColumn("place", place).withColumn("across", F.col("block") != F.col("other"))
    met = met.join(signed.select("id", "signature"), "id").join(read.select("id", "text"), "id")
    met = met.select("place", "tree", "block", "across", "id", "signature", "text").repartition("place")
    found = met.sortWithinPartitions("place").mapInArrow(
        lambda batches: _crowded_nodes(batches, trees, threshold), "a binary, b binary, n long"
    ).checkpoint()
    counts = links.select(F.explode(F.array("a", "b")).alias("id"), F.lit(1).cast("long").alias("n"))
    counts = counts.union(found.where("b is null").select("a", "n")).groupBy("id").agg(F.sum("n").alias("n_links"))
    return links.union(found.where("b is not null").select("a", "b")), counts


def text_id(text: Column) -> Column:
    """A 128-bit digest by which equal texts are known."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def text_classes(docs: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The classes of near-duplicate texts, and each linked text's number of links.

    The first has ``id`` and ``label`` for each text with a link, the second
    ``id`` and ``n_links``. A text that appears in neither is alone in its class.
    """
    links, counts = near_duplicate_links(docs.select(text_id(F.col(text)).alias("id"), F.col(text).alias("text")))
    return components(links).withColumnRenamed("node", "id"), counts


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near-duplicates, named by its least doc_id, and the number of its text's links.

    ``class_size`` counts the class's documents. Documents with equal texts are
    in one class and share their links. A document without words is alone.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels, counts = text_classes(docs)
    words = F.coalesce(F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"), F.lit(False))
    rows = docs.select("doc_id", text_id(F.col("text")).alias("id"), words.alias("words"))
    rows = rows.join(labels, "id", "left").join(counts, "id", "left")
    alone = F.struct(F.lit(None).cast("binary").alias("label"), F.col("doc_id").alias("single"))
    group = F.struct(F.coalesce("label", "id").alias("label"), F.lit(None).cast("long").alias("single"))
    rows = rows.select("doc_id", F.when(F.col("words"), group).otherwise(alone).alias("of"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    classes = rows.groupBy("of").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(classes, rows["of"].eqNullSafe(classes["of"])).select("doc_id", "class_id", "n_links", "class_size")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the least doc_id.

    Documents without words all stay, repeated rows included.
    """
    names = [f"_{i}" for i in range(len(docs.columns))]
    rows = docs.toDF(*names)
    doc_id, text = (names[docs.columns.index(c)] for c in ("doc_id", "text"))
    labels, _ = text_classes(rows, text)
    has_words = F.coalesce(F.col(text).rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"), F.lit(False))
    keyed = rows.where(has_words).withColumn("id", text_id(F.col(text)))
    classes = keyed.select("id", F.col(doc_id).alias("doc")).join(labels, "id", "left")
    kept = classes.groupBy(F.coalesce("label", "id")).agg(F.min(F.struct("doc", "id")).alias("least")).select("least.doc", F.col("least.id").alias("of"))
    found = keyed.join(kept, (keyed["id"] == kept["of"]) & keyed[doc_id].eqNullSafe(kept["doc"]), "left_semi")
    left = found.dropDuplicates(["id", doc_id]).select(*names)
    return left.union(rows.where(~has_words)).toDF(*docs.columns)
