"""Reading the corpus tables, and dealing rows out in key order."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts vary in length by far more than rows of numbers do, so batches that go to
# Python are bounded by bytes and not only by rows.
BATCH_BYTES = "4m"


def bound_batches(spark: SparkSession) -> None:
    """Let batches that go to Python hold ``BATCH_BYTES`` at most, or one longer row, from now on in this session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def text_udf(function: Callable, returns: str) -> Callable[..., Column]:
    """``function`` over Arrow arrays as a column function, for columns that may hold long texts.

    It sets the session's ``spark.sql.execution.arrow.maxBytesPerBatch``.
    """
    bound_batches(SparkSession.getActiveSession())
    return F.arrow_udf(function, returns)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a table directory."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def key_bounds(rows: DataFrame, key: str, parts: int) -> list[float]:
    """At most ``parts`` ascending keys, each of them in the table, that split its rows about evenly.

    The first is the smallest key. Without any non-null key there is none.
    """
    shares = [i / parts for i in range(parts)]
    found = rows.agg(F.min(key), F.percentile_approx(key, shares, 10_000)).first()
    return sorted({float(x) for x in [found[0], *(found[1] or [])] if x is not None})


def with_range(rows: DataFrame, key: str, bounds: list[float], name: str) -> DataFrame:
    """Add ``name``: the number of the bounds that lie at or below the key, less one. Null keys get 0, as they sort first."""
    if len(bounds) < 2:
        return rows.withColumn(name, F.lit(0))
    splits = [float("-inf"), *bounds[1:], float("inf")]
    found = Bucketizer(splits=splits, inputCol=f"{name}_key", outputCol=name, handleInvalid="keep").transform(
        rows.withColumn(f"{name}_key", F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))))
    )
    return found.withColumn(name, F.col(name).cast("int")).drop(f"{name}_key")


# Size of the bitmap that ``may_be_among`` sends to every task: 2 MB.
BITMAP_BITS = 1 << 24


def bitmap(rows: DataFrame, slot: Column, bits: int = BITMAP_BITS) -> np.ndarray:
    """A bitmap of ``bits`` bits, in 32-bit words, in which the ``slot`` of every row is set."""
    words = rows.select(slot.alias("slot")).groupBy((F.col("slot") / 32).cast("int").alias("word"))
    found = words.agg(F.expr("bit_or(shiftleft(1L, cast(slot % 32 as int)))").alias("bits")).toArrow()
    out = np.zeros(bits // 32, dtype=np.uint32)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return out


def is_set(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot of a ``bitmap`` is set."""
    return (bits[slots // 32] >> (slots % 32).astype(np.uint32)) & 1 == 1


def may_be_among(rows: DataFrame, key: str) -> Column:
    """Whether a row's ``key`` may occur in ``rows``: true for all that do, and for few others.

    It spares rows that cannot match the way through a join's shuffle. The more
    keys there are, the less it holds back, down to nothing; its size stays.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(BITMAP_BITS))
    shared = rows.sparkSession.sparkContext.broadcast(bitmap(rows, slot))
    return F.arrow_udf(lambda slots: pa.array(is_set(shared.value, slots.to_numpy())), "boolean")(slot)


# The most frequent keys whose rows ``spread_join`` deals out over many tasks.
HOT_KEYS = 1000


def spread_join(rows: DataFrame, found: DataFrame, keys: list[str], n: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``found``, which has a row or few for each key, without gathering a frequent key in one task.

    ``n`` is the column of ``found`` that tells how often a key occurs. Rows with one
    of the most frequent keys are dealt out by a salt as well, and the key's rows in
    ``found`` are repeated for each salt.
    """
    salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(found.orderBy(F.desc(n), *keys).limit(HOT_KEYS).select(*keys, F.lit(True).alias("_hot")).distinct())
    dealt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salts)).cast("int")).otherwise(0)
    every = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    left = rows.join(hot, keys, "left").withColumn("_salt", dealt).drop("_hot")
    right = found.join(hot, keys, "left").withColumn("_salt", F.explode(every)).drop("_hot")
    return left.join(right, [*keys, "_salt"], how).drop("_salt")
