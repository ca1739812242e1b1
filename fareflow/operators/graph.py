"""PageRank over the directed trip-flow graph between zones.

Edges are trips aggregated per (pickup, dropoff) pair, so the graph is as
large as the set of travelled routes, not the trips. Each power-iteration
step is a join of the edge list with the current scores and an aggregate per
target node; each step's scores are written with a reliable checkpoint, so
the plan stays one step deep and a lost executor recomputes one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.operators.joins import DEFAULT_BROADCAST_ROWS
from fareflow.session import checkpoint_root


def flow_edges(trips: DataFrame, src: str = "PULocationID", dst: str = "DOLocationID") -> DataFrame:
    """Edge weights: trips from ``src`` to ``dst``, both non-NULL, self-loops kept."""
    return (
        trips.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Scores per node, summing to 1; dangling nodes spread their score evenly.

    ``edges`` has ``src``, ``dst`` and a positive weight ``w``. Iterates until
    the largest change of a score is below ``tol``; every step shrinks the
    changes by at least ``damping``, so that point is always reached. Each step's
    scores are checkpointed, which keeps the plan one step deep.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = (
        edges.join(out, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .checkpoint()
    )
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(out.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node long, score double")
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("score")).checkpoint()
    # The score vector has one row per node; whether it may be broadcast is
    # decided once from the node count, not re-checked every step.
    spread = F.broadcast if n <= DEFAULT_BROADCAST_ROWS else (lambda df: df)
    base = (1.0 - damping) / n
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    while True:
        contrib = norm.join(spread(ranks.select(F.col("node").alias("src"), "score")), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.sum(F.col("p") * F.col("score")).alias("c"))
        score = F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))
        new = (
            ranks.join(contrib, "node", "left")
            .select("node", "has_out", score.alias("score"), F.abs(score - F.col("score")).alias("change"))
            .checkpoint()
        )
        # One pass gives both the convergence test and the next step's dangling mass.
        delta, dangling = new.agg(
            F.max("change"), F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("score"))), F.lit(0.0))
        ).first()
        ranks = new.drop("change")
        if delta is None or delta < tol:
            break
    return ranks.select("node", "score")


def zone_flow_rank(trips: DataFrame) -> DataFrame:
    """PageRank of zones weighted by trips, with 1-based positions (ties by ID)."""
    scores = pagerank(flow_edges(trips))
    return (
        scores.select(
            F.col("node").alias("LocationID"),
            F.col("score").alias("rank_score"),
            F.row_number()
            .over(Window.orderBy(F.col("score").desc(), F.col("node").asc()))
            .cast("long")
            .alias("position"),
        )
        .orderBy("position")
    )
