"""Connected components of an undirected graph, by passing the least label along edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every end of the edges ``a``, ``b``: nodes share a label if and only if a path joins them.

    The label is the least node of the component. Each round takes the least
    label among a node's neighbours and then the label of that label, so chains
    shorten by more than half a round. Rounds end when no label changes.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")).checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        met = labels.join(near, labels["node"] == near["a"]).select("node", F.col("label").alias("old"), F.least("label", "near").alias("new"))
        roots = labels.select(F.col("node").alias("root"), F.col("label").alias("above"))
        step = met.join(roots, met["new"] == roots["root"]).select("node", "old", F.least("new", "above").alias("label")).checkpoint()
        labels = step.select("node", "label")
        if step.where("old != label").isEmpty():
            return labels
