"""Window operators applied after aggregation.

Each runs on grouped results (one row per hour, zone or month), never on
trip rows, so a window partition is bounded by the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def centred_moving_average(
    value: str, partition_by: Sequence[str], order_by: str, half_width: int = 1
) -> Column:
    """Mean of ``value`` over this row and ``half_width`` present rows on each side.

    Edge rows average fewer rows; gaps in the order key are skipped, not filled.
    """
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(-half_width, half_width)
    )
    return F.avg(value).over(w)


def ranked_top_k(
    df: DataFrame,
    metric: str,
    k: int,
    tie_breakers: Sequence[str],
    rank_name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Rank rows by ``metric`` descending (gaps after ties) and keep the first ``k``.

    The rank ignores the tie breakers, so tied rows share a rank; the cut at
    ``k`` uses them, so at most ``k`` rows are kept per partition even when
    tied. ``metric`` NULLs sort last.
    """
    order = [F.col(metric).desc_nulls_last()]
    rank_w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    cut_order = order + [F.col(c).asc_nulls_last() for c in tie_breakers]
    ranked = df.withColumn(rank_name, F.rank().over(rank_w).cast("long"))
    if partition_by:
        cut_w = Window.partitionBy(*partition_by).orderBy(*cut_order)
        return (
            ranked.withColumn("_pos", F.row_number().over(cut_w))
            .where(F.col("_pos") <= k)
            .drop("_pos")
            .orderBy(*[F.col(c).asc_nulls_last() for c in partition_by], *cut_order)
        )
    return ranked.orderBy(*cut_order).limit(k)
