"""Top-k reports with ties kept.

``rank() <= k`` over a window is planned by Spark with a window group
limit: before the shuffle, each task keeps only the rows that can still
rank within the first ``k`` of their group (ties included). A hot group
therefore reaches its final window as at most ``k`` rows (plus ties) per
task, never as the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    order_by: Sequence[Column],
    k: int,
    partition_by: Sequence[Column | str] = (),
    rank_name: str = "rank",
) -> DataFrame:
    """Rows whose rank (1 + rows strictly ahead in their group) is at most ``k``."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    ranked = df.withColumn(rank_name, F.rank().over(w))
    return ranked.filter(F.col(rank_name) <= k)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """``n`` rows for a hand check: any ``n`` rows, or the first ``n`` in ``order_by`` order.

    With an order Spark plans a distributed top-n (each task keeps its first
    ``n`` rows); without one it stops reading once ``n`` rows are found.
    """
    if not order_by:
        return df.limit(n)
    return df.orderBy(*order_by).limit(n)
