"""Rankings and top-k selections with an explicit total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n(df: DataFrame, order: Sequence[str | Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``.  Planned as TakeOrderedAndProject: each
    task keeps its own top ``n`` and only those reach the final merge."""
    return df.orderBy(*_order(order)).limit(n)


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[str | Column],
                name: str) -> DataFrame:
    """1-based ``row_number`` per group in ``order``; every rank is used once."""
    w = Window.partitionBy(*partition).orderBy(*_order(order))
    return df.withColumn(name, F.row_number().over(w))


def top_n_within(df: DataFrame, partition: Sequence[str], order: Sequence[str | Column],
                 n: int, name: str) -> DataFrame:
    """Top ``n`` rows per group with their rank.  Filtering on the rank lets
    Spark cut each group to ``n`` rows before the final window (WindowGroupLimit)."""
    return rank_within(df, partition, order, name).filter(F.col(name) <= n)


def global_rank(df: DataFrame, score: str, tie: str, name: str) -> DataFrame:
    """Number all rows 1..n by ``score`` descending, then ``tie`` ascending.

    A plain unpartitioned window would sort every row in one task.  Instead the
    rows are counted per distinct score (at most sqrt(2 * sum of scores) values
    for counts), a running total over that small table gives each score's
    offset, and rows are numbered within their score in parallel.
    """
    per_score = df.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_score.select(score, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(score).orderBy(F.col(tie).asc_nulls_last())
    return (df.join(offsets, score)
            .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("int"))
            .drop("_offset"))
