"""Grouped measures, top-k and ranking within groups."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deal_out(df: DataFrame, *keys: str, times: int = 1) -> DataFrame:
    """``df`` dealt out by ``keys`` into ``times`` as many parts as the session's shuffles have.

    Spark merges the parts of its own shuffles up to a size in compressed bytes. Narrow rows
    take many times that in memory once they are sorted or grouped. These parts are never merged.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts * times, *keys)


def count_distinct_by(
    df: DataFrame,
    group: str,
    counts: Mapping[str, str],
    totals: Mapping[str, tuple[Callable[[str], Column], str]],
) -> DataFrame:
    """Per value of ``group`` (NULL is one) the distinct non-NULL values of several columns, and totals.

    ``counts`` maps result names to the columns counted. ``totals`` maps them to a function that can be applied to
    its own results (``F.sum``, ``F.min`` or ``F.max``) and its column. Each row is sent once per counted
    column, dealt out by group and value. So neither a large group nor all values of a column meet in one task.
    """
    values, sums = [f"_value{i}" for i in range(len(counts))], [f"_total{i}" for i in range(len(totals))]
    rows = df.withColumn("_counted", F.explode(F.array(*map(F.lit, range(len(counts))))))
    entries = rows.select(
        F.col(group),
        "_counted",
        *(F.when(F.col("_counted") == i, F.col(column)).alias(name) for i, (name, column) in enumerate(zip(values, counts.values()))),
        *(F.when(F.col("_counted") == 0, F.col(column)).alias(name) for name, (_, column) in zip(sums, totals.values())),
    )
    once = (
        deal_out(entries, group, "_counted", *values, times=len(counts))
        .groupBy(group, "_counted", *values)
        .agg(F.count(F.lit(1)).alias("_rows"), *(total(name).alias(name) for name, (total, _) in zip(sums, totals.values())))
    )
    return once.groupBy(group).agg(
        *(F.count(value).alias(name) for value, name in zip(values, counts)),
        *(total(column).alias(name) for column, (name, (total, _)) in zip(sums, totals.items())),
    )


def measure_by(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[Column],
    sort_by: str | None = None,
    descending: bool = True,
) -> DataFrame:
    """Group by ``dimensions`` (NULL is a group of its own) and compute ``measures``.

    With ``sort_by`` the groups are ordered by that measure, ties by the
    dimensions (NULLs first), so the order is reproducible.

    Spark aggregates partially inside each map task before the shuffle, so
    a dimension value held by a large share of rows costs one row per task.
    """
    out = df.groupBy(*dimensions).agg(*measures)
    if sort_by is not None:
        order = F.col(sort_by).desc_nulls_last() if descending else F.col(sort_by).asc_nulls_first()
        out = out.orderBy(order, *[F.col(d).asc_nulls_first() for d in dimensions])
    return out


def top_k(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` (a bounded sort per task, then a merge)."""
    return df.orderBy(*order).limit(n)


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Number rows 1, 2, 3... within each partition by ``order``; keep ranks up to ``n``.

    Spark keeps only the first ``n`` rows per group inside each task before
    the shuffle, so a large group does not reach one task whole.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)
