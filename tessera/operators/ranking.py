"""Ranks, rank changes, shades and shares within report slices.

All windows are partitioned by the slice columns; a slice holds one row per
country, so every window partition is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.numbers import safe_divide


def ordinal_rank(partition: Sequence[str], *order: Column) -> Column:
    """Position 1, 2, 3, ... within ``partition`` by ``order``; unique (ties broken by the order)."""
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order)).cast("int")


def average_rank(partition: Sequence[str], value: str) -> Column:
    """Descending rank among the non-null values; ties share their mean position (2.5).

    A null value has a null rank and does not count for the others.
    """
    v = F.col(value)
    is_value = v.isNotNull()
    greater = F.rank().over(Window.partitionBy(*partition, is_value).orderBy(v.desc()))
    ties = F.count(F.lit(1)).over(Window.partitionBy(*partition, v))
    return F.when(is_value, greater.cast("double") + (ties.cast("double") - F.lit(1.0)) / F.lit(2.0))


def rank_change(previous: str | Column, current: str | Column) -> Column:
    """Last rank minus this rank, truncated toward zero; 0 when either is missing.

    Positive means the country moved up.
    """
    p = F.col(previous) if isinstance(previous, str) else previous
    c = F.col(current) if isinstance(current, str) else current
    return F.coalesce((p - c).cast("int"), F.lit(0))


def share_of_max(partition: Sequence[str], value: str) -> Column:
    """The value as a percentage of the slice maximum."""
    return safe_divide(F.col(value), F.max(value).over(Window.partitionBy(*partition))) * F.lit(100.0)


def minmax_shade(df: DataFrame, partition: Sequence[str], value: str, classes: int = 5, head: int = 11,
                 tiebreak: str = "country", out: str = "shade") -> DataFrame:
    """Min-max normalised class 0..classes-1 of ``value``; rows after the ``head``-th
    (by value descending, nulls last, then ``tiebreak``) take the ``head``-th row's class.

    Null for a null value or a slice whose maximum equals its minimum.
    """
    w_all = Window.partitionBy(*partition)
    v = F.col(value)
    lo = F.min(value).over(w_all)
    hi = F.max(value).over(w_all)
    raw = F.when(
        v.isNotNull() & (hi != lo),
        F.least(F.floor(F.lit(float(classes)) * (v - lo) / (hi - lo)), F.lit(classes - 1)),
    ).cast("int")
    order = Window.partitionBy(*partition).orderBy(v.desc_nulls_last(), F.col(tiebreak).asc())
    with_raw = df.withColumn("_raw", raw).withColumn("_pos", F.row_number().over(order))
    head_shade = F.first(F.when(F.col("_pos") == head, F.col("_raw")), ignorenulls=True).over(w_all)
    return with_raw.withColumn(
        out, F.when(F.col("_pos") > head, head_shade).otherwise(F.col("_raw")).cast("int")
    ).drop("_raw", "_pos")
