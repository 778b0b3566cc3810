"""Exact weighted quantiles per group without gathering a group into one task.

The weighted q-quantile of a group is the smallest value whose cumulative
weight (over values sorted ascending) reaches ``q`` times the group's total
weight. A plain window over each group would sort a whole group in one task,
and a country can hold a third of all tiles. Instead:

1. Weights are summed per distinct (group, value) with a map-side combined
   aggregate.
2. Those rows are range-partitioned by (group, value), which splits a large
   group across many tasks by value range, and checkpointed so that each
   row's partition stays fixed.
3. Per (group, partition) weight totals are small; a window over them gives
   each partition the weight of all lower partitions of its group.
4. Only the one partition per group that holds the quantile is scanned with
   a running sum, partitioned by (group, partition), so every window covers
   at most one range partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.joins import broadcast_if_small
from tessera.session import materialize


def weighted_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    q: float = 0.5,
    out: str = "quantile",
    partitions: int | None = None,
) -> DataFrame:
    """Per ``keys``: the weighted ``q``-quantile of ``value`` and the total weight.

    ``q`` is in (0, 1]. Rows with a null value or a non-positive (or null)
    weight are ignored; a group with no such row has no output row. Columns:
    keys, ``total_weight``, ``out``. ``partitions`` (default: the session's
    shuffle partitions) is given to the range partitioning explicitly, so
    adaptive execution does not merge the ranges of a large group back into
    one task.
    """
    keys = list(keys)
    w = F.col(weight)
    rows = df.where(F.col(value).isNotNull() & w.isNotNull() & (w > 0))
    per_value = rows.groupBy(*keys, value).agg(F.sum(weight).alias("_w"))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        per_value.repartitionByRange(n, *keys, value).withColumn("_pid", F.spark_partition_id())
    )
    per_part = ranged.groupBy(*keys, "_pid").agg(F.sum("_w").alias("_pw"))
    order = Window.partitionBy(*keys).orderBy("_pid")
    before = F.coalesce(F.sum("_pw").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    total = F.sum("_pw").over(Window.partitionBy(*keys))
    offsets = per_part.select(*keys, "_pid", "_pw", before.alias("_before"), total.alias("total_weight"))
    target = F.lit(float(q)) * F.col("total_weight")
    holding = offsets.where((F.col("_before") < target) & (F.col("_before") + F.col("_pw") >= target))
    candidates = ranged.join(broadcast_if_small(holding.drop("_pw")), [*keys, "_pid"], "inner")
    # The quantile is the last value whose preceding weight is still below the
    # target; the partition's first value always qualifies, so every group
    # that reached this step has an answer even with rounding in the sums.
    preceding = Window.partitionBy(*keys, "_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_before") + F.coalesce(F.sum("_w").over(preceding), F.lit(0.0))
    reached = candidates.withColumn("_below", below).where(F.col("_below") < target)
    return reached.groupBy(*keys).agg(F.first("total_weight").alias("total_weight"), F.max(value).alias(out))
