"""Class breaks, class assignment and equal-width histograms per slice.

Breaks are exact percentiles with linear interpolation between closest ranks,
rounded to six decimals with duplicates removed, so equal speeds (common after
rounding to one decimal) never produce empty classes. Histograms follow the
usual equal-width convention: bins are closed on the left, the last bin is
also closed on the right, and a constant input is widened by 0.5 each side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import round_half_even
from tessera.operators.joins import broadcast_if_small
from tessera.session import materialize

# Probabilities of the decile breaks (0, 10, ..., 100 percent).
DECILE_PROBS = tuple(i / 10 for i in range(11))

# Probabilities of the nine-class choropleth breaks.
MAP_PROBS = (0.0, 0.1, 0.2, 0.4, 0.6, 0.7, 0.8, 0.9, 0.95, 1.0)


def percentile_breaks(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Per ``keys``: ``breaks``, the distinct rounded percentiles of the non-null ``value``.

    Groups without any non-null value get an empty array.
    """
    agg = df.groupBy(*keys).agg(
        F.percentile(F.col(value), F.array(*[F.lit(float(p)) for p in probs])).alias("_p"),
        F.count(F.col(value)).alias("_n"),
    )
    rounded = F.transform(F.col("_p"), lambda x: round_half_even(x, 6))
    breaks = F.when(F.col("_n") > 0, F.array_sort(F.array_distinct(rounded))).otherwise(
        F.array().cast("array<double>")
    )
    return agg.select(*keys, breaks.alias("breaks"))


def assign_class(value: str | Column, breaks: str | Column, base: int = 1) -> Column:
    """Right-closed class of ``value`` among ``breaks``; the lowest break is included.

    The class is the number of breaks below the value, at least 1, minus 1,
    plus ``base``. Null for a null value, a value above the top break, or
    fewer than two breaks.
    """
    v = F.col(value) if isinstance(value, str) else value
    b = F.col(breaks) if isinstance(breaks, str) else breaks
    below = F.size(F.filter(b, lambda x: x < v))
    ok = v.isNotNull() & (F.size(b) >= 2) & (below < F.size(b))
    return F.when(ok, F.greatest(below, F.lit(1)) - F.lit(1) + F.lit(base)).cast("int")


def class_edges(breaks_df: DataFrame, keys: Sequence[str], base: int = 1) -> DataFrame:
    """One row per class: (keys, class, lo, hi) for each consecutive pair of breaks."""
    pairs = breaks_df.where(F.size("breaks") >= 2).select(
        *keys,
        F.posexplode(F.slice("breaks", 1, F.size("breaks") - 1)).alias("_i", "lo"),
        "breaks",
    )
    return pairs.select(
        *keys,
        (F.col("_i") + F.lit(base)).cast("int").alias("class"),
        "lo",
        F.element_at("breaks", F.col("_i") + F.lit(2)).alias("hi"),
    )


def equal_width_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    bins: int = 20,
    extra_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per ``keys`` with a non-null ``value``: one row per bin 1..``bins``, empty bins included.

    Columns: keys, bin, bin_lo, bin_hi, count and one sum per ``extra_sums``
    entry (output name -> column). The values are checkpointed once, since
    they are read twice. Group extremes come from a map-side combined
    aggregate; the per-group edges (one row per group) are broadcast
    after a size check and every row is binned in place, then counted with
    another combined aggregate, so a group holding most rows is never
    gathered into one task.
    """
    extra_sums = dict(extra_sums or {})
    vals = df.where(F.col(value).isNotNull())
    for k in keys:
        vals = vals.where(F.col(k).isNotNull())
    # The values feed both the extremes and the binning; materialising the few
    # needed columns once keeps the upstream plan from running twice.
    vals = materialize(vals.select(*keys, value, *set(extra_sums.values())))
    stats = vals.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    stats = stats.select(
        *keys,
        F.when(same, F.col("_lo") - F.lit(0.5)).otherwise(F.col("_lo")).alias("_lo"),
        F.when(same, F.col("_hi") + F.lit(0.5)).otherwise(F.col("_hi")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    stats_b = broadcast_if_small(stats)
    v = F.col(value)

    def edge(b: Column) -> Column:
        return F.col("_lo") + (b - F.lit(1)) * F.col("_w")

    guess = F.least(F.greatest(F.floor((v - F.col("_lo")) / F.col("_w")) + F.lit(1), F.lit(1)), F.lit(bins))
    binned = vals.join(stats_b, list(keys), "inner").withColumn("_g", guess.cast("int"))
    # Make the bin agree exactly with the edges lo + (b - 1) * w.
    down = (F.col("_g") > 1) & (v < edge(F.col("_g")))
    up = (F.col("_g") < bins) & (v >= edge(F.col("_g") + F.lit(1)))
    binned = binned.withColumn(
        "bin", F.when(down, F.col("_g") - 1).when(up, F.col("_g") + 1).otherwise(F.col("_g")).cast("int")
    )
    counts = binned.groupBy(*keys, "bin").agg(
        F.count(F.lit(1)).alias("count"), *[F.sum(c).alias(name) for name, c in extra_sums.items()]
    )
    grid = stats.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    return out.select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - F.lit(1)) * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in extra_sums],
    )
