"""How published country figures came about: revisions over time, and what moved them.

All jobs here work on changes and on group sums. None of them recomputes a
country for every moment, or gathers its tiles in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import parse_measure, round_half_even, safe_divide
from tessera.functions.quadkey import POPULATION_ZOOM, parent_tile
from tessera.operators.joins import broadcast_if_small
from tessera.operators.weighting import locate_tiles
from tessera.plans import tiles as tile_jobs
from tessera.session import materialize
from tessera.sources import deliveries, tables

PERIOD = ["year", "d_type"]


def tile_changes(raw: DataFrame) -> DataFrame:
    """What each file version changed in each annual tile: (quadkey, year, d_type, as_of, speed, tests, rows).

    A version adds its sums when it is published, and takes them away when the
    next version of the same file replaces it. ``speed`` is the sum of download
    speed times tests.
    """
    in_order = Window.partitionBy("source_file").orderBy("published_at")
    versions = (
        raw.select("source_file", "published_at")
        .distinct()
        .select("source_file", "published_at", F.lead("published_at").over(in_order).alias("replaced_at"), *deliveries.period_columns("source_file"))
        .where("year is not null")
    )
    speed, tests = parse_measure("avg_d_kbps"), F.coalesce("tests", F.lit(0))
    sums = (
        raw.where("quadkey is not null")
        .groupBy(parent_tile("quadkey", POPULATION_ZOOM).alias("quadkey"), "source_file", "published_at")
        .agg(F.coalesce(F.sum(speed * tests), F.lit(0.0)).alias("speed"), F.sum(tests).alias("tests"), F.count(F.lit(1)).alias("rows"))
    )
    steps = F.array(
        F.struct(F.col("published_at").alias("as_of"), F.lit(1).alias("sign")), F.struct(F.col("replaced_at").alias("as_of"), F.lit(-1).alias("sign"))
    )
    signed = sums.join(broadcast_if_small(versions), ["source_file", "published_at"]).select(
        "quadkey", *PERIOD, "speed", "tests", "rows", F.inline(F.filter(steps, lambda s: s["as_of"].isNotNull()))
    )
    return signed.groupBy("quadkey", *PERIOD, "as_of").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in ("speed", "tests", "rows")])


def _weights(speed: Column, tests: Column, rows: Column) -> dict[str, Column]:
    """What a tile in this state adds to its country's sums."""
    there = F.when(rows > 0, F.coalesce("pop_2020", F.lit(0.0))).otherwise(0.0)
    return {
        "by_tests": speed,
        "tests": tests,
        "by_people": F.when(tests > 0, speed / tests * there).otherwise(0.0),
        "people": there,
        "peopled": (there > 0).cast("long"),
        "tiles": (rows > 0).cast("long"),
    }


def summary_revisions(raw: DataFrame, pop: DataFrame, boundaries: DataFrame) -> DataFrame:
    """The country summary as it stood after every publication, with the change from one to the next.

    Running sums turn the changes of a tile into its states; the difference
    that each state makes to the country is then summed over the country and
    run through time again. A tile has a few states for each delivered
    quarter, and a country a few moments, so both windows stay small.
    """
    changes = tile_changes(raw).join(pop.select("quadkey", "pop_2020"), "quadkey", "left")
    so_far = Window.partitionBy("quadkey", *PERIOD).orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    states = changes.select("quadkey", *PERIOD, "as_of", "pop_2020", *[F.sum(c).over(so_far).alias(c) for c in ("speed", "tests", "rows")])
    weights = states.select("quadkey", *PERIOD, "as_of", *[w.alias(name) for name, w in _weights(*map(F.col, ("speed", "tests", "rows"))).items()])
    names = [c for c in weights.columns if c not in ("quadkey", *PERIOD, "as_of")]
    before = Window.partitionBy("quadkey", *PERIOD).orderBy("as_of")
    steps = weights.select("quadkey", *PERIOD, "as_of", *[(F.col(n) - F.coalesce(F.lag(n).over(before), F.lit(0))).alias(n) for n in names])
    by_country = materialize(locate_tiles(steps, boundaries).groupBy("country", *PERIOD, "as_of").agg(*[F.sum(n).alias(n) for n in names]))

    # A country has a row for every moment of its year and type, whether or not that changed it.
    moments = raw.select("source_file", "published_at").distinct().select(*deliveries.period_columns("source_file"), F.col("published_at").alias("as_of"))
    moments = moments.select(*PERIOD, "as_of").where("year is not null").distinct()
    latest = moments.groupBy(*PERIOD).agg(F.max("as_of").alias("latest"))
    rows = by_country.select("country", *PERIOD).distinct().join(moments, PERIOD).join(by_country, ["country", *PERIOD, "as_of"], "left").join(latest, PERIOD)
    running = Window.partitionBy("country", *PERIOD).orderBy("as_of")
    until = running.rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.select("country", *PERIOD, "as_of", "latest", *[F.coalesce(F.sum(n).over(until), F.lit(0)).alias(n) for n in names]).where("tiles > 0")
    figures = sums.withColumns(
        {
            "avg_d_mbps": round_half_even(safe_divide(F.col("by_tests"), F.col("tests")) / 1000),
            # What is left of the running sum once nobody lives there any more is a rounding error.
            "avg_d_mbps_w": round_half_even(F.when(F.col("peopled") > 0, safe_divide(F.col("by_people"), F.col("people"))) / 1000),
            "k_tests": round_half_even(F.col("tests") / 1000),
        }
    )
    return figures.select(
        "country",
        *PERIOD,
        "as_of",
        F.row_number().over(running).alias("revision"),
        "avg_d_mbps",
        "avg_d_mbps_w",
        "k_tests",
        round_half_even(F.col("avg_d_mbps") - F.lag("avg_d_mbps").over(running)).alias("change_mbps"),
        (F.col("as_of") == F.col("latest")).alias("is_current"),
    )


def summary_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each country's figures for a year changed as files arrived, came late or were republished."""
    return summary_revisions(tables.speed_tiles(spark, tables_dir), tables.pop_tiles(spark, tables_dir), tables.boundaries(spark, tables_dir))


def _located_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual tiles in their countries; a tile in two features of one name has two rows."""
    return locate_tiles(tile_jobs.annual_tiles_table(spark, tables_dir), tables.boundaries(spark, tables_dir))


def influence_of_tiles(located: DataFrame) -> DataFrame:
    """Both average speeds of each tile's country, with and without the tile, and the tile's shares.

    The speeds without a tile follow from the country's sums less the tile's,
    so a country is summed once and joined back.
    """
    v, t, p = F.col("avg_d_kbps"), F.coalesce("tests", F.lit(0)), F.coalesce("pop_2020", F.lit(0.0))
    own = {
        "vt": F.coalesce(F.sum(v * t), F.lit(0.0)),
        "t": F.sum(t),
        "vp": F.coalesce(F.sum(v * p), F.lit(0.0)),
        "p": F.sum(p),
        "peopled": F.count(F.when(p > 0, 1)),
    }
    tiles = materialize(located.groupBy("country", "quadkey", *PERIOD).agg(*[c.alias(name) for name, c in own.items()]))
    countries = tiles.groupBy("country", *PERIOD).agg(*[F.sum(name).alias(f"all_{name}") for name in own])
    both = tiles.join(broadcast_if_small(countries), ["country", *PERIOD])

    def left(name: str) -> Column:
        return F.col(f"all_{name}") - F.col(name)

    return both.select(
        "country",
        "quadkey",
        *PERIOD,
        safe_divide(F.col("t").cast("double"), F.col("all_t")).alias("tests_share"),
        safe_divide(F.col("p"), F.col("all_p")).alias("pop_share"),
        (safe_divide(F.col("all_vt"), F.col("all_t")) / 1000).alias("avg_d_mbps"),
        (safe_divide(left("vt"), left("t")) / 1000).alias("avg_d_mbps_without"),
        (safe_divide(F.col("all_vp"), F.col("all_p")) / 1000).alias("avg_d_mbps_w"),
        # Without other people the difference of two equal sums need not be exactly 0.
        (F.when(left("peopled") > 0, safe_divide(left("vp"), left("p"))) / 1000).alias("avg_d_mbps_w_without"),
    )


def tile_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each single tile moves its country's two average speeds."""
    return influence_of_tiles(_located_annual(spark, tables_dir))


def decompose_changes(located: DataFrame) -> DataFrame:
    """Each country's yearly change in speed, split into three effects that add up to it.

    ``speed_effect``: tiles got faster or slower. ``mix_effect``: tests moved
    between slower and faster tiles. ``coverage_effect``: tiles came or went.

    Every tile is listed under its own year and the next, which brings two
    successive years together in one grouping; the effects then follow from a
    dozen sums for each country.
    """
    keys = ["country", "d_type"]
    tested = located.where("tests > 0").groupBy(*keys, "quadkey", "year").agg(
        F.sum("tests").cast("double").alias("tests"), (F.first("avg_d_kbps") / 1000).alias("speed")
    )
    listed = tested.select(*keys, "quadkey", "tests", "speed", F.inline(F.array(*[F.struct((F.col("year") + later).alias("year"), F.lit(later).alias("later")) for later in (0, 1)])))
    pairs = listed.groupBy(*keys, "quadkey", "year").agg(
        *[F.max(F.when(F.col("later") == later, F.col(c))).alias(name) for later, c, name in ((1, "tests", "t0"), (1, "speed", "u"), (0, "tests", "t1"), (0, "speed", "v"))]
    )
    t0, t1, u, v = (F.col(c) for c in ("t0", "t1", "u", "v"))
    stays, came, went = t0.isNotNull() & t1.isNotNull(), t0.isNull(), t1.isNull()
    terms = {
        "last": t0,
        "now": t1,
        "last_speed": t0 * u,
        "now_speed": t1 * v,
        "last_gain": F.when(stays, t0 * (v - u)),
        "now_gain": F.when(stays, t1 * (v - u)),
        "last_level": F.when(stays, t0 * (u + v) / 2),
        "now_level": F.when(stays, t1 * (u + v) / 2),
        "last_stays": F.when(stays, t0),
        "now_stays": F.when(stays, t1),
        "came": F.when(came, t1),
        "came_speed": F.when(came, t1 * v),
        "went": F.when(went, t0),
        "went_speed": F.when(went, t0 * u),
    }
    sums = pairs.groupBy(*keys, "year").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for name, c in terms.items()])

    def last(name: str) -> Column:
        return F.col(name) / F.col("last")

    def now(name: str) -> Column:
        return F.col(name) / F.col("now")

    mean = (last("last_speed") + now("now_speed")) / 2
    effects = {
        "change_mbps": now("now_speed") - last("last_speed"),
        "speed_effect": (last("last_gain") + now("now_gain")) / 2,
        "mix_effect": now("now_level") - last("last_level") - mean * (now("now_stays") - last("last_stays")),
        "coverage_effect": now("came_speed") - mean * now("came") - last("went_speed") + mean * last("went"),
    }
    # Rounding off the last digits first lets exact halves go to the even neighbour in any order of summing.
    return sums.where("last > 0 and now > 0").select(*keys, "year", *[(F.rint(F.round(e * 1000, 6)) / 1000).alias(name) for name, e in effects.items()])


def speed_change_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's yearly speed change, split into faster tiles, moving tests, and tiles that came or went."""
    return decompose_changes(_located_annual(spark, tables_dir))
