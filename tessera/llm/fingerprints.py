"""Document fingerprints that reveal how much two versions differ: invertible Bloom lookup sketches.

A text is broken into paragraphs, these at their sentence ends, and what is still
long after words that its own content picks, so that an edit only changes the
pieces around it. Every distinct piece is hashed into three cells of a table. Subtracting two
tables cancels what the versions share; what remains is peeled into the digests
of the paragraphs that differ. Versions whose tables can't be peeled are
compared again with larger ones.

A cell is a row (cell, count, digests, checks), so that tables are built,
subtracted and peeled by grouping. All rows of a text stay in one partition:
apart from dealing out the digests, no step shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import bind, store

PARAGRAPH_ENDS = r"\n+|(?<=[.!?]) +"
#: Pieces of more characters are cut further, on average after every CUT_EVERY words.
LONG_PIECE = 100
CUT_EVERY = 8
#: Every digest has one cell in each of three rows. The first tables have rows of this many cells.
ROWS = 3
ROW_CELLS = 8
#: Tables that compare two versions have rows of CELLS_EACH cells for each digest that is expected to differ.
#: Where that doesn't suffice, rows of LARGER cells for each digest of both follow, one after the other.
CELLS_EACH = 1.0
LARGER = (4, 32, 256)
#: The number of differing digests is estimated from those of one class of SAMPLED.
SAMPLED = 4
#: Passes over a table before it counts as too full.
PASSES = 5
#: The place of the row that counts the digests taken out of a table.
TALLY = -1
#: Digests compared in one task, whose tables have to fit into its memory.
TASK_DIGESTS = 400_000


def piece_digests(paragraph: Column) -> Column:
    """64-bit hashes of the pieces of a long paragraph, cut after words whose hash falls in a fixed class.

    Words that are long themselves, as in scripts without spaces, are taken as single characters.
    """
    words = F.flatten(
        F.transform(F.split(paragraph, " +"), lambda w: F.when(F.length(w) > LONG_PIECE, F.split(w, "")).otherwise(F.array(w)))
    )

    def cut(w: Column) -> Column:
        last = F.size(w)
        ends = F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | (F.pmod(F.xxhash64(F.get(w, i - 1)), F.lit(CUT_EVERY)) == 0))
        return bind(
            ends,
            lambda e: F.transform(
                e, lambda end, k: bind(F.coalesce(F.get(e, k - 1), F.lit(0)), lambda start: F.xxhash64(F.slice(w, start + 1, end - start)))
            ),
        )

    return bind(words, cut)


def paragraph_digests(text: Column) -> Column:
    """64-bit hashes of a text's distinct paragraphs or their pieces, an empty array for null or blank text."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_ENDS), lambda p: p != "")
    digests = F.transform(parts, lambda p: F.when(F.length(p) > LONG_PIECE, piece_digests(p)).otherwise(F.array(F.xxhash64(p))))
    return F.array_distinct(F.flatten(digests))


def checksum(digest: Column) -> Column:
    """A second hash that tells whether a cell holds one digest or the xor of several."""
    return F.xxhash64(digest)


def cell(digest: Column, row: int, width: Column) -> Column:
    """The digest's cell in a row of ``width`` cells."""
    return F.pmod(F.xxhash64(digest, F.lit(row)), width) + row * width


def sketch(digests: DataFrame, keys: list[str]) -> DataFrame:
    """The table of every ``keys``: (cell, count, digests, checks) from rows of ``digest`` and ``sign`` (1, or -1 to subtract).

    ``keys`` hold ``width``, the number of cells in a row.
    """
    places = F.array(*[cell(F.col("digest"), row, F.col("width")) for row in range(ROWS)])
    return (
        digests.select(*keys, "digest", "sign", checksum(F.col("digest")).alias("check"), F.explode(places).alias("cell"))
        .groupBy(*keys, "cell")
        .agg(F.sum("sign").alias("count"), F.bit_xor("digest").alias("digests"), F.bit_xor("check").alias("checks"))
    )


def in_use() -> Column:
    """Whether a row is a cell that still holds digests."""
    return (F.col("cell") >= 0) & ((F.col("count") != 0) | (F.col("digests") != 0) | (F.col("checks") != 0))


def peel(table: DataFrame, keys: list[str], keep: bool = False) -> DataFrame:
    """One pass: take every digest that is alone in some cell out of all its cells, and add it to the tally.

    With ``keep``, it gets a row of its own instead, at a place below 0.
    """
    alone = in_use() & (F.abs("count") == 1) & (F.col("checks") == checksum(F.col("digests")))
    # A digest can be alone in several cells: these are merged, and ``rows`` marks where they were.
    merged = (
        table.withColumn("alone", alone)
        .select(
            *keys,
            F.when(F.col("alone") | (~in_use() & (F.col("cell") >= 0)), TALLY).otherwise(F.col("cell")).alias("cell"),
            F.when(F.col("alone"), F.col("digests")).alias("digest"),
            F.when(F.col("alone"), F.pow(F.lit(2), F.floor(F.col("cell") / F.col("width")))).otherwise(0).cast("int").alias("rows"),
            "count",
            "digests",
            "checks",
        )
        .groupBy(*keys, "cell", "digest")
        .agg(F.bit_or("rows").alias("rows"), *[F.max(c).alias(c) for c in ("count", "digests", "checks")])
    )
    nothing = F.lit(0).cast("long")
    counted = F.struct(F.lit(TALLY).cast("long").alias("cell"), F.lit(1).cast("long").alias("count"), nothing.alias("digests"), nothing.alias("checks"))
    if keep:
        place = -2 - F.col("digest").bitwiseAND((1 << 62) - 1)
        counted = F.struct(place.alias("cell"), F.col("count").alias("count"), F.col("digest").alias("digests"), nothing.alias("checks"))
    taken = [
        F.when(
            F.col("rows").bitwiseAND(1 << row) == 0,
            F.struct(cell(F.col("digest"), row, F.col("width")).alias("cell"), (-F.col("count")).alias("count"), "digests", "checks"),
        )
        for row in range(ROWS)
    ]
    stays = F.array(F.struct("cell", "count", "digests", "checks"))
    return (
        merged.select(*keys, F.explode(F.when(F.col("digest").isNull(), stays).otherwise(F.array(counted, *taken))).alias("move"))
        .filter("move is not null")
        .groupBy(*keys, "move.cell")
        .agg(F.sum("move.count").alias("count"), F.bit_xor("move.digests").alias("digests"), F.bit_xor("move.checks").alias("checks"))
    )


def subtract(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """The table of ``own`` less that of ``other`` for every row of ``pairs``."""
    sides = F.array(
        F.struct(F.col("own").alias("digests"), F.lit(1).alias("sign")), F.struct(F.col("other").alias("digests"), F.lit(-1).alias("sign"))
    )
    digests = pairs.select(*keys, F.explode(sides).alias("side")).select(*keys, "side.sign", F.explode("side.digests").alias("digest"))
    return sketch(digests, keys)


def count_differing(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``differing``: how many digests only one of ``own`` and ``other`` holds, null if the table is too small.

    Pairs of two empty sets have no row.
    """
    table = reduce(lambda left, _: peel(left, keys), range(PASSES), subtract(pairs, keys))
    taken_out = F.sum(F.when(F.col("cell") == TALLY, F.col("count")).otherwise(0))
    return table.groupBy(*keys).agg(F.when(~F.max(in_use()), taken_out).alias("differing"))


def recover_digests(sets: DataFrame, own: str, other: str) -> DataFrame:
    """(id, digest, side) of every digest that only one of two sets holds: side 1 for ``own``, -1 for ``other``.

    Tables that can't be peeled are built again with twice as many cells.
    """
    pairs = sets.select("id", F.array_distinct(own).alias("own"), F.array_distinct(other).alias("other"))
    width = F.ceil(CELLS_EACH * expected_difference(F.col("own"), F.col("other")))
    found, keys = [], ["id", "width"]
    while True:
        peeled = store(reduce(lambda left, _: peel(left, keys, keep=True), range(PASSES), subtract(pairs.withColumn("width", width), keys)), "peeled-digests")
        failed = peeled.filter(in_use()).select("id").distinct()
        found.append(peeled.filter(F.col("cell") < TALLY).join(failed, "id", "left_anti").select("id", F.col("digests").alias("digest"), F.col("count").cast("int").alias("side")))
        if failed.isEmpty():
            return reduce(DataFrame.unionByName, found)
        pairs, width = pairs.join(failed, "id", "left_semi"), 2 * width


def expected_difference(own: Column, other: Column) -> Column:
    """How many digests two sets don't share, estimated from a fixed class of them, with two standard errors on top."""
    mine, theirs = (F.filter(digests, lambda d: F.pmod(d, F.lit(SAMPLED)) == 0) for digests in (own, other))
    seen = SAMPLED * (F.size(F.array_except(mine, theirs)) + F.size(F.array_except(theirs, mine)))
    return seen + 2 * F.sqrt((SAMPLED - 1) * F.greatest(seen, F.lit(SAMPLED)))


def differing_digests(sets: DataFrame, own: str, others: list[str]) -> DataFrame:
    """Compare the set ``own`` of every row with each of ``others``: id, version, total and differing.

    ``version`` names the other set, ``total`` counts the digests of both sides
    and ``differing`` those that only one side holds. Tables are sized by the
    difference to expect. Pairs whose table is too full to be peeled get a larger
    one, and those that even the largest can't tell apart have their digests
    compared one by one.
    """
    keys = ["id", "version", "total"]
    held = sets.agg(F.sum(sum(F.size(name) for name in [own, *others]))).first()[0] or 0
    tasks = 1 + held // TASK_DIGESTS

    def paired(rows: DataFrame) -> DataFrame:
        other = F.coalesce(*[F.when(F.col("version") == name, F.col(name)) for name in others])
        return rows.select("id", "version", F.col(own).alias("own"), other.alias("other")).withColumn("total", F.size("own") + F.size("other"))

    left = paired(sets.repartition(tasks, "id").withColumn("version", F.explode(F.array(*map(F.lit, others)))))
    done = [left.filter("total = 0").select(*keys, F.lit(0).cast("long").alias("differing"))]
    expected = F.ceil(CELLS_EACH * expected_difference(F.col("own"), F.col("other")))
    for width in (expected, *[F.col("total") * times for times in LARGER]):
        counted = store(count_differing(left.withColumn("width", width.cast("long")), [*keys, "width"]).drop("width"), "peeled-sketches")
        done.append(counted.filter("differing is not null"))
        failed = counted.filter("differing is null").select("id", "version")
        if not failed.take(1):
            return reduce(DataFrame.unionByName, done)
        left = paired(sets.join(failed, "id"))
    apart = F.size(F.array_except("own", "other")) + F.size(F.array_except("other", "own"))
    return reduce(DataFrame.unionByName, [*done, left.select(*keys, apart.cast("long").alias("differing"))])


def fingerprints(sets: DataFrame) -> DataFrame:
    """id, version and fingerprint of every set of ``digests``.

    A fingerprint is the smallest table as text: the number of digests, then
    cell, count and digest sum of every cell in use.
    """
    keys = ["id", "version", "size", "width"]
    digests = sets.select(
        "id",
        "version",
        F.size("digests").alias("size"),
        F.lit(ROW_CELLS).cast("long").alias("width"),
        F.lit(1).alias("sign"),
        F.explode_outer("digests").alias("digest"),
    )
    shown = F.concat_ws(":", F.lpad(F.col("cell").cast("string"), 2, "0"), F.col("count").cast("string"), F.lower(F.hex("digests")))
    used = F.array_join(F.sort_array(F.collect_list(F.when(F.col("digests").isNotNull(), shown))), ".")
    return (
        sketch(digests, keys)
        .groupBy(*keys)
        .agg(used.alias("cells"))
        .select("id", "version", F.concat_ws(".", F.col("size").cast("string"), F.nullif("cells", F.lit(""))).alias("fingerprint"))
    )


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprint ``text`` and ``edited`` of every row, and compare ``text`` with ``edited`` and ``next``.

    Adds fingerprint, edited_fingerprint, near_edited and near_next, in place
    of the three texts. Likeness is the shared part of all distinct paragraphs,
    from 0 to 1. Null texts are empty; two texts without paragraphs are alike.
    """
    names = ("text", "edited", "next")
    others = [c for c in texts.columns if c not in names]
    kept = [F.col(f"`{c}`") for c in others]
    rows = store(
        texts.select(
            F.monotonically_increasing_id().alias("id"), F.struct(*kept).alias("row"), *[paragraph_digests(F.col(c)).alias(c) for c in names]
        ),
        "paragraph-digests",
    )

    versions = F.array(*[F.struct(F.lit(c).alias("version"), F.col(c).alias("digests")) for c in ("text", "edited")])
    marks = fingerprints(rows.repartition("id").select("id", F.inline(versions)))
    likeness = (F.col("total") - F.col("differing")) / (F.col("total") + F.col("differing"))
    likeness = differing_digests(rows, "text", ["edited", "next"]).select("id", "version", F.when(F.col("total") > 0, likeness).otherwise(1.0).alias("likeness"))

    def value(of: str, version: str) -> Column:
        return F.max(F.when(F.col("version") == version, F.col(of)))

    marks = marks.groupBy("id").agg(
        value("fingerprint", "text").alias("fingerprint"), value("fingerprint", "edited").alias("edited_fingerprint")
    )
    likeness = likeness.groupBy("id").agg(value("likeness", "edited").alias("near_edited"), value("likeness", "next").alias("near_next"))
    return (
        rows.select("id", "row")
        .join(marks, "id")
        .join(likeness, "id")
        .select("row.*", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    )
