"""Connected areas of grid tiles, of any size and shape.

Tiles are linked where their columns and their rows differ by at most one. The
work is done in two steps, so that no area has to fit into one task:

1. Tiles are grouped into square blocks of 64 by 64, and each block is labelled
   on its own. A group never holds more than 4,096 tiles.
2. Only the labels that touch across the edge of a block are left to be linked.
   This graph is far smaller than the grid; it is solved with joins and minima.

Label finding follows Zhang, Azad and Buluç, "FastSV: a distributed-memory
connected component algorithm" (2020): every node points to another of its area,
takes over the least pointer it can see two steps away, and the depth of the
pointers halves each time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.quadkey import tile_x, tile_y
from tessera.session import materialize

#: Tiles along the side of a block, and the digits that tell the tiles of a block apart.
BLOCK_SIDE, BLOCK_DIGITS = 64, 6


def label_block(columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each tile of a block, given in quadkey order, the position of the first tile linked with it."""
    grid = np.full((BLOCK_SIDE + 2, BLOCK_SIDE + 2), len(columns), np.int64)
    x, y = columns % BLOCK_SIDE + 1, rows % BLOCK_SIDE + 1
    labels = np.arange(len(columns))
    while True:
        grid[y, x] = labels
        around = np.minimum.reduce([grid[y + dy, x + dx] for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
        # A label is a tile's position, so it can be followed to that tile's own label.
        around = around[around]
        if (around == labels).all():
            return labels
        labels = around


def _label_blocks(tiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_part``: the least quadkey linked with each tile inside its block."""
    cells = tiles.select(*keys, "quadkey").distinct().withColumns(
        {"_x": tile_x("quadkey"), "_y": tile_y("quadkey"), "_block": F.expr(f"left(quadkey, length(quadkey) - {BLOCK_DIGITS})")}
    )

    def label(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("quadkey", ignore_index=True)
        found = label_block(block["_x"].to_numpy(), block["_y"].to_numpy())
        return block.assign(_part=block["quadkey"].to_numpy()[found]).drop(columns="_block")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cells.drop("_block").schema)
    return cells.groupBy(*keys, "_block").applyInPandas(label, f"{schema}, _part string")


def _links_between_blocks(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pairs (a, b) of parts with neighbouring tiles in different blocks, each in both directions."""
    last = BLOCK_SIDE - 1
    edge = parts.filter(f"_x % {BLOCK_SIDE} in (0, {last}) or _y % {BLOCK_SIDE} in (0, {last})")
    # Looking east, south-west, south and south-east finds every pair once.
    ahead = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((1, 0), (-1, 1), (0, 1), (1, 1))]))
    looking = edge.select(*keys, F.col("_part").alias("a"), "_x", "_y", ahead.alias("_d")).select(
        *keys, "a", (F.col("_x") + F.col("_d.dx")).alias("_x"), (F.col("_y") + F.col("_d.dy")).alias("_y")
    )
    pairs = looking.join(edge.select(*keys, F.col("_part").alias("b"), "_x", "_y"), [*keys, "_x", "_y"]).filter("a != b").select(*keys, "a", "b")
    return pairs.unionByName(pairs.select(*keys, F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_components(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(*keys, node, component) for every node of ``links`` (*keys, a, b), given in both directions.

    A component is named after its least node. Nodes of different ``keys`` are
    different. The number of rounds grows with the logarithm of the longest
    chain; each stores its result, so a lost executor repeats one round only.
    """
    links = materialize(links.select(*keys, "a", "b"))
    found = materialize(links.groupBy(*keys, F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("up")))
    state = None
    while True:
        above = found.select(*keys, F.col("node").alias("up"), F.col("up").alias("top"))
        two_up = materialize(found.join(above, [*keys, "up"]).select(*keys, "node", "up", "top"))
        seen = links.join(two_up.select(*keys, F.col("node").alias("b"), "top"), [*keys, "b"]).groupBy(*keys, F.col("a").alias("node")).agg(F.min("top").alias("seen"))
        offers = two_up.join(seen, [*keys, "node"]).select(
            *keys,
            F.explode(
                F.array(
                    F.struct("node", F.least("up", "top", "seen").alias("up")),
                    F.struct(F.col("up").alias("node"), F.least("top", "seen").alias("up")),
                )
            ).alias("o"),
        )
        found = materialize(offers.groupBy(*keys, "o.node").agg(F.min("o.up").alias("up")))
        before, state = state, found.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*keys, "node", "up"))).first()
        if state == before:
            return found.withColumnRenamed("up", "component")


def connected_tiles(tiles: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(*keys, quadkey, area) for every distinct tile; an area is named after its least quadkey.

    Tiles of one zoom are linked if they touch, corners included, and have
    equal ``keys``, which must not be null. The left and right edges of the map
    don't meet. A tile without neighbours is its own area.
    """
    parts = materialize(_label_blocks(tiles, keys))
    joined = connected_components(_links_between_blocks(parts, keys), keys)
    areas = parts.join(joined.withColumnRenamed("node", "_part"), [*keys, "_part"], "left")
    return areas.select(*keys, "quadkey", F.coalesce("component", "_part").alias("area"))
