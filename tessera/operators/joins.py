"""Join helpers: broadcast a side only after its size has been checked.

A broadcast copies a table to every executor, so it is safe only when the table
is bounded. The small sides in this package are bounded by construction (one
row per delivered file, per boundary feature and band, per report slice), but
a larger boundary layer or an unusually long delivery history could exceed
that, so the row count is checked at run time and a shuffle join is used
beyond the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

# Largest side, in rows, that is broadcast. A few hundred thousand narrow rows
# are a few tens of megabytes.
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, limit: int = DEFAULT_BROADCAST_ROWS, weight: Column | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit`` rows, else a shuffled join.

    Rows of very different sizes are measured by ``weight`` instead, whose sum
    must not exceed the limit.

    ``df`` is written to the checkpoint folder first, so the join that follows
    reads the counted rows instead of computing them again. Unlike a cached
    table, which Spark would reuse for any later equal plan, the copy belongs
    to this call alone: files delivered since an earlier call are seen.
    """
    written = materialize(df)
    if weight is None:
        size = written.limit(limit + 1).count()
    else:
        size = written.agg(F.sum(weight)).first()[0] or 0
    return F.broadcast(written) if size <= limit else written
