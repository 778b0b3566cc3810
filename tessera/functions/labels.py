"""Text columns of the reports: network type labels, speed and rank labels, legends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.numbers import round_half_even

# Display label of each network type code, as the reports show them.
NETWORK_TYPE_LABELS = {"fixed": "Fixed Internet", "mobile": "Mobile Internet"}

# Rank change markers: up, down and unchanged.
RANK_UP = "▲"
RANK_DOWN = "▼"
RANK_SAME = "➖"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(v) for kv in mapping.items() for v in kv])


def network_type_label(code: str | Column) -> Column:
    """'fixed' -> 'Fixed Internet', 'mobile' -> 'Mobile Internet'; other codes unchanged."""
    c = _col(code)
    return F.coalesce(F.try_element_at(_literal_map(NETWORK_TYPE_LABELS), c), c)


def network_type_code(label: str | Column) -> Column:
    """The inverse of :func:`network_type_label`; unknown labels give null."""
    inverse = {v: k for k, v in NETWORK_TYPE_LABELS.items()}
    return F.try_element_at(_literal_map(inverse), _col(label))


def shortest_decimal(c: str | Column) -> Column:
    """A double as its shortest decimal text: 45.0 -> '45', 45.30 -> '45.3'."""
    text = _col(c).cast("string")
    return F.regexp_replace(text, r"\.0$", "")


def speed_label(c: str | Column, unit: str = "Mbps", missing: str = "No Data") -> Column:
    """'<speed> Mbps' in shortest decimal form, or 'No Data' for a missing speed."""
    v = _col(c)
    return F.when(v.isNull(), F.lit(missing)).otherwise(F.concat(shortest_decimal(v), F.lit(f" {unit}")))


def whole_number_text(c: str | Column) -> Column:
    """Round half to even to a whole number and write it without a fraction ('-0' as '0')."""
    r = round_half_even(c, 0)
    return (r + F.lit(0.0)).cast("bigint").cast("string")


def rank_direction(change: str | Column) -> Column:
    """'▲ n' for a positive change, '▼ n' for a negative one, '➖' otherwise."""
    ch = _col(change)
    n = F.abs(ch).cast("string")
    return (
        F.when(ch > 0, F.concat(F.lit(RANK_UP + " "), n))
        .when(ch < 0, F.concat(F.lit(RANK_DOWN + " "), n))
        .otherwise(F.lit(RANK_SAME))
    )


def deviation_label(country: str | Column, pct_diff: str | Column) -> Column:
    """'Country (-37%)': the percent difference rounded half to even to a whole number."""
    p = _col(pct_diff)
    return F.when(
        p.isNotNull(),
        F.concat(_col(country), F.lit(" ("), whole_number_text(p), F.lit("%)")),
    )


def range_label(lo: str | Column, hi: str | Column, style: str) -> Column:
    """Legend text of a class: 'lo-hi Mbps' (``style='map'``) or 'lo to hi' (``'decile'``)."""
    a, b = whole_number_text(lo), whole_number_text(hi)
    if style == "map":
        return F.concat(a, F.lit("-"), b, F.lit(" Mbps"))
    if style == "decile":
        return F.concat(a, F.lit(" to "), b)
    raise ValueError("style must be 'map' or 'decile'")
