"""Numeric column expressions: strict parsing of measure text, rounding, safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number once trimmed: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. Excludes NaN, Infinity,
# empty text and placeholders such as "n/a" or "-".
FINITE_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite_number_text(c: str | Column) -> Column:
    """True when the trimmed text is a finite number; false for null or bad text."""
    return parse_measure(c).isNotNull()


def parse_measure(c: str | Column) -> Column:
    """Measure text to double; null, empty, NaN, n/a, '-' and other bad text become null.

    Spark's own cast accepts 'NaN', 'Infinity' and suffixes such as '1d', so
    the text is validated first and only then cast. A number too large for a
    double is null as well.
    """
    text = F.trim(_col(c).cast("string"))
    value = text.try_cast("double")
    return F.when(text.rlike(FINITE_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def round_half_even(c: str | Column, decimals: int = 1) -> Column:
    """Round to ``decimals`` places, ties to even, as ``rint(x * 10^d) / 10^d``.

    Spark's ``round`` rounds ties away from zero; ``bround`` rounds in decimal
    arithmetic. ``rint`` on the scaled double is the usual floating-point
    half-to-even rounding (as in NumPy).
    """
    scale = float(10**decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Division that gives null for a zero or null denominator (never NaN or infinity)."""
    return F.try_divide(_col(numerator), _col(denominator))


def percent_change(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous * 100; null when either is null or previous is 0."""
    return safe_divide(_col(current) - _col(previous), _col(previous)) * F.lit(100.0)
