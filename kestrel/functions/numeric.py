"""Ratios and their two-decimal text form.

Feature values are published as text with exactly two decimals, rounded half
away from zero on the exact ratio of two integer counters. Doing this on a
``double`` goes wrong for ties (201/200 is stored as 1.00499...), so the
rounding below works on the integers themselves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EXACT = T.DecimalType(38, 0)


def _whole_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator div denominator`` for numerator >= 0 and denominator > 0.

    The dividend is first made an exact multiple of the divisor, so the
    decimal division below never rounds.
    """
    multiple = numerator - F.pmod(numerator, denominator)
    return (multiple.cast(_EXACT) / denominator.cast(_EXACT)).cast(T.LongType())


def ratio_text(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as text with two decimals, half away from zero.

    Both inputs are integer counters. A zero denominator gives ``'0.00'``; a
    negative numerator keeps its sign (Java's ``%.2f`` writes ``-0.00`` for a
    tiny negative value, and so does this).
    """
    n = numerator.cast(T.LongType())
    d = denominator.cast(T.LongType())
    magnitude = F.abs(n)
    whole = _whole_quotient(magnitude, d)
    remainder = F.pmod(magnitude, d)
    # hundredths of remainder / d, rounded half up: floor((200 r + d) / (2 d)),
    # a value from 0 to 100 (100 carries into the whole part).
    hundredths = _whole_quotient(remainder * 200 + d, d * 2)
    whole_part = whole + F.when(hundredths >= 100, 1).otherwise(0)
    cents = F.pmod(hundredths, F.lit(100))
    text = F.concat(
        F.when(n < 0, F.lit("-")).otherwise(F.lit("")),
        whole_part.cast("string"),
        F.lit("."),
        F.lpad(cents.cast("string"), 2, "0"),
    )
    return F.when(d > 0, text).when(d == 0, F.lit("0.00"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Floating-point ratio; 0.0 when the denominator is 0."""
    return F.when(
        denominator != 0, numerator.cast(T.DoubleType()) / denominator.cast(T.DoubleType())
    ).otherwise(F.lit(0.0))
