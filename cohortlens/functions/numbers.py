"""Numeric rounding and text formatting expressions used by reports.

Report figures follow the rounding a pandas/Python front end shows: half to even on the
double value after scaling (``rint(x * 10^d) / 10^d``). Money text is rounded from the
exact binary value of the double, halves to even (Java ``DecimalFormat`` does this).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, half to even on ``c * 10^digits``."""
    scale = float(10 ** digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def fixed_text(c: Column, digits: int, grouping: bool = False) -> Column:
    """Fixed-point text of a double with ``digits`` decimals, correctly rounded, halves to even.

    ``format_number`` always inserts thousands separators; they are removed unless
    ``grouping`` is asked for.
    """
    text = F.format_number(c.cast("double"), digits)
    return text if grouping else F.regexp_replace(text, ",", "")


def shortest_text(c: Column) -> Column:
    """Shortest decimal text that reads back as the same double, at least one decimal place."""
    return c.cast("double").cast("string")


def money_short(c: Column) -> Column:
    """Short money label: '£14.5M', '£820K' or '£512'; a minus sign follows the '£'."""
    x = c.cast("double")
    return (
        F.when(F.abs(x) >= 1_000_000, F.concat(F.lit("£"), fixed_text(x / 1_000_000, 1), F.lit("M")))
        .when(F.abs(x) >= 1_000, F.concat(F.lit("£"), fixed_text(x / 1_000, 0), F.lit("K")))
        .otherwise(F.concat(F.lit("£"), fixed_text(x, 0, grouping=True)))
    )


def grouped_int_text(c: Column) -> Column:
    """Whole number with comma thousands separators ('1,234')."""
    return F.format_number(c.cast("long"), 0)


def money_sum(c: Column) -> Column:
    """Sum of money held as doubles, added exactly in decimal and returned as a double.

    The values come from 3-decimal amounts, so the decimal sum is exact and the same in
    any order: totals are identical from run to run and across partitionings.
    """
    return F.sum(c.cast("decimal(38,6)")).cast("double")
