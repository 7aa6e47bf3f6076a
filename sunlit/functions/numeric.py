"""Exact means and rounding.

Means are taken as the exact decimal sum of the stored values, converted to
double and divided by the count.  Values are summed as decimals with 18 places
and room for 10^20, so sums merge exactly across partial aggregates, panes and
micro-batches, in any order.

Rounding to ``n`` decimals works on the exact binary value of the double with
exact halves going to even: 2.675 -> 2.67, 0.125 -> 0.12, 85.05 -> 85.0.
Spark's ``round`` and ``bround`` work on the shortest decimal text and so
disagree on such values; ``format_number`` (Java ``DecimalFormat``, half-even on
the exact value) does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def scaled(col: Column | str) -> Column:
    """The value as an exact decimal (of its shortest text, up to 18 places)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(28,18)")


def unscaled(total: Column | str) -> Column:
    """The decimal sum rounded once to double."""
    c = F.col(total) if isinstance(total, str) else total
    return c.cast("double")


def exact_mean(scaled_sum: Column | str, count: Column | str) -> Column:
    s = F.col(scaled_sum) if isinstance(scaled_sum, str) else scaled_sum
    n = F.col(count) if isinstance(count, str) else count
    return unscaled(s) / n.cast("double")


def round_half_even(col: Column | str, decimals: int) -> Column:
    """Round the exact binary value to ``decimals`` places, halves to even."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(F.format_number(c, decimals), ",", "")
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(text.cast("double"))
