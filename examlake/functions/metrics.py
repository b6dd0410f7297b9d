"""Score ratios and status labels.

Ratios are computed as double(correct) * 100 / greatest(n, 1): a single
rounding step, so equal fractions tie exactly and bucket edges are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, whole: Column) -> Column:
    """100 * part / max(whole, 1) as a double."""
    return part.cast("double") * 100 / F.greatest(whole.cast("double"), F.lit(1.0))


def per_each(total: Column, count: Column) -> Column:
    """total / count as a double, 0 when count is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double")).otherwise(F.lit(0.0))


def session_status(expire: Column, as_of: int) -> Column:
    """'Not Started' without a session, 'Completed' once it expired
    strictly before as_of, else 'Ongoing' (expire equal to as_of is
    still ongoing)."""
    return (F.when(expire.isNull(), "Not Started")
            .when(expire < F.lit(as_of), "Completed").otherwise("Ongoing"))


def float32_percent_text(part: Column, whole: Column) -> Column:
    """Two-decimal text of 100 * part / max(whole, 1) computed in single
    precision, as report files show it: the quotient and the product are
    each rounded to float, then the value is rounded half-to-even."""
    ratio = (part.cast("float") / F.greatest(whole, F.lit(1)).cast("float")).cast("float")
    value = (ratio * F.lit(100.0).cast("float")).cast("float").cast("double")
    return F.format_string("%.2f", F.bround(value, 2))
