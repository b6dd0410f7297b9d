"""Text rules: slugs, email checks, whitespace and display dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid email: local part of letters, digits or ._%+- ; "@" ; a domain of
# letters, digits, dots or hyphens ; "." ; two or more letters.  Anchored
# with \z because Java's "$" also matches before a final line break.
EMAIL_PATTERN = r"^[a-z0-9._%+\-]+@[a-z0-9.\-]+\.[a-z]{2,}\z"

# Unicode whitespace at either end of a string (Spark's trim strips only spaces).
_OUTER_SPACE = r"(?U)^\s+|\s+\z"

# Spellings accepted as booleans in question files, as the original parser
# does: 1 t T TRUE true True, and 0 f F FALSE false False.
TRUE_SPELLINGS = ["1", "t", "T", "TRUE", "true", "True"]
FALSE_SPELLINGS = ["0", "f", "F", "FALSE", "false", "False"]


def slug(col: Column) -> Column:
    """Each run of characters other than ASCII letters and digits becomes
    one hyphen, hyphens at either end are removed, then the text is
    lower-cased.  'C++ & Data_Structures' gives 'c-data-structures'."""
    return F.lower(F.regexp_replace(F.regexp_replace(col, r"[^A-Za-z0-9]+", "-"), r"^-+|-+$", ""))


def strip_space(col: Column) -> Column:
    """Remove Unicode whitespace from both ends."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def is_valid_email(col: Column) -> Column:
    """True when the (already lower-cased) address matches EMAIL_PATTERN."""
    return F.coalesce(col.rlike(EMAIL_PATTERN), F.lit(False))


def parse_flag(col: Column) -> Column:
    """Boolean from one of the twelve accepted spellings, else null."""
    return (F.when(col.isin(TRUE_SPELLINGS), F.lit(True))
            .when(col.isin(FALSE_SPELLINGS), F.lit(False)))


def is_integer_text(col: Column) -> Column:
    """An optionally signed run of decimal digits, nothing else."""
    return F.coalesce(col.rlike(r"^[+-]?[0-9]+\z"), F.lit(False))


def ordinal_day(day: Column) -> Column:
    """1 -> '1st', 2 -> '2nd', 11 -> '11th', 23 -> '23rd'."""
    suffix = (F.when((day % 100).between(11, 13), "th")
              .when(day % 10 == 1, "st").when(day % 10 == 2, "nd").when(day % 10 == 3, "rd")
              .otherwise("th"))
    return F.concat(day.cast("string"), suffix)


def display_time(epoch: Column, zone: str = "Asia/Kolkata", zone_label: str = "IST") -> Column:
    """Epoch seconds as '2nd Jan 2024, 03:04 PM (IST)' in the given zone."""
    local = F.from_utc_timestamp(F.timestamp_seconds(epoch), zone)
    return F.concat(ordinal_day(F.dayofmonth(local)), F.lit(" "),
                    F.date_format(local, "MMM yyyy, hh:mm a"), F.lit(f" ({zone_label})"))
