"""Parse numbers from string columns.

Each parser validates the format before casting, because Spark's casts accept more than plain
numbers (`12d`, `NaN`) and a failed `try_cast` costs a Java exception per row.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmill.functions.text import WHITE_SPACE, full_match, non_empty

_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_GROUPED_DIGITS = r"-?[0-9]++(?:[.,][0-9]++)*+"
_GROUPING_SEPARATOR = r"[.,](?![0-9]{1,2}\z)"


def as_integer(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a long; null for anything else, such as `7.0`."""
    return _trim_if_matches(text, _INTEGER).try_cast("long")


def as_number(text: Column | str) -> Column:
    """Parse a finite decimal number with an optional exponent; null for anything else."""
    return _finite_or_null(_trim_if_matches(text, _NUMBER).try_cast("double"))


def as_local_number(text: Column | str) -> Column:
    """Parse a locale-formatted number, such as `1,234.50`, `1.234,50`, `1 234,50` or `1'234.50`.

    Plain numbers are parsed by `as_number`. Otherwise the last period or comma is the decimal
    separator if one or two digits follow it, and all others are thousands separators.
    """
    stripped = F.regexp_replace(text, f"['{WHITE_SPACE}]", "")
    normalised = F.replace(
        F.regexp_replace(stripped, _GROUPING_SEPARATOR, ""), F.lit(","), F.lit(".")
    )
    local_number = F.when(
        full_match(stripped, _GROUPED_DIGITS), normalised.try_cast("double")
    )
    return F.coalesce(as_number(text), _finite_or_null(local_number))


def to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places for ranking.

    The inner rounding removes floating-point error caused by summation order, so that equal
    totals tie regardless of partitioning.
    """
    return F.round(F.round(amount, 7), 2)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def _trim_if_matches(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches the pattern, otherwise null."""
    return non_empty(
        F.regexp_extract(text, rf"\A{WHITE_SPACE}*+({pattern}){WHITE_SPACE}*+\z", 1)
    )


def _finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number) <= sys.float_info.max, number)
