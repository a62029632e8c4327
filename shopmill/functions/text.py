"""Column expressions for cleaning text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace in a Java regular expression. Includes tabs and non-breaking spaces.
WHITE_SPACE = r"\p{IsWhite_Space}"

UNKNOWN = "Unknown"


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing whitespace. Spark's built-in `trim` removes plain spaces only."""
    return F.regexp_extract(text, f"(?s)[^{WHITE_SPACE}](?:.*[^{WHITE_SPACE}])?", 0)


def non_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return non_empty(trimmed(text))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def or_unknown(text: Column | str) -> Column:
    """Replace null with `Unknown`."""
    return F.coalesce(text, F.lit(UNKNOWN))


def clean_text(text: Column | str) -> Column:
    """Trim the text and replace null or blank values with `Unknown`."""
    return or_unknown(trim_to_null(text))


def clean_name(text: Column | str) -> Column:
    """Trim the text and replace null with `Unknown`. Unlike `clean_text`, blanks stay empty."""
    return or_unknown(trimmed(text))


def is_known(text: Column | str) -> Column:
    """Return false for a blank or dash (the raw feeds' missing-value markers); null for null."""
    return ~full_match(text, f"{WHITE_SPACE}*+-?{WHITE_SPACE}*+")


def first_non_empty(*texts: Column | str) -> Column:
    """Return the first value that is neither null nor empty, without trimming it."""
    return F.coalesce(*map(non_empty, texts))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the Java regular expression matches the entire string."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def distinct_words(text: Column | str) -> Column:
    """Lowercase ASCII letters, split on whitespace and return the distinct words."""
    return F.array_remove(
        F.array_distinct(F.split(ascii_lower(text), f"{WHITE_SPACE}+")), ""
    )
