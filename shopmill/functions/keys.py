"""Key expressions for the star schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmill.functions.numbers import as_integer
from shopmill.functions.text import or_empty, trimmed

MISSING_KEY = -1


def integer_key(text: Column | str) -> Column:
    """Parse an id as an integer key, or return -1 if it is missing or invalid."""
    return F.coalesce(as_integer(text), F.lit(MISSING_KEY))


def surrogate_key(*parts: Column | str, separator: str = "") -> Column:
    """Hash the trimmed, concatenated parts into a 64-bit surrogate key, treating null as empty.

    The key is the first half of the MD5 digest as a signed integer, so it is deterministic and
    any SQL engine can recompute it.
    """
    natural_key = F.concat_ws(separator, *(or_empty(trimmed(part)) for part in parts))
    return F.conv(F.substring(F.md5(natural_key), 1, 16), 16, -10).cast("long")
