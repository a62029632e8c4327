"""Date and time helpers. Timestamps are naive UTC, so results ignore the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(timestamp: Column | str) -> Column:
    """Return the date as a yyyymmdd integer key."""
    return (
        F.year(timestamp).cast("long") * 10000
        + F.month(timestamp) * 100
        + F.dayofmonth(timestamp)
    )


def date_key_to_month(key: Column | str) -> Column:
    """Convert a date key to a yyyymm integer."""
    return F.call_function("div", key, F.lit(100))


def date_key_to_day_of_month(key: Column | str) -> Column:
    """Extract the day of the month from a date key."""
    return F.pmod(key, F.lit(100))


def date_key_to_date(key: Column | str) -> Column:
    """Convert a date key to a date."""
    year = F.call_function("div", key, F.lit(10000))
    return F.make_date(
        year, F.pmod(date_key_to_month(key), F.lit(100)), date_key_to_day_of_month(key)
    )


def date_parts(timestamp: Column | str) -> list[Column]:
    """Return named calendar attribute columns. Weekdays run from 1 (Sunday) to 7 (Saturday)."""
    extractors = {
        "day_of_month": F.dayofmonth,
        "day_of_week": F.dayofweek,
        "day_of_year": F.dayofyear,
        "month": F.month,
        "year": F.year,
    }
    return [
        extract(timestamp).cast("long").alias(name)
        for name, extract in extractors.items()
    ]


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.date_sub(F.to_date(timestamp), F.weekday(timestamp))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which uses the session time zone."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601, with six fractional digits unless the fraction is zero."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def utc_literal(timestamp: datetime) -> Column:
    """Build a UTC timestamp literal. A naive datetime is assumed to be in UTC already."""
    naive_utc = timestamp.replace(tzinfo=None) - (timestamp.utcoffset() or timedelta())
    return F.lit(naive_utc.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Return Unix epoch microseconds. Avoids `unix_micros`, which uses the session time zone."""
    elapsed = timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def bucket_index(value: Column, width: int) -> Column:
    """Return an integer's fixed-width bucket index. Exact for negative values too."""
    return F.call_function("div", value - F.pmod(value, F.lit(width)), F.lit(width))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return bucket_index(epoch_micros(timestamp), to_micros(width))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to a later `end`."""
    return (end - start).cast("long")
