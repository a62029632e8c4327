"""The date, location, product and user dimensions."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.functions.dates import date_key, date_parts
from shopmill.functions.keys import MISSING_KEY, integer_key, surrogate_key
from shopmill.functions.text import clean_name, clean_text, is_known, trimmed
from shopmill.operators.keyed import drop_conflicting_keys
from shopmill.plans.warehouse.rules import DEFAULT_RULES, Rules

_LOCATION_FIELDS = ("city", "region", "country_short", "country_long")


def filter_dated_events(events: DataFrame) -> DataFrame:
    """Keep events with a timestamp. Placeholders were already converted to null at ingestion."""
    return events.filter(F.isnotnull("time_stamp"))


def dim_date(events: DataFrame) -> DataFrame:
    """Return one row per event date. `date` is the day of the month, as the dashboards expect."""
    dates = (
        filter_dated_events(events)
        .select(F.to_date("time_stamp").alias("day"))
        .distinct()
    )
    return dates.select(*get_date_columns())


def get_date_columns() -> list[Column]:
    """Return the date dimension columns derived from the `day` column."""
    day_of_month = F.dayofmonth("day").cast("long")
    return [
        date_key("day").alias("date_key"),
        day_of_month.alias("date"),
        *date_parts("day"),
    ]


def is_valid_location() -> Column:
    """Return a predicate matching IP table rows with a known city, region and country."""
    return reduce(operator.and_, map(is_known, _LOCATION_FIELDS))


def get_location_columns(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return expressions for the IP table's trimmed location names and their `location_key`."""
    location_key = surrogate_key(
        "country_long", "city", "region", separator=rules.key_separator
    )
    name_columns = {
        field: trimmed(field) for field in ("country_short", "region", "city")
    }
    return name_columns | {
        "country_name": trimmed("country_long"),
        "location_key": location_key,
    }


def get_valid_locations(
    ip_locations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the valid IP table rows with trimmed names and a `location_key`."""
    columns = get_location_columns(rules)
    columns["country_long"] = columns.pop("country_name")
    cleaned = ip_locations.filter(is_valid_location()).withColumns(columns)
    return cleaned.withColumnRenamed("country_long", "country_name")


def dim_ip_location(ip_locations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per valid location. Rows that differ only in `country_short` share a key."""
    raw_locations = ip_locations.select(*_LOCATION_FIELDS).distinct()
    columns = ["location_key", "city", "region", "country_short", "country_name"]
    return get_valid_locations(raw_locations, rules).select(*columns).distinct()


def dim_products(raw_products: DataFrame) -> DataFrame:
    """Clean and deduplicate the catalog rows. Different versions of a product share its key."""
    return raw_products.select(*get_product_columns()).distinct()


def get_product_columns() -> list[Column]:
    """Return the product dimension columns derived from the raw catalog."""
    return [
        F.coalesce("product_id", F.lit(MISSING_KEY)).alias("product_key"),
        clean_name("name").alias("product_name"),
        clean_text("category_name").alias("category_name"),
        clean_text("collection").alias("collection_name"),
        clean_text("product_type").alias("product_type"),
        clean_text("gender").alias("product_gender"),
    ]


def get_user_columns() -> dict[str, Column]:
    """Return expressions for an event's `user_key` and cleaned email address."""
    return {
        "user_key": integer_key("user_id_db"),
        "email_address": clean_text("email_address"),
    }


def get_identified_events(events: DataFrame) -> DataFrame:
    """Keep events with a user ID or email address, add `user_key` and clean the email."""
    identified = events.filter("user_id_db IS NOT NULL OR email_address IS NOT NULL")
    return identified.withColumns(get_user_columns())


def get_user_emails(events: DataFrame) -> DataFrame:
    """Return the distinct `(user_key, email_address)` pairs. Guests share the key -1."""
    raw_users = events.select("user_id_db", "email_address").distinct()
    return (
        get_identified_events(raw_users).select("user_key", "email_address").distinct()
    )


def dim_user(events: DataFrame) -> DataFrame:
    """Keep only users with exactly one distinct email address. `Unknown` counts as an address."""
    return drop_conflicting_keys(get_user_emails(events), ["user_key"])
