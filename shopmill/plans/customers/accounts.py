"""Account email history, cohort retention and customer identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmill.event_types import PAID_ORDER
from shopmill.functions.dates import bucket_index, time_bucket, week_start
from shopmill.functions.numbers import as_integer
from shopmill.functions.text import ascii_lower, trim_to_null
from shopmill.operators.columns import with_column_no_pushdown
from shopmill.operators.components import connected_components
from shopmill.operators.joins import lookup_join
from shopmill.operators.timeline import (
    SLOT_WIDTH,
    RunningAggregate,
    with_running_aggregates,
)
from shopmill.sources.scratch import materialise

_EVENTS_PER_SLOT = 1_000_000


def filter_account_events(events: DataFrame) -> DataFrame:
    """Filter to events from signed-in accounts and add the account id as `user_key`."""
    signed_in = events.filter(F.col("user_id_db") != "")
    keyed = with_column_no_pushdown(signed_in, "user_key", as_integer("user_id_db"))
    return keyed.filter(F.isnotnull("user_key"))


def build_email_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 email history per account. Reverting to an old address adds a version."""
    boundaries = materialise(_find_version_boundaries(events))
    # Each boundary after an account's first closes the version opened by the previous boundary.
    with_previous = with_running_aggregates(
        boundaries,
        ["user_key"],
        bucket_index(F.col("events_before"), _EVENTS_PER_SLOT),
        ["events_before"],
        opening=RunningAggregate(
            F.max, F.struct("events_before", "time_stamp", "email_address")
        ),
        version=RunningAggregate(F.sum, F.lit(1)),
    )
    return with_previous.filter(F.isnotnull("opening")).select(
        "user_key",
        "version",
        "opening.email_address",
        F.col("opening.time_stamp").alias("valid_from"),
        F.col("time_stamp").alias("valid_to"),
        F.isnull("time_stamp").alias("is_current"),
        (F.col("events_before") - F.col("opening.events_before")).alias("event_count"),
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention, with cohorts by week of first event."""
    user_weeks = (
        filter_account_events(events.filter(F.isnotnull("time_stamp")))
        .groupBy("user_key", week_start("time_stamp").alias("week"))
        .agg(F.bool_or(F.col("collection") == PAID_ORDER).alias("bought"))
    )
    # In both windows, each partition holds at most one row per calendar week.
    cohorts = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_key"))
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("long").alias("week_offset")
    )
    activity = cohorts.groupBy("cohort_week", week_offset).agg(
        F.count("*").alias("active_users"), F.count_if("bought").alias("buying_users")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return activity.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        "active_users",
        "buying_users",
        (F.col("active_users") / cohort_size).alias("retention"),
    )


def resolve_identities(events: DataFrame) -> DataFrame:
    """Group accounts into customers using connected components over shared email addresses.

    Each account is linked only to the minimum `user_key` for an address, so that the number of
    edges grows linearly rather than quadratically with the accounts that share it.
    """
    raw_emails = filter_account_events(
        events.select("user_id_db", "email_address").distinct()
    )
    address = ascii_lower(trim_to_null("email_address")).alias("address")
    user_emails = materialise(raw_emails.select("user_key", address).distinct())
    owners = (
        user_emails.dropna().groupBy("address").agg(F.min("user_key").alias("owner"))
    )
    edges = lookup_join(user_emails, owners, ["address"], "inner").select(
        "user_key", "owner"
    )
    components = connected_components(edges).toDF("user_key", "root")

    users = user_emails.select("user_key", F.lit(0).alias("owned"))
    users = (
        users.union(owners.select("owner", F.lit(1))).groupBy("user_key").sum("owned")
    )
    members = users.join(components, "user_key", "left").withColumn(
        "group_key", F.coalesce("root", "user_key")
    )
    group_stats = members.groupBy("group_key").agg(
        F.count("*").alias("group_users"), F.sum("sum(owned)").alias("group_addresses")
    )
    return lookup_join(
        members.select("user_key", "group_key"), group_stats, ["group_key"]
    )


def _find_version_boundaries(events: DataFrame) -> DataFrame:
    """Return each account's email change events, plus a final sentinel with a null timestamp."""
    email_events = (
        filter_account_events(events)
        .select(
            "user_key",
            "time_stamp",
            "_id",
            trim_to_null("email_address").alias("email_address"),
        )
        .dropna()
        .distinct()
    )
    with_previous = with_running_aggregates(
        email_events,
        ["user_key"],
        time_bucket(F.col("time_stamp"), SLOT_WIDTH),
        ["time_stamp", "_id"],
        previous=RunningAggregate(
            F.max, F.struct("time_stamp", "_id", "email_address")
        ),
        events_before=RunningAggregate(F.sum, F.lit(1)),
    )
    changes = with_previous.filter(
        ~F.equal_null("previous.email_address", "email_address")
    ).select("user_key", "events_before", "time_stamp", "email_address")
    sentinels = email_events.groupBy("user_key").agg(
        F.count("*").alias("events_before")
    )
    return changes.fillna(0).unionByName(sentinels, allowMissingColumns=True)
