"""Deduplicated event archive, partitioned by date and event type bucket for partition pruning."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmill.functions.numbers import sum_or_zero
from shopmill.session import get_shuffle_partitions
from shopmill.sources.files import write_table
from shopmill.sources.schemas import RAW_SCHEMAS
from shopmill.sources.scratch import materialise

# Event types are hash-bucketed because a partition directory name cannot distinguish an empty
# string from null, and because each misspelt type would otherwise get its own partition.
TYPE_BUCKETS = 16

# Fewer rows per task would produce small files; more would make the task's sort spill.
MIN_TASK_ROWS, MAX_TASK_ROWS = 10_000, 500_000

# Ids with more rows than this are deduplicated up front to avoid skewing a single task.
HOT_ID_THRESHOLD = 1_000

_PARTITION_COLUMNS = ("event_date", "type_bucket")


@dataclass(frozen=True)
class EventArchive:
    """A Parquet table of events, partitioned by date and then by event type bucket."""

    spark: SparkSession
    location: str

    def replace(self, events: DataFrame) -> DataFrame:
        """Overwrite the archive with events deduplicated by `_id`. Safe to rerun if interrupted.

        Events with a null id cannot be identified as duplicates, so all are kept. Returns the input
        row `count`, including duplicates, for each `group` of date and event type.
        """
        input_counts, outlier_ids = _profile_events(events)
        bucketed = _deduplicate_listed_ids(events, outlier_ids).withColumns(
            {
                "event_date": F.to_date("time_stamp"),
                "type_bucket": _type_bucket(F.col("collection")),
            }
        )
        # Duplicates share a partition and task, so dedup and the write reuse one shuffle and sort.
        dedup_window = Window.partitionBy(
            *_PARTITION_COLUMNS, "collection", "_id", "_task"
        ).orderBy(F.lit(0))
        numbered = _assign_write_tasks(bucketed, input_counts).withColumn(
            "_copy", F.row_number().over(dedup_window)
        )
        deduplicated = numbered.filter("_copy = 1 OR _id IS NULL").select(
            bucketed.columns
        )
        sorted_events = deduplicated.sortWithinPartitions(
            *_PARTITION_COLUMNS, "collection"
        )
        write_table(sorted_events, self.location, partition_by=_PARTITION_COLUMNS)
        return input_counts

    def read(
        self, event_date: date | None = None, event_type: str | None = None
    ) -> DataFrame:
        """Read archived events, optionally filtered by date or type with partition pruning."""
        schema = f"{RAW_SCHEMAS['shop_events']}, event_date date, type_bucket int"
        events = self.spark.read.schema(schema).parquet(self.location)
        if event_date is not None:
            events = events.filter(F.col("event_date") == event_date)
        if event_type is not None:
            in_bucket = F.col("type_bucket") == _type_bucket(F.lit(event_type))
            events = events.filter(in_bucket & (F.col("collection") == event_type))
        return events.drop(*_PARTITION_COLUMNS)


def reconcile_archive(input_counts: DataFrame, archived_events: DataFrame) -> DataFrame:
    """Report the event count, duplicates dropped, id range and cart item count per date and type.

    `input_counts` is the result of `EventArchive.replace`.
    """
    archive_stats = archived_events.groupBy(_group_key()).agg(
        F.count("*").alias("event_count"),
        F.min("_id").alias("first_id"),
        F.max("_id").alias("last_id"),
        sum_or_zero(F.array_size("cart_products")).alias("cart_items"),
    )
    duplicate_count = (F.col("count") - F.col("event_count")).alias("copies_dropped")
    joined = archive_stats.join(input_counts, "group")
    return joined.select(
        "group.*", "event_count", duplicate_count, "first_id", "last_id", "cart_items"
    )


def _profile_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the row `count` per `group` and the `id_hash` of each outlier id.

    An id is an outlier if it is a hot key, or if its rows differ in date or type. Only three
    columns are scanned.
    """
    keys = events.select(
        _group_key(), _id_hash(), F.xxhash64(_group_key()).alias("group_hash")
    )
    counts = keys.groupingSets([["group"], ["id_hash"]], "group", "id_hash").agg(
        F.count("*").alias("count"),
        (F.min("group_hash") != F.max("group_hash")).alias("differs"),
    )
    is_outlier = F.isnotnull("id_hash") & (
        F.col("differs") | (F.col("count") > HOT_ID_THRESHOLD)
    )
    profile = materialise(counts.filter(F.isnotnull("group") | is_outlier))
    return profile.select("group", "count").dropna(), profile.select("id_hash").dropna()


def _deduplicate_listed_ids(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate by `_id` only the events whose `id_hash` is in `ids`; keep all other rows."""
    if ids.isEmpty():
        return events
    join_condition = _id_hash() == F.col("id_hash")
    deduplicated = events.join(ids, join_condition, "left_semi").dropDuplicates(["_id"])
    return events.join(ids, join_condition, "left_anti").unionByName(deduplicated)


def _assign_write_tasks(events: DataFrame, input_counts: DataFrame) -> DataFrame:
    """Split the ordered table partitions into evenly sized write tasks, numbered in `_task`.

    Large partitions are split by id across many tasks, and small ones share a task. Range
    partitioning would do the same, but needs an extra scan of all events for sampling.
    """
    (total_rows,) = input_counts.agg(sum_or_zero("count")).first()
    target_rows = total_rows // get_shuffle_partitions(events.sparkSession) + 1
    rows_per_task = min(max(target_rows, MIN_TASK_ROWS), MAX_TASK_ROWS)

    partition_key = F.struct(
        "group.event_date", _type_bucket(F.col("group.collection")).alias("type_bucket")
    )
    partition_sizes = input_counts.groupBy(partition_key.alias("folder")).agg(
        F.sum("count").alias("rows")
    )
    offsets = partition_sizes.withColumn(
        "start", F.sum("rows").over(Window.orderBy("folder")) - F.col("rows")
    )
    # Safe to broadcast: there are at most `TYPE_BUCKETS` partitions per day at any event volume.
    with_offsets = events.join(
        F.broadcast(offsets), F.struct(*_PARTITION_COLUMNS) == F.col("folder"), "left"
    )

    row_hash = F.coalesce(_id_hash(), F.xxhash64("time_stamp", F.spark_partition_id()))
    position = F.col("start") + F.pmod(row_hash, F.col("rows"))
    with_task_ids = with_offsets.select(
        *events.columns, (position / rows_per_task).cast("int").alias("_task")
    )
    return with_task_ids.repartitionById(total_rows // rows_per_task + 1, "_task")


def _group_key() -> Column:
    return F.struct(F.to_date("time_stamp").alias("event_date"), "collection").alias(
        "group"
    )


def _id_hash() -> Column:
    return F.when(F.isnotnull("_id"), F.xxhash64("_id")).alias("id_hash")


def _type_bucket(event_type: Column) -> Column:
    return F.pmod(F.hash(event_type), F.lit(TYPE_BUCKETS))
