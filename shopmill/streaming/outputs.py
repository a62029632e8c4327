"""Exactly-once sinks. Each job's location contains a `table` and a `checkpoint` directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopmill.session import session_settings
from shopmill.sources.keyed_table import KeyedTable

# The running query's id, which is stable across restarts from the same checkpoint.
_QUERY_ID_KEY = "sql.streaming.queryId"

# State never expires, so use RocksDB rather than the heap unless the session sets its own provider.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONFIG = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and a reader for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Output:
    """A streaming sink. A query restarted on the same location resumes from its checkpoint.

    A micro-batch is triggered every `interval`, such as "1 minute". Without an interval, the query
    processes all available data and stops.
    """

    location: str
    interval: str | None = None

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> StreamingTable:
        """Append the stream's rows to a Parquet table."""
        writer = df.writeStream.format("parquet").option("path", self._table_folder)
        query = self._start(df.sparkSession, writer.partitionBy(*partition_by))
        reader = df.sparkSession.read.schema(df.schema)
        return StreamingTable(query, lambda: reader.parquet(self._table_folder))

    def upsert(
        self,
        updates: DataFrame,
        schema: str,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingTable:
        """Upsert each micro-batch's updated rows into a keyed table."""
        return self.merge(
            updates, schema, keys, lambda batch_df, read_stored: transform(batch_df)
        )

    def merge(
        self,
        updates: DataFrame,
        schema: str,
        keys: Sequence[str],
        transform: Callable[[DataFrame, Callable[..., DataFrame]], DataFrame],
    ) -> StreamingTable:
        """Like `upsert`, but `transform` can also read the table as it was before the batch."""

        def get_target_table(df: DataFrame) -> KeyedTable:
            return KeyedTable(df.sparkSession, self._table_folder, schema, keys)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table = get_target_table(batch_df)
            table.claim(
                batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_KEY)
            )
            table.upsert(transform(batch_df, partial(table.read, batch_id)), batch_id)

        writer = updates.writeStream.outputMode("update").foreachBatch(upsert_batch)
        return StreamingTable(
            self._start(updates.sparkSession, writer), get_target_table(updates).read
        )

    @property
    def _table_folder(self) -> str:
        return f"{self.location}/table"

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query copies the session config at startup, so a temporary override is enough.
        with session_settings(
            spark,
            (
                {}
                if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
                else _ROCKSDB_STATE_CONFIG
            ),
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.location}/checkpoint"
            )
