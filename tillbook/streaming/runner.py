"""Shared streaming helpers for reading input, deduplicating, and starting and awaiting queries."""

from collections.abc import Iterator
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillbook.functions.columns import column, hash_columns
from tillbook.session import settings, get_conf_bytes

# Duplicates can arrive at any time, so state is never evicted. RocksDB keeps it off-heap, and
# changelog checkpointing uploads only each micro-batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Execution options for a streaming query. These do not affect its results.

    Attributes:
        interval: Trigger interval, such as "1 minute". If unset, the query processes all
            available data and stops.
        max_batch_bytes: Soft limit on input bytes per micro-batch. Defaults to the session's
            maximum file partition size times its number of shuffle partitions.
        state_partitions: Number of state store partitions, fixed when the query first starts.
            Defaults to the session's number of shuffle partitions.
    """

    interval: str | None = None
    max_batch_bytes: int | None = None
    state_partitions: int | None = None

    def batch_bytes(self, spark: SparkSession) -> int:
        """Return `max_batch_bytes`, or the default derived from the session configuration."""
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partition_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
        return self.max_batch_bytes or n_partitions * partition_bytes


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, options: StreamOptions
) -> DataFrame:
    """Create a streaming DataFrame from Parquet files in a directory or matching a glob pattern."""
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", options.batch_bytes(spark)).parquet(path)


def deduplicate_stream(
    stream_df: DataFrame, keep: list[str] | None = None
) -> DataFrame:
    """Deduplicate a stream on all columns and return the `keep` columns (default: all).

    The state store holds a hash of each distinct row instead of the full row. Spark sends all
    duplicates of a row to one task, so each Arrow batch is deduplicated before the shuffle to
    reduce skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch["_digest"]
            yield batch.take(pc.index_in(pc.unique(digests), digests))

    digest = hash_columns(stream_df.columns).alias("_digest")
    hashed_df = stream_df.select(*map(column, keep or stream_df.columns), digest)
    return (
        hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a streaming query, resuming from `checkpoint_dir` if it contains a checkpoint."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    stream_conf = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_DEFAULTS.items()
    }
    if options.state_partitions:
        stream_conf["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    # A streaming query copies the session configuration when it starts.
    with _START_LOCK, settings(spark, stream_conf):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def await_termination(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
