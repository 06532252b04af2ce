"""Streaming pipeline for placing order batches."""

import re
from collections.abc import Iterator
from dataclasses import replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.plans.shop.batches import OrderBatches
from tillbook.plans.shop.order_book import OrderBook
from tillbook.plans.shop.tables import (
    ORDER_ITEMS,
    ORDERS,
    Shop,
    pending_name,
    pending_schema,
)
from tillbook.streaming.runner import StreamOptions, read_parquet_stream, start

_SPECS = (ORDERS, ORDER_ITEMS)
_TABLE_NAMES = [pending_name(spec) for spec in _SPECS]

# Glob pattern and merged schema covering both tables in a delivery.
_TABLES_GLOB = f"{{{','.join(_TABLE_NAMES)}}}.parquet"
_SCHEMA = StructType(
    list({f.name: f for spec in _SPECS for f in pending_schema(spec)}.values())
)

_DELIVERY_PATH_PATTERN = rf"(.*)/({'|'.join(_TABLE_NAMES)})\.parquet"


def start_order_placement(
    initial_shop: Shop,
    deliveries_glob: str,
    book_dir: str,
    run_date: date | None = None,
    options: StreamOptions = StreamOptions(),
) -> list[StreamingQuery]:
    """Start a stream that places each delivery's batches in the order book at `book_dir`.

    A delivery is a directory containing the `new_orders` and `new_order_items` tables. It must
    hold complete batches, newer than those of earlier deliveries, and appear atomically (e.g. via
    a rename).

    Spark would split a backlog by file, separating orders from their items, so the stream is used
    only to discover new deliveries. They are processed in batch order, with whole deliveries
    grouped into commits up to the byte limit in `options`.

    Args:
        deliveries_glob: Glob pattern for the delivery directories, such as "inbox/*".
    """
    spark = initial_shop.orders.sparkSession
    max_commit_bytes = options.batch_bytes(spark)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        for folders in _group_deliveries_by_commit(batch_df, max_commit_bytes):
            OrderBook.open(initial_shop, book_dir).place(
                _read_deliveries(spark, folders), run_date
            )

    unlimited_options = replace(options, max_batch_bytes=2**62)
    stream_df = read_parquet_stream(
        spark, f"{deliveries_glob}/{_TABLES_GLOB}", _SCHEMA, unlimited_options
    )
    writer = stream_df.select(
        "batch_id", "_metadata.file_path", "_metadata.file_size"
    ).writeStream
    return [
        start(
            spark, writer.foreachBatch(process_batch), f"{book_dir}/_progress", options
        )
    ]


def _group_deliveries_by_commit(
    batch_df: DataFrame, max_commit_bytes: int
) -> Iterator[list[str]]:
    """Yield the delivery directories for each commit.

    Collecting them is safe because Spark already holds the full file list on the driver.
    """
    deliveries_df = (
        batch_df.groupBy("file_path", "file_size")
        .agg(F.min("batch_id").alias("first"))
        .groupBy(_extract_path_part(F.col("file_path"), 1).alias("folder"))
        .agg(
            F.coalesce(F.min("first"), F.lit(0)).alias("first"),
            F.sum("file_size").alias("size"),
        )
    )
    folders, n_bytes = [], 0
    for _, folder, size in sorted(
        deliveries_df.select("first", "folder", "size").collect()
    ):
        if folders and n_bytes + size > max_commit_bytes:
            yield folders
            folders, n_bytes = [], 0
        folders.append(unquote(folder))
        n_bytes += size
    if folders:
        yield folders


def _read_deliveries(spark: SparkSession, folders: list[str]) -> OrderBatches:
    escaped_folders = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) for folder in folders
    ]
    df = spark.read.schema(_SCHEMA).parquet(
        *(f"{folder}/{_TABLES_GLOB}" for folder in escaped_folders)
    )
    table_name = _extract_path_part(F.col("_metadata.file_path"), 2)
    return OrderBatches(
        *(
            df.filter(table_name == pending_name(s)).select(*pending_schema(s).names)
            for s in _SPECS
        )
    )


def _extract_path_part(path: Column, group_index: int) -> Column:
    return F.regexp_extract(path, _DELIVERY_PATH_PATTERN, group_index)
