"""Streaming sales aggregations, updated incrementally as export rows arrive.

No watermark is set, so late rows are always counted and duplicates are always dropped, no matter
how late they arrive. Each micro-batch writes only the aggregates it updated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.functions.money import round_to_cents
from tillbook.functions.parsing import parse_month_day_year
from tillbook.plans.sales import export
from tillbook.plans.sales.tables import LINE_COLUMNS
from tillbook.sources.keyed import KeyedTable
from tillbook.streaming.runner import (
    StreamOptions,
    deduplicate_stream,
    read_parquet_stream,
    start,
)


def customer_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table for `start_customer_totals`."""
    return KeyedTable(spark, output_dir, "customer_totals", key=["customer_id"])


def daily_sales_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table for `start_daily_sales`."""
    return KeyedTable(spark, output_dir, "daily_sales", key=["order_date", "region"])


def start_customer_totals(
    spark: SparkSession,
    source: str,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> list[StreamingQuery]:
    """Start a stream that aggregates line count, sales, profit and largest sale per customer."""
    lines_df = read_parquet_stream(spark, source, export.SCHEMA, options).select(
        *LINE_COLUMNS
    )
    totals_df = (
        deduplicate_stream(lines_df, keep=["customer_id", "sales", "profit"])
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_lines"),
            round_to_cents(F.sum("sales")).alias("total_sales"),
            round_to_cents(F.sum("profit")).alias("total_profit"),
            round_to_cents(F.max("sales")).alias("max_sale"),
        )
    )
    writer = _build_upsert_writer(totals_df, customer_totals_table(spark, output_dir))
    return [start(spark, writer, f"{output_dir}/_progress/customer_totals", options)]


def start_daily_sales(
    spark: SparkSession,
    source: str,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> list[StreamingQuery]:
    """Start a stream that aggregates line count, sales and profit by order date and region.

    Rows without a valid order date are appended unchanged to the `quarantine` directory.
    """
    raw_df = read_parquet_stream(spark, source, export.SCHEMA, options)
    order_date = parse_month_day_year(F.col("order_date"))
    valid_df = raw_df.filter(order_date.isNotNull())
    totals_df = (
        deduplicate_stream(valid_df, keep=["order_date", "region", "sales", "profit"])
        .groupBy(order_date.alias("order_date"), "region")
        .agg(
            F.count("*").alias("n_lines"),
            F.coalesce(F.sum("sales"), F.lit(0)).alias("daily_sales"),
            F.coalesce(F.sum("profit"), F.lit(0)).alias("daily_profit"),
        )
    )
    quarantine_writer = raw_df.filter(order_date.isNull()).writeStream.format("parquet")
    writers = {
        "daily_sales": _build_upsert_writer(
            totals_df, daily_sales_table(spark, output_dir)
        ),
        "quarantine": quarantine_writer.option("path", f"{output_dir}/quarantine"),
    }
    return [
        start(spark, writer, f"{output_dir}/_progress/{name}", options)
        for name, writer in writers.items()
    ]


def _build_upsert_writer(totals_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    # Rows hold cumulative totals, not deltas, so replaying a micro-batch is idempotent.
    return totals_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _batch_id: table.upsert(batch_df)
    )
