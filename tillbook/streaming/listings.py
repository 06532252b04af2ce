"""Streaming pipeline for cleaning listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.plans.listings import export
from tillbook.plans.listings.cleaning import parse_prices, normalize_listings
from tillbook.streaming.runner import (
    StreamOptions,
    deduplicate_stream,
    read_parquet_stream,
    start,
)


def start_cleaning(
    spark: SparkSession,
    source: str,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> list[StreamingQuery]:
    """Start a stream that appends normalized, deduplicated listings with parsed prices."""
    raw_df = read_parquet_stream(spark, source, export.SCHEMA, options).drop(
        export.POSITION
    )
    cleaned_df = parse_prices(deduplicate_stream(normalize_listings(raw_df)))
    writer = cleaned_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/cleaned"
    )
    return [start(spark, writer, f"{output_dir}/_progress", options)]


def read_cleaned(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the listings that `start_cleaning` has committed so far."""
    return spark.read.parquet(f"{output_dir}/cleaned")
