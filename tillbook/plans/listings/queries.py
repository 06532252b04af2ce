"""Predefined queries over the loaded listings export in `data_dir`. Amounts are returned as doubles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import ordering, profiling
from tillbook.operators.cleaning import drop_duplicate_rows as keep_first_copies
from tillbook.operators.reports import cast_decimals_to_double
from tillbook.plans.listings import cleaning
from tillbook.plans.listings.export import POSITION, read_loaded
from tillbook.sources.csv import write_csv
from tillbook.sources.scratch import scratch_path


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the export."""
    return ordering.head_rows(read_loaded(spark, data_dir), [POSITION])


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five rows of the export."""
    return ordering.tail_rows(read_loaded(spark, data_dir), [POSITION])


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each column."""
    return profiling.column_info(_read_listings(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows before and after filling missing values."""
    return cleaning.count_duplicates(_read_listings(spark, data_dir))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with "Not Available" in its missing cells."""
    return cleaning.fill_missing_values(read_loaded(spark, data_dir), POSITION)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw and parsed rating. Unparseable ratings become 0."""
    raw_rating = F.col("rating")
    rating = cleaning.clean_rating(raw_rating).alias("rating")
    return read_loaded(spark, data_dir).select(
        POSITION, raw_rating.alias("rating_text"), rating
    )


def clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw and parsed price. Unparseable prices become null."""
    listings = read_loaded(spark, data_dir).withColumn(
        "price_text", F.col("final_price")
    )
    parsed_listings = cleaning.parse_prices(listings)
    return cast_decimals_to_double(
        parsed_listings.select(POSITION, "price_text", "final_price")
    )


def seeded_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic pseudo-random quantity from 1 to 5 for each row."""
    quantity = cleaning.generate_quantity(F.col(POSITION)).alias("quantity")
    return read_loaded(spark, data_dir).select(POSITION, quantity)


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's price, generated quantity and total amount (price * quantity)."""
    listings = cleaning.with_amounts(read_loaded(spark, data_dir), POSITION)
    return cast_decimals_to_double(
        listings.select(POSITION, "final_price", "quantity", "total_amount")
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw rows, keeping the first occurrence of each."""
    return keep_first_copies(read_loaded(spark, data_dir), POSITION)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated listings with numeric prices and a total amount."""
    return cast_decimals_to_double(
        cleaning.clean_listings(read_loaded(spark, data_dir), POSITION)
    )


def listing_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, raw price, rating and category of each distinct listing."""
    return cleaning.overview(_read_listings(spark, data_dir))


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct listings rated above 4."""
    return cleaning.top_rated(_read_listings(spark, data_dir))


def listing_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize counts, prices and top ratings of the cleaned listings by category."""
    return cast_decimals_to_double(
        cleaning.summarize_categories(_read_listings(spark, data_dir))
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export to scratch space as CSV and read it back."""
    return write_csv(read_loaded(spark, data_dir), scratch_path(spark, "listings-csv"))


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_loaded(spark, data_dir).drop(POSITION)
