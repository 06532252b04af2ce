"""Cleaning transformations for any listings table with `final_price` and `rating` columns.

The order of the steps determines what counts as a duplicate. Missing values and ratings are
normalized first, so listings that differ only by a missing, unparseable or zero rating are
deduplicated. Prices are parsed last, so listings that differ only in price formatting are kept.

The optional `position` parameter names a column holding each row's position in the export. It is
excluded from null filling and duplicate comparison.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import (
    column,
    hash_columns,
    serialize_row,
    seeded_integer,
)
from tillbook.functions.money import line_amount, mean
from tillbook.functions.parsing import parse_amount, parse_double
from tillbook.operators.cleaning import drop_duplicate_rows, fill_missing

# The placeholder for missing values, and the formatting characters to strip from prices.
NOT_AVAILABLE = "Not Available"
PRICE_SYMBOLS = '₹,"'

TOP_RATING_THRESHOLD = 4
SEED = 42


def clean_price(raw_price: Column, symbols: str = PRICE_SYMBOLS) -> Column:
    """Strip `symbols` and parse the price to two decimal places, returning null if unparseable."""
    return parse_amount(F.translate(raw_price.cast("string"), symbols, ""), scale=2)


def clean_rating(raw_rating: Column) -> Column:
    """Parse the rating as a double, defaulting to 0 if it is missing or unparseable."""
    return parse_double(raw_rating.cast("string"), default=0)


def generate_quantity(key: Column, seed: int = SEED) -> Column:
    """Generate a synthetic quantity from 1 to 5, since exports have none. Deterministic per key."""
    return seeded_integer(key, low=1, high=5, seed=seed)


def fill_missing_values(listings: DataFrame, position: str | None = None) -> DataFrame:
    """Fill missing values with `NOT_AVAILABLE`, which casts all listing columns to string."""
    return fill_missing(
        listings, NOT_AVAILABLE, [c for c in listings.columns if c != position]
    )


def normalize_listings(listings: DataFrame, position: str | None = None) -> DataFrame:
    """Fill missing values and parse the rating as a number."""
    return fill_missing_values(listings, position).withColumn(
        "rating", clean_rating(F.col("rating"))
    )


def parse_prices(listings: DataFrame) -> DataFrame:
    """Parse final_price as a number."""
    return listings.withColumn("final_price", clean_price(F.col("final_price")))


def with_amounts(
    listings: DataFrame, position: str | None = None, seed: int = SEED
) -> DataFrame:
    """Parse prices, and add a synthetic quantity and the resulting total_amount."""
    key = column(position) if position else serialize_row(listings.columns)
    priced = parse_prices(listings.withColumn("quantity", generate_quantity(key, seed)))
    return priced.withColumn(
        "total_amount", line_amount(F.col("final_price"), F.col("quantity"))
    )


def clean_listings(
    listings: DataFrame, position: str | None = None, seed: int = SEED
) -> DataFrame:
    """Normalize and deduplicate listings (keeping the first), then parse prices and add amounts."""
    deduplicated = drop_duplicate_rows(normalize_listings(listings, position), position)
    return with_amounts(deduplicated, position, seed)


def top_rated(
    listings: DataFrame, threshold: float = TOP_RATING_THRESHOLD
) -> DataFrame:
    """Return the distinct normalized listings rated strictly above `threshold`."""
    return drop_duplicate_rows(
        normalize_listings(listings).filter(F.col("rating") > threshold)
    )


def count_duplicates(listings: DataFrame) -> DataFrame:
    """Count duplicates before (n_raw_duplicates) and after (n_duplicates) normalization.

    Returns a single row. First occurrences are not counted.
    """
    row_hash = hash_columns(listings.columns)
    normalized = normalize_listings(
        listings.withColumn("_as_sent", row_hash), position="_as_sent"
    )
    variants = normalized.groupBy(row_hash.alias("_repaired"), "_as_sent").count()
    n_rows = F.coalesce(F.sum("count"), F.lit(0))
    return variants.agg(
        (n_rows - F.count("*")).alias("n_raw_duplicates"),
        (n_rows - F.count_distinct("_repaired")).alias("n_duplicates"),
    )


def overview(
    listings: DataFrame,
    columns: Sequence[str] = ("title", "final_price", "rating", "category"),
) -> DataFrame:
    """Return the selected columns of each distinct normalized listing.

    The other columns are needed only for deduplication, so a row hash is shuffled in their place.
    """
    row_hash = hash_columns(listings.columns).alias("_identity")
    return (
        normalize_listings(listings)
        .select(*map(column, columns), row_hash)
        .distinct()
        .drop("_identity")
    )


def summarize_categories(listings: DataFrame) -> DataFrame:
    """Return counts and price statistics for the cleaned listings in each category."""
    return (
        parse_prices(overview(listings, ["category", "final_price", "rating"]))
        .groupBy("category")
        .agg(
            F.count("*").alias("n_listings"),
            F.count("final_price").alias("n_priced"),
            F.count_if(F.col("rating") > TOP_RATING_THRESHOLD).alias("n_top_rated"),
            mean("final_price").alias("avg_price"),
            F.min("final_price").alias("cheapest"),
            F.max("final_price").alias("most_expensive"),
        )
    )
