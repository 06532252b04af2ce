"""Schema and readers for the product listing export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillbook.functions.parsing import parse_bigint
from tillbook.operators.cleaning import parse_columns
from tillbook.sources.csv import CsvScan, scan_csv
from tillbook.sources.tables import TableFolder

TABLE = "listings_raw"

# The header line of the export's CSV files.
HEADER = (
    "sku",
    "title",
    "description",
    "final_price",
    "rating",
    "review_count",
    "category",
)

# Metadata column holding a loaded row's position in the export. Not part of the listing data.
POSITION = "line_no"

SCHEMA = StructType(
    [
        StructField(
            name, LongType() if name in (POSITION, "review_count") else StringType()
        )
        for name in (POSITION, *HEADER)
    ]
)


def read_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export from the table already loaded in `data_dir`."""
    return TableFolder(spark, data_dir).read(TABLE, SCHEMA)


def scan_text(spark: SparkSession, csv_dir: str) -> CsvScan:
    """Scan the export's CSV files with all columns as strings."""
    return scan_csv(spark, csv_dir, HEADER)


def scan_files(spark: SparkSession, csv_dir: str) -> CsvScan:
    """Scan the export's CSV files with review_count as bigint and all other columns as strings."""
    scan = scan_text(spark, csv_dir)
    return scan._replace(rows=parse_columns(scan.rows, {"review_count": parse_bigint}))
