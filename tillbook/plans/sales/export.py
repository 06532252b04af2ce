"""Schema and readers for the denormalized sales export, which has one row per order line."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from tillbook.functions.parsing import parse_amount, parse_bigint, parse_quantity
from tillbook.operators.cleaning import parse_columns, rename_columns, snake_case
from tillbook.sources.csv import CsvScan, scan_csv
from tillbook.sources.tables import TableFolder

TABLE = "sales_raw"

# Encoding and expected columns of the export's CSV files. Files may contain additional columns.
ENCODING = "windows-1252"
HEADER = (
    "Row ID",
    "Order ID",
    "Order Date",
    "Ship Date",
    "Ship Mode",
    "Customer ID",
    "Customer Name",
    "Segment",
    "City",
    "State",
    "Region",
    "Product ID",
    "Product Name",
    "Category",
    "Sub-Category",
    "Sales",
    "Quantity",
    "Discount",
    "Profit",
)

_MEASURE = (DecimalType(18, 4), partial(parse_amount, scale=4))

# Data type and parser for each numeric column. Dates remain strings and are not validated.
_NUMERIC_COLUMNS = {
    "row_id": (LongType(), parse_bigint),
    "sales": _MEASURE,
    "quantity": (LongType(), parse_quantity),
    "discount": _MEASURE,
    "profit": _MEASURE,
}

SCHEMA = StructType(
    [
        StructField(
            name,
            _NUMERIC_COLUMNS[name][0] if name in _NUMERIC_COLUMNS else StringType(),
        )
        for name in map(snake_case, HEADER)
    ]
)


def read_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the previously loaded export table from `data_dir`."""
    return TableFolder(spark, data_dir).read(TABLE, SCHEMA)


def scan_text(spark: SparkSession, csv_dir: str, with_source: bool = False) -> CsvScan:
    """Scan the export's CSV files as strings, selecting the `HEADER` columns by name."""
    return scan_csv(spark, csv_dir, HEADER, encoding=ENCODING, with_source=with_source)


def scan_files(spark: SparkSession, csv_dir: str, with_source: bool = False) -> CsvScan:
    """Scan the export's CSV files and conform them to `SCHEMA`."""
    scan = scan_text(spark, csv_dir, with_source)
    return scan._replace(rows=parse_numeric_columns(rename_columns(scan.rows)))


def scan_by_header(spark: SparkSession, csv_dir: str) -> CsvScan:
    """Scan CSV files with mixed headers and conform them to `SCHEMA`, keeping extra columns as strings."""
    scan = scan_csv(spark, csv_dir, HEADER, encoding=ENCODING, mixed_headers=True)
    return scan._replace(rows=parse_numeric_columns(rename_columns(scan.rows)))


def parse_numeric_columns(df: DataFrame) -> DataFrame:
    """Parse the row id and the four measures as numbers. Unparseable values become null."""
    return parse_columns(
        df, {name: parser for name, (_, parser) in _NUMERIC_COLUMNS.items()}
    )
