"""Read and write CSV exports that have a header line.

Fields are comma-delimited, and records end with LF, CRLF or CR. A field that starts with a double
quote is quoted and can contain commas, line breaks and doubled quotes. Other quotes and all
backslashes are literal, and whitespace is not trimmed. These rules match Python's `csv` module
and apply regardless of file size.
"""

import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import sql_string
from tillbook.operators.cleaning import with_inferred_types
from tillbook.operators.joins import join_per_key
from tillbook.sources import files
from tillbook.sources.csv_records import BLOCK_BYTES, MAX_RECORD_BYTES, read_records
from tillbook.sources.encodings import TextEncoding
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.tables import TableFolder, append_missing

# Null markers written by spreadsheets and data tools; the same set as in pandas.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Metadata columns: a row's (file, block, place), which sorts in source order, and its raw text.
POSITION, RECORD = "_position", "_record"

# Maximum number of distinct header lines per read. Each adds a branch to the query plan.
MAX_HEADERS = 1000

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIELD_AND_COMMA = r'((?:"[^"]*+")*+[^,]*+),'

# Matches each leading quoted segment of a field, also capturing any quote immediately after it.
_QUOTED_SEGMENT = r'\G"([^"]*+)"(?=("?))'


class CsvScan(NamedTuple):
    """The valid rows of a CSV export and its rejected records as (file, record, reason)."""

    rows: DataFrame
    rejected: DataFrame

    def quarantine(self, path: str) -> DataFrame:
        """Append rejected records to the Parquet table at `path` and return the valid rows.

        Idempotent: reprocessing the same files appends nothing.
        """
        append_missing(path, self.rejected, "file")
        return self.rows


class _Layout(NamedTuple):
    """A header's column names, as they appear in the first file with that header."""

    file: str
    titles: list[str]


def scan_csv(
    spark: SparkSession,
    path: str,
    header: Sequence[str] | None = None,
    *,
    encoding: str = "utf-8",
    missing_tokens: Collection[str] = MISSING_TOKENS,
    mixed_headers: bool = False,
    with_source: bool = False,
    block_bytes: int = BLOCK_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> CsvScan:
    """Read the CSV files under `path` once, with all columns as strings.

    Each file's first record is its header. By default, all headers must match case-insensitively.
    Empty records and repeated headers are skipped, and short records are padded with nulls. A
    record is rejected if it has an unclosed quote or more fields than its file's header. Empty
    fields and `missing_tokens` become null.

    Args:
        header: Columns to return, matched by name regardless of case or order. Defaults to all.
        encoding: UTF-8, or a single-byte encoding such as windows-1252.
        mixed_headers: Parse each file with its own header and return the union of all columns.
            Columns in `header` come first and are required in every file; others are null if absent.
        with_source: Whether to add the `POSITION` and `RECORD` columns.
        block_bytes: Maximum bytes of a file read by one task. Does not affect the result.
        max_record_bytes: Maximum record size in bytes. A larger record fails the read.
    """
    decoded = TextEncoding(encoding).decode(F.col("record"))
    records = read_records(spark, path, block_bytes, max_record_bytes).withColumn(
        "record", decoded
    )
    records, layouts = _with_layouts(records)
    if not layouts and header is None:
        raise ValueError(f"The CSV files under {path} have no header.")
    if len(layouts) > 1 and not mixed_headers:
        raise ValueError(
            f"{layouts[0].file} and {layouts[1].file} have different headers."
        )
    layouts = layouts or [_Layout(path, list(header))]

    def apply_per_layout(predicate: Callable[[Sequence[str]], Column]) -> Column:
        branches = (
            F.when(F.col("layout") == i, predicate(layout.titles))
            for i, layout in enumerate(layouts)
        )
        return F.coalesce(*branches)

    def extract_field(indices: Sequence[int]) -> Column:
        field = f"get(fields, array({', '.join(map(str, indices))})[layout])"
        return F.expr(f"if({field} IN ({null_tokens_sql}), NULL, {field})")

    null_tokens_sql = ", ".join(map(sql_string, ["", *missing_tokens]))
    column_indices = _resolve_column_indices(
        layouts, header or (), with_others=mixed_headers or header is None
    )
    columns = [
        extract_field(indices).alias(name) for name, indices in column_indices.items()
    ]
    if with_source:
        position = F.struct("file", "block", "place")
        columns += [position.alias(POSITION), F.col("record").alias(RECORD)]
    has_extra_fields = apply_per_layout(
        lambda names: _has_more_fields(F.col("record"), len(names))
    )
    is_data_row = apply_per_layout(
        lambda names: (F.size("fields") <= len(names)) & ~_is_header(names)
    )
    reason = F.when(F.col("is_unclosed"), "unclosed_quote").when(
        has_extra_fields, "too_many_fields"
    )
    # Exploding prevents Spark from re-splitting the record for each field a filter references.
    fields = F.explode(F.array(split_fields(F.col("record"))))
    parsed = records.where(~F.col("is_unclosed")).withColumn("fields", fields)
    return CsvScan(
        rows=parsed.where(is_data_row).select(*columns),
        rejected=records.where(reason.isNotNull()).select(
            "file", "record", reason.alias("reason")
        ),
    )


def read_csv(spark: SparkSession, path: str, *, encoding: str = "utf-8") -> CsvScan:
    """Read with `scan_csv` and infer bigint, double or string from all values in each column."""
    scan = scan_csv(spark, path, encoding=encoding)
    return scan._replace(rows=with_inferred_types(scan.rows))


def load_csv(
    folder: TableFolder, name: str, path: str, *, encoding: str = "utf-8"
) -> DataFrame:
    """Write the typed rows from `read_csv` to the table `name` and return it.

    Rejected records are written to `<name>_quarantine`. Both tables are overwritten, but only
    after the source files have been read.
    """
    quarantine = f"{name}_quarantine"
    for table in name, quarantine:
        files.require_outside(folder.spark, path, folder.path(table))
    with scratch_scope(folder.spark):
        scan = read_csv(folder.spark, path, encoding=encoding)
        folder.replace(quarantine, scan.rejected)
        return folder.replace(name, scan.rows)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as UTF-8 CSV files, overwriting `path`, and read them back.

    Every file has a header. Nulls and empty strings are both written as empty fields and read
    back as null; all other values round-trip unchanged.
    """
    rows.write.options(**_DIALECT, header=True, emptyValue="").csv(
        path, mode="overwrite"
    )
    reader = rows.sparkSession.read.options(**_DIALECT, header=True, multiLine=True)
    return reader.csv(path, rows.schema, mode="FAILFAST")


def split_fields(record: Column) -> Column:
    """Split a complete record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unquoted = F.regexp_replace(field, _QUOTED_SEGMENT, "$1$2")
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    when_quoted = F.when(record.contains('"'), F.transform(raw_fields, unquote))
    return when_quoted.otherwise(F.split(record, ","))


def _has_more_fields(record: Column, n_fields: int) -> Column:
    """Check whether the record has more than `n_fields` fields, without splitting it."""
    return record.rlike(f"^(?:{_FIELD_AND_COMMA}){{{n_fields}}}+")


def _is_header(column_names: Sequence[str]) -> Column:
    # Use a regex because the first `lower` call in a JVM takes seconds to load case mapping tables.
    def equals_ignore_case(text: Column, expected: str) -> Column:
        return text.rlike(rf"(?iu)^{re.escape(expected)}\z")

    return (
        equals_ignore_case(F.get("fields", 0), column_names[0])
        & (F.size("fields") == len(column_names))
        & equals_ignore_case(F.array_join("fields", "\0"), "\0".join(column_names))
    )


def _with_layouts(records: DataFrame) -> tuple[DataFrame, list[_Layout]]:
    """Return the records with their file's `layout` index, and the layouts in file order.

    Headers that differ only in case or quoting share a layout. A single layout needs no join.
    """
    first_records = records.where(F.col("place") == 0).groupBy("file")
    headers = first_records.agg(F.min_by("record", "block").alias("header"))
    distinct_headers = (
        headers.groupBy("header")
        .agg(F.min("file").alias("file"))
        .select("file", "header", split_fields(F.col("header")))
        .orderBy("file")
        .take(MAX_HEADERS + 1)
    )
    if len(distinct_headers) > MAX_HEADERS:
        raise ValueError(f"The CSV files have over {MAX_HEADERS} different headers.")
    layouts = []
    layout_id_by_header = {}
    layout_ids = []
    for file, _, names in distinct_headers:
        layout_ids.append(
            layout_id_by_header.setdefault(tuple(map(str.lower, names)), len(layouts))
        )
        if layout_ids[-1] == len(layouts):
            layouts.append(_Layout(file, names))
    if len(layouts) < 2:
        return records.withColumn("layout", F.lit(0)), layouts
    header_position = F.array_position(
        F.lit([row.header for row in distinct_headers]), F.col("header")
    )
    layout = F.element_at(F.lit(layout_ids), header_position.cast("int"))
    return (
        join_per_key(records, headers.select("file", layout.alias("layout")), "file"),
        layouts,
    )


def _resolve_column_indices(
    layouts: Sequence[_Layout], required: Sequence[str], with_others: bool
) -> dict[str, list[int]]:
    """Map each column to its index in each layout (-1 if absent). Matching is case-insensitive."""
    canonical_names, column_indices = {}, {}
    for layout_id, layout in enumerate(layouts):
        selected = _find_required_indices(required, layout)
        if with_others:
            available = _indices_by_name(layout.titles)
            selected |= {
                name: index
                for name, index in available.items()
                if index not in selected.values()
            }
        for name, index in selected.items():
            name = canonical_names.setdefault(name.lower(), name)
            column_indices.setdefault(name, [-1] * len(layouts))[layout_id] = index
    return column_indices


def _indices_by_name(column_names: Sequence[str]) -> dict[str, int]:
    """Map each column name to its index. Empty or duplicate names get the index as a suffix."""
    name_counts = Counter(name.lower() for name in column_names)
    return {
        (
            name
            if name and name_counts[name.lower()] == 1
            else f"{name or '_c'}{index}"
        ): index
        for index, name in enumerate(column_names)
    }


def _find_required_indices(required: Sequence[str], layout: _Layout) -> dict[str, int]:
    lowercase_names = [column_name.lower() for column_name in layout.titles]
    if missing := [name for name in required if name.lower() not in lowercase_names]:
        raise ValueError(f"The header of {layout.file} lacks {', '.join(missing)}.")
    return {name: lowercase_names.index(name.lower()) for name in required}
