"""Split CSV files into records, using any number of tasks per file.

Quoted fields can contain line breaks, so a task that starts mid-file cannot determine record
boundaries on its own. For multi-block files, a first pass computes each block's final quote state
for both possible initial states (inside or outside a quoted field). Chaining these transitions
gives each block's actual initial state. The second pass splits records within the task that reads
them; only fragments of records that cross a block boundary are shuffled.

If no file is large enough to span multiple blocks, each file is parsed whole with an equivalent
regex, which avoids Python workers. The records are the same regardless of file or block size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import settings
from tillbook.sources.scratch import materialize
from tillbook.workers import prepare_workers

BLOCK_BYTES = 128 * 2**20

# Longer records fail the read: they indicate an unclosed quote consuming the rest of the file.
MAX_RECORD_BYTES = 64 * 2**20

# Spark may reduce the requested block size to use all cores, but never below this value.
_MIN_BLOCK_BYTES = 4 * 2**20

_BYTE_ENCODING = "iso-8859-1"
_QUOTE, _COMMA, _CR, _LF = b'",\r\n'

# Quoted segments followed by unquoted text. A closing quote may be missing only at end of file.
_FIELD_PATTERN = r'(?:"[^"]*+(?:"|\z))*+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_RECORD_TOO_LONG_MESSAGE = (
    "A record is too long to read, probably because a quote is never closed, in "
)

# (file path, block start offset)
Block = tuple[str, int]


def read_records(
    spark: SparkSession, path: str, block_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Read non-empty records from the files under `path` and materialize them in scratch space.

    Sorting by `file`, `block` and `place` restores the source order. `record` holds the raw bytes
    without the line terminator, and `is_unclosed` flags a quote still open at end of file.
    """
    # Both passes must see the same blocks, even if executors are added or removed between them.
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(block_bytes),
        "spark.sql.files.openCostInBytes": str(_MIN_BLOCK_BYTES),
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
    }
    with settings(spark, split_conf):
        text_df = spark.read.text(path, lineSep="\n")
        may_be_split = F.col("_metadata.file_size") > min(block_bytes, _MIN_BLOCK_BYTES)
        if text_df.filter(may_be_split).isEmpty():
            return materialize(
                _split_whole_files(spark, path, max_record_bytes), "csv-records"
            )
        prepare_workers(spark)
        origins = _find_origin_blocks(
            _select_block_lines(text_df.filter(may_be_split)), max_record_bytes
        )
        split_df = _select_block_lines(text_df).mapInArrow(
            partial(_split_blocks, origins=origins, max_record_bytes=max_record_bytes),
            "file string, block long, place long, record binary, is_unclosed boolean, origin long",
        )
        split_df = materialize(split_df, "csv-records")
    if not origins:
        return split_df.drop("origin")
    reassembled_df = _reassemble_records(
        split_df.filter(F.isnotnull("origin")), max_record_bytes
    )
    complete_df = split_df.filter(F.isnull("origin")).drop("origin")
    return complete_df.unionByName(materialize(reassembled_df, "csv-records"))


def _split_whole_files(
    spark: SparkSession, path: str, max_record_bytes: int
) -> DataFrame:
    # Decode one character per byte. Strip the BOM and ensure a final LF to match line-based reads.
    content = F.regexp_replace(
        F.decode(F.col("value").cast("binary"), _BYTE_ENCODING), "^\xef\xbb\xbf", ""
    )
    terminator = F.when(F.col("value").endswith("\n"), "").otherwise("\n")
    matches = F.regexp_extract_all(
        F.concat(content, terminator), F.lit(_RECORD_PATTERN), 0
    )
    records_df = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.posexplode(matches).alias("place", "record"),
    )
    return records_df.select(
        "file",
        F.lit(0).cast("bigint").alias("block"),
        F.col("place").cast("bigint"),
        _check_record_size(F.encode("record", _BYTE_ENCODING), max_record_bytes),
        F.col("record").endswith("\n").alias("is_unclosed"),
    )


def _check_record_size(record: Column, max_record_bytes: int) -> Column:
    size_error = F.raise_error(F.concat(F.lit(_RECORD_TOO_LONG_MESSAGE), "file"))
    return (
        F.when(F.length(record) > max_record_bytes, size_error)
        .otherwise(record)
        .alias("record")
    )


def _select_block_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary"),
    )


def _find_origin_blocks(lines_df: DataFrame, max_record_bytes: int) -> dict[Block, int]:
    """Map each block that starts mid-record to the offset of the block where that record begins.

    Collects one small row per block to the driver, comparable to Spark's own task list.
    """
    summaries_df = lines_df.mapInArrow(
        _summarize_blocks,
        "file string, block long, n_bytes long, ends_inside array<boolean>, has_end array<boolean>",
    )
    origins = {}
    for file, blocks in groupby(sorted(summaries_df.collect()), key=itemgetter(0)):
        in_quotes, origin, spanned_bytes = False, 0, 0
        for _, block, n_bytes, ends_in_quotes, has_record_end in blocks:
            if in_quotes:
                origins[file, block] = origin
            if has_record_end[in_quotes] or not in_quotes:
                origin, spanned_bytes = block, 0
            elif (spanned_bytes := spanned_bytes + n_bytes) > max_record_bytes:
                raise ValueError(_RECORD_TOO_LONG_MESSAGE + file)
            in_quotes = ends_in_quotes[in_quotes]
    return origins


def _reassemble_records(fragments_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Concatenate the fragments of records that span multiple blocks."""
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("block", "place", "record", "is_unclosed"))
    )
    first, last = (F.element_at("pieces", index) for index in (1, -1))
    record = F.array_join(F.col("pieces.record").cast("array<string>"), "").cast(
        "binary"
    )
    return (
        fragments_df.groupBy("file", "origin")
        .agg(sorted_fragments.alias("pieces"))
        .select(
            "file",
            first["block"].alias("block"),
            first["place"].alias("place"),
            _check_record_size(record, max_record_bytes),
            last["is_unclosed"].alias("is_unclosed"),
        )
    )


def _summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's final quote state and whether it contains a record terminator.

    Both are indexed by initial state: 0 for outside quotes, 1 for inside.
    """
    for (file, block), chunks in groupby(_iter_chunks(batches), key=itemgetter(0)):
        in_quotes = [False, True]
        has_record_end = [False, False]
        n_bytes = 0
        for _, data in chunks:
            n_bytes += len(data)
            for initial_state in 0, 1:
                end_offsets, in_quotes[initial_state] = _find_record_ends(
                    data, in_quotes[initial_state]
                )
                has_record_end[initial_state] |= len(end_offsets) > 0
        summary = {
            "n_bytes": n_bytes,
            "ends_inside": in_quotes,
            "has_end": has_record_end,
        }
        yield pa.RecordBatch.from_pylist([{"file": file, "block": block, **summary}])


def _split_blocks(
    batches: Iterator[pa.RecordBatch], origins: dict[Block, int], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each block into records. Record fragments have a non-null `origin`."""

    def build_batch(
        records: pa.Array, origin: int | None = None, is_unclosed: bool = False
    ) -> pa.RecordBatch:
        nonlocal n_emitted
        n, n_emitted = len(records), n_emitted + len(records)
        if n and pc.max(pc.binary_length(records)).as_py() > max_record_bytes:
            raise ValueError(_RECORD_TOO_LONG_MESSAGE + file)
        columns = {
            "file": pa.repeat(file, n),
            "block": pa.repeat(block, n),
            "place": np.arange(n_emitted - n, n_emitted),
            "record": records,
            "is_unclosed": pa.repeat(is_unclosed, n),
            "origin": pa.repeat(pa.scalar(origin, pa.int64()), n),
        }
        return pa.record_batch(columns)

    for (file, block), chunks in groupby(_iter_chunks(batches), key=itemgetter(0)):
        origin = origins.get((file, block))
        in_quotes, partial_record, n_emitted = origin is not None, b"", 0
        for _, data in chunks:
            end_offsets, in_quotes = _find_record_ends(data, in_quotes)
            if len(end_offsets):
                first_record = partial_record + data[: end_offsets[0]].tobytes()
                yield build_batch(
                    pa.array([first_record] if first_record else [], pa.binary()),
                    origin,
                )
                yield build_batch(_split_at_offsets(data, end_offsets))
                origin, partial_record, data = None, b"", data[end_offsets[-1] + 1 :]
            partial_record += data.tobytes()
            if len(partial_record) > max_record_bytes:
                break
        if in_quotes:
            yield build_batch(
                pa.array([partial_record]),
                block if origin is None else origin,
                is_unclosed=True,
            )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Block, np.ndarray]]:
    """Yield chunks of complete lines from the same block, as bytes with line feeds restored."""
    for batch in batches:
        files, blocks, lines = batch.columns
        block_changed = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(blocks[1:], blocks[:-1])
        )
        for start, end in pairwise([0, *np.flatnonzero(block_changed) + 1, len(batch)]):
            data = b"\n".join([*lines[start:end].to_numpy(zero_copy_only=False), b""])
            yield (files[start].as_py(), blocks[start].as_py()), np.frombuffer(
                data, np.uint8
            )


def _find_record_ends(
    data: np.ndarray, starts_in_quotes: bool
) -> tuple[np.ndarray, bool]:
    """Return the offsets of unquoted CR and LF bytes, and whether `data` ends inside quotes.

    `data` must consist of complete lines. An even-length run of quotes leaves the state unchanged.
    An odd-length run closes an open quoted field. Otherwise, it opens one at the start of a field
    and is literal text anywhere else, as in `14" tv`.
    """
    quote_offsets = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    odd_run_offsets = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    is_toggle = np.isin(data[odd_run_offsets - 1], (_COMMA, _CR, _LF))
    n_toggles = starts_in_quotes + np.cumsum(is_toggle)
    n_toggles_at_reset = np.maximum.accumulate(np.where(is_toggle, 0, n_toggles))
    in_quotes = np.append(starts_in_quotes, (n_toggles - n_toggles_at_reset) % 2 == 1)
    line_breaks = np.flatnonzero((data == _LF) | (data == _CR))
    return line_breaks[~in_quotes[np.searchsorted(odd_run_offsets, line_breaks)]], bool(
        in_quotes[-1]
    )


def _split_at_offsets(data: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    """Return the non-empty slices of `data` between consecutive record terminators."""
    offsets = np.stack([end_offsets, end_offsets + 1], axis=1).ravel().astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    terminators_and_records = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    )
    return terminators_and_records.take(
        2 * np.flatnonzero(np.diff(end_offsets) > 1) + 1
    )
