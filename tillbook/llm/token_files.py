"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder contains parts that together form a single token stream, sorted by ascending doc_id:

    <part>.bin        token ids, as little-endian unsigned 16-bit or 32-bit integers
    <part>.idx        document start offsets in the part, plus the end offset, as uint64
    <part>.keys       document ids, as an Arrow file
    manifest.parquet  one row per part: its name, `dtype`, `n_documents`, `n_tokens`, and `base`,
                      the total token count of all preceding parts

Tasks write their parts in parallel; base offsets are prefix sums of the counts they report. Each
task attempt uses unique file names, and the manifest, written last, lists only the files from
successful attempts. Losing an executor therefore leaves at most some orphaned files.
"""

from collections.abc import Iterator
from itertools import chain, count, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    find_run_offsets,
    to_binary,
    to_lists,
)
from tillbook.llm.batches import text_slices
from tillbook.llm.expressions import whole_text
from tillbook.llm.tokenizer import Vocabulary
from tillbook.operators.ordering import with_running_totals
from tillbook.sources import files
from tillbook.sources.scratch import materialize
from tillbook.workers import BATCH_BYTES, prepare_workers

MANIFEST_FILE = "manifest.parquet"
PART_TOKENS = 2**28

_PARTS_SCHEMA = "task int, sequence int, part string, dtype string, n_documents bigint, n_tokens bigint"

# (document ids, token count per document, concatenated token ids)
_Chunk = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    eos_id: int,
    tokens_per_part: int = PART_TOKENS,
) -> DataFrame:
    """Tokenize `(doc_id, text)` rows, write the token ids to a new folder, and return the manifest.

    `eos_id` is appended to every document and is the only token for a null or empty text. Null
    doc_ids sort first, ties are broken by text, and duplicate rows are kept. Other columns are
    ignored. An empty input produces an empty manifest.

    Args:
        documents: The rows to tokenize. `doc_id` must be an integer.
        folder: The output folder. All executors must be able to access it via Spark and PyArrow.
        vocabulary: The tokenizer vocabulary. Its size determines whether ids use 16 or 32 bits.
        eos_id: The end-of-document token id.
        tokens_per_part: Soft token limit after which a task rolls over to a new part. Documents
            are never split across parts.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise FileExistsError(f"{folder} already holds token files.")
    if not 0 <= eos_id < 2**31:
        raise ValueError("The end id must be a non-negative 32-bit integer.")
    prepare_workers(spark)
    uri = files.qualified_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _encode_chunks(batches, vocabulary, eos_id)
        partition_id = TaskContext.get().partitionId()
        for sequence, first_chunk in zip(count(), chunks):
            name = f"tokens-{partition_id:06}-{sequence:04}-{uuid4().hex[:12]}"
            counts = _write_part(
                f"{uri}/{name}", chain([first_chunk], chunks), tokens_per_part
            )
            values = (
                np.int32(partition_id),
                np.int32(sequence),
                name,
                first_chunk[2].dtype.str,
                *counts,
            )
            yield pa.record_batch(
                [pa.array([value]) for value in values], _PARTS_SCHEMA.split()[::2]
            )

    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), whole_text("text").alias("text")
    )
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    parts_df = materialize(
        sorted_df.mapInArrow(write_partition, _PARTS_SCHEMA), "parts"
    )
    offsets_df = with_running_totals(
        parts_df, ["task", "sequence"], {"end": F.col("n_tokens")}
    )
    manifest_df = offsets_df.withColumn("base", F.col("end") - F.col("n_tokens"))
    manifest_df.drop("task", "sequence", "end").write.parquet(
        f"{folder}/{MANIFEST_FILE}"
    )
    return spark.read.parquet(f"{folder}/{MANIFEST_FILE}")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per document: `doc_id`, its global `start` offset, `n_tokens` and `ids`.

    `ids` is an array, or binary little-endian unsigned 32-bit integers if `packed` is set. Parts
    are memory-mapped where the file system supports it, and loaded with range reads otherwise.
    """
    prepare_workers(spark)
    uri = files.qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_part(
                f"{uri}/{part['part']}", part["dtype"], part["base"], packed
            )

    manifest_df = spark.read.parquet(f"{folder}/{MANIFEST_FILE}")
    ids_type = "binary" if packed else "array<int>"
    return manifest_df.repartition(max(1, manifest_df.count())).mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, eos_id: int
) -> Iterator[_Chunk]:
    for batch in batches:
        codec = vocabulary.codec()
        dtype = "<u2" if max(codec.n_ids - 1, eos_id) < 2**16 else "<u4"
        for row_slice in text_slices(batch["text"]):
            ids, offsets = from_lists(codec.encode(batch["text"][row_slice]))
            tokens = np.insert(ids.to_numpy().astype(dtype), offsets[1:], eos_id)
            yield batch["doc_id"][row_slice], np.diff(offsets) + 1, tokens


def _write_part(
    uri: str, chunks: Iterator[_Chunk], tokens_per_part: int
) -> tuple[int, int]:
    """Write chunks until the part is full or the input ends; return document and token counts."""
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    key_schema = pa.schema({"doc_id": pa.int64()})
    n_documents = n_tokens = 0
    with (
        file_system.open_output_stream(f"{path}.bin") as token_file,
        file_system.open_output_stream(f"{path}.idx") as offset_file,
        file_system.open_output_stream(f"{path}.keys") as key_file,
        pa.ipc.new_file(key_file, key_schema) as key_writer,
    ):
        for doc_ids, lengths, tokens in chunks:
            token_file.write(tokens)
            offset_file.write(
                (n_tokens + lengths_to_offsets(lengths)[:-1]).astype("<u8")
            )
            key_writer.write(pa.record_batch([doc_ids], key_schema))
            n_documents, n_tokens = n_documents + len(lengths), n_tokens + len(tokens)
            if n_tokens >= tokens_per_part:
                break
        offset_file.write(np.array([n_tokens], "<u8"))
    return n_documents, n_tokens


def _read_part(
    uri: str, dtype: str, base_offset: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(uri)
    is_local = isinstance(file_system, LocalFileSystem)
    open_file = pa.memory_map if is_local else file_system.open_input_file
    itemsize = np.dtype(dtype).itemsize
    with (
        open_file(f"{path}.bin") as token_file,
        open_file(f"{path}.idx") as offset_file,
        open_file(f"{path}.keys") as key_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        doc_ids = pa.ipc.open_file(key_file).read_all()["doc_id"]
        if (
            len(offsets) != len(doc_ids) + 1
            or offsets[-1] * itemsize != token_file.size()
        ):
            raise OSError(f"The files of {uri} do not fit together.")
        for start, end in pairwise(
            find_run_offsets(offsets[:-1] * 4 // BATCH_BYTES).tolist()
        ):
            batch_offsets = offsets[start : end + 1] - offsets[start]
            token_file.seek(offsets[start] * itemsize)
            tokens = np.frombuffer(
                token_file.read_buffer(batch_offsets[-1] * itemsize), dtype
            ).astype("<i4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end].combine_chunks(),
                    "start": base_offset + offsets[start:end],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": (
                        to_binary(tokens, batch_offsets)
                        if packed
                        else to_lists(tokens, batch_offsets)
                    ),
                }
            )
