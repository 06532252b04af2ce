"""Helpers for applying Arrow UDFs to columns with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import find_run_offsets, to_numpy
from tillbook.llm.expressions import whole_text
from tillbook.workers import BATCH_BYTES, prepare_workers

# Word-level processing uses about 60 times as much memory as the input text.
SLICE_BYTES = BATCH_BYTES // 2


def map_column(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF, one array per column. Only these columns are sent to Python."""
    prepare_workers(SparkSession.active())
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type)(*columns)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Like `map_column`, but pass `func` non-null texts in slices of about `slice_bytes`."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[part]) for part in text_slices(texts, slice_bytes)]
        )

    return map_column(apply_in_slices, return_type, whole_text(text))


def text_slices(texts: pa.Array, slice_bytes: int = 2 * BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of the array, each exceeding `slice_bytes` by at most one text."""
    cumulative_bytes = np.cumsum(to_numpy(pc.binary_length(texts)), dtype=np.int64)
    return (
        slice(*pair)
        for pair in pairwise(find_run_offsets(cumulative_bytes // slice_bytes).tolist())
    )
