"""Unsupervised word vectors, learned from the full corpus by random indexing.

See Sahlgren, "An Introduction to Random Indexing" (2005). Each word has a sparse random index
vector of +1 and -1 entries. Its context vector is the sum of its neighbours' index vectors over all
occurrences. These are integer sums, so tasks can aggregate them in any order.

Case and punctuation are preserved. Rare words fall back to their word shape ("HELLO!!" becomes
"A!"), so every word has a vector even though the vocabulary size is bounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    from_binary,
    from_lists,
    hash_bytes,
    list_sums,
    find_sorted_indices,
    rows_to_lists,
    hash_integers,
    to_numpy,
)
from tillbook.llm.batches import text_slices
from tillbook.llm.expressions import whole_text
from tillbook.llm.words import Words
from tillbook.operators.ordering import top_k
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.workers import prepare_workers

_BYTE_SHAPES = np.arange(256, dtype=np.uint8)
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[128:] = ord("a")


@dataclass(frozen=True)
class WordVectors:
    """Unit vectors for the sorted word and shape hashes in `keys`.

    `vectors` has one row per dimension and one column per key, plus a final out-of-vocabulary
    (OOV) column.
    """

    keys: np.ndarray
    vectors: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into their mean, standard deviation and three statistics.

        The statistics are the norm of the mean (higher for texts with fewer distinct words), the
        mean cosine similarity of adjacent words, and the log word count. A text with no words
        produces all zeros.
        """
        words = Words.of(texts)
        indices = _lookup_vocabulary_indices(self.keys, words)
        n_words = np.maximum(words.counts, 1)
        means = []
        mean_squares = []
        cosines = np.zeros(len(indices), np.float32)
        for dimension in self.vectors:
            values = dimension.take(indices)
            means.append(list_sums(values, words.bounds) / n_words)
            mean_squares.append(list_sums(values * values, words.bounds) / n_words)
            cosines[1:] += values[1:] * values[:-1]
        cosines[words.bounds[:-1][words.counts > 0]] = 0
        stddevs = np.sqrt(np.maximum(np.array(mean_squares) - np.square(means), 0))
        coherence = list_sums(cosines, words.bounds) / n_words
        summary_stats = [
            np.linalg.norm(means, axis=0),
            coherence,
            np.log1p(words.counts),
        ]
        return np.stack([*means, *stddevs, *summary_stats], axis=1).astype(np.float32)


def learn_word_vectors(
    documents: DataFrame,
    n_dimensions: int,
    vocabulary_size: int,
    window: int,
    seed: int,
) -> WordVectors:
    """Learn vectors for the most frequent words and shapes in the `text` column.

    The context is `window` words on each side. The corpus is scanned twice. Each task holds one
    `vocabulary_size` by `n_dimensions` matrix in memory, as does the result.
    """
    prepare_workers(documents.sparkSession)
    texts_df = documents.select(whole_text("text").alias("text"))
    keys = _get_most_frequent_keys(texts_df, vocabulary_size)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _sum_context_vectors(
            _iter_words(batches), keys, n_dimensions, window, seed
        )

    totals = F.array(*(F.sum(F.col("context")[i]) for i in range(n_dimensions)))
    table = (
        texts_df.mapInArrow(aggregate_partition, "slot bigint, context array<bigint>")
        .groupBy("slot")
        .agg(totals.cast("array<float>").alias("context"))
        .toArrow()
    )
    contexts = np.zeros((len(keys) + 1, n_dimensions), np.float32)
    flat_contexts = to_numpy(from_lists(table["context"].combine_chunks())[0])
    contexts[to_numpy(table["slot"])] = flat_contexts.reshape(-1, n_dimensions)
    # Frequent words appear in every context, so project out the common component they contribute.
    common = _l2_normalize(contexts.sum(axis=0, keepdims=True))
    return WordVectors(
        keys,
        np.ascontiguousarray(_l2_normalize(contexts - contexts @ common.T * common).T),
    )


def _get_most_frequent_keys(texts_df: DataFrame, n_keys: int) -> np.ndarray:
    """Return the sorted keys of the most frequent words and shapes.

    A histogram of the counts is used to filter out infrequent keys first. Otherwise every partition
    would send its own top `n_keys` rows to the single task that computes the global top-k.
    """
    with scratch_scope(texts_df.sparkSession):
        counts = texts_df.mapInArrow(_count_keys, "key bigint, n bigint").groupBy("key")
        counts = materialize(counts.agg(F.sum("n").alias("n")), "word-counts")
        histogram = (
            counts.groupBy(F.floor(4 * F.log2("n")))
            .agg(F.min("n"), F.count("*"))
            .collect()
        )
        min_count, n_candidates = 0, 0
        for min_count, bucket_size in sorted(
            (row[1:] for row in histogram), reverse=True
        ):
            if (n_candidates := n_candidates + bucket_size) >= n_keys:
                break
        top_keys_df = top_k(
            counts.filter(F.col("n") >= min_count), [F.desc("n"), "key"], n_keys
        )
        return np.sort(to_numpy(top_keys_df.toArrow()["key"]))


def _iter_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        yield from (
            Words.of(batch["text"][row_slice])
            for row_slice in text_slices(batch["text"])
        )


def _word_and_shape_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = from_binary(words)
    shapes = _BYTE_SHAPES[data]
    is_run_start = np.ones(len(data) + 1, bool)
    is_run_start[1:-1] = shapes[1:] != shapes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    shape_keys = hash_integers(
        hash_bytes(shapes[run_starts], np.searchsorted(run_starts, offsets))
    )
    return hash_bytes(data, offsets).view(np.int64), shape_keys.view(np.int64)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _iter_words(batches):
        word_keys, shape_keys = _word_and_shape_keys(words.distinct)
        word_counts = np.bincount(words.codes, minlength=len(word_keys))
        shapes, shape_indices = np.unique(shape_keys, return_inverse=True)
        shape_counts = np.bincount(shape_indices, word_counts).astype(np.int64)
        yield pa.record_batch(
            {
                "key": np.append(word_keys, shapes),
                "n": np.append(word_counts, shape_counts),
            }
        )


def _lookup_vocabulary_indices(keys: np.ndarray, words: Words) -> np.ndarray:
    """Return each word's vocabulary index, falling back to its shape and then to the OOV index."""
    word_idx, shape_idx = (
        find_sorted_indices(keys, hashes)
        for hashes in _word_and_shape_keys(words.distinct)
    )
    return (np.where(word_idx >= 0, word_idx, shape_idx) % (len(keys) + 1))[words.codes]


def _sum_context_vectors(
    batches: Iterator[Words],
    keys: np.ndarray,
    n_dimensions: int,
    window: int,
    seed: int,
) -> pa.RecordBatch:
    """Sum the index vectors of each word's neighbours and return `(slot, context)` rows."""
    n_slots = len(keys) + 1
    rng = np.random.default_rng(seed)
    positive_dims = rng.integers(n_dimensions, size=n_slots + 1)
    negative_dims = (
        positive_dims + rng.integers(1, n_dimensions, size=n_slots + 1)
    ) % n_dimensions
    # An extra padding slot with a zero index vector stops context windows from spanning texts.
    negative_dims[n_slots] = positive_dims[n_slots]
    sums = np.zeros((n_slots + 1) * n_dimensions, np.int64)
    for words in batches:
        indices = np.insert(
            _lookup_vocabulary_indices(keys, words),
            np.repeat(words.bounds[1:], window),
            n_slots,
        )
        row_offsets = indices * n_dimensions
        for dimensions, sign in (positive_dims[indices], 1), (
            negative_dims[indices],
            -1,
        ):
            for distance in range(1, window + 1):
                np.add.at(sums, row_offsets[distance:] + dimensions[:-distance], sign)
                np.add.at(sums, row_offsets[:-distance] + dimensions[distance:], sign)
    contexts = sums.reshape(-1, n_dimensions)[:n_slots]
    nonzero_rows = np.flatnonzero(contexts.any(axis=1))
    return pa.record_batch(
        {"slot": nonzero_rows, "context": rows_to_lists(contexts[nonzero_rows])}
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
