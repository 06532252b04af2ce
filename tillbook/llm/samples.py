"""Deterministic, size-limited samples of labelled documents for training the classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import from_lists, to_numpy
from tillbook.llm.batches import map_texts
from tillbook.llm.expressions import uniform, whole_text
from tillbook.llm.words import shingle_sets
from tillbook.operators.joins import join_per_key
from tillbook.operators.ordering import top_k
from tillbook.sources.scratch import materialize

_SHINGLE_WORDS = 5


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int,
    seed: int,
    balanced: bool = False,
) -> DataFrame:
    """Sample and materialize up to `max_rows` rows of `(draw, label, text)`.

    `draw` is a random integer. The sample depends on the rows and the seed, not on row order or
    partitioning. Near duplicates with the same label are approximately deduplicated, so that a
    heavily duplicated text neither biases a model nor leaks across a held-out split.

    Args:
        documents: `(doc_id, text)`. If several texts share an id, only one is used.
        labels: `(doc_id, label)`. Nulls and unknown ids are ignored, and rows are deduplicated.
        max_rows: Maximum sample size.
        seed: Random seed for sampling.
        balanced: Sample the same number of rows per label, where enough are available.
    """
    labelled = labels.select("doc_id", "label").dropna().distinct()
    labelled = labelled.join(documents.select("doc_id"), "doc_id", "left_semi")
    labelled = labelled.withColumn("stratum", F.col("label") if balanced else F.lit(0))
    labelled = materialize(
        labelled.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "label")), "ids"
    )
    # Estimate each row's rank within its stratum, so rows far beyond the limit can skip the sort.
    ranked = join_per_key(
        labelled, labelled.groupBy("stratum").count(), "stratum"
    ).withColumn("rank", uniform(F.col("draw")) * F.col("count"))
    candidates = ranked.filter(F.col("rank") < 2 * max_rows + 100)
    sampled_ids = top_k(candidates, ["rank", "draw"], max_rows).select(
        "doc_id", "label", "draw"
    )

    texts = (
        documents.select("doc_id", whole_text("text").alias("text"))
        .join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
    deduplicated = (
        texts.withColumn("min_hash", map_texts(_min_hashes, "bigint", "text"))
        .groupBy("min_hash", "label")
        .agg(F.min("draw").alias("draw"), F.min_by("text", "draw").alias("text"))
    )
    return materialize(deduplicated.select("draw", "label", "text"), "sample")


def collect_features(
    sample: DataFrame, features: Column, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the feature matrix, 0/1 labels and `draw` values. The texts stay on the executors."""
    table = (
        sample.select("draw", "label", features.alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    matrix = to_numpy(from_lists(table["features"].combine_chunks())[0]).reshape(
        -1, n_features
    )
    return matrix, to_numpy(table["label"]).astype(float), to_numpy(table["draw"])


def binarize_labels(labels: DataFrame) -> DataFrame:
    """Return `(doc_id, label)` with the label cast to boolean: any nonzero number is true."""
    return labels.select("doc_id", F.col("label").cast("boolean"))


def _min_hashes(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash. Two texts' collision probability is their Jaccard similarity."""
    shingles, offsets = shingle_sets(texts, _SHINGLE_WORDS)
    min_hashes = np.append(shingles.view(np.int64), 0)[offsets[:-1]]
    return pa.array(np.where(np.diff(offsets) > 0, min_hashes, 0))
