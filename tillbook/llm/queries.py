"""The corpus operators with their production settings, as functions of `(spark, data_dir)`.

They read the tables `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) and
`embeddings` (vec_id, embedding). Classifiers are trained on three quarters of the ids, so that
their scores can be evaluated on the remaining `held_out` split.
"""

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import recipe
from tillbook.llm.arrays import from_binary, from_lists
from tillbook.llm.batches import map_column
from tillbook.llm.bpe import encode_documents
from tillbook.llm.embedding_dedup import embedding_classes
from tillbook.llm.jaccard import jaccard_classes
from tillbook.llm.quality import train_quality
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokenizer import Codec, Vocabulary
from tillbook.llm.toxicity import train_toxicity
from tillbook.sources.scratch import scratch_path
from tillbook.sources.tables import TableFolder


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and shards in the weighted source mix."""
    return recipe.plan_production_mix(_read_documents(spark, data_dir)).report()


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each document's offset, length and checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        output_dir,
        Vocabulary.load(),
        recipe.EOS_TOKEN_ID,
    )
    tokens = read_token_files(spark, output_dir, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and the fraction of its words in that language."""
    documents = _read_documents(spark, data_dir)
    prediction = recipe.train_language_model(documents).identify("text")
    return documents.select(
        "doc_id", recipe.held_out(), prediction.alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    documents = _read_documents(spark, data_dir)
    model = train_toxicity(
        documents, recipe.load_training_labels(spark, data_dir, "toxic")
    )
    return _predict_labels(documents, model.score("text"), recipe.TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it passes the filter."""
    documents = _read_documents(spark, data_dir)
    model = train_quality(
        documents, recipe.load_training_labels(spark, data_dir, "quality")
    )
    return _predict_labels(documents, model.score("text"), recipe.QUALITY_THRESHOLD)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings at a cosine similarity of 0.9 and flag which to keep."""
    return embedding_classes(TableFolder(spark, data_dir).read("embeddings"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.75 on five-word shingles."""
    return jaccard_classes(_read_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    vocabulary = Vocabulary.load()
    digests = map_column(
        lambda ids: _round_trip_digests(vocabulary.codec(), ids),
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        F.col("ids"),
    )
    encoded = encode_documents(_read_documents(spark, data_dir), vocabulary)
    return encoded.select("doc_id", digests.alias("digests")).select(
        "doc_id", "digests.*"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read("documents")


def _predict_labels(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select("doc_id", recipe.held_out(), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _round_trip_digests(codec: Codec, token_lists: pa.ListArray) -> pa.StructArray:
    def hash_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [sha256(values[a:b]).hexdigest() for a, b in pairwise(offsets)], pa.string()
        )

    ids, offsets = from_lists(token_lists)
    columns = {
        "n_tokens": np.diff(offsets),
        "ids_sha256": hash_slices(ids.to_numpy().astype("<u4"), offsets),
        "decoded_sha256": hash_slices(*from_binary(codec.decode(token_lists))),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
