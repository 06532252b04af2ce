"""From raw documents to a filtered, de-duplicated, mixed and tokenised training corpus.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage is a function of `(spark, docs, data_dir)` that reads the previous stage's full output.
Outputs are checkpointed as Parquet, so losing an executor recomputes at most the current stage.
Every stage except the last preserves its input columns, regardless of their names, and an empty
input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import recipe
from tillbook.llm.bpe import encode_documents
from tillbook.llm.jaccard import drop_near_duplicates
from tillbook.llm.tokenizer import Vocabulary
from tillbook.llm.toxicity import train_toxicity
from tillbook.session import session_builder
from tillbook.sources.scratch import scratch_path, scratch_scope
from tillbook.sources.tables import TableFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table.

    Rows are scored on text only, and null text is treated as empty. If there are no labels, all
    rows are kept.
    """
    model = train_toxicity(docs, recipe.load_training_labels(spark, data_dir, "toxic"))
    return docs.filter(model.score("text") < recipe.TOXICITY_THRESHOLD)


def drop_unidentified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no corpus language accounts for at least half of the words.

    Rows whose text is null or has no letters are dropped. `lang` is only used as the training
    label: rows are classified on text alone and keep their original `lang`, even if it is null.
    If `lang` is null in every row, no document is identified.
    """
    prediction = recipe.train_language_model(docs).identify("text")
    return docs.filter(prediction["score"] >= recipe.MAIN_LANGUAGE_THRESHOLD)


def drop_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Identical rows are reduced to one. Texts with no words never count as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights, then shuffle them.

    Upsampled documents keep their ids. A null source is treated as a separate source, and texts
    with no words are dropped.
    """
    return recipe.plan_production_mix(docs).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise each row, returning doc_id, lang, source and `ids`. Null text yields no tokens."""
    return encode_documents(docs, Vocabulary.load(), keep=("doc_id", "lang", "source"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_duplicates),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage writes a table to `output_dir`, which defaults to a scratch directory. Passing the
    output directory of an interrupted run resumes it after the last completed stage.
    """
    output = TableFolder(spark, output_dir or scratch_path(spark, "corpus"))
    docs = TableFolder(spark, data_dir).read("documents")
    for name, stage in STAGES:
        if not output.is_complete(name):
            with scratch_scope(spark):
                output.replace(name, stage(spark, docs, data_dir))
        docs = output.read(name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    run(session_builder("corpus-pipeline").getOrCreate(), **vars(parser.parse_args()))
