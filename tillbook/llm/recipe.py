"""Production settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.language import LanguageModel, train_language_id
from tillbook.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from tillbook.sources.tables import TableFolder

# Minimum scores for classifying a document as toxic, high quality, or having a main language.
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
MAIN_LANGUAGE_THRESHOLD = 0.5

# Weights are assigned to sources round-robin. The mix size is a multiple of the corpus word count.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

# The end-of-sequence token id appended to every document in token files.
EOS_TOKEN_ID = 1


def held_out() -> Column:
    """Flag the 25% of `doc_id` values whose labels are held out from classifier training."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(2)).alias(
        "held_out"
    )


def load_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Load `label_column` from the `labels` table as `(doc_id, label)`, excluding held-out rows."""
    labels = TableFolder(spark, data_dir).read("labels")
    return labels.filter(~held_out()).select(
        "doc_id", F.col(label_column).alias("label")
    )


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a language identification model on the `lang` column, excluding held-out rows."""
    return train_language_id(documents.filter(~held_out()))


def plan_production_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of the documents using the production settings."""
    return plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_EPOCHS,
    )
