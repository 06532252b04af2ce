"""Quality scoring with pooled random-indexing word vectors, an MLP and temperature scaling."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillbook.llm.arrays import rows_to_lists
from tillbook.llm.batches import map_texts
from tillbook.llm.calibration import fit_temperature, sigmoid
from tillbook.llm.network import Network
from tillbook.llm.samples import (
    binarize_labels,
    collect_features,
    sample_labelled_documents,
)
from tillbook.llm.word_vectors import WordVectors, learn_word_vectors
from tillbook.sources.scratch import scratch_scope

# One in this many sampled rows is held out from training and used to fit the temperature.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier, small enough to be serialised with each task."""

    vectors: WordVectors
    network: Network
    temperature: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""
        return map_texts(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.network.logits(self.vectors.pool(texts)) / self.temperature)
        )


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    vocabulary_size: int = 2**14,
    n_dimensions: int = 64,
    window: int = 2,
    n_hidden: int = 32,
    n_steps: int = 2000,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all documents, and the network on at most `max_rows` labelled ones.

    Rows with a null id or label are excluded from network training, null text is treated as empty,
    and labels are deduplicated. If a class is missing, every text is scored with the smoothed
    positive rate, which is 0.5 when there are no labels. Other columns are ignored.

    Args:
        documents: `(doc_id, text)`.
        labels: `(doc_id, label)`, where 1 is high quality and 0 is low quality.
        max_rows: Maximum number of labelled documents to train on.
        vocabulary_size: Number of words and word shapes that get their own vector.
        n_dimensions: Dimensionality of the word vectors.
        window: Context window size, in words on each side.
        n_hidden: Size of the network's hidden layer.
        n_steps: Number of gradient steps.
        seed: Random seed for the index vectors, sampling and training.
    """
    vectors = learn_word_vectors(documents, n_dimensions, vocabulary_size, window, seed)
    pooled = map_texts(
        lambda texts: rows_to_lists(vectors.pool(texts)), "array<float>", "text"
    )
    n_features = vectors.pool(pa.array([""])).shape[1]
    with scratch_scope(documents.sparkSession):
        sample = sample_labelled_documents(
            documents, binarize_labels(labels), max_rows, seed
        )
        features, targets, sample_keys = collect_features(sample, pooled, n_features)
    held_out = sample_keys % _CALIBRATION_STRIDE == 0
    network = Network.fit(
        features[~held_out], targets[~held_out], n_hidden, n_steps, seed
    )
    temperature = fit_temperature(network.logits(features[held_out]), targets[held_out])
    return QualityModel(vectors, network, temperature)
