"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

Features include the density of lexicon words and stems, their proximity to second-person pronouns,
and the rates of uppercase letters, punctuation and obfuscated spellings. The lexicon is learned
from the labels, so it works for any language with whitespace-delimited words.

A lexicon overfits the rows it was learned from. To avoid target leakage, the sample is split into
folds: each fold's features use a lexicon learned from the other folds, and the model is calibrated
on out-of-fold margins.
"""

from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    from_binary,
    rows_to_lists,
    to_binary,
    to_lists,
    to_numpy,
)
from tillbook.llm.batches import map_texts
from tillbook.llm.boosting import BoostedTrees
from tillbook.llm.calibration import Isotonic
from tillbook.llm.samples import (
    binarize_labels,
    collect_features,
    sample_labelled_documents,
)
from tillbook.llm.words import Words
from tillbook.operators.ordering import top_k
from tillbook.operators.reports import union_all
from tillbook.sources.scratch import scratch_scope

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves youre u ur "
    "du dich dir dein deine euch euer "
    "tu toi ton tes vous votre vos "
    "tú usted ustedes vosotros contigo tus"
).split()

# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)

# Matches digits or symbols between letters, or the same letter three times in a row.
_OBFUSCATION_PATTERN = "|".join(
    [r"\pL[\pN\pS@*#!._]+\pL", *(3 * letter for letter in ascii_lowercase)]
)

_STEM_LENGTHS = (4, 5, 6, 7)
_STRENGTH_TIERS = (0.3, 0.5, 0.7, 0.85)
_PROXIMITY_WORDS = 5

# Sliding window size for peak hit density, which, unlike overall density, long texts do not dilute.
_SEGMENT_WORDS = 250

_N_FOLDS = 4


@dataclass(frozen=True)
class Lexicon:
    """Words and stems (suffixed with `*`), with strengths from 0 (no signal) to 1 (always toxic)."""

    terms: pa.Array
    strengths: np.ndarray

    def strength_of(self, terms: pa.Array) -> np.ndarray:
        """Return the strength of each term, or 0 if it is not in the lexicon."""
        indices = pc.index_in(terms, self.terms.cast(terms.type)).fill_null(-1)
        return np.append(self.strengths, 0)[to_numpy(indices)]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model, small enough to serialize with each task."""

    lexicon: Lexicon
    ensembles: tuple[BoostedTrees, ...]
    calibration: Isotonic

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""
        return map_texts(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = extract_dense_features(texts, self.lexicon)
        margins = np.mean([trees.margins(features) for trees in self.ensembles], axis=0)
        return pa.array(self.calibration(margins))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to a sample of at most `max_rows` labelled documents.

    Rows with a null id or label are skipped, null text is treated as empty, and rows are
    deduplicated. If all labels are equal, every score equals that label; with no labels, every
    score is 0. Other columns are ignored.

    Args:
        documents: `(doc_id, text)`.
        labels: `(doc_id, label)`, where 1 is toxic and 0 is not.
        max_rows: Maximum number of training documents.
        max_terms: Maximum number of words and stems in the lexicon.
        seed: Random seed for sampling and fold assignment.
    """
    with scratch_scope(documents.sparkSession):
        sample_df = sample_labelled_documents(
            documents, binarize_labels(labels), max_rows, seed
        )
        sample_df = sample_df.withColumn("fold", F.pmod("draw", F.lit(_N_FOLDS)))
        *fold_lexicons, lexicon = _learn_lexicons(sample_df, max_terms)
        features_df = union_all(
            [
                sample_df.filter(F.col("fold") == fold).withColumn(
                    "own", _features_column(fold_lexicon)
                )
                for fold, fold_lexicon in enumerate(fold_lexicons)
            ]
        )
        n_features = extract_dense_features(pa.array([""]), lexicon).shape[1]
        features, is_toxic, sample_keys = collect_features(
            features_df, F.col("own"), n_features
        )

    ensembles, margins = [], np.zeros(len(features))
    for fold in range(_N_FOLDS):
        held_out = sample_keys % _N_FOLDS == fold
        ensembles.append(BoostedTrees.fit(features[~held_out], is_toxic[~held_out]))
        margins[held_out] = ensembles[-1].margins(features[held_out])
    return ToxicityModel(lexicon, tuple(ensembles), Isotonic.fit(margins, is_toxic))


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a feature matrix with one row per text."""
    words = Words.of(texts)
    raw = words.distinct
    normalised = _normalise_spelling(words.distinct)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(words.totals(pc.utf8_length(raw)), 1)
    is_obfuscated = to_numpy(
        pc.match_substring_regex(pc.ascii_lower(raw), _OBFUSCATION_PATTERN)
    )
    is_pronoun = to_numpy(pc.is_in(normalised, pa.array(SECOND_PERSON_PRONOUNS)))
    word_strengths = lexicon.strength_of(normalised)
    max_strengths = np.maximum.reduce(
        [word_strengths, *map(lexicon.strength_of, _extract_stems(normalised))]
    )

    # Lexicon hits are sparse, so store them as indices into the flattened word array.
    hits = np.flatnonzero((max_strengths > 0)[words.codes])
    hit_rows = np.searchsorted(words.bounds, hits, "right") - 1
    hit_codes = words.codes[hits]
    pronoun_indices = np.flatnonzero(is_pronoun[words.codes])
    context_starts = np.maximum(hits - _PROXIMITY_WORDS, words.bounds[hit_rows])
    context_ends = np.minimum(hits + _PROXIMITY_WORDS + 1, words.bounds[hit_rows + 1])
    is_near_pronoun = np.searchsorted(pronoun_indices, context_ends) > np.searchsorted(
        pronoun_indices, context_starts
    )

    def sum_hits_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(hit_rows, values, len(texts))

    segment_ends = np.minimum(hits + _SEGMENT_WORDS, words.bounds[hit_rows + 1])

    def compute_counts_and_densities(values: np.ndarray) -> list[np.ndarray]:
        prefix_sums = np.append(0, np.cumsum(values))
        peak = np.zeros(len(texts))
        total = sum_hits_per_text(values)
        np.maximum.at(
            peak,
            hit_rows,
            prefix_sums[np.searchsorted(hits, segment_ends)] - prefix_sums[:-1],
        )
        return [
            peak,
            total,
            peak / np.minimum(n_words, _SEGMENT_WORDS),
            total / n_words,
        ]

    columns = []
    for strengths in word_strengths[hit_codes], max_strengths[hit_codes]:
        for tier in reversed(_STRENGTH_TIERS):
            columns += compute_counts_and_densities(strengths >= tier)
        # Round so the prefix sums are exact and a text's features do not depend on earlier texts.
        columns += compute_counts_and_densities(np.rint(1000 * strengths**4))
    columns += [
        np.log1p(words.counts),
        words.totals(is_pronoun) / n_words,
        sum_hits_per_text(max_strengths[hit_codes] * is_near_pronoun),
        words.totals(pc.count_substring_regex(raw, r"\p{Lu}")) / n_chars,
        words.totals(pc.count_substring_regex(raw, r"[\pP\pS]")) / n_chars,
        words.totals(pc.count_substring(raw, "!")) / n_words,
        words.totals(is_obfuscated) / n_words,
        sum_hits_per_text((max_strengths * is_obfuscated)[hit_codes]),
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def _features_column(lexicon: Lexicon) -> Column:
    return map_texts(
        lambda t: rows_to_lists(extract_dense_features(t, lexicon)),
        "array<float>",
        "text",
    )


def _normalise_spelling(words: pa.Array) -> pa.Array:
    """Lowercase, decode leetspeak and strip non-letters, e.g. "1d.i0t!!" becomes "idiot"."""
    data, offsets = from_binary(
        pc.replace_substring_regex(pc.utf8_lower(words), r"\PL+$", "")
    )
    deobfuscated = to_binary(_LEETSPEAK_TABLE[data], offsets).view(pa.string())
    return pc.replace_substring_regex(deobfuscated, r"\PL+", "")


def _extract_stems(words: pa.Array) -> list[pa.Array]:
    """Return one array of prefix stems per stem length, with null for words that are too short."""
    lengths = pc.utf8_length(words)
    return [
        pc.if_else(
            pc.greater_equal(lengths, n),
            pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", ""),
            None,
        )
        for n in _STEM_LENGTHS
    ]


def _distinct_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct words and stems in each text."""
    words = Words.of(texts)
    words = words.respelled(_normalise_spelling(words.distinct))
    terms = pa.concat_arrays(
        [words.distinct, *_extract_stems(words.distinct)]
    ).dictionary_encode()
    term_codes = to_numpy(terms.indices.fill_null(-1)).reshape(
        1 + len(_STEM_LENGTHS), -1
    )
    n_terms = max(len(terms.dictionary), 1)
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    pairs = [
        (text_idx * n_terms + codes)[codes >= 0] for codes in term_codes[:, words.codes]
    ]
    pairs = np.sort(np.concatenate(pairs))
    text_idx, code = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_terms)
    return to_lists(
        terms.dictionary.take(code), np.searchsorted(text_idx, range(len(texts) + 1))
    )


def _learn_lexicons(sample_df: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one learned from the full sample."""
    base_rate = sample_df.agg(F.avg(F.col("label").cast("int"))).first()[0] or 0.0

    def compute_strength(excluded_fold: int) -> Column:
        """Rescale the Wilson lower bound of the term's toxic rate from [base_rate, 1] to [0, 1]."""
        is_training = F.col("fold") != excluded_fold
        n = F.count_if(is_training)
        n_toxic = F.count_if(is_training & F.col("label"))
        lower_bound = (
            n_toxic + 2 - 2 * F.sqrt(F.try_divide(n_toxic * (n - n_toxic), n) + 1)
        ) / (n + 4)
        scaled = F.try_divide(lower_bound - base_rate, F.lit(1 - base_rate))
        return F.when(scaled >= _STRENGTH_TIERS[0], scaled).otherwise(0.0)

    term = F.explode(map_texts(_distinct_terms, "array<string>", "text"))
    strengths_df = (
        sample_df.select("fold", "label", term.alias("term"))
        .groupBy("term")
        .agg(F.array(*map(compute_strength, range(_N_FOLDS + 1))).alias("strengths"))
        .filter(F.array_max("strengths") > 0)
    )
    table = top_k(
        strengths_df, [F.array_max("strengths").desc(), "term"], max_terms
    ).toArrow()
    strengths = np.array(table["strengths"].to_pylist()).reshape(-1, _N_FOLDS + 1)
    terms = table["term"].combine_chunks()
    return [
        Lexicon(terms.filter(values > 0), values[values > 0]) for values in strengths.T
    ]
