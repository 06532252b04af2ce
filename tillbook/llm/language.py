"""Language identification with a linear-chain conditional random field over words.

A word's features are its affixes, its character n-grams, and the languages whose lexicons contain
it. Learned transitions model dependencies between adjacent words, and forward-backward computes
per-word language probabilities, so a text may switch language at any point. A document's language
is the one with the highest expected word count.

Labels are per document, so training concatenates sampled word spans into mixed-language sequences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    hash_strings,
    list_sums,
    find_sorted_indices,
    concat_ranges,
    find_run_offsets,
    hash_integers,
    to_lists,
    to_numpy,
)
from tillbook.llm.batches import SLICE_BYTES, map_texts
from tillbook.llm.crf import ChainPosterior
from tillbook.llm.samples import sample_labelled_documents
from tillbook.llm.words import Words
from tillbook.sources.scratch import scratch_scope

UNDETERMINED = "und"

_FEATURE_BITS = 17
_NGRAM_CHARS = 3
_AFFIX_CHARS = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A lexicon word must occur in at least this fraction of a language's documents, and in two or more.
_MIN_LEXICON_SHARE = 0.02

# Each training step samples `_STEP_RUNS` spans of 1 to `_RUN_WORDS` words, `_CHAIN_RUNS` per chain.
_STEP_RUNS, _RUN_WORDS, _CHAIN_RUNS = 256, 24, 4
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model, small enough to serialize with each task.

    Attributes:
        languages: Language labels, in ascending order.
        lexicon: Sorted hashes of the words that are common in at least one language.
        lexicon_entries: For each lexicon word, a hash of the set of languages it is common in.
        weights: Feature weights, indexed by language and hashed feature.
        transitions: Transition scores, indexed by the languages of the current and next word.
    """

    languages: tuple[str, ...]
    lexicon: np.ndarray
    lexicon_entries: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return `(lang, score)`: the dominant language and its expected fraction of the words.

        Null text or text without letters returns `("und", 0)`. Ties resolve to the first language.
        """
        return map_texts(
            self._identify, "lang string, score double", text, self._slice_bytes
        )

    def label_words(self, text: Column | str) -> Column:
        """Return `(word, lang, probability)` for each word that contains a letter.

        Words are normalised to lower-case letters.
        """
        result_type = "array<struct<word: string, lang: string, probability: double>>"
        return map_texts(self._label_words, result_type, text, self._slice_bytes)

    @property
    def _slice_bytes(self) -> int:
        """Slice size in bytes, scaled down because memory per word grows with the language count."""
        return SLICE_BYTES * 4 // max(len(self.languages), 4)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        words = _extract_normalised_words(texts)
        sums = [
            list_sums(probs.astype(float), words.bounds)
            for probs in self._marginals(words).T
        ]
        mean_probs = np.stack(sums, axis=1) / np.maximum(words.counts, 1)[:, None]
        langs = np.array(self.languages, object)[mean_probs.argmax(axis=1)]
        langs[words.counts == 0] = UNDETERMINED
        scores = np.where(langs == UNDETERMINED, 0, mean_probs.max(axis=1).clip(0, 1))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores], ["lang", "score"]
        )

    def _label_words(self, texts: pa.Array) -> pa.ListArray:
        words = _extract_normalised_words(texts)
        marginals = self._marginals(words)
        columns = {
            "word": words.distinct.take(words.codes),
            "lang": pa.array(self.languages).take(marginals.argmax(axis=1)),
            "probability": marginals.max(axis=1).astype(float).clip(0, 1),
        }
        labelled = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        return to_lists(labelled, words.bounds)

    def _marginals(self, words: Words) -> np.ndarray:
        scores = self._word_scores(*self._features(words.distinct)).take(
            words.codes, axis=0
        )
        return ChainPosterior(scores, words.bounds, self.transitions).marginals()

    def _word_scores(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.stack(
            [list_sums(row.take(features), offsets) for row in self.weights], axis=1
        )

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of hashed features and the per-word offsets into it."""
        text = from_binary(words)[0].tobytes().decode()
        lengths = to_numpy(pc.utf8_length(words)).astype(np.int64)
        # Zero padding marks word boundaries and prevents features from spanning adjacent words.
        starts = _AFFIX_CHARS + lengths_to_offsets(lengths + _AFFIX_CHARS)
        chars = np.zeros(starts[-1], np.uint32)
        char_positions = concat_ranges(starts := starts[:-1], lengths)
        chars[char_positions] = np.frombuffer(text.encode("utf-32-le"), "<u4")

        def hash_ngrams(
            seed: int, positions: np.ndarray, step: int, max_len: int
        ) -> np.ndarray:
            hashes = [np.full(len(positions), seed, np.uint32)]
            for n in range(max_len):
                mixed = (hashes[-1] * _HASH_MULTIPLIER) ^ chars[positions + step * n]
                hashes.append(mixed * _HASH_MULTIPLIER)
            return np.stack(hashes[1:], axis=1)

        lexicon_idx = find_sorted_indices(self.lexicon, hash_strings(words))
        word_feats = np.hstack(
            [
                hash_ngrams(1, starts, 1, _AFFIX_CHARS),
                hash_ngrams(2, starts + lengths - 1, -1, _AFFIX_CHARS),
                np.append(self.lexicon_entries, np.uint32(0))[lexicon_idx, None],
            ]
        )
        ngrams = hash_ngrams(3, char_positions, 1, _NGRAM_CHARS)
        sizes = np.stack(
            [np.full(len(words), word_feats.shape[1]), lengths * _NGRAM_CHARS], axis=1
        )
        is_ngram = np.repeat(np.tile([False, True], len(words)), sizes.ravel())
        features = np.empty(len(is_ngram), np.uint32)
        features[~is_ngram], features[is_ngram] = word_feats.ravel(), ngrams.ravel()
        return (features >> (32 - _FEATURE_BITS)).astype(np.intp), lengths_to_offsets(
            sizes.sum(axis=1)
        )


def train_language_id(
    documents: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 6 * 2**20,
    n_steps: int = 150,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on a size-limited, language-balanced sample of `(doc_id, text, lang)` rows.

    Rows with a null id, a null language or no letters are skipped, and duplicate rows count once.
    If no rows remain, the model predicts "und" for every text. Other columns are ignored.

    Args:
        documents: Labelled training documents.
        max_rows: Maximum number of documents to train on.
        max_bytes: Maximum total text size. Documents that do not fit are skipped, not truncated.
        n_steps: Number of gradient steps.
        seed: Random seed for sampling and training.
    """
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    with scratch_scope(documents.sparkSession):
        sample = sample_labelled_documents(
            documents, labels, max_rows, seed, balanced=True
        )
        table = _collect_within_byte_limit(sample, max_bytes)
    table = table.filter(pc.match_substring_regex(table["text"], r"\pL"))
    words = _extract_normalised_words(table["text"].combine_chunks())
    languages, doc_labels = np.unique(to_numpy(table["label"]), return_inverse=True)
    n_labels = max(len(languages), 1)
    model = LanguageModel(
        tuple(languages) or (UNDETERMINED,),
        *_build_lexicon(words, doc_labels),
        np.zeros((n_labels, 2**_FEATURE_BITS), np.float32),
        np.zeros((n_labels, n_labels), np.float32),
    )
    if n_labels > 1:
        _fit(model, words, doc_labels, n_steps, np.random.default_rng(seed))
    return model


def _extract_normalised_words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    letters = pc.replace_substring_regex(words.distinct, r"^\PL+|[^\pL\pM]+", "")
    return words.respelled(pc.utf8_lower(letters))


def _collect_within_byte_limit(sample: DataFrame, max_bytes: int) -> pa.Table:
    sizes = sample.select("draw", F.octet_length("text")).collect()
    keys, remaining_bytes = [], max_bytes
    for sample_key, n_bytes in sorted(sizes, key=lambda row: row.draw % 2**32):
        if n_bytes <= remaining_bytes:
            keys.append(sample_key)
            remaining_bytes -= n_bytes
    keys_df = sample.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(keys, pa.int64())})
    )
    return sample.join(F.broadcast(keys_df), "draw").toArrow().sort_by("draw")


def _build_lexicon(
    words: Words, doc_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    vocab_size = max(len(words.distinct), 1)
    pairs = np.sort(
        np.repeat(np.arange(len(doc_labels)), words.counts) * vocab_size + words.codes
    )
    doc_idx, word_idx = np.divmod(pairs[find_run_offsets(pairs)[:-1]], vocab_size)
    entries = np.zeros(len(words.distinct), np.uint32)
    for language, n_docs in enumerate(np.bincount(doc_labels)):
        doc_freq = np.bincount(
            word_idx[doc_labels[doc_idx] == language], minlength=len(entries)
        )
        is_common = doc_freq >= max(2, _MIN_LEXICON_SHARE * n_docs)
        entries[is_common] += hash_integers(np.array([language])).astype(np.uint32)
    hashes = hash_strings(words.distinct.filter(entries > 0))
    return np.sort(hashes), entries[entries > 0][np.argsort(hashes)]


def _fit(
    model: LanguageModel,
    words: Words,
    doc_labels: np.ndarray,
    n_steps: int,
    rng: np.random.Generator,
) -> None:
    """Fit the model in place with AdaGrad, maximising the conditional likelihood of sampled chains."""
    n_labels, n_features = model.weights.shape
    # Sample every language with equal probability to correct for class imbalance.
    doc_probs = (
        words.counts / np.bincount(doc_labels, words.counts)[doc_labels] / n_labels
    )
    weight_accum = np.ones_like(model.weights)
    transition_accum = np.ones_like(model.transitions)
    for _ in range(n_steps):
        doc_idx = rng.choice(len(doc_probs), _STEP_RUNS, p=doc_probs)
        lengths = np.minimum(
            rng.integers(1, _RUN_WORDS + 1, _STEP_RUNS), words.counts[doc_idx]
        )
        starts = words.bounds[doc_idx] + rng.integers(
            words.counts[doc_idx] - lengths + 1
        )
        chain_offsets = lengths_to_offsets(lengths)[::_CHAIN_RUNS]
        targets = np.eye(n_labels)[np.repeat(doc_labels[doc_idx], lengths)]
        batch_words = words.distinct.take(words.codes[concat_ranges(starts, lengths)])
        features, offsets = model._features(batch_words)
        posterior = ChainPosterior(
            model._word_scores(features, offsets), chain_offsets, model.transitions
        )

        errors = np.repeat(
            (targets - posterior.marginals()).T, np.diff(offsets), axis=1
        )
        grad = np.array(
            [np.bincount(features, row, n_features) for row in errors], np.float32
        )
        _adagrad_step(model.weights, weight_accum, grad, _LEARNING_RATE)
        next_idx = np.flatnonzero(concat_ranges(0, np.diff(chain_offsets)))
        grad = (
            targets[next_idx - 1].T @ targets[next_idx]
            - posterior.expected_transitions()
        )
        _adagrad_step(model.transitions, transition_accum, grad, 10 * _LEARNING_RATE)


def _adagrad_step(
    params: np.ndarray, accum: np.ndarray, grad: np.ndarray, lr: float
) -> None:
    accum += grad**2
    params += lr * grad / np.sqrt(accum)
