"""Split batches of texts into words, delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_lists,
    hash_strings,
    list_sums,
    concat_ranges,
    hash_integers,
    to_numpy,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, so expensive operations run once per distinct word in a batch.

    Attributes:
        distinct: The dictionary of distinct words.
        codes: The index into `distinct` of each word occurrence, flattened across texts.
        bounds: The offsets into `codes` that delimit each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        flat_words, offsets = from_lists(pc.ascii_split_whitespace(texts))
        encoded = flat_words.dictionary_encode()
        return cls(
            encoded.dictionary, to_numpy(encoded.indices), offsets
        )._without_empty()

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def respelled(self, replacements: pa.Array) -> "Words":
        """Return a copy with each distinct word replaced. An empty replacement drops the word."""
        encoded = replacements.dictionary_encode()
        codes = to_numpy(encoded.indices)[self.codes]
        return Words(encoded.dictionary, codes, self.bounds)._without_empty()

    def totals(self, values_by_word: np.ndarray | pa.Array) -> np.ndarray:
        """Sum values over the words of each text, given one value per distinct word."""
        return list_sums(np.asarray(values_by_word)[self.codes], self.bounds)

    def _without_empty(self) -> "Words":
        nonempty_indices = np.flatnonzero(
            (to_numpy(pc.binary_length(self.distinct)) > 0)[self.codes]
        )
        codes = self.codes[nonempty_indices].astype(np.intp)
        return Words(
            self.distinct, codes, np.searchsorted(nonempty_indices, self.bounds)
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, and their offsets.

    ASCII letters are lowercased first. A text with fewer than `shingle_size` words produces one
    shingle; a text with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    counts = words.counts
    # Zero-pad each text to complete short shingles and stop shingles from spanning texts.
    padded_offsets = lengths_to_offsets(counts + shingle_size - 1)
    starts = padded_offsets[:-1]
    total = padded_offsets[-1]
    padded = np.zeros(total + shingle_size, np.uint64)
    padded[concat_ranges(starts, counts)] = hash_strings(words.distinct)[words.codes]
    rolling_hashes = np.zeros(total, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + total]

    n_shingles = np.maximum(counts - shingle_size + 1, counts > 0)
    shingles = hash_integers(rolling_hashes[concat_ranges(starts, n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    unique_indices = np.flatnonzero(is_run_start[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)
