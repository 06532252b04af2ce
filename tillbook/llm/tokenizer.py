"""BPE tokenization of Arrow batches, using a vocabulary in the `tokenizers` JSON format."""

import os
import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillbook.llm.arrays import lengths_to_offsets, from_lists, to_lists, to_numpy
from tillbook.llm.words import Words

DEFAULT_FILE = "word_bpe_49k.json"

_PIECE_CACHE_SIZE = 400_000

# Most words in a corpus are Latin letters with optional trailing punctuation.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_CLOSERS = '.,;:!?")%*'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_CLOSERS}]*$"

# Detects tokenizers that preserve whitespace or case, or allow tokens to span words: for those,
# encoding this text word by word gives a different result than encoding it whole.
_PROBE_TEXT = (
    f"  The quick\tÉté,  naïve\n\nSTRASSE{_CLOSERS} it's 12.5 of the é 中文 done.\r\n"
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with the job so executors do not need the file."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load from a local file, defaulting to `DEFAULT_FILE` under `$TOKENIZER_DIR`."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(file.read_text(encoding="utf-8"))

    def codec(self) -> "Codec":
        """Return the codec for this vocabulary, cached per process and shared across tasks."""
        return _get_codec(self.definition)


class Codec:
    """Encodes and decodes like `tokenizers`, without adding special tokens, truncating or padding.

    If the tokenizer has an end-of-word suffix and ignores case and whitespace, a word's token ids
    are context-independent. Each distinct word is then encoded once, which is many times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.longest_added_token = max(map(len, added_tokens), default=0)
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(self.n_ids)), pa.string()
        )
        self._cache: dict[str, bytes] = {}
        self._is_wordwise = (
            bool(getattr(tokenizer.model, "end_of_word_suffix", None))
            and all(re.fullmatch(r"[<\[]\S+[>\]]", token) for token in added_tokens)
            and self._encode_wordwise(pa.array([_PROBE_TEXT])).to_pylist()
            == [self._ids(_PROBE_TEXT)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Texts must not be null."""
        if self._is_wordwise:
            return self._encode_wordwise(texts)
        return pa.array(
            [self.encode_one(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def encode_one(self, text: str) -> np.ndarray:
        """Return the token ids for a single text."""
        return np.array(self._ids(text), np.int32)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids, keeping special tokens and skipping null or unknown ids."""
        flat_ids, offsets = from_lists(id_lists)
        ids = to_numpy(flat_ids.fill_null(-1))
        valid_indices = np.flatnonzero((ids >= 0) & (ids < self.n_ids))
        ids, offsets = ids[valid_indices], np.searchsorted(valid_indices, offsets)
        if self._tokenizer.decoder is None and not self._tokens.null_count:
            return pc.binary_join(to_lists(self._tokens.take(ids), offsets), " ")
        decode = self._tokenizer.decode
        texts = [
            decode(ids[a:b].tolist(), skip_special_tokens=False)
            for a, b in pairwise(offsets)
        ]
        return pa.array(texts, pa.string())

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_wordwise(self, texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts)
        # Split off trailing punctuation and lowercase, so that "Word," and "word" share the piece
        # "word". This halves the number of pieces to encode.
        separated = pc.replace_substring_regex(
            words.distinct, f"[{_CLOSERS}]+$", r" \0"
        )
        is_plain = pc.match_substring_regex(words.distinct, _PLAIN_WORD_PATTERN)
        pieces = Words.of(
            pc.if_else(is_plain, pc.utf8_lower(separated), words.distinct)
        )
        piece_ids = self._encode_pieces(to_numpy(pieces.distinct).tolist())
        return _concat_word_lists(_concat_word_lists(piece_ids, pieces), words)

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        if len(self._cache) > _PIECE_CACHE_SIZE:
            # Evict the newest entries, since frequent pieces tend to be cached first.
            self._cache = dict(islice(self._cache.items(), _PIECE_CACHE_SIZE * 3 // 4))
        get_cached = self._cache.get
        encoded = [get_cached(piece) or self._encode_new(piece) for piece in pieces]
        offsets = (
            lengths_to_offsets(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            // 4
        )
        return to_lists(np.frombuffer(b"".join(encoded), np.int32), offsets)

    def _encode_new(self, piece: str) -> bytes:
        if piece.isascii() and piece.isalpha() and piece.islower():
            # Fast path: no need for normalisation or pre-tokenization, which dominate encoding time.
            ids = [token.id for token in self._tokenizer.model.tokenize(piece)]
        else:
            ids = self._ids(piece)
        self._cache[piece] = packed = np.array(ids, np.int32).tobytes()
        return packed


def _concat_word_lists(lists_by_word: pa.ListArray, words: Words) -> pa.ListArray:
    """Look up the list for each word and concatenate the results per text."""
    values, word_offsets = from_lists(lists_by_word.take(words.codes))
    return to_lists(values, word_offsets[words.bounds])


_get_codec = lru_cache(maxsize=1)(Codec)
