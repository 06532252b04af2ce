"""BPE encoding by tree concatenation, and decoding.

Long texts are recursively split at the midpoint until the leaves are short enough. Each leaf becomes
its own row so that leaves are encoded in parallel. Sibling encodings are then merged bottom-up: a
window around the split is re-encoded, and doubled until its token ids match those of both halves.
The result is identical to encoding the whole text at once.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import column
from tillbook.llm.arrays import to_numpy
from tillbook.llm.batches import map_column, map_texts
from tillbook.llm.expressions import as_column, whole_text
from tillbook.llm.tokenizer import Codec, Vocabulary

LEAF_CHARS = 2**15

# Number of characters on each side of a split in the initial window.
_INITIAL_WINDOW_RADIUS = 128

# Number of consecutive token ids that must match between a window and a half. One is enough for BPE
# itself, where a sequence is valid if every adjacent pair is; the rest let the pre-tokenizer regex
# resynchronise.
_MIN_MATCHING_TOKENS = 16


class EncodedText(NamedTuple):
    """A text and its token ids."""

    text: str
    ids: np.ndarray


def encode_documents(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Tokenize `text`, returning one row per input row with the `keep` columns and token `ids`.

    No special tokens are added, but any that appear literally in a text are encoded to their ids.
    Null or empty text produces an empty array. Duplicate rows and null keys are preserved. Other
    columns are ignored, and empty input returns no rows.

    Texts of up to `leaf_chars` characters form a single leaf and are encoded without a shuffle.
    Longer texts are shuffled and come last in the output. `leaf_chars` never affects the ids.
    """
    if "ids" in keep:
        raise ValueError("The result has its own column `ids`; rename the one to keep.")
    passthrough = F.struct(*map(column, keep)).alias("kept")
    texts_df = documents_df.select(passthrough, whole_text("text").alias("text"))
    is_long = F.length("text") > leaf_chars

    def encode_column(text_col: str) -> Column:
        return map_texts(
            lambda texts: vocabulary.codec().encode(texts), "array<int>", text_col
        )

    def merge_leaves(trees: pa.ListArray) -> pa.ListArray:
        merged_ids = [
            merge_encodings(vocabulary.codec(), _leaves_from_arrow(tree.values)).ids
            for tree in trees
        ]
        return pa.array(merged_ids, pa.list_(pa.int32()))

    # Collapsing duplicate rows into a count limits each group to one text, and the shuffle
    # distributes the leaves across tasks.
    document_keys = ["kept", "digest"]
    trees_df = (
        texts_df.filter(is_long)
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
        .select(
            *document_keys,
            F.posexplode(_split_into_leaves(F.col("text"), leaf_chars)).alias(
                "place", "text"
            )
        )
        .groupBy(*document_keys, "place", "text")
        .count()
        .withColumn("ids", encode_column("text"))
        .groupBy(*document_keys, "count")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "text", "ids"))).alias(
                "leaves"
            )
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    )
    short_df = texts_df.filter(~is_long).select(
        "kept", encode_column("text").alias("ids")
    )
    long_df = trees_df.select(
        "kept", map_column(merge_leaves, "array<int>", F.col("leaves")).alias("ids")
    )
    return short_df.unionByName(long_df).select("kept.*", "ids")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids with the vocabulary's decoder, including special tokens.

    A null or empty array decodes to an empty string. Null and unknown ids are skipped.
    """
    token_ids = as_column(ids).cast("array<int>")
    return map_column(
        lambda batch: vocabulary.codec().decode(batch), "string", token_ids
    )


def merge_encodings(codec: Codec, leaves: Sequence[EncodedText]) -> EncodedText:
    """Merge the leaves' encodings into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    mid = len(leaves) // 2
    return _merge_pair(
        codec,
        merge_encodings(codec, leaves[:mid]),
        merge_encodings(codec, leaves[mid:]),
    )


def _merge_pair(codec: Codec, left: EncodedText, right: EncodedText) -> EncodedText:
    radius = max(_INITIAL_WINDOW_RADIUS, codec.longest_added_token)
    while True:
        tail = left.text[-radius:]
        head = right.text[:radius]
        window_ids = codec.encode_one(tail + head)
        left_splice = _find_splice_point(
            left.ids, codec.encode_one(tail), window_ids, tail == left.text
        )
        right_splice = _find_splice_point(
            right.ids[::-1],
            codec.encode_one(head)[::-1],
            window_ids[::-1],
            head == right.text,
        )
        if left_splice and right_splice:
            (n_left, skip_first), (n_right, skip_last) = left_splice, right_splice
            middle_ids = window_ids[skip_first : len(window_ids) - skip_last]
            ids = np.concatenate(
                [left.ids[:n_left], middle_ids, right.ids[len(right.ids) - n_right :]]
            )
            return EncodedText(left.text + right.text, ids)
        radius *= 2


def _find_splice_point(
    half_ids: np.ndarray,
    overlap_ids: np.ndarray,
    window_ids: np.ndarray,
    covers_half: bool,
) -> tuple[int, int] | None:
    """Return the splice indices into `half_ids` and `window_ids`, or None if too few ids match.

    `overlap_ids` encodes the text they share. It ends where the half ends and starts where the
    window starts, so it aligns their ids without needing character offsets.
    """
    if covers_half:
        return 0, 0
    suffix_length = _common_prefix_length(half_ids[::-1], overlap_ids[::-1])
    prefix_length = _common_prefix_length(window_ids, overlap_ids)
    if suffix_length + prefix_length - len(overlap_ids) < _MIN_MATCHING_TOKENS:
        return None
    return len(half_ids) - suffix_length, len(overlap_ids) - suffix_length


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    n = min(len(left), len(right))
    return int(np.append(left[:n] != right[:n], True).argmax())


def _split_into_leaves(text: Column, leaf_chars: int) -> Column:
    """Bisect the text repeatedly and return the leaves in order."""

    def split_in_half(chunk: Column) -> Column:
        mid = F.shiftright(F.length(chunk), 1)
        return F.array(F.left(chunk, mid), F.substr(chunk, mid + 1))

    depth = F.greatest(F.ceil(F.log2(F.length(text) / leaf_chars)), F.lit(1))
    return F.aggregate(
        F.sequence(F.lit(1), depth),
        F.array(text),
        lambda chunks, _: F.flatten(F.transform(chunks, split_in_half)),
    )


def _leaves_from_arrow(leaves: pa.StructArray) -> list[EncodedText]:
    texts = leaves.field("text").to_pylist()
    id_lists = leaves.field("ids")
    return [
        EncodedText(text, to_numpy(ids.values)) for text, ids in zip(texts, id_lists)
    ]
