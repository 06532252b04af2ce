"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. Collapse exact duplicates, so that each distinct text is searched once.
2. Compute every posting list's length with one shuffle of packed postings. Texts with too few
   shared shingles cannot have a link and are pruned; this removes most of a corpus.
3. Group the remaining texts into blocks (the `family` column) by a rare shingle they share. Each
   text queries the blocks that contain one of its rarest shingles (prefix filtering). Its other
   shingles are too few to reach the required overlap alone, so no link is missed and boilerplate
   generates no candidates.
4. Split each block into tiles with a bounded number of indexed texts and query texts. Within a
   tile, the queries search the inverted index using DivideSkip.

Large blocks are first searched against a small sample of their members. Texts connected by that
pass need not be compared with each other, so the cost of a large group of near-duplicates is linear
in its size rather than quadratic. Shingles are compared by 64-bit hash.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import column
from tillbook.llm.arrays import from_binary, find_run_offsets, to_binary, to_numpy
from tillbook.llm.batches import map_texts, text_slices
from tillbook.llm.copies import (
    LINK_SUMMARY_SCHEMA,
    get_mode_per_group,
    deduplicate_values,
    summarise_tile,
    assign_components,
)
from tillbook.llm.divide_skip import InvertedIndex
from tillbook.llm.expressions import ceil_div, let, uniform, whole_text
from tillbook.llm.words import shingle_sets
from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_per_key
from tillbook.sources.scratch import materialize, materialize_job

SHINGLE_WORDS = 5
THRESHOLD = 0.75
TILE_TEXTS = 256

# Approximate limit on shingles in memory per task, for a postings bucket or one side of a tile.
_TASK_SHINGLES = 2**20

# A token encodes a shingle's posting list length class, its bucket, and 32 bits of its hash, so
# tokens sort rarest first. At worst, a token collision causes an unnecessary query.
_BUCKET_SHIFT, _CLASS_SHIFT = 32, 57


def jaccard_classes(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = False,
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Cluster `(doc_id, text)` rows, returning doc_id, n_shingles and component_id for each.

    Each document is represented by its distinct shingles after ASCII lower-casing; a text shorter
    than a shingle counts as one shingle. Two rows are linked if intersection / union >=
    `threshold`, in exact arithmetic. `component_id` is the smallest id in the connected component.
    `count_links` adds `n_links`, the number of directly linked rows, which requires comparing all
    near-duplicate pairs, tile by tile.

    Null, empty or blank texts have no shingles and no links. Duplicate rows are linked to each
    other. Rows with a null id are linked normally, but null is ignored when choosing the component
    id. Other columns are ignored; empty input produces empty output. `tile_texts` controls the size
    of each unit of work and does not affect the result.
    """
    clusters = _compute_clusters(
        documents, threshold, shingle_words, tile_texts, count_links
    )
    count_cols = ["n_links"] if count_links else []
    return clusters.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", *count_cols
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_classes` cluster, with all its columns.

    Rows with the same id and text are deduplicated. A cluster with only null ids keeps one row per
    distinct text.
    """
    clusters = _compute_clusters(
        documents, threshold, shingle_words, TILE_TEXTS, count_links=False
    )
    join_key = F.struct("id", "text_hash").alias("key")
    canonical_keys = clusters.filter(F.equal_null("id", "component_id")).select(
        join_key
    )
    rows = documents.select(
        F.col("doc_id").alias("id"),
        F.xxhash64(whole_text("text")).alias("text_hash"),
        F.struct(*map(column, documents.columns)).alias("row"),
    )
    canonical_rows = rows.select(join_key, "row").join(
        canonical_keys, "key", "left_semi"
    )
    return canonical_rows.dropDuplicates(["key"]).select("row.*")


def _compute_clusters(
    documents: DataFrame,
    threshold: float,
    shingle_words: int,
    tile_texts: int,
    count_links: bool,
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle must have a word."
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    rows = documents.select(
        F.col("doc_id").alias("id"), whole_text("text").alias("value")
    )

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(shingle_sets(texts, shingle_words)[1]))

    def build_clusters() -> DataFrame:
        texts = deduplicate_values(
            rows,
            n_shingles=map_texts(count_shingles, "bigint", "value"),
            text_hash=F.xxhash64("value"),
        )

        def search(roles: DataFrame) -> DataFrame:
            return (
                _tiles(roles, tile_texts)
                .join(texts.select("number", "copies", "value"), "number")
                .select("number", "copies", "value", F.inline("tiles"))
                .groupBy("family", "shard", "wave")
                .applyInArrow(
                    lambda tile: _search_tile(tile, ratio, shingle_words),
                    LINK_SUMMARY_SCHEMA,
                )
            )

        roles = _assign_roles(
            _build_prefixes(texts, _find_shared_tokens(texts, shingle_words), ratio)
        )
        summaries = (
            search(roles)
            if count_links
            else _find_connecting_links(roles, search, tile_texts)
        )
        clusters = assign_components(
            rows, texts, summaries, linkable=F.col("n_shingles") > 0
        )
        return clusters.select(
            "id", "text_hash", "n_shingles", "component_id", "n_links"
        )

    return materialize_job(documents.sparkSession, "jaccard-classes", build_clusters)


def _find_shared_tokens(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return (number, token) for each shingle of a text whose posting list has multiple entries."""
    n_postings = texts.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = min(
        n_postings // _TASK_SHINGLES + 1, 2 ** (_CLASS_SHIFT - _BUCKET_SHIFT)
    )

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["value"]):
                yield _pack_postings(batch[row_slice], shingle_words, n_buckets)

    return (
        texts.select("number", "value")
        .mapInArrow(partition_postings, "bucket bigint, hashes binary, numbers binary")
        .groupBy("bucket")
        .applyInArrow(_postings_to_shared_tokens, "number bigint, token bigint")
    )


def _pack_postings(
    texts: pa.RecordBatch, shingle_words: int, n_buckets: int
) -> pa.RecordBatch:
    """Pack a batch's postings into one row per bucket, a third the size of one row per posting."""
    shingles, offsets = shingle_sets(texts["value"], shingle_words)
    buckets = ((shingles >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    text_ids = np.repeat(to_numpy(texts["number"]), np.diff(offsets))
    bucket_offsets = find_run_offsets(buckets[order])
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_offsets[:-1]]].astype(np.int64),
            "hashes": to_binary(shingles[order].astype(np.uint32), bucket_offsets),
            "numbers": to_binary(text_ids[order], bucket_offsets),
        }
    )


def _postings_to_shared_tokens(bucket: pa.Table) -> pa.Table:
    hashes = from_binary(bucket["hashes"].combine_chunks())[0].view(np.uint32)
    text_ids = from_binary(bucket["numbers"].combine_chunks())[0].view(np.int64)
    order = np.argsort(hashes)
    list_lengths = np.diff(find_run_offsets(hashes[order]))
    length_class = np.empty(len(hashes), np.int64)
    length_class[order] = np.repeat(
        np.log2(list_lengths).astype(np.int64), list_lengths
    )
    shared_idx = np.flatnonzero(length_class)
    bucket_bits = bucket["bucket"][0].as_py() << _BUCKET_SHIFT
    tokens = length_class[shared_idx] << _CLASS_SHIFT | bucket_bits | hashes[shared_idx]
    return pa.table({"number": text_ids[shared_idx], "token": tokens})


def _build_prefixes(
    texts: DataFrame, shared_tokens: DataFrame, ratio: Fraction
) -> DataFrame:
    """Compute the blocking key (`family`) and token prefixes of each text that may have a link.

    If two texts are linked, their rarest shared token is in both the query prefix (`sought`) of the
    smaller text and the index prefix (`offered`) of the larger one.
    """

    def get_prefix(min_fraction: Fraction) -> Column:
        overlap = ceil_div(
            F.col("n_shingles") * min_fraction.numerator, min_fraction.denominator
        )
        length = F.greatest(F.size("tokens") - overlap + 1, F.lit(0))
        return F.slice("tokens", 1, length.cast("int"))

    def get_first_token(length_class: Column) -> Column:
        return F.filter(
            "offered", lambda t: F.shiftright(t, _CLASS_SHIFT) == length_class
        )[0]

    prefixes = (
        shared_tokens.groupBy("number")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .join(texts.select("number", "n_shingles"), "number")
        .withColumns(
            {
                "offered": get_prefix(ratio),
                "sought": get_prefix(2 * ratio / (1 + ratio)),
            }
        )
        .filter(F.size("offered") > 0)
        # Block on the last length class: the rarest tokens reflect a text's edits, not its group.
        .withColumn(
            "family",
            let(
                F.shiftright(F.element_at("offered", -1), _CLASS_SHIFT), get_first_token
            ),
        )
    )
    return materialize(prefixes.drop("tokens"), "prefixes")


def _assign_roles(prefixes: DataFrame) -> DataFrame:
    """Return one row per text and block it is indexed in (`resides`) and/or queries (`visits`)."""
    text_cols = ["number", "n_shingles"]
    index_tokens = prefixes.select(
        "family", F.explode("offered").alias("token")
    ).distinct()
    query_tokens = prefixes.select(*text_cols, F.explode("sought").alias("token"))
    queries = join_per_key(query_tokens, index_tokens, "token").select(
        *text_cols, "family", F.lit(False)
    )
    roles = (
        prefixes.select(*text_cols, "family", F.lit(True).alias("at_home"))
        .union(queries)
        .groupBy(*text_cols, "family")
        .agg(
            F.bool_or("at_home").alias("resides"),
            (~F.bool_and("at_home")).alias("visits"),
        )
    )
    return materialize(roles, "roles")


def _find_connecting_links(
    roles: DataFrame, search: Callable[[DataFrame], DataFrame], tile_texts: int
) -> DataFrame:
    """Return summaries with the same connectivity as `search(roles)`, without counting every link.

    Members of a large block are first compared with a small random sample of that block. The second
    pass skips pairs within each block's largest known component and compares all remaining pairs.
    """
    large_blocks = (
        roles.groupBy("family")
        .agg(F.least(F.count_if("resides"), F.count_if("visits")).alias("crowd"))
        .filter(F.col("crowd") > 4 * tile_texts)
    )
    if large_blocks.isEmpty():
        return search(roles)
    is_unsampled = (
        uniform(F.col("family"), F.col("number")) * F.col("crowd") >= tile_texts / 4
    )
    sample_links = search(
        _exclude_exempt_pairs(join_per_key(roles, large_blocks, "family"), is_unsampled)
    )
    components = connected_components(
        sample_links.select("number", "connected_to")
    ).toDF("number", "class")

    labelled = roles.join(components, "number", "left")
    labelled = join_per_key(
        labelled, get_mode_per_group(labelled, "class", per="family"), "family", "left"
    )
    remaining = _exclude_exempt_pairs(
        labelled, F.coalesce(F.expr("class = commonest"), F.lit(False))
    )
    return search(materialize(remaining, "roles")).union(
        components.withColumn("n_links", F.lit(0))
    )


def _exclude_exempt_pairs(roles: DataFrame, exempt: Column) -> DataFrame:
    """Split each block in two so that all pairs are compared unless both texts are `exempt`."""

    def make_role(sub_block: int, is_indexed: Column, is_query: Column) -> Column:
        block_key = F.xxhash64("family", F.lit(sub_block)).alias("family")
        return F.struct(
            block_key, is_indexed.alias("resides"), is_query.alias("visits")
        )

    is_indexed = F.col("resides")
    is_query = F.col("visits")
    splits = [
        make_role(0, is_indexed & ~exempt, is_query),
        make_role(1, is_indexed & exempt, is_query & ~exempt),
    ]
    return roles.select("number", "n_shingles", F.inline(F.array(*splits))).filter(
        is_indexed | is_query
    )


def _tiles(roles: DataFrame, tile_texts: int) -> DataFrame:
    """Assign texts to `tiles`, pairing each index shard of a block with each query batch (`wave`)."""

    def count_splits(role: str) -> Column:
        n_texts = F.count_if(role)
        n_shingles = F.sum(F.when(F.col(role), F.col("n_shingles")))
        n_splits = F.greatest(
            ceil_div(n_texts, tile_texts), ceil_div(n_shingles, _TASK_SHINGLES)
        )
        return F.least(n_splits, n_texts)

    def assign_split(role: str, count_col: str) -> Column:
        return F.when(
            F.col(role), F.pmod(F.xxhash64("number"), F.col(count_col))
        ).otherwise(-1)

    def list_splits(role: str, count_col: str) -> Column:
        return F.filter(
            F.sequence(F.lit(0), F.col(count_col) - 1), lambda _: F.col(role)
        )

    index_shard = assign_split("resides", "n_shards")
    query_batch = assign_split("visits", "n_waves")

    def make_tile(shard: Column, batch: Column) -> Column:
        return F.struct(
            F.col("family"),
            shard.alias("shard"),
            batch.alias("wave"),
            (shard == index_shard).alias("resides"),
            (batch == query_batch).alias("visits"),
        )

    blocks = (
        roles.groupBy("family")
        .agg(
            count_splits("resides").alias("n_shards"),
            count_splits("visits").alias("n_waves"),
        )
        .filter(F.least("n_shards", "n_waves") > 0)
    )
    tiles = F.array_union(
        F.transform(
            list_splits("resides", "n_waves"),
            lambda batch: make_tile(index_shard, batch),
        ),
        F.transform(
            list_splits("visits", "n_shards"),
            lambda shard: make_tile(shard, query_batch),
        ),
    )
    per_text = join_per_key(roles, blocks, "family").groupBy("number")
    return materialize(
        per_text.agg(F.flatten(F.collect_list(tiles)).alias("tiles")), "tiles"
    )


def _search_tile(tile: pa.Table, ratio: Fraction, shingle_words: int) -> pa.Table:
    """Match each query against indexed texts later in size order, so each pair is compared once."""
    shingles, offsets = shingle_sets(tile["value"].combine_chunks(), shingle_words)
    sets = np.split(shingles, offsets[1:-1])
    sizes = np.diff(offsets)
    by_size = np.lexsort((to_numpy(tile["number"]), sizes))
    is_indexed = to_numpy(tile["resides"])[by_size]
    is_query = to_numpy(tile["visits"])[by_size]
    indexed_rows = by_size[is_indexed]
    indexed_sizes = sizes[indexed_rows]
    index = (
        InvertedIndex([sets[row] for row in indexed_rows])
        if len(indexed_rows)
        else None
    )

    def required_overlap(total_size: np.ndarray) -> np.ndarray:
        return -(-total_size * ratio.numerator // (ratio.numerator + ratio.denominator))

    adjacency = np.zeros((len(tile), len(tile)), bool)
    for query_row, start in zip(by_size[is_query], np.cumsum(is_indexed)[is_query]):
        size = sizes[query_row]
        stop = np.searchsorted(
            indexed_sizes, size * ratio.denominator // ratio.numerator, "right"
        )
        if start < stop:
            min_overlap = int(required_overlap(size + indexed_sizes[start]))
            candidates, overlaps = index.search(
                sets[query_row], min_overlap, range(start, stop)
            )
            matches = candidates[
                overlaps >= required_overlap(size + indexed_sizes[candidates])
            ]
            adjacency[query_row, indexed_rows[matches]] = True
    return summarise_tile(tile, adjacency | adjacency.T)
