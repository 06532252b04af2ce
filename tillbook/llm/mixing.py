"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

1. Each source is assigned a target word count, which determines an exact quota of blocks.
2. A source's documents are sorted in a seeded random order, which is repeated for each epoch.
   Blocks are consecutive ranges of that stream; each document is assigned, unsplit, to the block
   that contains its midpoint.
3. A binary tree over the output shards splits the quotas: at each node, the left child's blocks
   are sampled without replacement from the node's blocks. Shard composition then matches a global
   shuffle of all blocks, although each node needs only its own counts.
4. Each shard takes its range of every source's permuted blocks and shuffles them locally.

Only ids and sizes are shuffled until the text is requested. Uses only built-in SQL functions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import column
from tillbook.llm.draws import array_sum, multivariate_hypergeometric, permute_index
from tillbook.llm.expressions import floor_div, let, whole_text
from tillbook.llm.words import WORD_PATTERN
from tillbook.operators.joins import join_per_key
from tillbook.operators.ordering import with_row_numbers, with_running_totals
from tillbook.sources.scratch import materialize

# Limited because the sources table is broadcast and the tree's root holds a count per source.
MAX_SOURCES = 100_000

# Repartition the tree's nodes each time this many levels have been expanded.
_LEVELS_PER_STAGE = 6


@dataclass(frozen=True)
class MixPlan:
    """The sampling and shard assignment plan for a mix.

    Attributes:
        sources: source, source_no, source_size, target (both in words) and quota (in blocks).
        layout: One row per input row: its `key`, `size`, and `ordinal` within its source.
        placements: One row per document copy in the mix: the layout columns, `epoch`, `block`,
            `shard` and `shuffle_key`. The mix is sorted by the last two.
    """

    sources: DataFrame
    layout: DataFrame
    placements: DataFrame

    def report(self) -> DataFrame:
        """Summarise how the mix uses each input row.

        Returns doc_id, size, source_size, target, taken (in words), source and shards.
        """
        join_keys = ["source_no", "ordinal"]
        usage = self.placements.groupBy(*join_keys).agg(
            F.sum("size").alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        joined = self.layout.join(usage, join_keys, "left").join(
            F.broadcast(self.sources), "source_no"
        )
        return joined.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
            F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards"),
        )

    def apply(self, documents: DataFrame, shard_column: str | None = None) -> DataFrame:
        """Return the selected documents with all their columns, repeated and ordered per the plan.

        If `shard_column` is given, that column is added or replaced with each copy's shard.
        """
        row_struct = F.struct(*map(column, documents.columns)).alias("row")
        unique_rows = documents.select(_row_key(documents), row_struct).dropDuplicates(
            ["key"]
        )
        placements = self.placements.select("key", "shard", "shuffle_key")
        mixed = unique_rows.join(placements, "key").orderBy("shard", "shuffle_key")
        column_names = [name for name in documents.columns if name != shard_column]
        shard_exprs = [F.col("shard").alias(shard_column)] if shard_column else []
        return mixed.select(
            *(F.col("row")[name].alias(name) for name in column_names), *shard_exprs
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 4096,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `(doc_id, text, source)` rows. Deterministic for the same rows and seed.

    Each source's sampled word count is within half a document of its target. Shard sizes differ by
    at most one block. No document is split or used more than `ceil(max_epochs)` times.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, nor
    do null, empty or blank texts. Duplicate rows and rows with a null id are all counted.
    Extra columns may have any name, and empty input produces an empty mix.

    Args:
        documents: The rows to mix.
        weights: `(source, weight)`. Multiple weights for the same source are summed.
        total_share: Size of the mix, as a multiple of the total input word count.
        max_epochs: Caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources by weight.
        block_words: Number of words per block.
        shard_blocks: Approximate number of blocks per shard.
        seed: Random seed for all sampling and shuffling.
    """
    word_count = (
        F.regexp_count(whole_text("text"), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    sizes = materialize(
        documents.select(_row_key(documents), "source", word_count, sort_key), "sizes"
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if source_sizes.count() > MAX_SOURCES:
        raise ValueError(
            f"A mix can weigh at most {MAX_SOURCES} sources; group them first."
        )
    quota = F.ceil(F.col("target") / block_words)
    targets = _allocate_targets(source_sizes, weights, total_share, max_epochs)
    sources = materialize(targets.withColumn("quota", quota), "sources")

    numbered = join_per_key(
        sizes, F.broadcast(sources.select("source", "source_no")), "source"
    )
    running_totals = with_running_totals(
        numbered.drop("source"),
        order_by=["draw", "key"],
        totals={"end": F.col("size"), "ordinal": F.lit(1)},
        per=["source_no"],
    )
    layout = materialize(running_totals.drop("draw"), "layout")

    midpoint = F.col("epoch") * F.col("source_size") + F.col("end") - F.col("size") / 2
    placements = (
        layout.filter(F.col("size") > 0)
        .join(F.broadcast(sources), "source_no")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(math.floor(max_epochs))))
        )
        .filter(midpoint < F.col("target"))
        .select(
            *layout.columns, "epoch", F.floor(midpoint / block_words).alias("block")
        )
        .join(assign_blocks(sources, shard_blocks, seed), ["source_no", "block"])
        .withColumn(
            "shuffle_key", F.xxhash64(F.lit(seed), "source_no", "ordinal", "epoch")
        )
    )
    return MixPlan(sources, layout, placements)


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `(source, weight)`, cycling `weights` over sources in code point order, null last."""
    sources = documents.select("source").distinct()
    ranked = with_row_numbers(sources, "rank", [F.asc_nulls_last("source")])
    weight = F.get(
        F.lit([float(w) for w in weights]),
        ((F.col("rank") - 1) % len(weights)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def assign_blocks(quotas: DataFrame, shard_blocks: int, seed: int = 0) -> DataFrame:
    """Expand each `(source_no, quota)` to exactly one `(source_no, block, shard)` row per block."""
    n_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(1, math.ceil(n_blocks / shard_blocks))
    draw_ranges = F.collect_list(
        _make_draw_range(F.col("source_no"), F.lit(0).cast("bigint"), F.col("quota"))
    )
    nodes = quotas.agg(
        F.lit(0).cast("bigint").alias("shard"),
        F.lit(n_shards).cast("bigint").alias("n_shards"),
        F.sort_array(draw_ranges).alias("shares"),
    )
    # The data is small but compute-heavy, so set the partition count to stop Spark coalescing it.
    n_partitions = min(
        n_shards, int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    children = _split_node(seed)
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(children))
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(min(n_partitions, 2**level), "shard")
    leaves = nodes.select("shard", F.inline("shares")).repartition(
        n_partitions, "shard", "source_no"
    )
    draw_indices = F.sequence("first_draw", F.col("first_draw") + F.col("n_draws") - 1)
    block = permute_index(
        F.col("draw"), F.col("quota"), F.xxhash64(F.lit(seed), "source_no")
    )
    return (
        leaves.filter(F.col("n_draws") > 0)
        .join(F.broadcast(quotas.select("source_no", "quota")), "source_no")
        .withColumn("draw", F.explode(draw_indices))
        .select("source_no", block.alias("block"), "shard")
    )


def _row_key(documents: DataFrame) -> Column:
    """Build a join key from `doc_id` and a hash of all columns, so identical rows share a key."""
    values = F.array(
        *(column(name).cast("string") for name in sorted(documents.columns))
    )
    digest = F.xxhash64(F.transform(values, lambda value: F.xxhash64(value)))
    return F.struct("doc_id", digest.alias("digest")).alias("key")


def _allocate_targets(
    source_sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight without exceeding any source's cap (water-filling).

    Sources reach their caps in order of cap / weight. For each source, assuming that all earlier
    ones are capped gives a level (words per unit of weight) that never overestimates and is exact
    for the first uncapped source. The correct level is therefore the maximum over all sources.
    """
    source_weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    weight, cap = F.col("weight"), F.col("cap")
    running_window = Window.orderBy(F.try_divide(cap, weight), "source")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = F.sum(cap).over(running_window) - cap
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    budget = F.sum("source_size").over(full_window) * float(total_share)
    level = F.max("level").over(full_window)
    return (
        join_per_key(source_sizes, source_weights, "source", "left")
        .withColumn("weight", F.greatest(weight, F.lit(0.0)))
        .withColumn("cap", F.signum(weight) * F.col("source_size") * max_epochs)
        .withColumn("level", F.try_divide(budget - capped_words, remaining_weight))
        .select(
            "source",
            F.row_number().over(running_window).alias("source_no"),
            "source_size",
            F.least(cap, level * weight).alias("target"),
        )
    )


def _make_draw_range(source_no: Column, first_draw: Column, n_draws: Column) -> Column:
    """Build the struct describing a node's range of draws from one source."""
    return F.struct(
        source_no.alias("source_no"),
        first_draw.alias("first_draw"),
        n_draws.alias("n_draws"),
    )


def _split_node(seed: int) -> Column:
    """Split a `(shard, n_shards, shares)` node in two. A single-shard node yields only itself."""
    shard = F.col("shard")
    n_shards = F.col("n_shards")
    counts = F.col("shares.n_draws")
    n_left = floor_div(n_shards, 2)

    def make_node(
        first_shard: Column, shard_count: Column, draw_ranges: Column
    ) -> Column:
        non_empty = F.filter(draw_ranges, lambda draw_range: draw_range["n_draws"] > 0)
        return F.struct(
            first_shard.alias("shard"),
            shard_count.alias("n_shards"),
            non_empty.alias("shares"),
        )

    def make_left_range(parent: Column, n: Column) -> Column:
        return _make_draw_range(parent["source_no"], parent["first_draw"], n)

    def make_right_range(parent: Column, n: Column) -> Column:
        return _make_draw_range(
            parent["source_no"], parent["first_draw"] + n, parent["n_draws"] - n
        )

    def make_children(left_counts: Column) -> Column:
        return F.array(
            make_node(
                shard, n_left, F.zip_with("shares", left_counts, make_left_range)
            ),
            make_node(
                shard + n_left,
                n_shards - n_left,
                F.zip_with("shares", left_counts, make_right_range),
            ),
        )

    sample_size = floor_div(array_sum(counts) * n_left, n_shards)
    left_counts = multivariate_hypergeometric(
        counts, sample_size, F.xxhash64(F.lit(seed), shard, n_shards)
    )
    return F.filter(
        let(left_counts, make_children), lambda child: child["n_shards"] > 0
    )
