"""Near-duplicate embedding detection using E8 lattice hashing and cosine similarity.

Exact duplicates are collapsed first. Each remaining vector is assigned to its own lattice cell and
the nearest neighbouring cells in several hash tables. Candidate pairs in a cell are verified with a
matrix product. Large cells are split into tiles, one per pair of chunks, so cell size is not
capped. A pair that shares several cells is counted only in the first, which gives exact link counts
without materializing the pairs.

Vectors within half the threshold angle of the same pivot form a clique. Cliques in large cells are
detected first and counted in aggregate, so the cost of a large group of near-duplicates is linear
in its size rather than quadratic.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import rows_to_lists, find_run_offsets, to_numpy
from tillbook.llm.batches import map_column
from tillbook.llm.copies import (
    LINK_SUMMARY_SCHEMA,
    EMPTY_LINK_SUMMARY,
    get_mode_per_group,
    deduplicate_values,
    summarise_tile,
    assign_components,
)
from tillbook.llm.expressions import ceil_div
from tillbook.llm.lattice import LatticeHash
from tillbook.operators.joins import join_per_key
from tillbook.sources.scratch import materialize, materialize_job

# Number of unrelated vectors per cell at which verification costs about as much as the shuffle.
_CELL_SIZE = 512

_ROUNDING_MARGIN = 1e-9


def embedding_classes(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    n_probes: int = 3,
    chunk_vectors: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster embeddings, returning vec_id, n_links, component_id and kept for each input row.

    A candidate pair is linked if its cosine similarity, in double precision, is at least
    `threshold`. `n_links` counts directly linked rows, `component_id` is the smallest id in the
    connected component, and `kept` flags the rows with that id.

    Vectors that are null, empty, all zero, or contain a null or non-finite element have no links.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other. Rows
    with a null id are linked normally, but null is ignored when choosing the component id. Other
    columns are ignored; empty input produces empty output.

    Args:
        embeddings: Input rows with `vec_id` and `embedding` columns.
        threshold: Minimum cosine similarity for a link, between 0 and 1.
        recall: Probability of finding a pair exactly at the threshold; higher for closer pairs.
            The hash tables are sized to meet this target for any number of vectors.
        n_probes: Number of neighbouring cells a vector is assigned to in each table.
        chunk_vectors: Target number of vectors per chunk, which is half a tile.
        seed: Random seed for the projections.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = embeddings.select(F.col("vec_id").alias("id"), vector.alias("value"))

    def build_clusters() -> DataFrame:
        deduplicated = deduplicate_values(
            rows, has_direction=_is_finite_nonzero(F.col("value"))
        )
        vectors = deduplicated.filter("has_direction").select(
            "number", "copies", "value"
        )
        lattice = LatticeHash.tuned(
            vectors.count(), threshold, recall, _CELL_SIZE, n_probes, seed
        )
        cell_ids = map_column(
            lambda v: _assign_cells(v, lattice), "array<bigint>", F.col("value")
        )
        entries = materialize(
            vectors.select("number", F.explode(cell_ids).alias("cell")), "cells"
        )
        cliques = _find_cliques(
            vectors, entries, threshold, crowded_from=2 * chunk_vectors
        )
        summaries = (
            _tiles(vectors, entries, cliques.drop("copies"), chunk_vectors)
            .groupBy("pack", "low_chunk", "high_chunk", "n_dimensions")
            .applyInArrow(
                lambda pack: _verify_pack(pack, lattice, threshold), LINK_SUMMARY_SCHEMA
            )
            .union(_summarise_cliques(cliques))
        )
        return assign_components(
            rows, deduplicated, summaries, F.col("has_direction")
        ).select(
            F.col("id").alias("vec_id"),
            "n_links",
            "component_id",
            F.equal_null("id", "component_id").alias("kept"),
        )

    return materialize_job(embeddings.sparkSession, "embedding-classes", build_clusters)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _find_cliques(
    vectors: DataFrame, entries: DataFrame, threshold: float, crowded_from: int
) -> DataFrame:
    """Return (number, clique, copies) for vectors close to the pivot of a large cell.

    Pivots are selected and ranked in the same pseudo-random order, so the cells of a
    near-duplicate group agree on a pivot.
    """
    pivot = F.min(F.struct(F.xxhash64("number"), "number")).alias("pivot")
    pivots = entries.groupBy("cell").agg(pivot, F.count("*").alias("size"))
    pairs = (
        join_per_key(entries, pivots.filter(F.col("size") >= crowded_from), "cell")
        .select("number", "pivot", F.col("pivot.number").alias("clique"))
        .distinct()
        .join(vectors, "number")
        .join(vectors.select("number", "value").toDF("clique", "centre"), "clique")
    )
    cosine = map_column(_paired_cosines, "double", F.col("value"), F.col("centre"))
    matches = pairs.filter(
        cosine > math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    )
    cliques = matches.groupBy("number", "copies").agg(
        F.min("pivot")["number"].alias("clique")
    )
    return materialize(cliques, "cliques")


def _summarise_cliques(cliques: DataFrame) -> DataFrame:
    sizes = cliques.groupBy("clique").agg(F.sum("copies").alias("n_rows"))
    n_links = F.col("n_rows") - F.col("copies")
    return join_per_key(cliques, sizes, "clique").select("number", "clique", n_links)


def _tiles(
    vectors: DataFrame, entries: DataFrame, cliques: DataFrame, chunk_vectors: int
) -> DataFrame:
    """Replicate each vector once per tile it belongs to, skipping single-vector cells.

    A cell's largest clique gets separate ("tight") chunks, which are numbered after the remaining
    ("loose") chunks and compared only with them. Most cells are tiny, so single-chunk cells are
    batched into packs of roughly one chunk.
    """
    n_packs = entries.count() // chunk_vectors + 1
    entries = entries.join(cliques, "number", "left")
    entries = join_per_key(
        entries, get_mode_per_group(entries, "clique", per="cell"), "cell", "left"
    )
    is_loose = F.coalesce(F.col("clique") != F.col("commonest"), F.lit(True))
    cell_stats = entries.groupBy("cell").agg(
        F.count("*").alias("size"),
        ceil_div(F.count_if(is_loose), chunk_vectors).alias("n_loose"),
        ceil_div(F.count_if(~is_loose), chunk_vectors).alias("n_tight"),
    )
    n_loose = F.col("n_loose")
    n_tight = F.col("n_tight")
    id_hash = F.xxhash64("number")
    chunk = F.when(is_loose, F.pmod(id_hash, n_loose)).otherwise(
        n_loose + F.pmod(id_hash, n_tight)
    )
    n_paired_chunks = F.when(is_loose, n_loose + n_tight).otherwise(n_loose)
    pack = F.when(n_loose + n_tight == 1, F.pmod("cell", F.lit(n_packs))).otherwise(
        F.col("cell")
    )
    return (
        join_per_key(
            entries, cell_stats.filter((F.col("size") > 1) & (n_loose > 0)), "cell"
        )
        .withColumns({"pack": pack, "chunk": chunk, "n_met": n_paired_chunks})
        .select("number", "clique", "cell", "pack", "chunk", "n_met")
        .join(vectors, "number")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_met") - 1)))
        .select(
            *vectors.columns,
            "clique",
            "cell",
            "pack",
            F.size("value").alias("n_dimensions"),
            F.least("chunk", "other").alias("low_chunk"),
            F.greatest("chunk", "other").alias("high_chunk"),
            (F.col("chunk") <= F.col("other")).alias("in_low"),
            (F.col("chunk") >= F.col("other")).alias("in_high"),
        )
    )


def _assign_cells(vectors: pa.ListArray, lattice: LatticeHash) -> pa.ListArray:
    lengths = to_numpy(vectors.value_lengths())
    cells = np.empty(
        (len(vectors), lattice.n_tables * (1 + lattice.n_probes)), np.int64
    )
    for length in np.unique(lengths):
        matrix, norms = _matrix_and_norms(vectors.filter(lengths == length))
        cells[lengths == length] = lattice.cells(matrix / norms[:, None])
    return rows_to_lists(cells)


def _paired_cosines(ones: pa.ListArray, others: pa.ListArray) -> pa.Array:
    lengths = to_numpy(ones.value_lengths())
    cosines = np.empty(len(ones))
    for length in np.unique(lengths):
        (left, left_norms), (right, right_norms) = (
            _matrix_and_norms(side.filter(lengths == length)) for side in (ones, others)
        )
        cosines[lengths == length] = (left * right).sum(axis=1) / (
            left_norms * right_norms
        )
    return pa.array(cosines)


def _verify_pack(pack: pa.Table, lattice: LatticeHash, threshold: float) -> pa.Table:
    """Verify candidate pairs in one tile per cell of the pack and return the link summaries."""
    pack = pack.sort_by("cell")
    matrix, norms = _matrix_and_norms(pack["value"].combine_chunks())
    cells, in_low, in_high = (
        to_numpy(pack[name]) for name in ("cell", "in_low", "in_high")
    )
    # Give unassigned vectors singleton cliques. Pairs within a clique are counted separately.
    cliques = to_numpy(pc.coalesce(pack["clique"], -1 - np.arange(len(pack))))
    members = pack.select(["number", "copies"])
    summaries = [EMPTY_LINK_SUMMARY]
    for rows in np.split(np.arange(len(pack)), find_run_offsets(cells)[1:-1]):
        low = rows[in_low[rows]]
        high = rows[in_high[rows]]
        is_match = (
            matrix[low] @ matrix[high].T / (norms[low, None] * norms[high]) >= threshold
        )
        is_match &= cliques[low, None] != cliques[high]
        if not is_match.any():
            continue
        adjacency = np.zeros((len(rows), len(rows)), bool)
        adjacency[np.ix_(in_low[rows], in_high[rows])] = is_match
        adjacency = adjacency | adjacency.T
        has_links = adjacency.any(axis=1)
        rows = rows[has_links]
        adjacency = adjacency[np.ix_(has_links, has_links)]
        assigned_cells = lattice.cells(matrix[rows] / norms[rows, None])
        adjacency &= ~_share_earlier_cell(assigned_cells, cells[rows[0]])
        summaries.append(summarise_tile(members.take(rows), adjacency))
    return pa.concat_tables(summaries).combine_chunks()


def _share_earlier_cell(cells: np.ndarray, current_cell: int) -> np.ndarray:
    """Return a mask of the row pairs that share a cell with an id below `current_cell`."""
    rows, cols = np.nonzero(cells < current_cell)
    _, cell_idx, sizes = np.unique(
        cells[rows, cols], return_inverse=True, return_counts=True
    )
    is_shared = sizes[cell_idx] > 1
    membership = np.zeros((len(cells), (sizes > 1).sum()), np.float32)
    membership[rows[is_shared], (np.cumsum(sizes > 1) - 1)[cell_idx[is_shared]]] = 1
    return membership @ membership.T > 0


def _matrix_and_norms(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert equal-length vectors to a float64 matrix and return it with its row norms.

    Double-precision inputs are scaled by a power of two so that their norms cannot overflow.
    """
    matrix = to_numpy(vectors.flatten()).reshape(len(vectors), -1)
    if matrix.dtype == np.float64:
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
    matrix = matrix.astype(np.float64)
    return matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
