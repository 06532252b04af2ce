"""Tests for lattice-hash deduplication of synthetic embeddings, checked against brute force."""

import numpy as np
import pytest

from tests.llm.made_up_corpus import brute_force_components, with_conflicting_columns
from tests.support import create_df, sort_rows, collect_sorted
from tillbook.llm import embedding_dedup, queries
from tillbook.llm.embedding_dedup import embedding_classes
from tillbook.llm.lattice import E8_ROOTS, LatticeHash, nearest_point


def create_embeddings_df(spark, rows, element_type="double"):
    df = create_df(spark, f"vec_id bigint, embedding array<{element_type}>", rows)
    return with_conflicting_columns(df.repartition(3))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(size=(3000, 8)) * 3
    decoded = nearest_point(points)
    assert len(E8_ROOTS) == 240 and ((E8_ROOTS**2).sum(axis=1) == 2).all()
    assert (decoded.sum(axis=1) % 2 == 0).all() and (
        decoded % 1 == decoded[:, :1] % 1
    ).all()
    assert ((points - decoded) @ E8_ROOTS.T).max() <= 1


@pytest.mark.parametrize("n_vectors", [100, 10**5, 10**8])
def test_tuned_hash_tables_maintain_recall_across_dataset_sizes(n_vectors):
    rng = np.random.default_rng(1)
    lattice = LatticeHash.tuned(n_vectors, 0.9, 0.98, cell_size=512, n_probes=3, seed=0)
    vectors = l2_normalize(rng.normal(size=(600, 64)))
    base_cells = lattice.cells(vectors)
    neighbour_cells = lattice.cells(generate_vectors_at_cosine(rng, vectors, 0.9))
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in zip(base_cells, neighbour_cells)])
        > 0.95
    )


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(2000, 64)))
    neighbours = [
        generate_vectors_at_cosine(rng, base_vectors[:1000], 0.9001),
        generate_vectors_at_cosine(rng, base_vectors[1000:], 0.8999),
    ]
    rows = list(enumerate(np.vstack([base_vectors, *neighbours]).tolist()))
    result = collect_sorted(
        embedding_classes(create_embeddings_df(spark, rows, "float"))
    )
    assert (
        sum(row == (i + 2000, 1, i, False) for i, row in enumerate(result[2000:3000]))
        >= 950
    )
    assert all(
        row[1:] == (0, row[0], True) for row in result[1000:2000] + result[3000:]
    )


def test_tiling_skewed_cells_does_not_drop_or_duplicate_links(spark):
    rng = np.random.default_rng(3)
    centres = l2_normalize(rng.normal(size=(60, 32)))
    tight_cluster = generate_vectors_at_cosine(rng, centres[[0] * 150], 0.999)
    loose_clusters = generate_vectors_at_cosine(rng, centres[[0] * 40 + [1] * 80], 0.95)
    vectors = rng.permutation(
        np.vstack([centres, tight_cluster, loose_clusters, tight_cluster[[0] * 30]])
    )
    rows = list(enumerate((vectors * rng.choice([1, 4], (len(vectors), 1))).tolist()))

    result = embedding_classes(
        create_embeddings_df(spark, rows), recall=1 - 1e-6, chunk_vectors=64
    )

    cosines = vectors @ vectors.T
    expected = brute_force_components(
        range(len(rows)), lambda a, b: cosines[a, b] >= 0.9
    )
    assert collect_sorted(result) == [
        (i, n, component_id, i == component_id)
        for i, (n, component_id) in enumerate(expected)
    ]


def test_large_near_duplicate_cluster_is_counted_as_clique(spark, monkeypatch):
    rng = np.random.default_rng(4)
    tiled_row_counts = []
    original_tiles = embedding_dedup._tiles
    base_vectors = l2_normalize(rng.normal(size=(4000, 64)))
    near_duplicates = generate_vectors_at_cosine(rng, base_vectors[[7] * 2000], 0.995)
    rows = list(enumerate(np.vstack([base_vectors, near_duplicates]).tolist()))

    def spy_on_tiles(*args):
        tiles_df = original_tiles(*args)
        tiled_row_counts.append(
            tiles_df.where("clique IS NOT NULL AND in_low AND in_high").count()
        )
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_on_tiles)
    result = embedding_classes(
        create_embeddings_df(spark, rows), chunk_vectors=256
    ).where("n_links > 0")
    assert collect_sorted(result) == [
        (i, 2000, 7, i == 7) for i in [7, *range(4000, 6000)]
    ]
    assert tiled_row_counts[0] < 1000


def test_handles_edge_case_vectors_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [-inf, 1.0]] * 2
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
    ]
    rows += [
        (21, [1.0, 2.0, 0.0]),
        (22, [1.0] * 5000),
        (23, [2.0] * 5000),
        *enumerate(invalid_vectors),
    ]
    expected = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    expected += [(21, 0, 21, True), (22, 1, 22, True), (23, 1, 22, False)]
    expected += [(i, 0, i, True) for i in range(len(invalid_vectors))]
    assert collect_sorted(
        embedding_classes(create_embeddings_df(spark, rows))
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_classes(create_embeddings_df(spark, [])).count() == 0


def test_embedding_duplicates_query_matches_brute_force(spark, sample_dir):
    embeddings_pdf = spark.read.parquet(f"{sample_dir}/embeddings.parquet").toPandas()
    vectors = l2_normalize(np.stack(embeddings_pdf.embedding).astype(float))
    cosines = vectors @ vectors.T
    ids = embeddings_pdf.vec_id.tolist()
    expected = brute_force_components(ids, lambda a, b: cosines[a, b] >= 0.9)
    result = queries.embedding_duplicates(spark, sample_dir)
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert collect_sorted(result) == sort_rows(
        (i, n, component_id, i == component_id)
        for i, (n, component_id) in zip(ids, expected)
    )
