"""Tests for weighted mixing of synthetic sources and the underlying random sampling."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import (
    MANY_PARTITIONS,
    get_executed_plan,
    create_df,
    collect_in_order,
    collect_sorted,
)
from tillbook.llm import mixing, queries
from tillbook.llm.draws import hypergeometric, permute_index
from tillbook.llm.mixing import assign_blocks, assign_cyclic_weights, plan_mix
from tillbook.session import settings


def create_source_documents_df(spark, rows):
    return create_documents_df(spark, rows, ", source string")


def create_weights_df(spark, weights):
    return create_df(spark, "source string, weight double", list(weights.items()))


def compute_expected_targets(sizes, weights, share, max_epochs):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: w for source, w in weights.items() if source not in capped_targets
        }
        remaining_budget = share * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * w / sum(uncapped_weights.values())
            for source, w in uncapped_weights.items()
        }
        sources_over_cap = [
            source
            for source in uncapped_weights
            if targets[source] > max_epochs * sizes[source]
        ]
        if not sources_over_cap:
            return dict.fromkeys(sizes, 0) | capped_targets | targets
        capped_targets |= {
            source: max_epochs * sizes[source] for source in sources_over_cap
        }


def assert_meets_targets(report, rows, weights, share, max_epochs):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = compute_expected_targets(sizes, weights, share, max_epochs)
    reported_docs = Counter((row.doc_id, row.size, row.source) for row in report)
    assert reported_docs == Counter(
        (i, len(split_words(text)), source) for i, text, source in rows
    )
    for row in report:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            row.taken == row.size * len(row.shards) <= row.size * math.ceil(max_epochs)
        )
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def generate_edge_case_rows():
    rng = random.Random(0)
    sources = ["hot"] * 200 + ["small"] * 10 + ["b", None, "unweighted"] * 50
    rows = [
        (i, generate_text(rng, rng.randint(1, 40)), source)
        for i, source in enumerate(sources)
    ]
    rows += [(None, text, "b") for text in EDGE_CASE_TEXTS] + [(900, "", "wordless")]
    return [*rows, *rows[:20], (901, "long " * 100_000, "giant")]


@pytest.mark.parametrize(("share", "max_epochs"), [(0.1, 2), (0.12, 1.5), (9, 2)])
def test_mix_meets_source_targets_and_preserves_whole_rows(spark, share, max_epochs):
    rows = generate_edge_case_rows()
    weights = {"hot": 1, "small": 5, "b": 2, None: 0.3, "wordless": 1}
    weights["giant"] = 0.1
    docs = create_source_documents_df(spark, rows)
    mix = plan_mix(docs, create_weights_df(spark, weights), share, max_epochs, 64, 32)

    report = mix.report().collect()
    assert_meets_targets(report, rows, weights, share, max_epochs)
    mixed_df = mix.apply(docs)
    assert mixed_df.dtypes == docs.dtypes
    mixed_rows = [row[:3] for row in mixed_df.collect()]
    assert set(mixed_rows) <= set(rows)
    assert Counter(row[0] for row in mixed_rows) == Counter(
        r.doc_id for r in report for _ in r.shards
    )


def test_output_order_depends_only_on_seed(spark):
    docs = create_source_documents_df(
        spark, [(i, "one two three", "ab"[i % 2]) for i in range(600)]
    )

    def apply_mix(df, seed):
        mix = plan_mix(
            df, create_weights_df(spark, {"a": 3, "b": 1}), 1, 2, 9, 50, seed
        )
        return mix.apply(df, shard_column="shard").select("shard", "doc_id", "source")

    baseline = collect_in_order(result := apply_mix(docs, 0))
    with settings(spark, MANY_PARTITIONS):
        assert (
            collect_in_order(apply_mix(docs.repartition(7), 0))
            == baseline
            != collect_in_order(apply_mix(docs, 1))
        )
    assert [row[0] for row in baseline] == [
        shard for shard in range(4) for _ in range(150)
    ]
    n_source_changes = sum(
        previous[2] != current[2] for previous, current in zip(baseline, baseline[1:])
    )
    assert n_source_changes == pytest.approx(600 * 2 * 0.75 * 0.25, rel=0.2)
    assert "Python" not in get_executed_plan(result)


def test_each_block_is_assigned_once_with_global_shuffle_distribution(spark):
    quotas = {1: 6000, 2: 3000, 3: 999, 4: 4, 5: 0}
    assignments_df = assign_blocks(
        create_df(spark, "source_no int, quota bigint", list(quotas.items())), 100
    )
    rows = collect_sorted(assignments_df)
    assert [row[:2] for row in rows] == [
        (s, b) for s, n in quotas.items() for b in range(n)
    ]
    counts_by_shard = defaultdict(Counter)
    for source, _, shard in rows:
        counts_by_shard[shard][source] += 1
    assert set(counts_by_shard) == set(range(101))
    assert {counts.total() for counts in counts_by_shard.values()} == {99, 100}
    assert np.var([counts[1] for counts in counts_by_shard.values()]) == pytest.approx(
        99 * 0.24, rel=0.4
    )


def test_hypergeometric_samples_match_expected_distribution(spark):
    def draw_samples(n_samples, *params):
        sample_col = hypergeometric(
            *(F.lit(n).cast("bigint") for n in params), F.col("id")
        )
        return np.array(spark.range(n_samples).select(sample_col).collect()).ravel()

    expected_pmf = [
        math.comb(7, k) * math.comb(13, 9 - k) / math.comb(20, 9) for k in range(8)
    ]
    empirical_pmf = np.bincount(draw_samples(20_000, 7, 20, 9), minlength=8) / 20_000
    assert empirical_pmf == pytest.approx(expected_pmf, abs=0.01)
    large_population_samples = draw_samples(300, 10**9, 4 * 10**9, 10**6)
    assert (
        large_population_samples.mean(),
        large_population_samples.std(),
    ) == pytest.approx((250_000, 433), abs=80)


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_permute_index_returns_each_index_exactly_once(spark, size):
    permuted_col = permute_index(F.col("id"), F.lit(size), key=F.lit(5))
    permuted_indices = [
        row[0] for row in spark.range(size).select(permuted_col).collect()
    ]
    assert sorted(permuted_indices) == list(range(size))
    assert size < 1000 or abs(np.corrcoef(permuted_indices, range(size))[0, 1]) < 0.1


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = create_source_documents_df(
        spark, [(0, "", source) for source in [None, "a", "é", "B", "a", ""]]
    )
    weights = dict(assign_cyclic_weights(docs, (5, 2, 1)).collect())
    assert weights == {"": 5, "B": 2, "a": 1, "é": 5, None: 2}


def test_empty_input_returns_empty_mix(spark):
    docs = create_source_documents_df(spark, [])
    mix = plan_mix(docs, assign_cyclic_weights(docs, [1]))
    assert (mix.report().count(), mix.apply(docs).count()) == (0, 0)


def test_raises_when_source_count_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        plan_mix(
            create_source_documents_df(spark, [(0, "", "a"), (1, "", "b")]),
            create_weights_df(spark, {}),
        )


def test_source_mix_query_meets_production_targets(spark, sample_dir, sample_documents):
    rows = [(d["doc_id"], d["text"], d["source"]) for d in sample_documents]
    weights = {
        s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted({row[2] for row in rows}))
    }
    result = queries.source_mix(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes[:5]] == [
        *["bigint"] * 3,
        "double",
        "bigint",
    ]
    assert_meets_targets(result.collect(), rows, weights, 1.5, 2)
