"""Tests for first-come, first-served admission against a sequential reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import MANY_PARTITIONS, create_df, collect_sorted
from tillbook.operators import admission
from tillbook.session import settings


def get_expected_rejections(requests, capacities):
    remaining, rejected = dict(capacities), []
    for request, demand in sorted(requests.items()):
        if all(
            amount <= remaining.get(resource, 1) for resource, amount in demand.items()
        ):
            remaining |= {
                resource: remaining.get(resource, 1) - amount
                for resource, amount in demand.items()
            }
        else:
            rejected.append((request,))
    return rejected


def get_spark_rejections(spark, requests, capacities, replay_limit):
    claims = [
        (request, resource, amount, capacities.get(resource, 1))
        for request, demand in requests.items()
        for resource, amount in demand.items()
    ]
    schema = "request bigint, resource string, amount bigint, capacity bigint"
    with settings(spark, MANY_PARTITIONS):
        return collect_sorted(
            admission.find_rejected_requests(
                create_df(spark, schema, claims), replay_limit
            )
        )


@pytest.mark.parametrize("replay_limit", [40, 600, admission.REPLAY_LIMIT])
def test_stock_and_id_claims_with_hot_key_match_reference(spark, replay_limit):
    rng = random.Random(replay_limit)
    capacities = {f"p{i}": rng.randrange(90) for i in range(40)} | {
        "hot": 200,
        "owed": -3,
    }
    requests = {
        request: {
            rng.choice(list(capacities)): rng.randint(1, 6),
            rng.choice(["hot", "hot", f"id{rng.randrange(200)}"]): 1,
            f"id{rng.randrange(3000)}": 1,
        }
        for request in rng.sample(range(-5000, 5000), 1000)
    }
    expected = get_expected_rejections(requests, capacities)
    assert 100 < len(expected) < 900
    assert get_spark_rejections(spark, requests, capacities, replay_limit) == expected


def test_long_conflict_chain_resolves_in_few_passes(spark, monkeypatch):
    requests = {i: {f"link{i}": 1, f"link{i + 1}": 1} for i in range(300)}
    claim_counts = []
    original_replay = admission._replay

    def replay_spy(claims):
        claim_counts.append(claims.count())
        return original_replay(claims)

    monkeypatch.setattr(admission, "_replay", replay_spy)
    assert get_spark_rejections(
        spark, requests, {}, replay_limit=320
    ) == get_expected_rejections(requests, {})
    assert len(claim_counts) <= 3
    assert max(claim_counts) <= 320


def test_independent_chains_replay_in_parallel_in_one_pass(spark, monkeypatch):
    requests = {i: {f"link{i}": 1, f"link{i + 250}": 1} for i in range(250 * 40)}
    task_counts = []
    original_replay = admission._replay

    def replay_spy(claims):
        decisions = original_replay(claims)
        task_counts.append(decisions.select(F.spark_partition_id()).distinct().count())
        return decisions

    monkeypatch.setattr(admission, "_replay", replay_spy)
    assert get_spark_rejections(
        spark, requests, {}, replay_limit=1000
    ) == get_expected_rejections(requests, {})
    assert task_counts == [8]


def test_handles_request_with_more_claims_than_replay_limit(spark):
    requests = {1: {"a0": 1, "x": 2}, 2: {f"a{i}": 1 for i in range(50)}}
    requests |= {3 + i: {f"a{i}": 1} for i in range(50)}
    assert get_spark_rejections(
        spark, requests, {}, replay_limit=10
    ) == get_expected_rejections(requests, {})
