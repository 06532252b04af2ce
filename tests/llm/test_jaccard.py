"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    create_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, sort_rows, collect_sorted
from tillbook.catalog import load_equivalent_sql
from tillbook.llm import jaccard, queries
from tillbook.llm.divide_skip import InvertedIndex, merge_skip
from tillbook.llm.jaccard import drop_near_duplicates, jaccard_classes

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def brute_force_jaccard_clusters(rows, threshold=0.75, shingle_size=5):
    def extract_shingles(text):
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    def are_linked(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap and overlap >= exact_threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    ids = [row[0] for row in rows]
    shingle_sets = [extract_shingles(row[1]) for row in rows]
    exact_threshold = Fraction(str(threshold))
    results = []
    for doc_id, shingles, (n_links, component_id) in zip(
        ids, shingle_sets, brute_force_components(ids, are_linked)
    ):
        results.append((doc_id, len(shingles), component_id, n_links))
    return sort_rows(results)


def generate_edge_case_rows():
    rng = random.Random(0)
    frequent_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 60_000)
    chain_words = generate_text(rng, 400).split()
    texts = [
        *[frequent_text] * 40,
        *(
            replace_random_words(rng, frequent_text, rng.randint(1, 4))
            for _ in range(90)
        ),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randint(1, 25))}"
            for _ in range(50)
        ),
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 280, 14)),
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(40)),
        *(
            long_text,
            replace_random_words(rng, long_text, 50),
            frequent_text.upper(),
            frequent_text.replace(" ", "\n "),
        ),
        *("É b", "é B", "é b", "a b c d", "a b c d e", "x " * 5, "x " * 500),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    return [
        *rows,
        *rows[:15],
        (3, generate_text(rng, 30)),
        (3, frequent_text),
        (None, frequent_text),
        (None, "no id at all"),
    ]


@pytest.mark.parametrize(
    ("threshold", "size", "tile_texts"), [(0.75, 5, 16), (0.5, 2, 256)]
)
def test_links_and_clusters_match_brute_force(spark, threshold, size, tile_texts):
    rows = generate_edge_case_rows()
    result = jaccard_classes(
        create_documents_df(spark, rows), threshold, size, True, tile_texts
    )
    assert result.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert collect_sorted(result) == brute_force_jaccard_clusters(rows, threshold, size)


def test_prunes_candidate_pairs_in_skewed_groups_without_changing_clusters(
    spark, monkeypatch
):
    rng = random.Random(3)
    pair_counts = []
    original_tiles = jaccard._tiles
    base_text = generate_text(rng, 150)
    rows = [
        *generate_edge_case_rows(),
        *((1000 + i, replace_random_words(rng, base_text, 1)) for i in range(700)),
    ]

    def spy_on_tiles(roles, tile_texts):
        group_pair_counts_df = roles.groupBy("family").agg(
            F.count_if("resides") * F.count_if("visits")
        )
        pair_counts.append(sum(row[1] for row in group_pair_counts_df.collect()))
        return original_tiles(roles, tile_texts)

    monkeypatch.setattr(jaccard, "_tiles", spy_on_tiles)
    result = jaccard_classes(create_documents_df(spark, rows), tile_texts=16)
    assert collect_sorted(result) == sort_rows(
        row[:3] for row in brute_force_jaccard_clusters(rows)
    )
    assert len(pair_counts) == 2 and sum(pair_counts) < 700**2 / 10


def test_links_pairs_at_threshold_but_not_one_shingle_below(spark):
    def make_text(prefix, start, end):
        return " ".join(f"{prefix}{i}" for i in range(start, end + 4))

    texts = [
        make_text("a", 0, 100),
        make_text("a", 0, 75),
        make_text("b", 0, 100),
        make_text("b", 0, 74),
    ]
    texts += [
        make_text("c", 0, 70),
        make_text("c", 10, 80),
        make_text("d", 0, 70),
        make_text("d", 11, 81),
    ]
    result = jaccard_classes(create_documents_df(spark, list(enumerate(texts))))
    assert [row[2] for row in collect_sorted(result)] == [0, 0, 2, 3, 4, 4, 6, 7]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(random.Random(1), 100)
    rows = [
        (2, text),
        (2, text),
        (5, text + " more"),
        (2, "another text"),
        (None, text),
    ]
    rows += [(7, None), (8, ""), (None, "no id at all")]
    docs = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == sort_rows(
        [rows[0], rows[3], *rows[5:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_classes(create_documents_df(spark, [])).count() == 0


def test_text_duplicates_query_matches_equivalent_sql(spark, sample_dir):
    result = queries.text_duplicates(spark, sample_dir)
    assert_matches_sql(result, sample_dir, load_equivalent_sql(queries.text_duplicates))
    assert result.filter("component_id <> doc_id").count() > 50


@hypothesis_settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 20)).map(sorted), st.integers(1, 3)),
        max_size=8,
    ),
    st.integers(1, 8),
)
def test_merge_skip_matches_brute_force_counts(weighted_lists, threshold):
    totals = Counter(
        value for values, weight in weighted_lists for value in values * weight
    )
    posting_lists = [pair[0] for pair in weighted_lists]
    weights = [pair[1] for pair in weighted_lists]
    expected = {
        v: total for v, total in totals.items() if total >= threshold and 3 <= v < 18
    }
    assert merge_skip(posting_lists, weights, threshold, range(3, 18)) == expected


@hypothesis_settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=2), st.integers(1, 12)
)
def test_divide_skip_returns_exact_overlaps(sets, threshold):
    query, *indexed = (np.array(sorted(items), np.uint64) for items in sets)
    matches, overlaps = InvertedIndex(indexed).search(
        query, threshold, range(len(indexed))
    )
    expected = {i: len(sets[0] & items) for i, items in enumerate(sets[1:])}
    assert dict(zip(matches, overlaps)) == {
        i: n for i, n in expected.items() if n >= threshold
    }
