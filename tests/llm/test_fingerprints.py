"""Tests for Merkle trees of synthetic texts, checked against a pure Python reference."""

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, create_df
from tillbook.llm.fingerprints import compare_trees, build_merkle_tree


def node_hash(level, content):
    return sha256(f"{level}:{content}".encode()).hexdigest()


def split_sections(text):
    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(paragraph)
        if (
            not paragraph
            or zlib.crc32(node_hash("paragraph", paragraph).encode()) % 8 == 0
        ):
            sections.append([])
    return [tuple(section) for section in sections if section]


def compute_root_hash(text):
    leaf_hashes = (
        "".join(node_hash("paragraph", p) for p in section)
        for section in split_sections(text)
    )
    return node_hash(
        "root", "".join(node_hash("section", joined) for joined in leaf_hashes)
    )


def find_missing_paragraphs(text, other_text):
    def flatten_unmatched_sections(sections, other_sections):
        other_sections, numbered_sections = set(other_sections), enumerate(
            sections, start=1
        )
        paragraphs = [
            (number, section, p)
            for number, section in numbered_sections
            for p in section
        ]
        return [
            (n, i, p)
            for i, (n, section, p) in enumerate(paragraphs, 1)
            if section not in other_sections
        ]

    sections = split_sections(text)
    other_sections = split_sections(other_text)
    other_paragraphs = {
        paragraph
        for _, _, paragraph in flatten_unmatched_sections(other_sections, sections)
    }
    return [
        (section, i, len(p))
        for section, i, p in flatten_unmatched_sections(sections, other_sections)
        if p not in other_paragraphs
    ]


def compare_text_pairs(spark, pairs):
    pairs_df = with_conflicting_columns(
        create_df(spark, "old string, new string", pairs)
    )
    diff = compare_trees(build_merkle_tree("old"), build_merkle_tree("new"))
    return pairs_df.select(diff.alias("difference")).select("difference.*")


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\nb",
        "a\n\nb",
        "b\na",
        "a\nb\n",
        "a\r\nb",
        "A\nb",
        "ab",
    ]
    df = with_conflicting_columns(
        create_df(spark, "text string", [(text,) for text in texts])
    )
    trees = [
        row.tree for row in df.select(build_merkle_tree("text").alias("tree")).collect()
    ]
    assert [(t.root, t.n_chars) for t in trees] == [
        (compute_root_hash(t), len(t or "")) for t in texts
    ]
    assert len({tree.root for tree in trees}) == len({text or "" for text in texts})


def test_diff_locates_edit_by_section_and_paragraph(spark):
    old = "title\n\nfirst\nsecond\n\nend"
    new = "title\n\nfirst\n2nd\nthird\n\nend"
    trees = (
        build_merkle_tree(F.lit(text), section_paragraphs=10**6) for text in (old, new)
    )
    [[diff]] = spark.range(1).select(compare_trees(*trees)).collect()
    assert (diff.equal, diff.removed, diff.added) == (
        False,
        [(2, 4, 6)],
        [(2, 4, 3), (2, 5, 5)],
    )
    assert diff.likeness == pytest.approx(1 - (7 + 4 + 6) / (25 + 28))


def test_diff_matches_python_reference_for_random_and_long_texts(spark):
    rng = random.Random(0)
    paragraph_pool = ["", *(generate_text(rng, 3) for _ in range(25))]

    def make_text(n_paragraphs):
        return "\n".join(rng.choices(paragraph_pool, k=n_paragraphs))

    long_text_lines = [f"line {i}" for i in range(30_000)]
    pairs = [
        (f"{shared_text}\n{make_text(5)}", f"{make_text(3)}\n{shared_text}")
        for shared_text in map(make_text, range(60))
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    pairs += [("\n".join(long_text_lines), "\n".join(long_text_lines[::2] + ["new"]))]

    for (old, new), diff in zip(
        pairs, compare_text_pairs(spark, pairs).collect(), strict=True
    ):
        assert (diff.removed, diff.added) == (
            find_missing_paragraphs(old, new),
            find_missing_paragraphs(new, old),
        )
        assert diff.equal == ((old or "") == (new or ""))
        n_changed_chars = sum(
            paragraph.n_chars + 1 for paragraph in diff.removed + diff.added
        )
        assert diff.likeness == pytest.approx(
            1 - n_changed_chars / (len(old or "") + len(new or "") + 2)
        )


def test_diff_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    plan = get_executed_plan(compare_text_pairs(spark, [("a", "b")]))
    assert "Python" not in plan and "Exchange" not in plan
    assert compare_text_pairs(spark, []).collect() == []
