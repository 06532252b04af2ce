"""Tests for the toxicity and quality classifiers, using synthetic insults and low-quality text."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted
from tillbook.llm import queries
from tillbook.llm.boosting import BoostedTrees
from tillbook.llm.calibration import Isotonic, fit_temperature, sigmoid
from tillbook.llm.network import Network
from tillbook.llm.quality import train_quality
from tillbook.llm.samples import sample_labelled_documents
from tillbook.llm.toxicity import Lexicon, extract_dense_features, train_toxicity
from tillbook.llm.word_vectors import learn_word_vectors

INSULTS = ["grobsnot", "flimwit", "dozzard"]
TRAINERS = [train_toxicity, train_quality]


def create_labels_df(spark, rows):
    labels_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, mark int", rows)
    )
    return labels_df.withColumn("label", labels_df.mark)


def scores(spark, model, texts):
    docs = create_documents_df(spark, list(enumerate(texts)))
    return [
        row[1] for row in collect_sorted(docs.select("doc_id", model.score("text")))
    ]


def train_model(spark, train, examples):
    doc_rows = [(i, text) for i, (text, _) in enumerate(examples)]
    label_rows = [(i, label) for i, (_, label) in enumerate(examples)]
    doc_rows += [*doc_rows[:5], (None, "no id"), (9001, None), (9002, "no label")]
    label_rows += [*label_rows[:5], (None, 1), (9001, 0), (9002, None), (9003, 1)]
    return train(
        create_documents_df(spark, doc_rows), create_labels_df(spark, label_rows)
    )


def test_toxicity_model_detects_plain_and_obfuscated_insults(spark):
    rng = random.Random(0)

    def make_text(*insults):
        return " ".join(
            f"{generate_text(rng, rng.randint(5, 150))} {word}" for word in insults
        )

    examples = [(make_text(*rng.choices(INSULTS, k=2)), 1) for _ in range(80)]
    model = train_model(
        spark, train_toxicity, examples + [(make_text("", ""), 0) for _ in range(400)]
    )

    long_text = generate_text(rng, 100_000)
    toxic_texts = [
        make_text("grobsnot", "flimwit"),
        make_text("GR0BSN0T!!", "f.l.1.m.w.i.t"),
    ]
    assert (
        min(scores(spark, model, [*toxic_texts, f"{long_text} dozzard flimwit"])) > 0.9
    )
    assert (
        max(scores(spark, model, [make_text("", ""), long_text, *EDGE_CASE_TEXTS]))
        < 0.1
    )
    assert set(INSULTS) <= set(model.lexicon.terms.to_pylist())


def test_style_and_proximity_features():
    lexicon = Lexicon(pa.array(["dozzard"]), np.array([1.0]))
    texts = pa.array(["YOU d0zzard!! ok ok", "dozzard a b c d e you", ""])
    (
        *_,
        second_person,
        proximity,
        uppercase,
        punctuation,
        shouting,
        obfuscated_words,
        obfuscated_hits,
    ) = extract_dense_features(texts, lexicon).T
    assert second_person == pytest.approx([1 / 4, 1 / 7, 0]) and list(
        proximity
    ) == list(obfuscated_hits) == [1, 0, 0]
    assert [uppercase[0], punctuation[0], shouting[0], obfuscated_words[0]] == [
        3 / 16,
        2 / 16,
        2 / 4,
        1 / 4,
    ]


def test_quality_model_separates_low_quality_text_from_prose(spark):
    rng = random.Random(1)

    def generate_examples(n):
        clean_texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(2 * n)]
        corruptions = [
            str.upper,
            lambda t: t.replace(" ", "## "),
            lambda t: f"{t.split()[0]} " * 80,
        ]
        corrupted_texts = [
            corruptions[i % 3](text) for i, text in enumerate(clean_texts[n:])
        ]
        return [(text, 1) for text in clean_texts[:n]] + [
            (text, 0) for text in corrupted_texts
        ]

    model = train_model(spark, train_quality, generate_examples(300))
    held_out = generate_examples(30)
    held_out_scores = scores(spark, model, [text for text, _ in held_out])
    assert [score >= 0.7 for score in held_out_scores] == [
        bool(label) for _, label in held_out
    ]

    corrupted_tail_text = (
        f"{generate_text(rng, 2000)} {generate_text(rng, 100_000).upper()}"
    )
    corrupted_score, null_score, empty_score, *other_scores = scores(
        spark, model, [corrupted_tail_text, *EDGE_CASE_TEXTS]
    )
    assert (
        corrupted_score < 0.3
        and null_score == empty_score
        and all(0 <= score <= 1 for score in [empty_score, *other_scores])
    )


def test_words_with_same_context_get_same_vector(spark):
    texts = ["The cat purrs", "The kitten purrs", "A dog barks", "A dog barks"]
    vectors = learn_word_vectors(
        create_documents_df(spark, list(enumerate(texts))), 64, 100, 2, seed=0
    )
    cat, kitten, dog = vectors.pool(pa.array(["cat", "kitten", "dog"]))[:, :64]
    assert cat @ kitten == pytest.approx(1, abs=1e-5) and cat @ dog < 0.5


def test_out_of_vocabulary_words_fall_back_to_word_shape_vector(spark):
    text = generate_text(random.Random(3), 2000)
    vectors = learn_word_vectors(
        create_documents_df(spark, [(0, text), (1, text.upper())]), 64, 100, 2, 0
    )
    emu, yak, uppercase_yak = vectors.pool(pa.array(["emu", "yak", "YAK"]))[:, :64]
    assert emu @ yak == pytest.approx(1, abs=1e-5) and yak @ uppercase_yak < 0.5


@pytest.mark.parametrize(("train", "without_labels"), list(zip(TRAINERS, [0.0, 0.5])))
def test_training_on_empty_or_single_class_data(spark, train, without_labels):
    model = train(create_documents_df(spark, []), create_labels_df(spark, []))
    assert scores(spark, model, ["any text", None]) == [without_labels] * 2
    assert scores(spark, model, []) == []
    rows = [(i, f"text {i}") for i in range(20)]
    model = train(
        create_documents_df(spark, rows),
        create_labels_df(spark, [(i, 1) for i in range(20)]),
    )
    assert min(scores(spark, model, ["any text", None])) > 0.9


def test_sampling_is_bounded_deterministic_and_downsamples_near_duplicates(spark):
    rng = random.Random(2)
    base_text = generate_text(rng, 400)
    rows = [
        (
            i,
            (
                generate_text(rng, 20)
                if i < 100
                else replace_random_words(rng, base_text, 1)
            ),
        )
        for i in range(200)
    ]
    labels_df = create_labels_df(spark, [(i, 0) for i in range(5000)])

    def collect_sample(input_rows, max_rows):
        return collect_sorted(
            sample_labelled_documents(
                create_documents_df(spark, input_rows), labels_df, max_rows, seed=0
            )
        )

    assert (
        len(small_sample := collect_sample(rows[:100], 30)) == 30
        and collect_sample(rows[99::-1], 30) == small_sample
    )
    assert 100 < len(collect_sample(rows, 1000)) < 110


def test_trees_and_network_learn_nonlinear_decision_boundary():
    points = np.random.default_rng(0).uniform(-1, 1, (3000, 3))
    labels = (np.hypot(points[:, 0], points[:, 1]) > 0.7).astype(float)
    trees = BoostedTrees.fit(points[:2000], labels[:2000])
    network = Network.fit(points[:2000], labels[:2000], 32, 2000, seed=0)
    for margins in trees.margins(points[2000:]), network.logits(points[2000:]):
        assert np.mean((margins > 0) == labels[2000:]) > 0.96


def test_isotonic_regression_pools_adjacent_violators():
    calibrator = Isotonic.fit(
        np.array([1, 2, 3, 3, 4, 5.0]), np.array([0, 1, 0, 0, 1, 1.0])
    )
    assert calibrator(np.array([0, 1, 2, 3, 3.5, 9])) == pytest.approx(
        [0, 0, 1 / 3, 1 / 3, 2 / 3, 1]
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=20_000) * 2
    labels = (rng.random(20_000) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.3), (queries.quality_scores, "quality", 0.7)],
)
def test_classifies_held_out_sample_documents(
    spark, large_sample_dir, query, label, threshold
):
    result = query(spark, large_sample_dir).toPandas()
    assert list(result.columns) == ["doc_id", "held_out", "score", "predicted"]
    assert list(result.held_out) == [
        zlib.crc32(str(i).encode()) % 4 == 2 for i in result.doc_id
    ]
    assert (result.predicted == (result.score >= threshold)).all()
    labels_pdf = pq.read_table(f"{large_sample_dir}/labels.parquet").to_pandas()
    held_out = result[result.held_out].merge(labels_pdf, on="doc_id")
    recalls = (held_out.predicted == held_out[label]).groupby(held_out[label]).mean()
    assert recalls.min() > 0.93
    assert held_out.score.mean() == pytest.approx(held_out[label].mean(), abs=0.02)


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path, query):
    labels_pdf = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    is_held_out = [zlib.crc32(str(i).encode()) % 4 == 2 for i in labels_pdf.doc_id]
    labels_pdf.loc[is_held_out, ["quality", "toxic"]] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir, "documents.parquet"))
    flipped, original = (
        collect_sorted(query(spark, data_dir))
        for data_dir in (str(tmp_path), sample_dir)
    )
    assert [row[2] for row in flipped] == pytest.approx([row[2] for row in original])
