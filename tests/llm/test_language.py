"""Tests for language identification on synthetic languages and held-out sample documents."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up_corpus import (
    SYLLABLES_BY_LANGUAGE,
    create_documents_df,
    generate_text,
)
from tests.support import create_df
from tillbook.llm import queries
from tillbook.llm.crf import ChainPosterior
from tillbook.llm.language import train_language_id


def create_labelled_df(spark, rows):
    return create_documents_df(spark, rows, ", lang string")


def generate_training_rows():
    rng = random.Random(0)
    languages = ["aa"] * 200 + ["bb"] * 30 + ["cc"] * 5
    rows = [
        (i, generate_text(rng, 60, language), language)
        for i, language in enumerate(languages)
    ]
    edge_case_rows = [
        (900, None, "aa"),
        (901, "12 !", "zz"),
        (902, "kaki", None),
        (None, "kaki", "yy"),
    ]
    return [*rows, *rows[:9], *edge_case_rows]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_id(
        create_labelled_df(spark, generate_training_rows()), max_rows=60
    )


def apply_to_texts(spark, column_fn, texts):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in df.select(column_fn("text")).collect()]


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 4, 9, 11])
    emissions = rng.normal(size=(11, 3)) * 2
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths, positions = list(product(range(3), repeat=end - start)), range(
            start, end
        )
        path_scores = [
            sum(
                [
                    *(emissions[index] for index in zip(positions, path)),
                    *map(transitions.item, pairwise(path)),
                ]
            )
            for path in paths
        ]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            for index in zip(positions, path):
                marginals[index] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    posterior = ChainPosterior(emissions, offsets, transitions)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)


def test_labels_words_in_code_switched_text(spark, model):
    rng = random.Random(1)
    segments = [
        (rng.choice(list(SYLLABLES_BY_LANGUAGE)), rng.randint(3, 15)) for _ in range(60)
    ]
    text = ", 42 ".join(generate_text(rng, n, language) for language, n in segments)
    [words] = apply_to_texts(spark, model.label_words, [text])
    expected_languages = [language for language, n in segments for _ in range(n)]
    assert (
        np.mean(
            [
                word.lang == expected
                for word, expected in zip(words, expected_languages, strict=True)
            ]
        )
        > 0.98
    )


def test_learned_transitions_infer_unknown_word_language_from_context(spark, model):
    texts = ["kaki tuna xqx mimu tata", "bergen lichkeit xqx verung achheit"]
    assert [
        words[2][:2] for words in apply_to_texts(spark, model.label_words, texts)
    ] == [
        ("xqx", "aa"),
        ("xqx", "bb"),
    ]


def test_identify_uses_full_text_and_returns_undetermined_without_letters(spark, model):
    rng = random.Random(2)
    code_switched_text = (
        f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 60_000, 'cc')}"
    )
    texts = [code_switched_text, "KAKI" * 50_000, None, "", " \n", "12.5 !? ́"]
    code_switched, single_word, *no_letters = apply_to_texts(
        spark, model.identify, texts
    )
    assert model.languages == ("aa", "bb", "cc")
    assert (
        code_switched == ("cc", pytest.approx(0.75, abs=0.01))
        and single_word.lang == "aa"
    )
    assert no_letters == [("und", 0.0)] * 4
    assert apply_to_texts(spark, model.label_words, [None, "12"]) == [[], []]
    assert apply_to_texts(spark, model.identify, []) == []


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained_model = train_language_id(
        create_labelled_df(spark, generate_training_rows()[::-1]).repartition(5),
        max_rows=60,
    )
    assert (retrained_model.weights == model.weights).all()


@pytest.mark.parametrize(
    ("rows", "answer"),
    [
        ([], ("und", 0.0)),
        ([(1, "ka", "aa"), (2, "too long to fit " * 9, "bb")], ("aa", 1.0)),
    ],
)
def test_training_on_empty_or_single_language_data(spark, rows, answer):
    model = train_language_id(create_labelled_df(spark, rows), max_bytes=100)
    assert apply_to_texts(spark, model.identify, ["any text"]) == [answer]


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    result = queries.document_languages(spark, sample_dir)
    assert result.columns == ["doc_id", "held_out", "lang_pred", "score"]
    joined_df = result.join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    accuracy, n_held_out = (
        joined_df.filter("held_out").agg(F.avg(is_correct), F.count("*")).first()
    )
    assert accuracy > 0.98 and 200 < n_held_out < 300
