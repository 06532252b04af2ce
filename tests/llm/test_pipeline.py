"""Tests for the corpus pipeline, using synthetic documents with injected defects, and the CLI."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.made_up_corpus import (
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import create_df, collect_sorted
from tillbook.llm.__main__ import main
from tillbook.llm.tokenizer import Vocabulary
from tillbook.sources.tables import TableFolder


def write_input_tables(spark, path, rows, labels):
    folder = TableFolder(spark, str(path))
    folder.replace(
        "documents", create_documents_df(spark, rows, ", lang string, source string")
    )
    folder.replace("labels", create_df(spark, "doc_id bigint, toxic int", labels))
    return folder


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(0)

    def generate_document(doc_id, suffix=""):
        language = rng.choice(["aa", "bb"])
        source = rng.choice(["web", "web", "news", None])
        return (
            doc_id,
            generate_text(rng, rng.randint(60, 120), language) + suffix,
            language,
            source,
        )

    clean = [
        *map(generate_document, range(300)),
        (300, generate_text(rng, 9000), None, "web"),
        generate_document(None),
    ]
    toxic = [
        generate_document(doc_id, " grobsnot flimwit") for doc_id in range(400, 480)
    ]
    non_alphabetic = [
        (500, None, "aa", "web"),
        (501, "", None, None),
        (502, "12 34", "bb", "news"),
    ]
    near_duplicates = [
        (600 + i, replace_random_words(rng, row[1], i % 2), *row[2:])
        for i, row in enumerate(clean[:40])
    ]
    labels = [
        (doc_id, int(doc_id >= 400)) for doc_id in [*range(200), *range(400, 460)]
    ]
    rows = [*clean, clean[7], *toxic, *non_alphabetic, *near_duplicates]
    data = write_input_tables(spark, tmp_path / "data", rows, labels)
    output = TableFolder(spark, str(tmp_path / "output"))

    encoded = corpus_pipeline.run(spark, data.root, output.root)

    def count_output_rows(stage):
        assert output.read(stage).dtypes == data.read("documents").dtypes
        return Counter(row[:4] for row in output.read(stage).collect())

    assert count_output_rows("toxicity") == Counter(
        [*clean, clean[7], *non_alphabetic, *near_duplicates]
    )
    assert count_output_rows("language_id") == Counter(
        [*clean, clean[7], *near_duplicates]
    )
    assert count_output_rows("near_duplicates") == Counter(clean)
    mixed = count_output_rows("source_mix")
    assert set(mixed) <= set(clean) and max(mixed.values()) == 2
    n_words = [
        sum(len(row[1].split()) for row in rows) for rows in (mixed.elements(), clean)
    ]
    assert n_words[0] == pytest.approx(1.5 * n_words[1], abs=4700)
    reference_tokenizer = Tokenizer.from_str(Vocabulary.load().definition)
    assert Counter((*row[:3], tuple(row.ids)) for row in encoded.collect()) == {
        (
            doc_id,
            lang,
            source,
            tuple(reference_tokenizer.encode(text, add_special_tokens=False).ids),
        ): n
        for (doc_id, text, lang, source), n in mixed.items()
    }

    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", uncallable_stages)
    assert collect_sorted(
        corpus_pipeline.run(spark, data.root, output.root)
    ) == collect_sorted(encoded)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    encoded = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], []).root
    )
    assert (encoded.columns, encoded.count()) == (
        ["doc_id", "lang", "source", "ids"],
        0,
    )


def test_cli_saves_query_result(spark, sample_dir, sample_documents, tmp_path):
    main(["bpe_round_trip", sample_dir, "--save", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(sample_documents)
