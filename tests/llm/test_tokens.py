"""Tests for BPE and token files against the `tokenizers` library, using synthetic edge cases."""

import random
import zlib
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import MANY_PARTITIONS, create_df, sort_rows, collect_sorted
from tillbook.llm import queries
from tillbook.llm.bpe import EncodedText, merge_encodings, decode, encode_documents
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokenizer import Vocabulary
from tillbook.session import settings

TEXT_FRAGMENTS = [
    *"aeinstAÉßΣİ'.,!?)%*<|>12 \n\t  ̣́가中\U0001f600",
    *[
        "the",
        "Then",
        "'s",
        "'ll",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]


def generate_edge_case_texts(n_random):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(
                rng.sample(TEXT_FRAGMENTS, rng.choice([2, 4, 30])),
                k=rng.choice([3, 900]),
            )
        )
        for _ in range(n_random)
    ]
    long_runs = [
        "a" * 3001,
        "ab" * 1500,
        " " * 2000 + "x",
        "'" * 999 + "ll",
        "7" * 2000,
    ]
    combining_marks = "e" + "́" * 1500 + "̣ end"
    return [
        *texts,
        *long_runs,
        combining_marks,
        generate_text(rng, 900).replace(" ", ""),
        generate_text(rng, 900, "bb"),
    ]


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_batch_encode_and_decode_match_reference(vocabulary, library):
    texts = generate_edge_case_texts(400)
    expected = [encode_with_reference(library, text) for text in texts]
    for _ in "first", "cached":
        encoded = vocabulary.codec().encode(pa.array(texts))
        assert encoded.to_pylist() == expected
    decoded = library.decode_batch(expected, skip_special_tokens=False)
    assert vocabulary.codec().decode(encoded).to_pylist() == decoded


def test_merged_encodings_match_reference_for_arbitrary_splits(vocabulary, library):
    rng, codec = random.Random(1), vocabulary.codec()
    for text in generate_edge_case_texts(300):
        split_points = sorted(
            rng.choices(range(len(text) + 1), k=rng.choice([1, 3, 6]))
        )
        chunks = [text[a:b] for a, b in pairwise([0, *split_points, len(text)])]
        merged = merge_encodings(
            codec, [EncodedText(chunk, codec.encode_one(chunk)) for chunk in chunks]
        )
        assert merged.ids.tolist() == encode_with_reference(library, text), chunks


def test_merge_reencodes_only_small_window_for_typical_text(monkeypatch):
    codec, lengths = Vocabulary.load().codec(), []
    halves = [
        generate_text(random.Random(seed), 5000).replace(" ", "") for seed in (0, 1)
    ]
    encode_one = codec.encode_one
    chunks = [EncodedText(half, encode_one(half)) for half in halves]

    def encode_spy(text):
        lengths.append(len(text))
        return encode_one(text)

    monkeypatch.setattr(codec, "encode_one", encode_spy)
    assert (
        merge_encodings(codec, chunks).ids.tolist()
        == encode_one("".join(halves)).tolist()
    )
    assert max(lengths) == 256


def test_encode_documents_preserves_rows_for_any_text_length(
    spark, vocabulary, library
):
    rows = list(
        enumerate(
            [
                *generate_edge_case_texts(20),
                *EDGE_CASE_TEXTS,
                generate_text(random.Random(2), 40_000),
            ]
        )
    )
    rows += [*rows[:-1], (None, "no id " * 200), (0, "same id " * 200)]
    encoded = encode_documents(
        create_documents_df(spark, rows), vocabulary, ["doc_id", "count"], 300
    )
    expected = [
        (doc_id, "extra", encode_with_reference(library, text)) for doc_id, text in rows
    ]
    assert collect_sorted(encoded) == sort_rows(expected)
    assert encode_documents(create_documents_df(spark, []), vocabulary).collect() == []


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary, library):
    ids = encode_with_reference(library, "Naïve 中文 <|endoftext|>")
    df = create_df(
        spark, "ids array<int>", [(ids,), ([None, -1, *ids, 10**6],), ([],), (None,)]
    )
    text = library.decode(ids, skip_special_tokens=False)
    decoded = df.select(decode("ids", vocabulary))
    assert [row[0] for row in decoded.collect()] == [text, text, "", ""]


@pytest.mark.parametrize(("end_id", "dtype"), [(1, "<u2"), (70_000, "<u4")])
def test_token_files_form_contiguous_stream_ordered_by_doc_id(
    spark, tmp_path, end_id, dtype
):
    rng = random.Random(3)
    vocabulary = Vocabulary.load()
    folder = tmp_path / "with space"
    reference_tokenizer = Tokenizer.from_str(vocabulary.definition)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *(generate_text(rng, 30) for _ in range(200)),
    ]
    rows = [(rng.randrange(-(2**62), 2**62), text) for text in texts]
    rows += [rows[9], (rows[9][0], "a tie"), (None, "no id")]
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
        **MANY_PARTITIONS,
    }
    with settings(spark, small_batch_conf):
        manifest = write_token_files(
            create_documents_df(spark, rows), str(folder), vocabulary, end_id, 500
        )

    rows = sort_rows((doc_id, text or "") for doc_id, text in rows)
    token_ids = [
        [*encode_with_reference(reference_tokenizer, text), end_id] for _, text in rows
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, token_ids)
    ]
    assert collect_sorted(read_token_files(spark, str(folder))) == expected

    parts = manifest.orderBy("base").collect()
    memmap_ids = []
    for part in parts:
        tokens = np.memmap(folder / f"{part.part}.bin", dtype, "r")
        offsets = np.memmap(folder / f"{part.part}.idx", "<u8", "r")
        assert (part.dtype, part.base) == (dtype, sum(map(len, memmap_ids)))
        memmap_ids += [tokens[a:b].tolist() for a, b in pairwise(offsets)]
    assert memmap_ids == token_ids and len(parts) > 8


def test_read_ignores_orphaned_parts_and_fails_on_corrupt_parts(spark, tmp_path):
    documents_df = create_documents_df(spark, [(1, "some text")])
    vocabulary = Vocabulary.load()
    [part] = write_token_files(documents_df, str(tmp_path), vocabulary, 1).collect()
    (tmp_path / "tokens-000000-0000-lost.bin").write_bytes(
        b"made-up leftover of a lost task"
    )
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, str(tmp_path), vocabulary, 1)

    (tmp_path / f"{part.part}.bin").write_bytes(b"\0\0")
    with pytest.raises(Exception, match="do not fit together"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_part_files(spark, tmp_path):
    assert (
        write_token_files(
            create_documents_df(spark, []), str(tmp_path), Vocabulary.load(), 1
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_bpe_round_trip_digests_match_reference(
    spark, sample_dir, sample_documents, sample_ids
):
    reference_tokenizer = Tokenizer.from_str(Vocabulary.load().definition)
    texts = reference_tokenizer.decode_batch(sample_ids, skip_special_tokens=False)
    assert collect_sorted(queries.bpe_round_trip(spark, sample_dir)) == [
        (
            d["doc_id"],
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for d, ids, text in zip(sample_documents, sample_ids, texts)
    ]


def test_token_file_index_checksums_match_reference(
    spark, sample_dir, sample_documents, sample_ids
):
    starts = accumulate((len(ids) + 1 for ids in sample_ids), initial=0)
    assert collect_sorted(queries.token_file_index(spark, sample_dir)) == [
        (document["doc_id"], start, len(ids) + 1, zlib.crc32(pack_token_ids([*ids, 1])))
        for document, start, ids in zip(sample_documents, starts, sample_ids)
    ]
