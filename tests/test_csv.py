"""Tests for CSV reading and writing. All records are synthetic; many are deliberately malformed."""

import csv
import io
import random

import pytest

from tests.support import create_df, collect_in_order, sort_rows, collect_sorted
from tillbook.session import settings
from tillbook.sources.csv import MISSING_TOKENS, POSITION, read_csv, scan_csv, write_csv
from tillbook.sources.csv_records import BLOCK_BYTES

TEXT_FRAGMENTS = [
    "a",
    "B",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    "\\",
    "#",
    "€",
    "é",
    "\t",
    "'",
    "NA",
]


def random_text(rng):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 3, 8, 200])))


@pytest.fixture(params=[1, 12], ids=["whole files", "files in blocks"])
def scan(request, spark, tmp_path):
    """Yield a helper that writes and scans CSV files, reading the largest in 1 or up to 12 blocks."""

    def write_and_scan(*contents, **options):
        for index, content in enumerate(contents):
            (tmp_path / f"{index}.csv").write_bytes(content)
        n_blocks = request.param
        max_file_bytes = max(map(len, contents))
        block_bytes = BLOCK_BYTES if n_blocks == 1 else max_file_bytes // n_blocks + 3
        return scan_csv(spark, str(tmp_path), block_bytes=block_bytes, **options)

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield write_and_scan


def test_irregular_records_are_skipped_padded_or_rejected(scan):
    header = "a,b.c,${D}"
    too_short = ["1,2", "   ", '""']
    too_long, valid = ["1,2,3,", '"x,y","""",z,4'], ['#c, y ,"\\"', ",,"]
    result = scan(
        "\n".join([header, "", *too_short, header, *too_long, *valid]).encode()
    )
    assert result.rows.columns == ["a", "b.c", "${D}"]
    assert collect_sorted(result.rows) == [
        (None, None, None),
        (None, None, None),
        ("   ", None, None),
        ("#c", " y ", "\\"),
        ("1", "2", None),
    ]
    assert collect_sorted(result.rejected.drop("file")) == [
        ('"x,y","""",z,4', "too_many_fields"),
        ("1,2,3,", "too_many_fields"),
    ]
    assert (result.rows.count(), result.rejected.count()) == (5, 2)


def test_only_exact_missing_tokens_are_null(scan):
    records = [f'{token},"{token}"' for token in MISSING_TOKENS] + ["none, N/A"]
    result = scan("\n".join(["a,b", *records]).encode())
    assert collect_sorted(result.rows.distinct()) == [(None, None), ("none", " N/A")]


def test_decodes_windows_1252_in_fields_headers_and_rejected_records(scan):
    result = scan(
        b"Caf\xe9,\x80\r\n\x93x\x94,\x80\x81\r\n1,2,\x99\r\n", encoding="windows-1252"
    )
    assert result.rows.columns == ["Café", "€"]
    assert collect_sorted(result.rows) == [("“x”", "€\x81")]
    assert result.rejected.first().record == "1,2,™"


def test_strips_byte_order_mark_from_header(scan):
    assert collect_sorted(scan(b"\xef\xbb\xbfa,b\n1,2\n", header=["a", "b"]).rows) == [
        ("1", "2")
    ]


def test_renames_blank_and_duplicate_columns(scan):
    result = scan(b",a,a\n0,x,y\n,a,a\n")
    assert (result.rows.columns, collect_sorted(result.rows)) == (
        ["_c0", "a1", "a2"],
        [("0", "x", "y")],
    )


def test_replaces_invalid_utf_8_bytes(scan):
    assert collect_sorted(scan(b"a,b\n1,x\xff\n").rows) == [
        ("1", "x\N{REPLACEMENT CHARACTER}")
    ]


def test_header_matching_is_literal_and_ignores_case_and_quoting(scan):
    first = "Café (€),a.*\n1,2\nCafé (€),ab\n"
    second = '"CAFÉ (€)",A.*\n3,4\ncafé (€),"a.*"\n'
    result = scan(first.encode(), second.encode())
    assert result.rows.columns == ["Café (€)", "a.*"]
    assert collect_sorted(result.rows) == [("1", "2"), ("3", "4"), ("Café (€)", "ab")]


def test_mismatched_header_raises(scan):
    with pytest.raises(Exception, match="header"):
        scan(b"a,b\n1,2\n", b"b,a\n2,1\n", header=["a", "b"]).rows.collect()


@pytest.mark.parametrize(
    ("encoding", "line_end"), [("utf-8", "\n"), ("windows-1252", "\r\n")]
)
def test_random_records_round_trip_in_file_order(scan, encoding, line_end):
    rng = random.Random(encoding)
    records = [
        [random_text(rng) for _ in range(rng.choice([2, 3, 3, 3, 4]))]
        for _ in range(150)
    ]
    contents = []
    for part in records[:100], records[100:]:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows([["a", "b", "c"], *part])
        contents.append(buffer.getvalue().encode(encoding))

    result = scan(*contents, encoding=encoding, with_source=True)

    valid_records = [(*record, "")[:3] for record in records if len(record) <= 3]
    expected = [
        tuple(None if f in ("", "NA") else f for f in record)
        for record in valid_records
    ]
    assert (
        collect_in_order(result.rows.orderBy(POSITION).select("a", "b", "c"))
        == expected
    )
    assert result.rejected.count() == len(records) - len(valid_records)


@pytest.mark.parametrize(
    ("content", "rows"),
    [
        ('a,b,c\n14" tv,"x\ny",15" tv\n', [('14" tv', "x\ny")]),
        ('a,b\n1,"x\r\ny"\r\n3,4\r\n', [("1", "x\r\ny"), ("3", "4")]),
        ("\n" * 9 + "b,a\n2,1\n", [("1", "2")]),
        (
            'a,b\n14" screen,1\n15" screen,2\n',
            [('14" screen', "1"), ('15" screen', "2")],
        ),
        ("A,B\n1,2\n", [("1", "2")]),
        ('a,b\r1,"x\ry"\r3,4', [("1", "x\ry"), ("3", "4")]),
    ],
    ids=[
        "inch marks",
        "mixed ends",
        "late swapped header",
        "lone quotes",
        "other case",
        "CR only",
    ],
)
def test_nonstandard_csv_parses_consistently_across_block_sizes(scan, content, rows):
    result = scan(content.encode(), header=["a", "b"])
    assert (result.rows.columns, collect_sorted(result.rows)) == (["a", "b"], rows)


@pytest.mark.parametrize("quote_weight", [0.02, 0.3, 3])
def test_mixed_quotes_and_line_endings_match_python_csv_reader(scan, quote_weight):
    rng = random.Random(quote_weight)
    fragments = ["x", "é", " ", ",", "\n", "\r\n", "\r", '"']
    weights = [3, 1, 1, 3, 1, 1, 1, quote_weight]
    # The last line closes any unterminated quoted field.
    bodies = [
        "".join(rng.choices(fragments, weights, k=n)) + '\nend"' for n in (6000, 40)
    ]

    result = scan(*(f"a,b,c\n{body}".encode() for body in bodies), with_source=True)

    records = [
        r for body in bodies for r in csv.reader(io.StringIO(body, newline="")) if r
    ]
    expected = [
        tuple(f or None for f in (*r, "", "")[:3]) for r in records if len(r) <= 3
    ]
    assert (
        collect_in_order(result.rows.orderBy(POSITION).select("a", "b", "c"))
        == expected
    )
    rejected = [next(csv.reader([row.record])) for row in result.rejected.collect()]
    assert sorted(rejected) == sorted(record for record in records if len(record) > 3)


def test_quarantines_wide_and_unterminated_records_idempotently(
    scan, spark, tmp_path_factory
):
    wide_record = "x," * 21_000
    quarantine_dir = str(tmp_path_factory.mktemp("quarantine"))
    result = scan(f'a,b\n{wide_record}\n1,2\n{wide_record}\n3,"cut\noff'.encode())
    for _ in range(2):
        assert collect_sorted(result.quarantine(quarantine_dir)) == [("1", "2")]
    assert collect_sorted(spark.read.parquet(quarantine_dir).drop("file")) == [
        ('3,"cut\noff\n', "unclosed_quote"),
        *[(wide_record, "too_many_fields")] * 2,
    ]


@pytest.mark.parametrize("n_lines", [30, 3000])
def test_unclosed_quote_exceeding_max_record_bytes_raises(scan, n_lines):
    with pytest.raises(Exception, match="too long"):
        scan(b'a,b\n"' + b"1,2\n" * n_lines, max_record_bytes=120)


def test_error_lists_missing_columns(scan):
    with pytest.raises(ValueError, match="lacks b, d"):
        scan(b"a,c\n1,2\n", header=["a", "b", "c", "d"])


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "any.csv").write_text("id,price,note\n1,2.5,x\n2,N/A,7\n")
    df = read_csv(spark, str(tmp_path)).rows
    assert df.dtypes == [("id", "bigint"), ("price", "double"), ("note", "string")]
    assert collect_sorted(df) == [(1, 2.5, "x"), (2, None, "7")]


def test_unsupported_multi_byte_encoding_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="single-byte"):
        scan_csv(spark, str(tmp_path), encoding="shift_jis")


def test_write_csv_round_trips_and_overwrites_existing_data(spark, tmp_path):
    rng = random.Random(0)
    path = str(tmp_path / "out")
    edge_cases = [None, "NaN", "\0", "\U0001f600"]
    rows = [(i, random_text(rng), rng.choice(edge_cases)) for i in range(300)]
    write_csv(create_df(spark, "old string", [("row",)]), path)

    reloaded_df = write_csv(
        create_df(spark, "id bigint, a string, b string", rows).repartition(3), path
    )

    assert collect_sorted(reloaded_df) == [(i, a or None, b) for i, a, b in rows]
    csv_reader_rows = []
    for part in (tmp_path / "out").glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == ["id", "a", "b"]
        csv_reader_rows += [(int(i), a, b or None) for i, a, b in records]
    assert sort_rows(csv_reader_rows) == rows
