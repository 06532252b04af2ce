"""Test the listing cleanup job on a synthetic export with deliberately dirty values."""

from decimal import Decimal

import pytest

from tests.support import collect_sorted
from tillbook.plans.listings import export
from tillbook.plans.listings.cleanup import clean_export
from tillbook.sources.tables import TableFolder

LISTINGS_CSV = '''title,final_price,rating,In Stock
Kettle,"""₹1,250.50""",4.5,3
Kettle,"""₹1,250.50""",4.5,3
Lamp,₹800,,1
Lamp,₹800,unrated,1
"Rug, ""wool""
2 m","₹2,000",4,N/A
"Rug, ""wool""
2 m",2000,4
Vase,,3.9,2
Desk,5d,NaN,2
Shelf,1,2,3,one too many
'''


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("export")
    (csv_dir / "listings.csv").write_text(LISTINGS_CSV, encoding="utf-8")
    return str(csv_dir), str(tmp_path_factory.mktemp("output"))


@pytest.fixture(scope="module")
def cleaned(spark, folders):
    return collect_sorted(clean_export(spark, *folders))


def test_deduplicates_on_cleaned_ratings_and_raw_prices(cleaned):
    assert [row[:4] for row in cleaned] == [
        ("Desk", None, 0.0, "2"),
        ("Kettle", Decimal("1250.50"), 4.5, "3"),
        ("Lamp", 800, 0.0, "1"),
        ('Rug, "wool"\n2 m', 2000, 4.0, "Not Available"),
        ('Rug, "wool"\n2 m', 2000, 4.0, "Not Available"),
        ("Vase", None, 3.9, "2"),
    ]


def test_amount_is_price_times_quantity(cleaned):
    for _, price, _, _, quantity, amount in cleaned:
        assert 1 <= quantity <= 5
        assert amount == (None if price is None else price * quantity)


@pytest.mark.usefixtures("cleaned")
def test_profiles_input_and_quarantines_records_with_extra_fields(spark, folders):
    output = TableFolder(spark, folders[1])
    assert collect_sorted(output.read("profile/shape")) == [(8, 4)]
    assert collect_sorted(output.read("profile/duplicates")) == [(1, 2)]
    assert [row[2] for row in collect_sorted(output.read("profile/types"))] == [
        "string"
    ] * 3 + ["bigint"]
    null_counts = dict(output.read("profile/missing").collect())
    assert null_counts == {"title": 0, "final_price": 1, "rating": 2, "In Stock": 2}
    assert collect_sorted(output.read("quarantine").select("record")) == [
        ("Shelf,1,2,3,one too many",)
    ]


def test_scan_applies_schema_and_quarantines_records_with_extra_fields(spark, tmp_path):
    records = [
        ",".join(export.HEADER),
        "L1,,,,,2.7,",
        "L2,,,,,many,",
        "L3,,,,,,,one too many",
    ]
    (tmp_path / "export.csv").write_text("\n".join(records))
    quarantine_dir = str(tmp_path / "quarantine")
    valid_df = export.scan_files(spark, str(tmp_path / "export.csv")).quarantine(
        quarantine_dir
    )
    assert collect_sorted(valid_df.select("sku", "review_count")) == [
        ("L1", 2),
        ("L2", None),
    ]
    assert spark.read.parquet(quarantine_dir).first().record == records[-1]


def test_cleanup_is_idempotent(spark, folders, cleaned):
    assert collect_sorted(clean_export(spark, *folders)) == cleaned


def test_rejects_input_path_inside_output_dir(spark, folders):
    with pytest.raises(ValueError, match="must lie outside"):
        clean_export(spark, f"{folders[1]}/cleaned", folders[1])
