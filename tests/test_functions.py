"""Test column expressions on boundary values and edge cases."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from tillbook.functions import columns, money, parsing

# Synthetic malformed inputs that lenient parsers accept as numbers.
INVALID_NUMBERS = [
    "",
    " ",
    ".",
    "+",
    "e5",
    "1e",
    "NaN",
    "inf",
    "5f",
    "7d",
    "4,3",
    "2_400",
    "६४०",
]
INVALID_NUMBERS += ["0x1F", "1 2", "\t5", "5\n", "--5", "9" * 30_000 + "x", None]


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.repartition(2).select("value", column_fn(F.col("value"))).collect())


def test_parse_double(spark):
    expected = {"5.": 5.0, ".5": 0.5, " +4.2e0 ": 4.2, "-1E3": -1000.0, "007": 7.0}
    expected |= dict.fromkeys(INVALID_NUMBERS)
    assert evaluate(spark, parsing.parse_double, expected) == expected


def test_parse_amount_rounds_exact_value_and_handles_extreme_exponents(spark):
    amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.004" + "9" * 60: "1.00",
        "0.005": "0.01",
        "1.25e3": "1250",
        "0e50": "0",
        "1e-2147483647": "0",
        "99999999999999.99": "99999999999999.99",
    }
    expected = {text: Decimal(amount) for text, amount in amounts.items()}
    expected |= dict.fromkeys(
        ["1e14", "-100000000000000", "1e2147483647", *INVALID_NUMBERS]
    )
    assert (
        evaluate(spark, lambda col: parsing.parse_amount(col, 2), expected) == expected
    )


def test_parse_bigint_truncates_toward_zero(spark):
    expected = {
        "2.7": 2,
        "-2.7": -2,
        " +5 ": 5,
        ".9": 0,
        "1.25e2": 125,
        "2." + "9" * 40: 2,
    }
    expected |= {
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.5": -(2**63),
        str(2**53 + 1): 2**53 + 1,
    }
    expected |= {
        f"2.{'9' * 20}e0": 2,
        f"2{'9' * 20}e-20": 2,
        f"-00.002{'9' * 30}E3 ": -2,
    }
    expected |= {
        f"{'9' * 18}.{'9' * 30}": 10**18 - 1,
        f".{'9' * 25}": 0,
        f"1{'0' * 25}e-24": 10,
    }
    expected |= dict.fromkeys([str(2**63), "1e19", *INVALID_NUMBERS])
    assert evaluate(spark, parsing.parse_bigint, expected) == expected


def test_parse_quantity_returns_null_outside_measure_range(spark):
    expected = {"99999999999999.9": 10**14 - 1, "1e14": None, "-1e14": None}
    assert evaluate(spark, parsing.parse_quantity, expected) == expected


def test_parse_month_day_year(spark):
    expected = {"3/9/2022": date(2022, 3, 9), "03/09/2022": date(2022, 3, 9)}
    expected |= {"2/29/2024": date(2024, 2, 29), "10/10/1582": date(1582, 10, 10)}
    invalid_dates = ["2/29/2023", "2/29/1500", "27/4/2022", "3/9/0000", "0/1/2022"]
    malformed_dates = [
        "3/9/22",
        "003/9/2022",
        " 3/9/2022",
        "3/9/2022\n",
        "2022-03-09",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_dates + malformed_dates)
    assert evaluate(spark, parsing.parse_month_day_year, expected) == expected


def test_price_tier_mid_range_bounds_are_inclusive(spark):
    tiers = {
        "999.99": "Budget",
        "1000": "Mid-Range",
        "3000": "Mid-Range",
        "3000.01": "Premium",
    }
    expected = {Decimal(price): tier for price, tier in tiers.items()} | {
        None: "Premium"
    }
    assert evaluate(spark, money.price_tier, expected, "decimal(18,2)") == expected


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        (["1", "1.01"], Decimal("1.01")),
        (["-1", "-1.01"], Decimal("-1.01")),
        (["1.005"] * 999 + ["1.0049"], Decimal("1.00")),
        ([], None),
    ],
)
def test_mean_to_cents_avoids_double_rounding(spark, amounts, expected):
    df = create_df(
        spark, "amount decimal(18,4)", [(None,), *((Decimal(a),) for a in amounts)]
    )
    assert df.agg(money.mean_to_cents("amount")).first()[0] == expected


def test_net_amount_is_exact(spark):
    items = [
        (Decimal("9999999999999999.99"), 1001, Decimal("33.33")),
        (Decimal("0.01"), 1, None),
    ]
    df = create_df(spark, "price decimal(18,2), units bigint, pct decimal(5,2)", items)
    net_df = df.select(money.net_amount(df.price, df.units, df.pct))
    expected = [price * units * (100 - (pct or 0)) / 100 for price, units, pct in items]
    assert [row[0] for row in net_df.collect()] == expected


def test_hash_columns_distinguishes_field_boundaries_and_nulls(spark):
    values = [None, "", ";", ":", "a", "1:a", "1:a:;", "0::;", "a:;"]
    df = create_df(
        spark, "`x.y` string, `z``` string", [(a, b) for a in values for b in values]
    )
    assert (
        df.select(columns.hash_columns(df.columns)).distinct().count()
        == len(values) ** 2
    )


def test_sql_string_round_trip(spark):
    text = "it's \\ \"quoted\" \\' \n ${x} %_"
    assert spark.range(1).select(F.expr(columns.sql_string(text))).first()[0] == text


def test_seeded_integer_is_uniform_and_independent_of_partitioning(spark):
    def generate_values(num_partitions, seed):
        df = spark.range(0, 10_000, numPartitions=num_partitions)
        return [
            n for (n,) in df.select(columns.seeded_integer(df.id, 1, 5, seed)).collect()
        ]

    assert (
        generate_values(1, seed=42)
        == generate_values(7, seed=42)
        != generate_values(1, seed=43)
    )
    assert Counter(generate_values(1, seed=42)) == pytest.approx(
        dict.fromkeys(range(1, 6), 2000), rel=0.08
    )
