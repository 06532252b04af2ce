"""Test queries against hand-computed results on synthetic rows with nulls, ties and fan-out."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from tests.made_up_tables import SCHEMAS, write_tables
from tests.support import assert_same_rows, run_checks_concurrently
from tillbook.catalog import get_builtin_queries

JULY, AUGUST = date(2024, 7, 1), date(2024, 8, 1)


def table(name, columns, *rows):
    """Build `{name: rows}` with unlisted columns null. Pass decimals as strings or integers."""

    def coerce_value(field, value):
        is_decimal = field.dataType.typeName() == "decimal" and value is not None
        return Decimal(value) if is_decimal else value

    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return {
        name: [
            tuple(coerce_value(f, row.get(f.name)) for f in SCHEMAS[name])
            for row in records
        ]
    }


# Customer A has two addresses and product P has two categories. Row 1 is duplicated.
# Customer C has no valid sales amount.
SALES = table(
    "sales_raw",
    "row_id order_id order_date customer_id customer_name segment region "
    "product_id category sub_category sales discount profit",
    (
        1,
        "o1",
        "3/9/2022",
        "A",
        "Ann",
        "Home",
        "East",
        "P",
        "Tech",
        "Phones",
        100,
        0,
        40,
    ),
    (
        1,
        "o1",
        "3/9/2022",
        "A",
        "Ann",
        "Home",
        "East",
        "P",
        "Tech",
        "Phones",
        100,
        0,
        40,
    ),
    (
        2,
        "o2",
        "03/09/2022",
        "A",
        "Ann",
        "Home",
        "West",
        "P",
        "Toys",
        "Phones",
        100,
        "0.5",
        -10,
    ),
    (
        3,
        "o3",
        "12/1/2021",
        "B",
        "Bo",
        "Home",
        "East",
        "Q",
        "Tech",
        "Cables",
        50,
        "0.1",
        None,
    ),
    (
        4,
        "o3",
        "12/1/2021",
        "B",
        "Bo",
        "Home",
        "East",
        "Q",
        "Tech",
        "Cables",
        150,
        "0.1",
        30,
    ),
    (5, "o4", "1/1/2023", "C", "Cy", None, None, "R", None, None, None, None, 5),
    (
        6,
        None,
        "2/30/2022",
        None,
        None,
        "Home",
        "West",
        "Q",
        "Tech",
        "Cables",
        -100,
        None,
        None,
    ),
    (7, None, None, "D", "Di", "Home", "East", "R", None, None, 100, "0.2", None),
)

SHOP = {
    **table("shop_customers", "customer_id email", (1, "a"), (2, "")),
    **table(
        "shop_products",
        "product_id product_name category unit_price stock_qty",
        (1, "Lamp", "Home", "999.99", 5),
        (2, "Rug", "Home", 1000, 0),
        (3, "Bed", "Home", 3000, 0),
        (4, "Sofa", "Home", "3000.01", 0),
        (5, "Mat", "Home", 1, 0),
        (6, "Pot", "home", 1, 0),
    ),
    **table(
        "shop_orders",
        "order_id customer_id order_date status total_amount",
        (1, 1, date(2024, 7, 31), "Delivered", 46),
        (2, 9, AUGUST, "Delivered", 20),
        (3, 2, AUGUST, "Cancelled", "0.01"),
        (4, 2, AUGUST, "Pending", 7),
    ),
    **table(
        "shop_order_items",
        "item_id order_id product_id quantity unit_price discount_pct",
        (1, 1, 1, 2, 10, None),
        (2, 1, 2, 1, 30, 50),
        (3, 1, 3, 1, 10, 0),
        (4, 1, 5, 1, 1, 0),
        (5, 2, 1, 1, 5, 0),
        (6, 2, 4, 1, 10, 0),
        (7, 2, 6, 1, "0.01", 50),
        (8, 3, 77, 1, "0.01", 50),
        (9, 3, 1, 1, "0.01", 50),
        (10, 88, 1, 1, 100, 0),
    ),
    **table(
        "new_customers",
        "insert_id customer_id email",
        *((1, 1, "A"), (2, None, ""), (3, 3, None), (4, 3, None), (5, 3, "")),
    ),
    # Batch 1 is valid. Each of the others fails exactly one check.
    **table(
        "new_orders",
        "batch_id order_id customer_id status total_amount use_default",
        (1, 11, 1, None, 0, True),
        (2, 12, None, "Pending", 1, False),
        (3, 13, 1, "Pending", -1, False),
        (4, 4, 1, "Pending", 1, False),
        (5, 15, 3, "Pending", 1, False),
        (6, 16, 1, "Pending", 1, False),
    ),
    **table(
        "new_order_items",
        "batch_id item_id order_id product_id quantity unit_price use_default",
        (1, 21, 11, 1, 5, 1, False),
        (6, 22, 16, 1, 3, 1, False),
        (6, 23, 16, 1, 3, 1, False),
        (7, 21, 11, 1, 1, 1, False),
    ),
}

LISTINGS = table(
    "listings_raw",
    "line_no sku final_price rating category",
    (1, "a", '"₹1,000.005"', "4.1", "Toys"),
    (2, "a", '"₹1,000.005"', "4.10", "Toys"),
    (3, "b", "-1", "4", "Toys"),
    (4, "c", "7d", "5", "Toys"),
    (5, "d", None, "NaN", None),
    (6, "d", None, None, "Not Available"),
)

T, F = True, False

EXPECTED_RESULTS = {
    "rows_at_group_max": [
        ("B", "Bo", "o3", 150),
        *[("A", "Ann", "o1", 100), ("A", "Ann", "o2", 100)] * 2,
        ("D", "Di", None, 100),
    ],
    "bottom_customers": [
        ("Cy", None, None, 1),
        ("Di", "Home", 100, 2),
        ("Bo", "Home", 200, 3),
        ("Ann", "Home", 400, 4),
    ],
    "customer_scorecard": [
        ("A", "Ann", "Home", "East", 200, 30, 2, 1, 1, T),
        ("B", "Bo", "Home", "East", 200, 30, 1, 1, 1, T),
        ("D", "Di", "Home", "East", 100, None, 0, 3, 2, F),
        ("C", "Cy", None, None, None, 5, 1, 4, 3, F),
    ],
    "customer_revenue_curve": [
        ("A", 200, 2 / 3, 0.8),
        ("B", 200, 2 / 3, 0.8),
        ("D", 100, 1, 1),
    ],
    "running_daily_sales": [
        (date(2021, 12, 1), 200, 200),
        (date(2022, 3, 9), 200, 400),
        (date(2023, 1, 1), 0, 400),
    ],
    "category_summary": [
        ("Tech", 200, 70, 2),
        ("Toys", 100, -10, 1),
        (None, 100, 5, 1),
    ],
    "revenue_concentration": [(500, 400, 1.25)],
    "discount_vs_profit": [("Phones", 0.25, 30), ("Cables", 0.1, 30), (None, 0.2, 5)],
    "regional_margin": [
        ("East", 400, 70, 0.175),
        ("West", 0, -10, None),
        (None, None, 5, None),
    ],
    "above_average_by_category": [("Tech", 2, 250), ("Toys", 1, 100), (None, 1, 100)],
    "dimension_fanout_audit": [
        ("customers", "A", 2, 2, 200, 400),
        ("products", "P", 2, 2, 200, 400),
    ],
    "discount_margin_model": [
        ("Phones", 2, -1.0, 0.4, 0.4),
        ("Cables", 1, None, None, None),
    ],
    "retention_by_segment": [
        ("Home", "East", 3, 1, 1 / 3),
        ("Home", "West", 1, 0, 0),
        (None, None, 1, 1, 1),
    ],
    "order_total_reconciliation": [(2, 3, 20, 15.01, 4.99), (4, 0, 7, 0, 7)],
    "revenue_by_category_and_tier": [
        (JULY, "Home", "Budget", 1, 3, 21),
        (JULY, "Home", "Mid-Range", 1, 2, 25),
        (AUGUST, "Home", "Budget", 1, 1, 5),
        (AUGUST, "Home", "Premium", 1, 1, 10),
        (AUGUST, "home", "Budget", 1, 1, 0.01),
    ],
    "top_products_per_category": [
        ("Home", 1, "Lamp", 25, 2, 1),
        ("Home", 2, "Rug", 15, 1, 2),
        ("Home", 3, "Bed", 10, 1, 3),
        ("Home", 4, "Sofa", 10, 1, 3),
        ("home", 6, "Pot", 0.01, 1, 1),
    ],
    "check_primary_key": [
        ("customers.customer_id", None, 1),
        ("customers.customer_id", 1, 2),
        ("customers.customer_id", 3, 3),
        ("orders.order_id", 4, 2),
        ("order_items.item_id", 21, 2),
    ],
    "check_unique": [("customers.email", "", 3)],
    "check_foreign_key": [
        ("orders.customer_id", 9, 1),
        ("order_items.order_id", 88, 1),
        ("order_items.product_id", 77, 1),
    ],
    "check_order_batches": [
        (1, F, F, F, F, F, T),
        (2, T, F, F, F, F, F),
        (3, F, T, F, F, F, F),
        (4, F, F, T, F, F, F),
        (5, F, F, F, T, F, F),
        (6, F, F, F, F, T, F),
        (7, F, F, F, T, F, F),
    ],
    "listing_category_summary": [
        ("Toys", 3, 2, 2, 499.505, -1, 1000.01),
        ("Not Available", 1, 0, 0, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def mismatches(spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("worked"), SALES | SHOP | LISTINGS)

    def check_query(name):
        assert_same_rows(
            get_builtin_queries()[name](spark, input_dir).collect(),
            EXPECTED_RESULTS[name],
        )

    return run_checks_concurrently(
        {name: partial(check_query, name) for name in EXPECTED_RESULTS}
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_result(mismatches, name):
    if mismatches[name]:
        raise mismatches[name]
