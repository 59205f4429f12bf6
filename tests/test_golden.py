"""The eight reports on two small hand-checked inputs: a sample of four orders
and three products, and an edge-case set with nulls, orphans, repeated order
ids, a zero margin divisor and a return.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.plans import reports as R
from salesmart.plans.star import Star, build_star

ORDER_SCHEMA = "order_id long, product_id string, customer_id string, order_date date, quantity long, price decimal(18,4)"
PRODUCT_SCHEMA = "product_id string, product_name string, category string, cost decimal(18,4)"


def D(s):
    return None if s is None else Decimal(s)


def day(s):
    return dt.date.fromisoformat(s)


SAMPLE_ORDERS = [
    (71, "T1", "B1", day("2022-03-14"), 1, D("20.00")),
    (72, "T2", "B2", day("2022-03-14"), 4, D("12.25")),
    (73, "T1", "B2", day("2022-07-02"), 2, D("18.00")),
    (74, "T3", "B1", day("2022-07-03"), 1, D("35.10")),
]
SAMPLE_PRODUCTS = [
    ("T1", "Teapot", "Kitchen", D("12.00")),
    ("T2", "Garden hose", "Garden", D("9.50")),
    ("T3", "Chess set", "Games", D("20.00")),
]

EDGE_ORDERS = [
    (1, "A", "U1", day("2023-02-10"), 2, D("10.00")),
    (1, "B", "U1", day("2023-02-10"), 1, D("5.05")),
    (2, "A", None, day("2024-02-29"), 1, D("7.00")),
    (3, "Z", "U2", day("2023-09-01"), 1, D("8.00")),
    (4, "C", "U2", day("2023-09-01"), 3, D("0.00")),
    (None, "A", "U3", day("2023-12-31"), 1, None),
    (5, None, "U3", day("2023-12-31"), -1, D("3.00")),
]
EDGE_PRODUCTS = [
    ("A", "Lamp", "Home", D("4.00")),
    ("B", "Lamp", "Home", None),
    ("C", "Pen", None, D("1.00")),
    ("D", "Desk", "Office", D("50.00")),
]

SAMPLE_EXPECTED = {
    "category_monthly_revenue": [
        (2022, 3, "March", "Garden", 49.00, 1, 4),
        (2022, 3, "March", "Kitchen", 20.00, 1, 1),
        (2022, 7, "July", "Games", 35.10, 1, 1),
        (2022, 7, "July", "Kitchen", 36.00, 1, 2),
    ],
    "monthly_summary": [(2022, 3, "March", 2, 2, 5, 69.00, 34.50), (2022, 7, "July", 2, 2, 3, 71.10, 35.55)],
    "product_performance": [
        ("Teapot", "Kitchen", 2, 3, 56.00, 19.00, 20.00, 35.71),
        ("Garden hose", "Garden", 1, 4, 49.00, 12.25, 11.00, 22.45),
        ("Chess set", "Games", 1, 1, 35.10, 35.10, 15.10, 43.02),
    ],
    "customer_analysis": [("B2", 2, 6, 85.00, 42.50, 2), ("B1", 2, 2, 55.10, 27.55, 2)],
    "daily_trend": [
        ("2022-03-14", day("2022-03-14"), 2, 5, 69.00),
        ("2022-07-02", day("2022-07-02"), 1, 2, 36.00),
        ("2022-07-03", day("2022-07-03"), 1, 1, 35.10),
    ],
    "category_comparison": [
        ("Kitchen", 2, 2, 3, 56.00, 28.00, 28.00),
        ("Garden", 1, 1, 4, 49.00, 49.00, 49.00),
        ("Games", 1, 1, 1, 35.10, 35.10, 35.10),
    ],
    "referential_integrity": [
        ("Missing Product References", 0),
        ("Missing Date References", 0),
        ("Missing Customer References", 0),
    ],
    "revenue_by_period": [("Q1", 69.00), ("Q3", 71.10), ("Total", 140.10)],
}

EDGE_EXPECTED = {
    "category_monthly_revenue": [
        (2023, 2, "February", "Home", 25.05, 2, 3),
        (2023, 9, "September", None, 0.00, 1, 3),
        (2023, 12, "December", "Home", None, 0, 1),
        (2024, 2, "February", "Home", 7.00, 1, 1),
    ],
    "monthly_summary": [
        (2023, 2, "February", 2, 2, 3, 25.05, 12.53),
        (2023, 9, "September", 2, 2, 4, 8.00, 4.00),
        (2023, 12, "December", 1, 1, 0, -3.00, -3.00),
        (2024, 2, "February", 1, 1, 1, 7.00, 7.00),
    ],
    "product_performance": [
        ("Lamp", "Home", 2, 4, 27.00, 8.50, 11.00, 40.74),
        ("Lamp", "Home", 1, 1, 5.05, 5.05, None, None),
        ("Pen", None, 1, 3, 0.00, 0.00, -3.00, None),
    ],
    "customer_analysis": [
        ("U1", 2, 3, 25.05, 12.53, 2),
        ("U2", 2, 4, 8.00, 4.00, 2),
        (None, 1, 1, 7.00, 7.00, 1),
        ("U3", 1, 0, -3.00, -3.00, 1),
    ],
    "daily_trend": [
        ("2023-02-10", day("2023-02-10"), 2, 3, 25.05),
        ("2023-09-01", day("2023-09-01"), 2, 4, 8.00),
        ("2023-12-31", day("2023-12-31"), 1, 0, -3.00),
        ("2024-02-29", day("2024-02-29"), 1, 1, 7.00),
    ],
    "category_comparison": [
        ("Home", 3, 2, 5, 32.05, 10.68, 16.03),
        (None, 1, 1, 3, 0.00, 0.00, 0.00),
    ],
    "referential_integrity": [
        ("Missing Product References", 2),
        ("Missing Date References", 0),
        ("Missing Customer References", 1),
    ],
    "revenue_by_period": [("Q1", 32.05), ("Q3", 8.00), ("Q4", -3.00), ("Total", 37.05)],
}


def _star(spark, orders, products) -> Star:
    o = spark.createDataFrame(orders, ORDER_SCHEMA)
    p = spark.createDataFrame(products, PRODUCT_SCHEMA)
    return build_star(o, p, with_ids=True)


@pytest.fixture(params=["map-side product join", "partials before the join", "shared measures"])
def product_join(request, monkeypatch):
    if request.param == "partials before the join":
        monkeypatch.setattr(R, "MAX_BROADCAST_PRODUCTS", 0)
    return request.param


@pytest.mark.parametrize(
    "orders,products,expected",
    [
        pytest.param(SAMPLE_ORDERS, SAMPLE_PRODUCTS, SAMPLE_EXPECTED, id="sample"),
        pytest.param(EDGE_ORDERS, EDGE_PRODUCTS, EDGE_EXPECTED, id="edge"),
    ],
)
@pytest.mark.parametrize("report", R.REPORT_NAMES)
def test_report_golden(spark, tmp_dir, orders, products, expected, report, product_join):
    star = _star(spark, orders, products)
    if product_join == "shared measures":
        star = R.with_shared_measures(star, f"{tmp_dir}/measures")
    got = [tuple(r) for r in R.REPORTS[report](star).collect()]
    assert got == expected[report]


@pytest.mark.parametrize("shared", [False, True])
def test_stored_star_drops_date_orphans(spark, tmp_dir, shared):
    """A fact day missing from the date dimension is counted as missing and drops out
    of the quarter rows, while the grand total keeps it."""
    built = _star(spark, EDGE_ORDERS, EDGE_PRODUCTS)
    stored = Star(
        fact=built.fact,
        dim_product=built.dim_product,
        dim_date=built.dim_date.where(F.col("date_key") != "2023-09-01"),
        dim_customer=built.dim_customer,
        dates_from_fact=False,
    )
    if shared:
        stored = R.with_shared_measures(stored, f"{tmp_dir}/measures")
    checks = dict(tuple(r) for r in R.referential_integrity(stored).collect())
    assert checks["Missing Date References"] == 2
    periods = [tuple(r) for r in R.revenue_by_period(stored).collect()]
    assert periods == [("Q1", 32.05), ("Q4", -3.00), ("Total", 37.05)]


def test_empty_fact(spark):
    """No order lines: reports are empty, the checks are three zeros, the total is one null row."""
    star = _star(spark, [], EDGE_PRODUCTS)
    for name in ("category_monthly_revenue", "monthly_summary", "product_performance", "customer_analysis",
                 "daily_trend", "category_comparison"):
        assert R.REPORTS[name](star).count() == 0
    assert [tuple(r) for r in R.referential_integrity(star).collect()] == [
        ("Missing Product References", 0),
        ("Missing Date References", 0),
        ("Missing Customer References", 0),
    ]
    assert [tuple(r) for r in R.revenue_by_period(star).collect()] == [("Total", None)]


def test_fact_ids_follow_business_order(spark):
    fact = _star(spark, EDGE_ORDERS, EDGE_PRODUCTS).fact
    rows = [(r["id"], r["order_id"], r["product_id"]) for r in fact.orderBy("id").collect()]
    assert [r[0] for r in rows] == list(range(1, 8))
    assert rows[0][1] is None and rows[1][1] == 1 and rows[1][2] == "A" and rows[2][2] == "B"
