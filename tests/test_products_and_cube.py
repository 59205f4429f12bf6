"""Product pairs, price changes and the sales cube on rows made up for these tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from salesmart.jobs.cube import cube, sales_cube
from salesmart.jobs.products import bought_together, price_changes

LINES = "order_id long, product_id string, customer_id string, order_date timestamp_ntz, quantity long, price double"
DAY = dt.datetime(2024, 1, 31)


def test_pairs_match_brute_force(spark):
    rng = random.Random(5)
    orders = [{"hot"} | set(rng.sample("abcdefghij", rng.randint(0, 4))) for _ in range(60)] + [set(rng.sample("abcdefghij", 3)) for _ in range(60)]
    rows = [(i, p, None, DAY + dt.timedelta(hours=i % 5), 1, None) for i, order in enumerate(orders) for p in sorted(order)]
    rows += rows[:40]  # lines that landed twice
    # The same order number on another day is another order; returns and missing keys are no purchase.
    rows += [(0, "lone", None, DAY + dt.timedelta(days=1), 1, 1.0), (1, "back", None, DAY, -1, 1.0), (None, "a", None, DAY, 1, 1.0), (2, None, None, DAY, 1, 1.0)]
    got = {(r[0], r[1]): tuple(r)[2:] for r in bought_together(spark.createDataFrame(rows, LINES)).collect()}
    count = lambda *items: sum(set(items) <= order for order in orders)
    names = sorted({p for order in orders for p in order})
    expected = {}
    for a, b in combinations(names, 2):
        if (shared := count(a, b)) >= 5:
            lift = shared * (len(orders) + 1) / (count(a) * count(b))
            expected[a, b] = (shared, pytest.approx(100 * shared / count(a)), pytest.approx(lift))
            expected[b, a] = (shared, pytest.approx(100 * shared / count(b)), pytest.approx(lift))
    assert len(expected) > 20 and got == expected


def test_price_change_effects_add_up(spark):
    month = lambda m: dt.datetime(2023 + (m > 12), (m - 1) % 12 + 1, 28)
    rows = [
        (1, "A", None, month(12), 10, 2.00), (2, "B", None, month(12), 30, 1.00),
        (3, "A", None, month(13), 12, 2.50), (4, "B", None, month(13), 48, 1.00),
        (5, "A", None, month(15), 5, 9.99),  # the month before has no sale
        (6, "A", None, month(13), -3, 2.50), (7, "A", None, month(13), 3, None), (8, None, None, month(13), 3, 1.00),
    ]
    got = [tuple(r) for r in price_changes(spark.createDataFrame(rows, LINES)).collect()]
    # All units grow from 40 to 60, so half of the earlier revenue of 20.00 is due to volume.
    assert got == [("A", 2024, 1, 2.0, 2.5, 10, 12, 10.0, 6.0, 10.0, -6.0)]


def test_cube_counts_each_customer_once_per_level(spark):
    products = spark.createDataFrame([("a", "Toys"), ("b", "Garden"), ("n", None)], "product_id string, category string")
    rows = [
        (1, "a", "X", dt.datetime(2024, 1, 5), 2, 1.005), (2, "b", "X", dt.datetime(2024, 2, 5), 1, 3.00),
        (None, "n", "Y", dt.datetime(2024, 2, 6), None, 3.00), (3, "n", None, dt.datetime(2023, 2, 6), 1, 1.00), (4, "zzz", "Z", dt.datetime(2020, 1, 1), 1, 1.0),
    ]
    got = {tuple(r)[:6]: tuple(r)[6:] for r in cube(spark.createDataFrame(rows, LINES), products).collect()}
    assert got["all", None, None, None, True, None] == (3, 2, 4, 6.01)
    assert got["year", 2024, None, None, True, None] == got["quarter", 2024, 1, None, True, None] == (2, 2, 3, 5.01)
    assert got["month", 2024, 1, 2, False, None] == (0, 1, None, None)
    assert got["all", None, None, None, False, None] == (1, 1, 1, 1.0)
    assert len(got) == 8 + 6 + 5 + 4
    assert cube(spark.createDataFrame([], LINES), products).count() == 0


def test_cube_reads_the_lines_once(spark, sf001):
    lines, products = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("order_lines", "product_catalog"))
    plan = cube(lines, products)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2  # the lines and the product list


def test_cube_levels_are_made_without_single_customers(spark, sf001):
    plan = sales_cube(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    expands = [line for line in plan.splitlines() if "Expand" in line]
    assert expands and not any("customer_id" in line for line in expands)
