"""Column functions: exact money rounding, calendar attributes and text conforming."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.functions import conform as C
from salesmart.functions.money import money_out, percent_out, ratio_out


def _half_away(x: Decimal) -> float:
    q = abs(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(-q if x < 0 else q)


cents = st.integers(min_value=-10**12, max_value=10**12)
counts = st.integers(min_value=-10**6, max_value=10**6)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(cents, counts), min_size=1, max_size=40))
def test_ratio_is_exact_half_away_from_zero(spark, pairs):
    rows = [(Decimal(n) / 10000, d) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(38,4), d long")
    got = [r[0] for r in df.select(ratio_out("n", "d")).collect()]
    expected = [None if d == 0 else _half_away(n / Decimal(d)) for n, d in rows]
    assert got == expected


def test_ratio_ties_and_signs(spark):
    df = spark.createDataFrame(
        [(Decimal("25.05"), 2), (Decimal("-0.005"), 1), (Decimal("0.005"), -1), (Decimal("1"), 3), (None, 2)],
        "n decimal(38,4), d long",
    )
    assert [r[0] for r in df.select(ratio_out("n", "d")).collect()] == [12.53, -0.01, -0.01, 0.33, None]


def test_percent_and_money(spark):
    df = spark.createDataFrame([(Decimal("11"), Decimal("27")), (Decimal("-3"), Decimal("0"))], "n decimal(38,4), d decimal(38,4)")
    assert [r[0] for r in df.select(percent_out("n", "d")).collect()] == [40.74, None]
    m = spark.createDataFrame([(Decimal("-0.005"),), (Decimal("0.0049"),), (None,)], "x decimal(38,4)")
    assert [r[0] for r in m.select(money_out("x")).collect()] == [-0.01, 0.0, None]


def test_calendar_attributes_do_not_depend_on_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(dt.datetime(2023, 3, 4, 23, 30),), (dt.datetime(2024, 12, 31, 0, 0),)], "t timestamp_ntz")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            day = cal.calendar_day("t")
            results.append(
                [tuple(r) for r in df.select(cal.date_key(day), cal.month_name(cal.month(day)), cal.quarter(day)).collect()]
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2] == [("2023-03-04", "March", 1), ("2024-12-31", "December", 4)]


def test_month_names_in_order(spark):
    df = spark.range(1, 13).select(cal.month_name("id").alias("m"))
    assert [r[0] for r in df.collect()] == list(cal.MONTH_NAMES)


def test_conform_order_fields(spark):
    # Made-up extract rows covering padding, tokens and malformed values.
    raw = [
        ("f", 2, " 12 ", "P1", "C1", "2023-03-04T23:30:00-05:00", "2.0", "10.169"),
        ("f", 3, "NA", "007", " C2 ", "2024-02-29", " 3 ", "NaN"),
        ("f", 4, "abc", "", "null", "2023-02-30", "2.5", "$9.99"),
        ("f", 5, "-7", "P2", "C3", "junk", "-1", "1e3"),
        ("f", 6, "1", "P3", "C4", "   ", "abc", "12,50"),
        ("f", 7, "2", "P4", "C5", "2022-13-01", "", "0.12345"),
        ("f", 8, "3", "P5", "C6", "2023-01-02 10:11", "4", "-.5"),
    ]
    df = spark.createDataFrame(
        raw, "file_name string, line_no long, order_id string, product_id string, customer_id string, "
        "order_date string, quantity string, price string"
    )
    from salesmart.plans.extracts import conform_orders

    got = {r["line_no"]: r.asDict() for r in conform_orders(df).collect()}
    assert got[2]["order_id"] == 12 and got[2]["order_date"] == dt.date(2023, 3, 4)
    assert got[2]["quantity"] == 2 and got[2]["price"] == Decimal("10.1690") and got[2]["bad_fields"] == []
    assert got[3]["order_id"] is None and got[3]["product_id"] == "007" and got[3]["customer_id"] == "C2"
    assert got[3]["price"] is None and got[3]["bad_fields"] == []
    assert got[4]["bad_fields"] == ["order_id", "order_date", "quantity", "price"]
    assert got[4]["product_id"] is None and got[4]["customer_id"] is None
    assert got[5]["order_id"] == -7 and got[5]["quantity"] == -1 and got[5]["bad_fields"] == ["order_date", "price"]
    assert got[6]["bad_fields"] == ["order_date", "quantity", "price"]
    assert got[7]["bad_fields"] == ["order_date"] and got[7]["price"] == Decimal("0.1235")
    assert got[8]["order_date"] == dt.date(2023, 1, 2) and got[8]["price"] == Decimal("-0.5000")


def test_missing_tokens(spark):
    df = spark.createDataFrame([(t,) for t in C.MISSING_TOKENS + ("", "  ", " x ")], "v string")
    assert [r[0] for r in df.select(C.clean_text("v")).collect()] == [None] * (len(C.MISSING_TOKENS) + 2) + ["x"]


def test_parse_order_date_rejects_non_days(spark):
    values = ["2023-02-28", "2023-02-30", "03/04/2023", "2022-13-01", "junk", "NA", "", "2020-02-29T00:00:00Z"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(C.parse_order_date("v")).collect()]
    assert got == [dt.date(2023, 2, 28), None, None, None, None, None, None, dt.date(2020, 2, 29)]


def test_revenue_of_nulls(spark):
    from salesmart.plans.star import with_revenue

    df = spark.createDataFrame([(2, 1.1), (None, 2.0), (3, None), (-1, 3.0)], "quantity long, price double")
    got = [r["revenue"] for r in with_revenue(df).select(F.col("revenue").cast("string").alias("revenue")).collect()]
    assert got == ["2.2000", None, None, "-3.0000"]


def test_parse_order_date_with_a_caller_format(spark):
    df = spark.createDataFrame([("03/04/2023",), ("13/01/2023",), ("NA",)], "v string")
    got = [r[0] for r in df.select(C.parse_order_date("v", "MM/dd/yyyy")).collect()]
    assert got == [dt.date(2023, 3, 4), None, None]


def test_text_with_a_line_break_or_a_tiny_fraction_fails(spark):
    from salesmart.functions import conform as C

    rows = spark.createDataFrame([("12\n",), ("2023-01-01\n",), ("2.0000000000000000001",), ("2.00",)], "t string")
    t = F.col("t")
    got = rows.select(C.parse_integer(t), C.parse_iso_day(t), C.parse_whole_quantity(t)).collect()
    assert [tuple(r) for r in got] == [(None, None, None)] * 3 + [(None, None, 2)]


def test_lag_does_not_depend_on_the_time_zone(spark):
    from salesmart.jobs.quality import lag_days

    sql = "SELECT timestamp_ntz'2023-03-12 02:30:00' AS order_date, timestamp_ntz'2023-03-13 02:30:00' AS received_at"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark.sql(sql).select(lag_days(), lag_days("received_at", "order_date")).first()[:] == (1, -1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
