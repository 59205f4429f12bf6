"""Quarantine, reconciliation, running reports, deduplicated streams and stored sketches, on made-up and landed rows."""

from __future__ import annotations

import datetime as dt

import pytest
from salesmart.jobs.quality import reconcile
from salesmart.plans import quarantine
from salesmart.plans.reports import REPORTS
from salesmart.plans.star import build_star
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.deduplicated import deduplicated_sales

LINES = "order_id long, product_id string, customer_id string, order_date timestamp_ntz, quantity long, price double, received_at timestamp_ntz, source_file string"


def line(day: dt.datetime, order: int | None = 1, product: str | None = "P", customer: str | None = "C", quantity: int | None = 1, price: float | None = 2.5):
    return (order, product, customer, day, quantity, price, day + dt.timedelta(days=1), "file")


def test_quarantine_keeps_every_line_with_its_reasons(spark, tmp_dir):
    # Deliberately corrupted extract lines, made up for this test.
    orders = [
        ("1", "P1", "C1", "2024-02-01", "2", "1.25"), ("x", "P1", "C1", "2024-02-30", "2.5", "abc"), ("2", "gone", "", " ", "1", ""),
        ("3", "gone", "NA", "2024-02-02T10:00:00Z", "", "1.00"),
    ]
    products = [("P1", "One", "Toys", "1.00"), ("D", "Two", "Toys", "2"), ("D", "Three", "", "$3"), ("d", "Four", "", ""), ("NA", "Five", "", "1")]
    raw = lambda rows, names: spark.createDataFrame([("f", i, *r) for i, r in enumerate(rows, 2)], f"file_name string, line_no long, {names}")
    warehouse = quarantine.load(
        spark,
        raw(orders, "order_id string, product_id string, customer_id string, order_date string, quantity string, price string"),
        raw(products, "product_id string, product_name string, category string, cost string"),
        f"{tmp_dir}/wh",
    )
    fact = sorted((r["line_no"], r["date_key"], r["product_id"], r["revenue"] and float(r["revenue"])) for r in warehouse.read("fact_sales").collect())
    assert fact == [(2, "2024-02-01", "P1", 2.5), (5, "2024-02-02", "gone", None)]
    bad = {r["line_no"]: r for r in warehouse.read("quarantined_orders").collect()}
    assert bad[3]["reasons"] == ["order_id unparseable", "order_date unparseable", "quantity unparseable", "price unparseable"]
    assert bad[4]["reasons"] == ["order_date missing"] and tuple(bad[3])[2:8] == orders[1] and len(bad) == 2
    assert sorted(r["line_no"] for r in warehouse.read("dim_product").collect()) == [2, 5]
    bad = {r["line_no"]: (r["cost"], r["reasons"]) for r in warehouse.read("quarantined_products").collect()}
    assert bad == {3: ("2", ["product_id duplicate key"]), 4: ("$3", ["product_id duplicate key", "cost unparseable"]), 6: ("1", ["product_id missing"])}
    assert {r["customer_id"] for r in warehouse.read("dim_customer").collect()} == {"C1", None}


def test_reconciliation_sees_lost_and_changed_lines(spark, tmp_dir):
    days = [dt.datetime(2024, m, 3) for m in (1, 1, 2, 3)]
    landed = spark.createDataFrame([line(d, i, price=None if i == 3 else 2.5) for i, d in enumerate(days)], LINES)
    products = spark.createDataFrame([], "product_id string, product_name string, category string, cost double")
    warehouse = Warehouse(spark, f"{tmp_dir}/wh")
    warehouse.write_star(build_star(landed, products, with_ids=True))
    assert {r["Status"] for r in reconcile(landed, warehouse.read("fact_sales")).collect()} == {"ok"}
    warehouse.write("fact_sales", warehouse.read("fact_sales").where("order_id NOT IN (1, 3)"))
    extra = landed.where("order_id <> 2")  # so that only the stored side has February
    got = {r["Month"]: tuple(r)[2:] for r in reconcile(extra, warehouse.read("fact_sales")).collect()}
    assert got == {
        1: (2, 1, 1, 5.0, 2.5, 2.5, "incomplete"), 2: (0, 1, -1, 0.0, 2.5, -2.5, "incomplete"), 3: (1, 0, 1, 0.0, 0.0, 0.0, "incomplete"),
    }


def test_a_period_reads_only_its_months(spark, tmp_dir):
    landed = spark.createDataFrame([line(dt.datetime(2024, 1, 1) + dt.timedelta(days=i), i) for i in range(120)], LINES)
    products = spark.createDataFrame([("P", "One", "Toys", 1.0)], "product_id string, product_name string, category string, cost double")
    warehouse = Warehouse(spark, f"{tmp_dir}/wh")
    warehouse.write_star(build_star(landed, products, with_ids=True))
    days = warehouse.read("fact_sales", "2024-02-10", "2024-02-12")
    assert sorted(r["date_key"] for r in days.collect()) == ["2024-02-10", "2024-02-11", "2024-02-12"]
    files_read = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sales_month" in files_read(days)
    report = REPORTS["daily_trend"](warehouse.star("2024-03-01", "2024-03-31"))
    assert report.count() == 31 and "(sales_month" in files_read(report)
    assert warehouse.sql("SELECT count(*) FROM FactSales WHERE SalesMonth = '2024-04'").first()[0] == 29


@pytest.fixture(scope="module")
def landed(spark, sf001):
    return spark.read.parquet(f"{sf001}/order_lines.parquet"), spark.read.parquet(f"{sf001}/product_catalog.parquet")


def test_stream_stores_each_line_once_across_a_restart(spark, tmp_dir):
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i // 2) for i in range(60)]
    rows = [line(d, i if i % 7 else None) for i, d in enumerate(days)]
    def run():
        return deduplicated_sales(spark, f"{tmp_dir}/in/*", frame.schema, f"{tmp_dir}/state", f"{tmp_dir}/out", keep="3 days", files_per_batch=1)
    for number, part in enumerate([rows[:20] + rows[:5], rows[18:40], rows[38:] + [rows[59]] * 3]):
        frame = spark.createDataFrame(part, LINES)
        frame.coalesce(1).write.parquet(f"{tmp_dir}/in/{number}")
        stored = run()
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, spark.createDataFrame(rows, LINES).distinct().collect()))
    progress = deduplicated_sales(spark, f"{tmp_dir}/in/*", frame.schema, f"{tmp_dir}/state", f"{tmp_dir}/out", keep="3 days", every="1 second")
    progress.processAllAvailable()
    held = [p["stateOperators"][0]["numRowsTotal"] for p in progress.recentProgress if p["stateOperators"]]
    progress.stop()
    assert not held or held[-1] < 20  # lines older than three days are forgotten
