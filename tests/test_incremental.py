"""Streamed reports and the append-only fact load: exactly-once across restarts,
late lines revising old periods, reruns adding nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from salesmart.plans.star import build_star
from salesmart.plans import reports as R
from salesmart.streaming import reports as SR
from salesmart.streaming.incremental import IncrementalFactLoad

LINES = "order_id long, product_id string, customer_id string, order_date timestamp_ntz, quantity long, price double, received_at timestamp_ntz, source_file string"
PRODUCTS = "product_id string, product_name string, category string, cost double"


def t(s):
    return dt.datetime.fromisoformat(s)


# Made-up order lines; the third batch holds a line for January landing in March.
BATCH_1 = [
    (1, "A", "U1", t("2024-01-05"), 2, 10.0, t("2024-01-05T10:00"), "f1"),
    (2, "B", "U2", t("2024-01-06"), 1, 5.05, t("2024-01-06T10:00"), "f1"),
]
BATCH_2 = [
    (3, "A", None, t("2024-02-01"), 1, 7.0, t("2024-02-01T09:00"), "f2"),
    (None, "Z", "U3", t("2024-02-02"), 1, 1.0, t("2024-02-02T09:00"), "f2"),
]
BATCH_3 = [
    (4, "A", "U1", t("2024-01-31"), 3, 10.0, t("2024-03-20T09:00"), "f3"),
    (4, "A", "U1", t("2024-01-31"), 3, 10.0, t("2024-03-20T09:00"), "f3"),
]
CATALOG = [("A", "Lamp", "Home", 4.0), ("B", "Pen", None, 1.0)]


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _batch_result(spark, rows):
    star = build_star(spark.createDataFrame(rows, LINES), spark.createDataFrame(CATALOG, PRODUCTS))
    return sorted(map(repr, R.category_monthly_revenue(star).collect()))


def test_stream_resumes_and_counts_each_line_once(spark, tmp_dir):
    schema = spark.createDataFrame([], LINES).schema
    products = spark.createDataFrame(CATALOG, PRODUCTS)
    landing, checkpoint, out = f"{tmp_dir}/landing", f"{tmp_dir}/checkpoint", f"{tmp_dir}/out"
    _land(spark, landing, "b1", BATCH_1)
    first = SR.streaming_category_monthly_revenue(spark, f"{landing}/*", schema, products, checkpoint, out, 1)
    assert sorted(map(repr, first.collect())) == _batch_result(spark, BATCH_1)

    _land(spark, landing, "b2", BATCH_2)
    _land(spark, landing, "b3", BATCH_3)
    final = SR.streaming_category_monthly_revenue(spark, f"{landing}/*", schema, products, checkpoint, out, 1)
    assert sorted(map(repr, final.collect())) == _batch_result(spark, BATCH_1 + BATCH_2 + BATCH_3)
    january = final.where((F.col("Year") == 2024) & (F.col("Month") == 1) & (F.col("Category") == "Home")).first()
    assert january["TotalRevenue"] == 80.0 and january["NumberOfOrders"] == 3

    again = SR.streaming_category_monthly_revenue(spark, f"{landing}/*", schema, products, checkpoint, out, 1)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, final.collect()))


def test_streamed_daily_trend_equals_batch(spark, tmp_dir):
    schema = spark.createDataFrame([], LINES).schema
    landing = f"{tmp_dir}/landing"
    for i, rows in enumerate((BATCH_1, BATCH_2, BATCH_3)):
        _land(spark, landing, f"b{i}", rows)
    got = SR.streaming_daily_trend(spark, f"{landing}/*", schema, f"{tmp_dir}/cp", f"{tmp_dir}/out", 1)
    star = build_star(spark.createDataFrame(BATCH_1 + BATCH_2 + BATCH_3, LINES), spark.createDataFrame(CATALOG, PRODUCTS))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in R.daily_trend(star).collect()]


def test_incremental_load_appends_each_file_once(spark, tmp_dir):
    target = IncrementalFactLoad(spark, f"{tmp_dir}/inc")
    lines = spark.createDataFrame(BATCH_1 + BATCH_2 + BATCH_3, LINES)
    assert target.load(lines.where(F.col("source_file") == "f1")) == 1
    assert target.load(lines.where(F.col("source_file").isin("f1", "f2"))) == 2
    assert target.load(lines) == 3
    assert target.load(lines) is None
    fact = target.fact().collect()
    assert sorted(r["id"] for r in fact) == list(range(1, 7))
    f1_ids = sorted(r["id"] for r in fact if r["order_id"] in (1, 2))
    assert f1_ids == [1, 2]
    days = sorted(r["date_key"] for r in target.dimension("dim_date").collect())
    assert days == ["2024-01-05", "2024-01-06", "2024-01-31", "2024-02-01", "2024-02-02"]
    customers = sorted((r["customer_id"] for r in target.dimension("dim_customer").collect()), key=repr)
    assert customers == sorted(["U1", "U2", "U3", None], key=repr)


def test_incremental_load_repeats_an_unfinished_load_cleanly(spark, tmp_dir):
    target = IncrementalFactLoad(spark, f"{tmp_dir}/inc")
    lines = spark.createDataFrame(BATCH_1 + BATCH_2, LINES)
    target.load(lines.where(F.col("source_file") == "f1"))
    # A run that wrote its fact rows but stopped before committing its files.
    stray = spark.createDataFrame([(99, 1, "X", "U9", "2024-02-01", 1, None, None)],
                                  "id long, order_id long, product_id string, customer_id string, date_key string, "
                                  "quantity long, price decimal(18,4), revenue decimal(38,4)")
    stray.write.parquet(f"{tmp_dir}/inc/fact_sales/attempt=stopped")
    stray.select("customer_id").write.parquet(f"{tmp_dir}/inc/dim_customer/attempt=stopped")
    assert target.fact().count() == 2
    assert target.load(lines) == 2
    fact = target.fact().collect()
    assert sorted(r["id"] for r in fact) == [1, 2, 3, 4]
    assert all(r["product_id"] != "X" for r in fact)
    assert "U9" not in {r["customer_id"] for r in target.dimension("dim_customer").collect()}


def test_continuous_trigger_keeps_the_report_current(spark, tmp_dir):
    schema = spark.createDataFrame([], LINES).schema
    landing = f"{tmp_dir}/landing"
    _land(spark, landing, "b1", BATCH_1)
    query = SR.streaming_daily_trend(spark, f"{landing}/*", schema, f"{tmp_dir}/cp", f"{tmp_dir}/out", every="1 second")
    try:
        query.processAllAvailable()
        assert spark.read.parquet(f"{tmp_dir}/out").count() == 2
        _land(spark, landing, "b2", BATCH_2)
        query.processAllAvailable()
        assert spark.read.parquet(f"{tmp_dir}/out").count() == 4
    finally:
        query.stop()


def test_streamed_reports_keep_no_state_per_partition(spark, tmp_dir, monkeypatch):
    """Micro-batches add to stored totals, with a broadcast product list and with one too large for that."""
    schema = spark.createDataFrame([], LINES).schema
    products = spark.createDataFrame(CATALOG, PRODUCTS)
    landing = f"{tmp_dir}/landing"
    for i, rows in enumerate((BATCH_1, BATCH_2, BATCH_3)):
        _land(spark, landing, f"b{i}", rows)
    for most in (10, 0):
        monkeypatch.setattr(SR, "MAX_BROADCAST_PRODUCT_ROWS", most)
        checkpoint = f"{tmp_dir}/checkpoint-{most}"
        got = SR.streaming_category_monthly_revenue(spark, f"{landing}/*", schema, products, checkpoint, f"{tmp_dir}/out-{most}", 1)
        assert sorted(map(repr, got.collect())) == _batch_result(spark, BATCH_1 + BATCH_2 + BATCH_3)
        assert not os.path.exists(f"{checkpoint}/state")


def test_streamed_daily_trend_is_kept_in_stored_totals(spark, tmp_dir):
    schema = spark.createDataFrame([], LINES).schema
    _land(spark, f"{tmp_dir}/landing", "b1", BATCH_1)
    got = SR.streaming_daily_trend(spark, f"{tmp_dir}/landing/*", schema, f"{tmp_dir}/cp", f"{tmp_dir}/out")
    assert got.count() == 2 and not os.path.exists(f"{tmp_dir}/cp/state")
