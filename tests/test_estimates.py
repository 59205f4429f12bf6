"""Approximate statistics, the forecast, customer segments and the category model,
each checked against an exact or brute-force computation."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart.jobs import analytics
from salesmart.plans import category_model
from salesmart.plans.forecast import fit_trend, forecast
from salesmart.plans.segments import segment

from .helpers import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_five_percent(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    got = {(r["Year"], r["Month"]): r["ApproxCustomers"] for r in analytics.approx_unique_customers_monthly(spark, tables).collect()}
    exact = dict(
        ((y, m), n)
        for y, m, n in duck(tables).execute(
            "SELECT year(order_date), month(order_date), COUNT(DISTINCT customer_id) FROM order_lines GROUP BY 1, 2"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_approx_quantiles_are_actual_values_within_rank_tolerance(spark, sf001):
    got = {r["Category"]: r for r in analytics.approx_line_revenue_quantiles(spark, sf001).collect()}
    rows = duck(sf001).execute(
        """SELECT p.category, CAST(CAST(l.quantity AS DECIMAL(18,0)) * CAST(l.price AS DECIMAL(18,4)) AS DOUBLE)
           FROM order_lines l JOIN product_catalog p ON l.product_id = p.product_id
           WHERE l.quantity IS NOT NULL AND l.price IS NOT NULL"""
    ).fetchall()
    by_cat: dict = {}
    for c, v in rows:
        by_cat.setdefault(c, []).append(v)
    assert set(got) == set(by_cat)
    for c, values in by_cat.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "P50"), (0.9, "P90"), (0.99, "P99")):
            lo, hi = max(1, math.floor(n * (q - 0.01))), min(n, math.ceil(n * (q + 0.01)))
            assert got[c][col] in values[lo - 1 : hi]


def test_trend_fit_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    rows = []
    for cat, (a, b) in {"x": (100.0, 2.5), None: (50.0, -1.0)}.items():
        for t in range(24_000, 24_030):
            rows.append((cat, t, a + b * t + float(rng.normal(0, 3))))
    series = spark.createDataFrame(rows, "category string, t long, y double")
    fitted = {r["category"]: (r["a"], r["b"]) for r in fit_trend(series).collect()}
    for cat in ("x", None):
        ts = np.array([r[1] for r in rows if r[0] == cat], dtype=float)
        ys = np.array([r[2] for r in rows if r[0] == cat])
        b, a = np.polyfit(ts, ys, 1)
        assert fitted[cat][1] == pytest.approx(b, rel=1e-6)
        assert fitted[cat][0] == pytest.approx(a, rel=1e-6)
    out = forecast(series, horizon=2).collect()
    assert sorted((r["Category"] or "", r["Year"], r["Month"]) for r in out) == sorted(
        [("x", 2002, 7), ("x", 2002, 8), ("", 2002, 7), ("", 2002, 8)]
    )


def test_segments_match_a_brute_force_scoring(spark):
    # Made-up order lines for eight customers.
    lines = []
    for i in range(8):
        for k in range(i + 1):
            lines.append((100 * i + k, f"C{i}", f"2024-01-{1 + i + k:02d}", 1, float(10 * (i + 1))))
    lines.append((999, None, "2024-01-30", 1, 5.0))
    df = spark.createDataFrame(lines, "order_id long, customer_id string, order_date string, quantity long, price double")
    df = df.withColumn("order_date", F.to_date("order_date")).withColumn(
        "revenue", (F.col("quantity") * F.col("price")).cast("decimal(38,4)")
    )
    got = {r["customer_id"]: r for r in segment(df).collect()}
    assert None not in got and len(got) == 8
    pdf = pd.DataFrame(lines, columns=["order_id", "customer_id", "order_date", "quantity", "price"]).dropna(subset=["customer_id"])
    pdf["order_date"] = pd.to_datetime(pdf["order_date"])
    latest = pdf["order_date"].max()
    per = pdf.groupby("customer_id").agg(last=("order_date", "max"), orders=("order_id", "nunique"), revenue=("price", "sum"))
    for cid, r in per.iterrows():
        assert got[cid]["RecencyDays"] == (latest - r["last"]).days
        assert got[cid]["Orders"] == r["orders"]
        assert got[cid]["Revenue"] == pytest.approx(r["revenue"])
    recency = sorted(got.values(), key=lambda r: r["RecencyDays"])
    assert recency[0]["R"] == 4 and recency[-1]["R"] == 1
    assert all(r["Segment"] for r in got.values())


def test_category_model_holdout_accuracy(spark, data_root):
    products = spark.read.parquet(os.path.join(data_root, "sf0.1", "product_catalog.parquet"))
    assert category_model.holdout_accuracy(products, fraction=0.2, seed=11) >= 0.9


def test_category_model_on_a_short_product_list(spark, sf001):
    products = spark.read.parquet(os.path.join(sf001, "product_catalog.parquet"))
    assert category_model.labelled(products).count() < 200
    assert np.mean([category_model.holdout_accuracy(products, fraction=0.2, seed=seed) for seed in range(10)]) >= 0.75


def test_category_model_without_labels_or_known_words(spark):
    schema = "product_id string, product_name string, category string, cost double"
    rows = [("a", "Blue Kettle", None, 1.0), ("b", "???", None, 1.0), ("c", None, None, 1.0)]
    predict = lambda rows: {r[0]: r[1] for r in category_model.backfill_categories(spark.createDataFrame(rows, schema)).collect()}
    assert predict(rows) == {"a": None, "b": None}
    known = [("d", "Red Kettle", "Kitchen", 1.0), ("e", "Red Rake", "Garden", 1.0), ("f", "Red Hose", " garden", 1.0), ("g", "Old Hose", "Garden", 1.0)]
    assert predict(rows + known) == {"a": "Kitchen", "b": "Garden"}


def test_category_backfill_uses_common_spelling(spark, sf001):
    out = analytics.category_backfill_model(spark, sf001).collect()
    products = spark.read.parquet(os.path.join(sf001, "product_catalog.parquet"))
    missing = products.where(F.col("category").isNull() & F.col("product_name").isNotNull()).count()
    assert len(out) == missing
    spellings = {r["category"] for r in products.where(F.col("category").isNotNull()).collect()}
    assert all(r["PredictedCategory"] in spellings and r["PredictedCategory"] == r["PredictedCategory"].strip() for r in out)
