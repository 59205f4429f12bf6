"""Gapless numbering under skew, key checks, and the shape of the physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart.jobs import analytics, operations, quality, reports
from salesmart.operators.keys import number_rows, repeated_keys, repeated_rows


def _brute_force_ids(rows, keys):
    def sort_key(r):
        return tuple((v is not None, v if v is not None else 0) for v in (r[k] for k in keys))

    ordered = sorted(rows, key=sort_key)
    return [tuple(r[k] for k in keys) for r in ordered]


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_number_rows_gapless_with_hot_key_and_copies(spark, partitions):
    # A third of the rows are identical copies; one key value holds most others.
    rows = [(7, "x", 1)] * 300 + [(None, "y", 2)] * 5 + [(i % 3, f"k{i}", i) for i in range(400)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "a long, b string, c long")
    numbered = number_rows(df, ["a", "b", "c"], partitions=partitions).orderBy("id").collect()
    assert [r["id"] for r in numbered] == list(range(1, len(rows) + 1))
    got = [(r["a"], r["b"], r["c"]) for r in numbered]
    expected = _brute_force_ids([dict(a=a, b=b, c=c) for a, b, c in rows], ["a", "b", "c"])
    assert got == expected


def test_number_rows_start_and_rerun(spark):
    df = spark.createDataFrame([(i % 5, i) for i in range(100)], "a long, b long")
    first = {(r["a"], r["b"]): r["id"] for r in number_rows(df, ["a", "b"], start=1001).collect()}
    second = {(r["a"], r["b"]): r["id"] for r in number_rows(df, ["a", "b"], start=1001, partitions=7).collect()}
    assert first == second
    assert sorted(first.values()) == list(range(1001, 1101))


def test_repeated_keys_and_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 3)], "k string, v long")
    assert sorted(tuple(r) for r in repeated_keys(df, "k").collect()) == [("a", 2)]
    assert sorted((tuple(r) for r in repeated_rows(df).collect()), key=repr) == sorted([("a", 1, 2), (None, 3, 2)], key=repr)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.category_monthly_revenue,
        reports.product_performance,
        reports.category_comparison,
        reports.customer_analysis,
        reports.referential_integrity,
        operations.star_join,
        quality.orphan_product_ids,
        analytics.top_products_per_category,
        analytics.daily_moving_average,
    ],
)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_are_pruned_and_filtered(spark, sf001):
    df = reports.category_monthly_revenue(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in text and "source_file" not in text
    assert "PushedFilters: [IsNotNull(product_id)]" in text


def test_large_product_list_meets_partials_not_lines(spark, sf001, monkeypatch):
    from salesmart.plans import reports as plan_reports

    monkeypatch.setattr(plan_reports, "MAX_BROADCAST_PRODUCTS", 0)
    plan = reports.category_monthly_revenue(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    assert join_at >= 0
    assert "Aggregate" in plan[join_at:]


def test_small_product_list_is_joined_map_side(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(reports.category_monthly_revenue(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_top_n_uses_group_limit_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(analytics.top_products_per_category(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = sorted(map(repr, reports.customer_analysis(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        after = sorted(map(repr, reports.customer_analysis(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after


def test_units_agree_across_reports(spark, data_root):
    tables = os.path.join(data_root, "odd")
    r2 = reports.monthly_summary(spark, tables).agg(F.sum("TotalQuantity")).first()[0]
    r4 = reports.customer_analysis(spark, tables).agg(F.sum("TotalItemsPurchased")).first()[0]
    r5 = reports.daily_trend(spark, tables).agg(F.sum("DailyQuantity")).first()[0]
    assert r2 == r4 == r5
    r1 = reports.category_monthly_revenue(spark, tables).agg(F.sum("TotalQuantitySold")).first()[0]
    r6 = reports.category_comparison(spark, tables).agg(F.sum("TotalQuantitySold")).first()[0]
    assert r1 == r6


@pytest.mark.parametrize("bound", [1, 1000])
def test_mark_keys_is_the_same_above_and_below_the_broadcast_bound(spark, bound):
    from salesmart.operators.joins import mark_keys, orphan_rows_by_key_set

    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("c", 4), ("a", 5)], "k string, v long")
    keys = spark.createDataFrame([("a",), ("c",), (None,), ("a",)], "k string")
    marked = sorted((r["v"], r["flag"]) for r in mark_keys(rows, keys, "k", "flag", max_keys=bound).collect())
    assert marked == [(1, True), (2, False), (3, False), (4, True), (5, True)]
    dim = spark.createDataFrame([("b",)], "k string")
    orphans = sorted(r["v"] for r in orphan_rows_by_key_set(rows, dim, "k").collect())
    assert orphans == [1, 3, 4, 5]


def test_row_bound_check(spark):
    from salesmart.operators.joins import has_at_most

    df = spark.range(10)
    assert has_at_most(df, 10) and not has_at_most(df, 9) and has_at_most(df.limit(0), 0)


def test_partitions_follow_the_size_of_the_input(spark, tmp_dir):
    from salesmart.operators.keys import sized_partitions

    counts = []
    for rows in (1_000, 100_000, 1_000_000):
        spark.range(rows).write.parquet(f"{tmp_dir}/{rows}")
        counts.append(sized_partitions(spark.read.parquet(f"{tmp_dir}/{rows}"), partition_bytes=100_000))
    assert counts[0] == 4 < counts[2] and counts[1] < counts[2]


def test_a_join_does_not_multiply_the_partitions(spark, tmp_dir):
    from salesmart.operators.keys import sized_partitions

    spark.range(100_000).write.parquet(f"{tmp_dir}/rows")
    rows = spark.read.parquet(f"{tmp_dir}/rows")
    joined = rows.join(rows.where("id % 2 = 0").withColumn("even", F.lit(True)), "id", "left").where("even")
    assert sized_partitions(joined, partition_bytes=100_000) <= 2 * sized_partitions(rows, partition_bytes=100_000)


def test_sort_ascending_is_in_order(spark, sf001):
    from salesmart.jobs.operations import sort_ascending

    rows = [tuple((v is not None, v) for v in r) for r in sort_ascending(spark, sf001).select("order_date", "order_id", "product_id").toLocalIterator()]
    assert rows == sorted(rows)


@pytest.mark.parametrize("job", [quality.duplicate_order_lines, quality.repeated_order_ids])
def test_only_lines_of_repeated_keys_are_compared_whole(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan[plan.index("Aggregate") :]
