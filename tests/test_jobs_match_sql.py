"""Every job with a DuckDB statement returns exactly what the statement states,
on the sf0.01 tables and on the small tables with nulls, repeats and odd keys."""

from __future__ import annotations

import os

import pytest

from salesmart.jobs import analytics, cube, ingest, model, operations, products, quality, reports, warehouse

from .helpers import duck, rows_of, same_rows, sql_rows

JOB_MODULES = (reports, model, operations, quality, analytics, ingest, warehouse, cube, products)
ORDERED = {
    "category_monthly_revenue",
    "monthly_summary",
    "product_performance",
    "customer_analysis",
    "daily_trend",
    "category_comparison",
    "revenue_by_period",
    "sample_sales",
    "orphan_product_ids",
    "sort_by_measure_desc",
    "yearly_quarter_revenue",
    "daily_moving_average",
}


def _jobs():
    for module in JOB_MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and name.isupper():
                job = name[: -len("_SQL")].lower()
                if callable(getattr(module, job, None)):
                    yield pytest.param(module, job, id=job)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", list(_jobs()))
def test_job_matches_sql(spark, data_root, scale, module, job):
    tables_dir = os.path.join(data_root, scale)
    got = rows_of(getattr(module, job)(spark, tables_dir))
    expected = sql_rows(duck(tables_dir), getattr(module, job.upper() + "_SQL"))
    assert len(got) == len(expected)
    if job in ORDERED:
        assert got == expected
    else:
        assert same_rows(got, expected)


LARGE_SCALE_JOBS = (
    (reports, "category_monthly_revenue"),
    (reports, "monthly_summary"),
    (reports, "product_performance"),
    (reports, "customer_analysis"),
    (reports, "daily_trend"),
    (reports, "category_comparison"),
    (reports, "referential_integrity"),
    (reports, "revenue_by_period"),
    (operations, "grouped_average"),
    (operations, "measure_arithmetic"),
    (model, "surrogate_key"),
    (analytics, "daily_moving_average"),
    (cube, "sales_cube"),
    (products, "products_bought_together"),
    (products, "supplier_price_changes"),
)


@pytest.mark.parametrize("module,job", [pytest.param(m, j, id=j) for m, j in LARGE_SCALE_JOBS])
def test_job_matches_sql_at_larger_scale(spark, data_root, module, job):
    """Averages and margins round exactly also where float sums would drift."""
    tables_dir = os.path.join(data_root, "sf0.1")
    got = rows_of(getattr(module, job)(spark, tables_dir))
    expected = sql_rows(duck(tables_dir), getattr(module, job.upper() + "_SQL"))
    if job in ORDERED:
        assert got == expected
    else:
        assert same_rows(got, expected)


SETTINGS_SENSITIVE = (
    (reports, "category_monthly_revenue"),
    (reports, "daily_trend"),
    (reports, "category_comparison"),
    (model, "dim_date"),
    (operations, "date_key"),
    (operations, "measure_arithmetic"),
    (quality, "late_arrivals"),
    (ingest, "conform_types"),
    (ingest, "parse_order_date"),
    (analytics, "monthly_category_growth"),
)


@pytest.mark.parametrize("module,job", [pytest.param(m, j, id=j) for m, j in SETTINGS_SENSITIVE])
def test_results_do_not_depend_on_ansi_mode_or_time_zone(spark, data_root, module, job):
    tables_dir = os.path.join(data_root, "odd")
    before = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows_of(getattr(module, job)(spark, tables_dir))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = sql_rows(duck(tables_dir), getattr(module, job.upper() + "_SQL"))
    assert same_rows(got, expected)
