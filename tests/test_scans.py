"""Jobs that use an aggregate several times read the order lines once: what they return reads stored aggregates."""

from __future__ import annotations

import pytest

from salesmart.jobs import analytics, operations, reports


@pytest.mark.parametrize(
    "job",
    [operations.union_all, analytics.daily_moving_average, analytics.revenue_forecast, analytics.customer_segments, analytics.customer_cohort_retention],
)
def test_results_read_stored_aggregates(spark, sf001, job):
    assert not any("order_lines" in file for file in job(spark, sf001).inputFiles())


def test_integrity_check_scans_the_lines_once(spark, sf001):
    plan = reports.referential_integrity(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [order_id") == 1
