"""Customer segments from recency, frequency and spend (RFM).

Per customer: days since the last order (measured from the latest order day in
the data), number of distinct orders, and total revenue.  Each measure is
scored 1..4 by its quartiles (4 is best: most recent, most orders, most
spend).  Quartile cut points come from mergeable quantile summaries, a handful
of numbers, so scoring is a plain projection with no global sort or
single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..runtime import stored

QUARTILES = (0.25, 0.5, 0.75)
QUANTILE_ERROR = 0.001

# Segment rules, checked in this order on the 1..4 scores.
SEGMENT_RULES = (
    ("Champions", "R >= 3 AND F >= 3 AND M >= 3"),
    ("Loyal", "F >= 3"),
    ("New", "R = 4 AND F = 1"),
    ("Big Spenders", "M = 4"),
    ("At Risk", "R <= 2 AND (F >= 2 OR M >= 3)"),
    ("Hibernating", "R <= 2"),
    ("Occasional", "TRUE"),
)


def customer_measures(lines_with_revenue: DataFrame) -> DataFrame:
    """customer_id, last order day, distinct orders and revenue (as double) per known customer."""
    known = lines_with_revenue.where(F.col("customer_id").isNotNull())
    return known.groupBy("customer_id").agg(
        F.max(cal.calendar_day("order_date")).alias("last_day"),
        F.count_distinct("order_id").alias("Orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("Revenue"),
    )


def _score(c: Column, cuts: list[float], higher_is_better: bool) -> Column:
    below = sum((F.when(c > F.lit(x), 1).otherwise(0) for x in cuts), F.lit(0))
    return (below + 1) if higher_is_better else (F.lit(len(cuts) + 1) - below)


def segment(lines_with_revenue: DataFrame) -> DataFrame:
    """customer_id, RecencyDays, Orders, Revenue, R, F, M and Segment per known customer."""
    measures = stored(lines_with_revenue.sparkSession, customer_measures(lines_with_revenue), "customers")
    latest = measures.agg(F.max("last_day")).first()[0]
    if latest is None:
        return measures.select(
            "customer_id",
            F.lit(None).cast("int").alias("RecencyDays"),
            "Orders",
            "Revenue",
            *[F.lit(None).cast("int").alias(x) for x in ("R", "F", "M")],
            F.lit(None).cast("string").alias("Segment"),
        )
    scored = measures.withColumn("RecencyDays", F.datediff(F.lit(latest), F.col("last_day")))
    cuts = scored.approxQuantile(["RecencyDays", "Orders", "Revenue"], list(QUARTILES), QUANTILE_ERROR)
    scored = scored.select(
        "customer_id",
        "RecencyDays",
        "Orders",
        "Revenue",
        _score(F.col("RecencyDays"), cuts[0], higher_is_better=False).cast("int").alias("R"),
        _score(F.col("Orders"), cuts[1], higher_is_better=True).cast("int").alias("F"),
        _score(F.col("Revenue"), cuts[2], higher_is_better=True).cast("int").alias("M"),
    )
    rule = None
    for name, condition in SEGMENT_RULES:
        rule = (F.when(F.expr(condition), F.lit(name)) if rule is None else rule.when(F.expr(condition), F.lit(name)))
    return scored.withColumn("Segment", rule)
