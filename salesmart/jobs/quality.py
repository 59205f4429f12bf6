"""Data-quality jobs over the landed order lines and product list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.money import money_out
from ..operators import joins as J
from ..operators.keys import repeated_keys, repeated_rows
from ..plans import star as S
from ..sources import tables
from .sqltext import LINES_CTE, money

LATE_AFTER_DAYS = 30


def duplicate_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines that landed more than once, identical in all eight columns.

    Partial counts are made before the shuffle: a large group of copies collapses to one row per task.
    """
    return repeated_rows(tables.order_lines(spark, tables_dir), "Copies")


DUPLICATE_ORDER_LINES_SQL = """
SELECT order_id, product_id, customer_id, order_date, quantity, price, received_at, source_file,
       COUNT(*) AS Copies
FROM order_lines
GROUP BY ALL
HAVING COUNT(*) > 1
"""


def repeated_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order numbers used by more than one (customer, order day) pair.

    The reused numbers are found first, from distinct (order, customer, day) rows; customers and days
    are then counted for the lines of those numbers only.
    """
    lines = tables.order_lines(spark, tables_dir).where(F.col("order_id").isNotNull())
    lines = lines.select("order_id", "customer_id", cal.calendar_day("order_date").alias("day"))
    reused = J.mark_keys(lines, repeated_keys(lines.distinct(), "order_id"), "order_id", "reused").where("reused")
    return reused.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("Lines"), F.count_distinct("customer_id").alias("Customers"), F.count_distinct("day").alias("Days")
    )


REPEATED_ORDER_IDS_SQL = """
SELECT order_id, COUNT(*) AS Lines, COUNT(DISTINCT customer_id) AS Customers,
       COUNT(DISTINCT CAST(order_date AS DATE)) AS Days
FROM order_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING COUNT(DISTINCT (COALESCE(customer_id, chr(0) || 'null'), CAST(order_date AS DATE))) > 1
"""


def orphan_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold product ids absent from the product list, with line counts and revenue.

    Lines are counted per product id before the anti join, so the join sees one
    row per distinct id.
    """
    per_id = (
        S.with_revenue(tables.order_lines(spark, tables_dir))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("Lines"), F.sum("revenue").alias("revenue"))
    )
    products = tables.product_catalog(spark, tables_dir)
    orphans = per_id.join(products.select("product_id"), "product_id", "left_anti")
    return orphans.select("product_id", "Lines", money_out("revenue").alias("Revenue")).orderBy(
        F.col("Lines").desc(), F.col("product_id").asc_nulls_first()
    )


ORPHAN_PRODUCT_IDS_SQL = f"""
WITH {LINES_CTE}
SELECT product_id, COUNT(*) AS Lines, {money("SUM(revenue)")} AS Revenue
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = l.product_id)
GROUP BY product_id
ORDER BY Lines DESC, product_id NULLS FIRST
"""


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed products that no order line sold (exact id match)."""
    return J.unmatched_dimension_rows(
        tables.product_catalog(spark, tables_dir), tables.order_lines(spark, tables_dir), "product_id"
    )


UNSOLD_PRODUCTS_SQL = """
SELECT product_id, product_name, category, cost FROM product_catalog p
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id)
"""


def lag_days(order_time: str = "order_date", received: str = "received_at") -> F.Column:
    """Whole days from order time to landing, rounded down (wall clock, no zone)."""
    lag = F.col(received) - F.col(order_time)
    days = F.extract(F.lit("DAY"), lag)  # the part before the time of day, so rounded towards zero
    return (days - (lag < F.make_dt_interval(days)).cast("int")).cast("long")


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order month: lines, lines landing more than 30 days late, and the largest lag."""
    day = cal.calendar_day("order_date")
    lines = tables.order_lines(spark, tables_dir).select(
        cal.year(day).alias("Year"), cal.month(day).alias("Month"), lag_days().alias("lag")
    )
    return lines.groupBy("Year", "Month").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.count(F.when(F.col("lag") > LATE_AFTER_DAYS, F.lit(1))).alias("LateLines"),
        F.max("lag").alias("MaxLagDays"),
    )


LATE_ARRIVALS_SQL = """
WITH lagged AS (
    SELECT order_date,
           CAST(floor((epoch_us(received_at) - epoch_us(order_date)) / 86400000000.0) AS BIGINT) AS lag
    FROM order_lines
)
SELECT CAST(year(order_date) AS INTEGER) AS Year, CAST(month(order_date) AS INTEGER) AS Month,
       COUNT(*) AS Lines, COUNT(*) FILTER (WHERE lag > 30) AS LateLines, MAX(lag) AS MaxLagDays
FROM lagged GROUP BY 1, 2
"""


def reconcile(landed: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and revenue of each order month as landed and as stored in the fact, and what is missing.

    Both sides are summed per month before they meet, so the comparison joins a few hundred rows.  A
    month that only one side has shows too.  Revenue is compared exactly, and rounded afterwards.
    """
    month = F.substring("date_key", 1, 7).alias("month")
    sums = lambda name: (F.count("*").alias(f"{name}_lines"), F.sum("revenue").alias(f"{name}_revenue"))
    ours = S.fact_projection(landed).groupBy(month).agg(*sums("landed"))
    theirs = fact.groupBy(month).agg(*sums("stored"))
    both = ours.join(theirs, ours["month"].eqNullSafe(theirs["month"]), "full").select(
        F.coalesce(ours["month"], theirs["month"]).alias("month"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("landed_lines", "stored_lines", "landed_revenue", "stored_revenue")],
    )
    lines, revenue = F.col("landed_lines") - F.col("stored_lines"), F.col("landed_revenue") - F.col("stored_revenue")
    return both.select(
        F.substring("month", 1, 4).cast("int").alias("Year"),
        F.substring("month", 6, 2).cast("int").alias("Month"),
        F.col("landed_lines").alias("LandedLines"),
        F.col("stored_lines").alias("StoredLines"),
        lines.alias("MissingLines"),
        money_out("landed_revenue").alias("LandedRevenue"),
        money_out("stored_revenue").alias("StoredRevenue"),
        money_out(revenue).alias("MissingRevenue"),
        F.when((lines == 0) & (revenue == 0), "ok").otherwise("incomplete").alias("Status"),
    )
