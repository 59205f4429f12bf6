"""Sales precomputed for dashboards: every category and period, with subtotals at each level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.money import money_out
from ..operators.joins import product_side
from ..plans.star import with_revenue
from ..sources import tables
from .sqltext import JOINED_CTE, LINES_CTE, money

PERIODS = {"month": ("year", "quarter", "month"), "quarter": ("year", "quarter"), "year": ("year",), "all": ()}


def cube(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, distinct customers, units and revenue per period and category, and per period over all categories.

    The lines are read and summed once, per month, category and customer.  Among a customer's sums, the first
    of each cell is marked, for every level.  The marks add up to distinct customers, so the rest is
    sums of sums: a customer who buys in several categories or months counts once in each subtotal.
    """
    day = cal.calendar_day("order_date")
    joined = with_revenue(lines).join(product_side(products, ("product_id", "category")), "product_id")
    finest = joined.groupBy(
        cal.year(day).alias("year"), cal.quarter(day).alias("quarter"), cal.month(day).alias("month"), "category", "customer_id"
    ).agg(F.count("order_id").alias("orders"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))

    levels = {(*period, *category): f"first_{name}{len(category)}" for name, period in PERIODS.items() for category in (("category",), ())}
    months = ("year", "quarter", "month")
    firsts = {}
    for level, name in levels.items():
        order = ("category", *months) if "category" in level else months
        cell = F.struct(F.lit(1), *level)
        before = F.lag(cell).over(Window.partitionBy("customer_id").orderBy(*order))
        firsts[name] = (F.col("customer_id").isNotNull() & ~cell.eqNullSafe(before)).cast("long")
    sums = [F.sum(c).alias(c) for c in ("orders", "units", "revenue", *firsts)]
    monthly = finest.withColumns(firsts).groupBy(*months, "category").agg(*sums)

    apart = [F.grouping(c).alias(f"all_{c}") for c in (*months, "category")]
    cells = monthly.groupingSets([list(level) for level in levels], *months, "category").agg(*sums, *apart)
    at = lambda level: F.concat(*[F.col(f"all_{c}").cast("string") for c in (*months, "category")]) == "".join(
        "0" if c in level else "1" for c in (*months, "category")
    )
    customers = F.coalesce(*[F.when(at(level), F.col(name)) for level, name in levels.items()])
    period = F.when(F.col("all_month") == 0, "month").when(F.col("all_quarter") == 0, "quarter").when(F.col("all_year") == 0, "year")
    return cells.select(
        period.otherwise("all").alias("PeriodType"),
        F.col("year").cast("int").alias("Year"),
        F.col("quarter").cast("int").alias("Quarter"),
        F.col("month").cast("int").alias("Month"),
        (F.col("all_category") == 1).alias("AllCategories"),
        F.col("category").alias("Category"),
        F.col("orders").alias("Orders"),
        customers.alias("UniqueCustomers"),
        F.col("units").alias("Units"),
        money_out("revenue").alias("Revenue"),
    )


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cube of the landed order lines, from which dashboards slice and drill down without rereading the sales."""
    return cube(tables.order_lines(spark, tables_dir), tables.product_catalog(spark, tables_dir))


SALES_CUBE_SQL = f"""
WITH {LINES_CTE}, {JOINED_CTE},
dated AS (SELECT *, year(day) AS y, quarter(day) AS q, month(day) AS m FROM joined)
SELECT CASE WHEN GROUPING(m) = 0 THEN 'month' WHEN GROUPING(q) = 0 THEN 'quarter' WHEN GROUPING(y) = 0 THEN 'year' ELSE 'all' END AS PeriodType,
       CAST(y AS INTEGER) AS Year, CAST(q AS INTEGER) AS Quarter, CAST(m AS INTEGER) AS Month,
       GROUPING(category) = 1 AS AllCategories, category AS Category, COUNT(order_id) AS Orders,
       COUNT(DISTINCT customer_id) AS UniqueCustomers, CAST(SUM(quantity) AS BIGINT) AS Units, {money("SUM(revenue)")} AS Revenue
FROM dated
GROUP BY GROUPING SETS ((y, q, m, category), (y, q, category), (y, category), (category), (y, q, m), (y, q), (y), ())
HAVING COUNT(*) > 0
"""
