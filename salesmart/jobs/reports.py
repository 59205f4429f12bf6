"""The eight standard reports, run on a star built from landed order lines and
the product list.  Each job takes the session and the folder of landed tables.

Beside each job, a DuckDB statement over the same landed tables states what
the job returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import reports as R
from ..plans.star import Star, build_star
from ..sources import tables
from .sqltext import JOINED_CTE, LINES_CTE, money, percent, ratio


def landed_star(spark: SparkSession, tables_dir: str) -> Star:
    """The star over the landed order lines and product list (built lazily, no ids)."""
    return build_star(tables.order_lines(spark, tables_dir), tables.product_catalog(spark, tables_dir))


def category_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: revenue, orders and units per calendar month and category."""
    return R.category_monthly_revenue(landed_star(spark, tables_dir))


CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH {LINES_CTE}, {JOINED_CTE}
SELECT CAST(year(day) AS INTEGER) AS Year, CAST(month(day) AS INTEGER) AS Month,
       monthname(day) AS MonthName, category AS Category,
       {money("SUM(revenue)")} AS TotalRevenue,
       COUNT(order_id) AS NumberOfOrders,
       CAST(SUM(quantity) AS BIGINT) AS TotalQuantitySold
FROM joined
GROUP BY 1, 2, 3, 4
ORDER BY Year, Month, Category NULLS FIRST
"""


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: distinct products, orders, units, revenue and mean line revenue."""
    return R.monthly_summary(landed_star(spark, tables_dir))


MONTHLY_SUMMARY_SQL = f"""
WITH {LINES_CTE}
SELECT CAST(year(day) AS INTEGER) AS Year, CAST(month(day) AS INTEGER) AS Month,
       monthname(day) AS MonthName,
       COUNT(DISTINCT product_id) AS UniqueProducts,
       COUNT(order_id) AS TotalOrders,
       CAST(SUM(quantity) AS BIGINT) AS TotalQuantity,
       {money("SUM(revenue)")} AS TotalRevenue,
       {ratio("SUM(revenue)", "COUNT(revenue)")} AS AverageOrderValue
FROM lines
GROUP BY 1, 2, 3
ORDER BY Year, Month
"""


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sold catalog product: orders, units, revenue, mean price, profit, margin."""
    return R.product_performance(landed_star(spark, tables_dir))


PRODUCT_PERFORMANCE_SQL = f"""
WITH {LINES_CTE}, {JOINED_CTE},
agg AS (
    SELECT product_id, product_name, category,
           COUNT(order_id) AS orders, SUM(quantity) AS units, SUM(revenue) AS r,
           SUM(CAST(price AS DECIMAL(18,4))) AS price_sum, COUNT(price) AS price_rows,
           SUM(cost * CAST(quantity AS DECIMAL(18,0))) AS c
    FROM joined GROUP BY product_id, product_name, category
)
SELECT product_name AS ProductName, category AS Category,
       orders AS TimesOrdered, CAST(units AS BIGINT) AS TotalQuantitySold,
       {money("r")} AS TotalRevenue,
       {ratio("price_sum", "price_rows")} AS AverageSellingPrice,
       {money("r - c")} AS TotalProfit,
       {percent("r - c", "r")} AS ProfitMarginPercent
FROM agg
ORDER BY TotalRevenue DESC NULLS LAST, product_id NULLS FIRST
"""


def customer_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer id: orders, units, spend, mean line revenue, distinct products."""
    return R.customer_analysis(landed_star(spark, tables_dir))


CUSTOMER_ANALYSIS_SQL = f"""
WITH {LINES_CTE}
SELECT customer_id AS CustomerID,
       COUNT(order_id) AS NumberOfOrders,
       CAST(SUM(quantity) AS BIGINT) AS TotalItemsPurchased,
       {money("SUM(revenue)")} AS TotalSpent,
       {ratio("SUM(revenue)", "COUNT(revenue)")} AS AverageOrderValue,
       COUNT(DISTINCT product_id) AS UniqueProductsPurchased
FROM lines
GROUP BY customer_id
ORDER BY TotalSpent DESC NULLS LAST, CustomerID NULLS FIRST
"""


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and revenue per day that has sales."""
    return R.daily_trend(landed_star(spark, tables_dir))


DAILY_TREND_SQL = f"""
WITH {LINES_CTE}
SELECT strftime(day, '%Y-%m-%d') AS DateKey, day AS FullDate,
       COUNT(order_id) AS DailyOrders,
       CAST(SUM(quantity) AS BIGINT) AS DailyQuantity,
       {money("SUM(revenue)")} AS DailyRevenue
FROM lines
GROUP BY day
ORDER BY FullDate
"""


def category_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: orders, customers, units, revenue, mean line revenue, revenue per customer."""
    return R.category_comparison(landed_star(spark, tables_dir))


CATEGORY_COMPARISON_SQL = f"""
WITH {LINES_CTE}, {JOINED_CTE}
SELECT category AS Category,
       COUNT(order_id) AS TotalOrders,
       COUNT(DISTINCT customer_id) AS UniqueCustomers,
       CAST(SUM(quantity) AS BIGINT) AS TotalQuantitySold,
       {money("SUM(revenue)")} AS TotalRevenue,
       {ratio("SUM(revenue)", "COUNT(revenue)")} AS AverageOrderValue,
       {ratio("SUM(revenue)", "COUNT(DISTINCT customer_id)")} AS RevenuePerCustomer
FROM joined
GROUP BY category
ORDER BY TotalRevenue DESC NULLS LAST, Category NULLS FIRST
"""


def referential_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of sales lines lacking a product, date or customer dimension row."""
    return R.referential_integrity(landed_star(spark, tables_dir))


REFERENTIAL_INTEGRITY_SQL = f"""
WITH {LINES_CTE}
SELECT 'Missing Product References' AS CheckType, COUNT(*) AS Count
FROM lines l WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = l.product_id)
UNION ALL
SELECT 'Missing Date References', 0
UNION ALL
SELECT 'Missing Customer References', COUNT(*) FROM lines WHERE customer_id IS NULL
"""


def revenue_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per quarter number (years merged) plus a grand total row."""
    return R.revenue_by_period(landed_star(spark, tables_dir))


REVENUE_BY_PERIOD_SQL = f"""
WITH {LINES_CTE}
SELECT Period, Revenue FROM (
    SELECT 'Q' || CAST(quarter(day) AS VARCHAR) AS Period, {money("SUM(revenue)")} AS Revenue
    FROM lines GROUP BY 1
    UNION ALL
    SELECT 'Total', {money("SUM(revenue)")} FROM lines
)
ORDER BY Period
"""
