"""Building-block queries over the order lines: joins, filters, aggregates,
sorts, set operations and calendar functions, each a job of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.money import cost_of_line, exact_out, money_out, percent_out, ratio_out, to_money
from ..operators import joins as J
from ..plans import star as S
from ..runtime import stored
from ..sources import tables
from .sqltext import JOINED_CTE, LINES_CTE, money, percent, ratio

LINE_COLUMNS = "order_id, product_id, customer_id, order_date, quantity, price, received_at, source_file"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.order_lines(spark, tables_dir)


def _revenue_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.with_revenue(_lines(spark, tables_dir))


# ---------------------------------------------------------------- joins


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left outer join of order lines to the product list; unmatched lines survive."""
    return J.enrich_orders(_lines(spark, tables_dir), tables.product_catalog(spark, tables_dir))


ENRICH_ORDERS_SQL = f"""
SELECT {", ".join("l." + c for c in LINE_COLUMNS.split(", "))}, p.product_name, p.category, p.cost
FROM order_lines l LEFT JOIN product_catalog p ON l.product_id = p.product_id
"""


def join_fact_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join of order lines to products; orphan and null product ids drop out."""
    return J.join_products(_lines(spark, tables_dir), tables.product_catalog(spark, tables_dir))


JOIN_FACT_PRODUCT_SQL = f"""
SELECT {", ".join("l." + c for c in LINE_COLUMNS.split(", "))}, p.product_name, p.category, p.cost
FROM order_lines l JOIN product_catalog p ON l.product_id = p.product_id
"""

_CALENDAR_SQL = """strftime(CAST(order_date AS DATE), '%Y-%m-%d') AS date_key,
       CAST(order_date AS DATE) AS full_date,
       CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day, monthname(order_date) AS month_name,
       CAST(quarter(order_date) AS INTEGER) AS quarter"""


def _with_calendar(df: DataFrame) -> DataFrame:
    """Add the date-dimension attributes of each line's order day.

    The date dimension of these lines is, by construction, the set of their own
    days, so joining it equals deriving the attributes row by row; deriving needs
    no shuffle and no broadcast.
    """
    day = cal.calendar_day("order_date")
    return df.withColumns(cal.calendar_columns(day))


def join_fact_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with the calendar attributes of their order day."""
    return _with_calendar(_lines(spark, tables_dir))


JOIN_FACT_DATE_SQL = f"""
SELECT {LINE_COLUMNS}, {_CALENDAR_SQL}
FROM order_lines
"""


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines joined to their product and date dimension rows (inner)."""
    return _with_calendar(join_fact_product(spark, tables_dir))


STAR_JOIN_SQL = f"""
SELECT {", ".join("l." + c for c in LINE_COLUMNS.split(", "))}, p.product_name, p.category, p.cost,
       {_CALENDAR_SQL.replace("order_date", "l.order_date")}
FROM order_lines l JOIN product_catalog p ON l.product_id = p.product_id
"""


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose product id has no product row; a null id counts as missing."""
    return J.orphan_rows_by_key_set(
        _lines(spark, tables_dir), tables.product_catalog(spark, tables_dir), "product_id"
    )


ORPHAN_FACTS_SQL = f"""
SELECT {LINE_COLUMNS} FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = l.product_id)
"""


# ---------------------------------------------------------------- filters and labels


def filter_is_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines without a customer (an empty or blank id is not missing)."""
    return _lines(spark, tables_dir).where(F.col("customer_id").isNull())


FILTER_IS_NULL_SQL = f"""
SELECT {LINE_COLUMNS} FROM order_lines WHERE customer_id IS NULL
"""


def literal_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count of lines without a customer, tagged with a constant check label."""
    return (
        _lines(spark, tables_dir)
        .agg(F.count(F.when(F.col("customer_id").isNull(), F.lit(1))).alias("Count"))
        .select(F.lit("Missing Customer References").alias("CheckType"), "Count")
    )


LITERAL_LABEL_SQL = """
SELECT 'Missing Customer References' AS CheckType, COUNT(*) AS Count
FROM order_lines WHERE customer_id IS NULL
"""


# ---------------------------------------------------------------- aggregates


def grouped_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and unrounded revenue per (product, customer) pair; null keys are groups."""
    return (
        _revenue_lines(spark, tables_dir)
        .groupBy("product_id", "customer_id")
        .agg(F.sum("quantity").alias("TotalQuantity"), F.sum("revenue").alias("revenue"))
        .select("product_id", "customer_id", "TotalQuantity", exact_out("revenue").alias("TotalRevenue"))
    )


GROUPED_SUM_SQL = f"""
WITH {LINES_CTE}
SELECT product_id, customer_id, CAST(SUM(quantity) AS BIGINT) AS TotalQuantity,
       CAST(SUM(revenue) AS DOUBLE) AS TotalRevenue
FROM lines GROUP BY product_id, customer_id
"""


def global_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of lines and their total revenue (also for no lines)."""
    return (
        _revenue_lines(spark, tables_dir)
        .agg(F.count(F.lit(1)).alias("RowCount"), F.sum("revenue").alias("revenue"))
        .select("RowCount", money_out("revenue").alias("TotalRevenue"))
    )


GLOBAL_TOTAL_SQL = f"""
WITH {LINES_CTE}
SELECT COUNT(*) AS RowCount, {money("SUM(revenue)")} AS TotalRevenue FROM lines
"""


def count_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with an order number per calendar year (repeats counted), and lines without."""
    return (
        _lines(spark, tables_dir)
        .groupBy(cal.year(cal.calendar_day("order_date")).alias("Year"))
        .agg(
            F.count("order_id").alias("NumberOfOrders"),
            F.count(F.when(F.col("order_id").isNull(), F.lit(1))).alias("NullOrderLines"),
        )
    )


COUNT_ORDERS_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS Year, COUNT(order_id) AS NumberOfOrders,
       COUNT(*) - COUNT(order_id) AS NullOrderLines
FROM order_lines GROUP BY 1
"""


def count_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct products, customers and order numbers per calendar year."""
    return (
        _lines(spark, tables_dir)
        .groupBy(cal.year(cal.calendar_day("order_date")).alias("Year"))
        .agg(
            F.count_distinct("product_id").alias("UniqueProducts"),
            F.count_distinct("customer_id").alias("UniqueCustomers"),
            F.count_distinct("order_id").alias("UniqueOrders"),
        )
    )


COUNT_DISTINCT_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS Year, COUNT(DISTINCT product_id) AS UniqueProducts,
       COUNT(DISTINCT customer_id) AS UniqueCustomers, COUNT(DISTINCT order_id) AS UniqueOrders
FROM order_lines GROUP BY 1
"""


def round_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per landing file, summed exactly and rounded once, and its units."""
    return (
        _revenue_lines(spark, tables_dir)
        .groupBy("source_file")
        .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("Units"))
        .select("source_file", money_out("revenue").alias("Revenue"), "Units")
    )


ROUND_MONEY_SQL = f"""
WITH {LINES_CTE}
SELECT source_file, {money("SUM(revenue)")} AS Revenue, CAST(SUM(quantity) AS BIGINT) AS Units
FROM lines GROUP BY source_file
"""


def grouped_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean line revenue and mean unit price per product id, exact then rounded."""
    lines = _revenue_lines(spark, tables_dir).withColumn("price", to_money("price"))
    return (
        lines.groupBy("product_id")
        .agg(
            F.sum("revenue").alias("r"),
            F.count("revenue").alias("rn"),
            F.sum("price").alias("p"),
            F.count("price").alias("pn"),
        )
        .select(
            "product_id",
            ratio_out("r", "rn").alias("AverageRevenue"),
            ratio_out("p", "pn").alias("AveragePrice"),
        )
    )


GROUPED_AVERAGE_SQL = f"""
WITH {LINES_CTE}
SELECT product_id, {ratio("SUM(revenue)", "COUNT(revenue)")} AS AverageRevenue,
       {ratio("SUM(CAST(price AS DECIMAL(18,4)))", "COUNT(price)")} AS AveragePrice
FROM lines GROUP BY product_id
"""


def _category_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: revenue R and cost of goods C, from per-product partials.

    Lines are first reduced per product id (revenue and summed quantity); only
    those partials meet the product list, where unit cost × summed quantity is
    the product's cost of goods.
    """
    per_product = (
        _revenue_lines(spark, tables_dir)
        .groupBy("product_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units"))
    )
    products = tables.product_catalog(spark, tables_dir).select("product_id", "category", "cost")
    joined = per_product.join(products, "product_id", "inner")
    return joined.groupBy("category").agg(
        F.sum("revenue").alias("r"), F.sum(cost_of_line("cost", "units")).alias("c")
    )


def cost_of_goods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of goods sold per category: unit cost times quantity over matched lines."""
    return _category_partials(spark, tables_dir).select(
        F.col("category").alias("Category"), money_out("c").alias("CostOfGoods")
    )


COST_OF_GOODS_SQL = f"""
WITH {LINES_CTE}, {JOINED_CTE}
SELECT category AS Category, {money("SUM(cost * CAST(quantity AS DECIMAL(18,0)))")} AS CostOfGoods
FROM joined GROUP BY category
"""


def measure_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost of goods, profit and margin percent per category."""
    profit = F.col("r") - F.col("c")
    return _category_partials(spark, tables_dir).select(
        F.col("category").alias("Category"),
        money_out("r").alias("Revenue"),
        money_out("c").alias("CostOfGoods"),
        money_out(profit).alias("Profit"),
        percent_out(profit, "r").alias("MarginPercent"),
    )


MEASURE_ARITHMETIC_SQL = f"""
WITH {LINES_CTE}, {JOINED_CTE},
agg AS (
    SELECT category, SUM(revenue) AS r, SUM(cost * CAST(quantity AS DECIMAL(18,0))) AS c
    FROM joined GROUP BY category
)
SELECT category AS Category, {money("r")} AS Revenue, {money("c")} AS CostOfGoods,
       {money("r - c")} AS Profit, {percent("r - c", "r")} AS MarginPercent
FROM agg
"""


# ---------------------------------------------------------------- sorts and sets


def sort_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line, ordered by order time, order number and product (nulls first).

    A unique tie-breaker after the three keys lets the range partitioner split
    a large group of lines equal on all three keys over several partitions.
    """
    lines = _lines(spark, tables_dir)
    return (
        lines.withColumn("__tie", F.monotonically_increasing_id())
        .orderBy(
            F.col("order_date").asc_nulls_first(),
            F.col("order_id").asc_nulls_first(),
            F.col("product_id").asc_nulls_first(),
            F.col("__tie"),
        )
        .drop("__tie")
    )


SORT_ASCENDING_SQL = f"""
SELECT {LINE_COLUMNS} FROM order_lines
ORDER BY order_date NULLS FIRST, order_id NULLS FIRST, product_id NULLS FIRST
"""


def sort_by_measure_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ranked by units sold, largest first, ties on product id."""
    return (
        _lines(spark, tables_dir)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("TotalQuantity"))
        .orderBy(F.col("TotalQuantity").desc_nulls_last(), F.col("product_id").asc_nulls_first())
    )


SORT_BY_MEASURE_DESC_SQL = """
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS TotalQuantity FROM order_lines
GROUP BY product_id ORDER BY TotalQuantity DESC NULLS LAST, product_id NULLS FIRST
"""


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by category stacked on revenue by year, every row kept.

    Both parts come from one stored partial per product and year, so the lines are
    scanned and shuffled once.
    """
    partial = (
        _revenue_lines(spark, tables_dir)
        .groupBy("product_id", cal.year(cal.calendar_day("order_date")).alias("year"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    partial = stored(spark, partial, "product-years")
    products = tables.product_catalog(spark, tables_dir).select("product_id", "category")
    by_category = (
        partial.join(products, "product_id", "inner")
        .groupBy("category")
        .agg(F.sum("revenue").alias("revenue"))
        .select(F.lit("category").alias("Dimension"), F.col("category").alias("Member"), "revenue")
    )
    by_year = (
        partial.groupBy("year")
        .agg(F.sum("revenue").alias("revenue"))
        .select(F.lit("year").alias("Dimension"), F.col("year").cast("string").alias("Member"), "revenue")
    )
    return by_category.unionByName(by_year).select("Dimension", "Member", money_out("revenue").alias("Revenue"))


UNION_ALL_SQL = f"""
WITH {LINES_CTE}, {JOINED_CTE}
SELECT 'category' AS Dimension, category AS Member, {money("SUM(revenue)")} AS Revenue
FROM joined GROUP BY category
UNION ALL
SELECT 'year', CAST(year(day) AS VARCHAR), {money("SUM(revenue)")} FROM lines GROUP BY year(day)
"""


# ---------------------------------------------------------------- calendar functions


def date_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct order time with its calendar day as the yyyy-MM-dd key."""
    times = _lines(spark, tables_dir).select("order_date").distinct()
    return times.select("order_date", cal.date_key(cal.calendar_day("order_date")).alias("DateKey"))


DATE_KEY_SQL = """
SELECT DISTINCT order_date, strftime(CAST(order_date AS DATE), '%Y-%m-%d') AS DateKey FROM order_lines
"""


def _distinct_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).select(cal.calendar_day("order_date").alias("FullDate")).distinct()


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month and day of month of each distinct order day."""
    return _distinct_days(spark, tables_dir).select(
        "FullDate",
        cal.year("FullDate").alias("Year"),
        cal.month("FullDate").alias("Month"),
        cal.day_of_month("FullDate").alias("Day"),
    )


DATE_PARTS_SQL = """
SELECT DISTINCT CAST(order_date AS DATE) AS FullDate, CAST(year(order_date) AS INTEGER) AS Year,
       CAST(month(order_date) AS INTEGER) AS Month, CAST(day(order_date) AS INTEGER) AS Day
FROM order_lines
"""


def month_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full English month name of each distinct order month."""
    months = (
        _lines(spark, tables_dir)
        .select(
            cal.year(cal.calendar_day("order_date")).alias("Year"),
            cal.month(cal.calendar_day("order_date")).alias("Month"),
        )
        .distinct()
    )
    return months.select("Year", "Month", cal.month_name("Month").alias("MonthName"))


MONTH_NAME_SQL = """
SELECT DISTINCT CAST(year(order_date) AS INTEGER) AS Year, CAST(month(order_date) AS INTEGER) AS Month,
       monthname(order_date) AS MonthName
FROM order_lines
"""


def quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar quarter of each distinct order day."""
    return _distinct_days(spark, tables_dir).select("FullDate", cal.quarter("FullDate").alias("Quarter"))


QUARTER_SQL = """
SELECT DISTINCT CAST(order_date AS DATE) AS FullDate, CAST(quarter(order_date) AS INTEGER) AS Quarter
FROM order_lines
"""


def quarter_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (year, quarter) of the order days, labelled 'Q' plus the quarter."""
    day = cal.calendar_day("order_date")
    quarters = _lines(spark, tables_dir).select(
        cal.year(day).alias("Year"), cal.quarter(day).alias("Quarter")
    ).distinct()
    return quarters.select("Year", "Quarter", cal.quarter_label("Quarter").alias("Period"))


QUARTER_LABEL_SQL = """
SELECT DISTINCT CAST(year(order_date) AS INTEGER) AS Year, CAST(quarter(order_date) AS INTEGER) AS Quarter,
       'Q' || CAST(quarter(order_date) AS VARCHAR) AS Period
FROM order_lines
"""
