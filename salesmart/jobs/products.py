"""How products sell together, and what moves their revenue from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.money import line_revenue, ratio_steps
from ..operators.joins import MAX_BROADCAST_KEYS
from ..runtime import stored
from ..schema import REVENUE
from ..sources import tables
from .sqltext import ratio

LEAST_SHARED_ORDERS = 5


def bought_together(lines: DataFrame, least_orders: int = LEAST_SHARED_ORDERS) -> DataFrame:
    """Ordered pairs of products that at least ``least_orders`` orders contain together.

    An order is a number and a day; only lines with a positive quantity count.  A pair can't
    be frequent if one of its products isn't, so rare products are dropped before any pair is
    made.  Pairs are made inside each order and counted at once in the task that made them, so
    a product in a tenth of all orders sends one count per partner and task.  The work grows with
    the square of an order's frequent products, as the number of its pairs does.
    """
    spark = lines.sparkSession
    day = cal.calendar_day("order_date").alias("day")
    bought = lines.where("order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0")
    bought = stored(spark, bought.select("order_id", day, "product_id").distinct(), "purchases")
    orders = bought.select("order_id", "day").distinct().count()
    frequent = bought.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= least_orders)
    frequent = stored(spark, frequent, "frequent-products")
    if frequent.count() <= MAX_BROADCAST_KEYS:
        frequent = F.broadcast(frequent)

    baskets = bought.join(frequent, "product_id", "left_semi").groupBy("order_id", "day").agg(
        F.sort_array(F.collect_list("product_id")).alias("products")
    )
    firsts = baskets.where(F.size("products") > 1).select("products", F.posexplode("products").alias("at", "one"))
    pairs = firsts.select("one", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("two"))
    pairs = pairs.groupBy("one", "two").agg(F.count("*").alias("shared")).where(F.col("shared") >= least_orders)

    both = F.array(F.struct(F.col("one").alias("a"), F.col("two").alias("b")), F.struct(F.col("two").alias("a"), F.col("one").alias("b")))
    directed = pairs.select("shared", F.explode(both).alias("pair")).select("pair.a", "pair.b", "shared")
    of = lambda key, count: frequent.select(F.col("product_id").alias(key), F.col("orders").cast("double").alias(count))
    counted = directed.join(of("a", "orders_a"), "a").join(of("b", "orders_b"), "b")
    return counted.select(
        F.col("a").alias("ProductID"),
        F.col("b").alias("CompanionID"),
        F.col("shared").alias("SharedOrders"),
        (F.col("shared") * F.lit(100.0) / F.col("orders_a")).alias("ConfidencePercent"),
        (F.col("shared") * F.lit(float(orders)) / (F.col("orders_a") * F.col("orders_b"))).alias("Lift"),
    )


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products of the landed order lines that are often bought in the same order, for bundles and recommendations."""
    return bought_together(tables.order_lines(spark, tables_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (
    SELECT DISTINCT order_id, CAST(order_date AS DATE) AS day, product_id FROM order_lines
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
), sold AS (SELECT product_id, COUNT(*) AS orders FROM bought GROUP BY ALL),
together AS (
    SELECT a.product_id AS one, b.product_id AS two, COUNT(*) AS shared
    FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.day = b.day AND a.product_id <> b.product_id
    GROUP BY ALL HAVING COUNT(*) >= 5
)
SELECT one AS ProductID, two AS CompanionID, shared AS SharedOrders, 100.0::DOUBLE * shared / a.orders AS ConfidencePercent,
       shared::DOUBLE * (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, day FROM bought)) / (a.orders * b.orders) AS Lift
FROM together JOIN sold a ON a.product_id = one JOIN sold b ON b.product_id = two
"""


def price_changes(lines: DataFrame) -> DataFrame:
    """Products whose unit price moved since the month before, and what that did to their revenue.

    The revenue change splits into three effects that add up to it, to the cent: price (this
    month's units at the new instead of the old price), volume (the product's share in the growth of
    all products' units) and mix (the rest).  Returns and lines without a price don't count.
    """
    day = cal.calendar_day("order_date")
    month = (cal.year(day) * 12 + cal.month(day) - 1).alias("month")
    sales = lines.where("product_id IS NOT NULL AND price IS NOT NULL AND quantity > 0")
    monthly = sales.groupBy("product_id", month).agg(
        F.sum(line_revenue("quantity", "price").cast(REVENUE)).alias("revenue"), F.sum("quantity").alias("units")
    )
    monthly = stored(lines.sparkSession, monthly, "monthly-sales")
    market = monthly.groupBy("month").agg(F.sum("units").alias("all_units"))  # one row per calendar month
    before = market.select((F.col("month") + 1).alias("month"), F.col("all_units").alias("prev_all_units"))

    of_product = Window.partitionBy("product_id").orderBy("month")
    last = {f"prev_{c}": F.lag(c).over(of_product) for c in ("month", "revenue", "units")}
    pairs = monthly.withColumns(last).where("month = prev_month + 1")
    pairs = pairs.join(F.broadcast(market), "month").join(F.broadcast(before), "month")

    exact = lambda c: F.col(c).cast("decimal(20,0)")
    growth = exact("all_units") - exact("prev_all_units")
    cents = pairs.select(
        "product_id", "month", "prev_units", "units",
        ratio_steps("prev_revenue", "prev_units").alias("prev_price"),
        ratio_steps("revenue", "units").alias("price"),
        ratio_steps(F.col("revenue") - F.col("prev_revenue"), F.lit(1)).alias("change"),
        ratio_steps(F.col("revenue") * exact("prev_units") - F.col("prev_revenue") * exact("units"), "prev_units").alias("by_price"),
        ratio_steps(F.col("prev_revenue") * growth, "prev_all_units").alias("by_volume"),
    ).where("price <> prev_price")
    money = lambda c: (c / F.lit(100)).cast("double")
    return cents.select(
        "product_id",
        F.floor(F.col("month") / 12).cast("int").alias("Year"),
        (F.col("month") % 12 + 1).cast("int").alias("Month"),
        money(F.col("prev_price")).alias("PrevUnitPrice"),
        money(F.col("price")).alias("UnitPrice"),
        F.col("prev_units").alias("PrevUnits"),
        F.col("units").alias("Units"),
        money(F.col("change")).alias("RevenueChange"),
        money(F.col("by_price")).alias("PriceEffect"),
        money(F.col("by_volume")).alias("VolumeEffect"),
        money(F.col("change") - F.col("by_price") - F.col("by_volume")).alias("MixEffect"),
    )


def supplier_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price moves in the landed order lines, with the revenue change split into price, volume and mix."""
    return price_changes(tables.order_lines(spark, tables_dir))


SUPPLIER_PRICE_CHANGES_SQL = f"""
WITH monthly AS (
    SELECT product_id, date_trunc('month', order_date) AS month, SUM(quantity) AS units,
           CAST(SUM(CAST(quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,4))) AS DECIMAL(18,4)) AS revenue
    FROM order_lines WHERE product_id IS NOT NULL AND price IS NOT NULL AND quantity > 0 GROUP BY ALL
), market AS (SELECT month, SUM(units) AS units FROM monthly GROUP BY ALL),
effects AS (
    SELECT n.product_id, n.month, o.units AS prev_units, n.units,
           {ratio("o.revenue", "o.units")} AS prev_price, {ratio("n.revenue", "n.units")} AS price,
           CAST(ROUND(n.revenue - o.revenue, 2) AS DECIMAL(18,2)) AS change,
           CAST({ratio("n.revenue * o.units - o.revenue * n.units", "o.units")} AS DECIMAL(18,2)) AS by_price,
           CAST({ratio("o.revenue * (t.units - p.units)", "p.units")} AS DECIMAL(18,2)) AS by_volume
    FROM monthly n JOIN monthly o ON o.product_id = n.product_id AND n.month = o.month + INTERVAL 1 MONTH
    JOIN market t ON t.month = n.month JOIN market p ON p.month = o.month
)
SELECT product_id, CAST(year(month) AS INTEGER) AS Year, CAST(month(month) AS INTEGER) AS Month,
       prev_price AS PrevUnitPrice, price AS UnitPrice, CAST(prev_units AS BIGINT) AS PrevUnits, CAST(units AS BIGINT) AS Units,
       CAST(change AS DOUBLE) AS RevenueChange, CAST(by_price AS DOUBLE) AS PriceEffect, CAST(by_volume AS DOUBLE) AS VolumeEffect,
       CAST(change - by_price - by_volume AS DOUBLE) AS MixEffect
FROM effects WHERE price <> prev_price
"""
