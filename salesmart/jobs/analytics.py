"""Trend, ranking and approximate-statistics reports over the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.money import money_out, percent_out, ratio_out
from ..operators.joins import product_side
from ..operators.ranking import top_n_per_group
from ..plans import star as S
from ..plans.category_model import backfill_categories
from ..plans.forecast import forecast, monthly_series
from ..plans.reports import sorted_small
from ..plans.segments import segment
from ..runtime import stored
from ..sources import tables
from .sqltext import JOINED_CTE, LINES_CTE, money, percent, ratio

TRAILING_DAYS = 7
TOP_PRODUCTS = 10
TOP_CUSTOMERS = 5
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000  # rank error at most n / 10,000
DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-count sketch


def _revenue_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.with_revenue(tables.order_lines(spark, tables_dir)).withColumn(
        "__day", cal.calendar_day("order_date")
    )


def yearly_quarter_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders per year and quarter (years kept apart)."""
    lines = _revenue_lines(spark, tables_dir)
    out = lines.groupBy(cal.year("__day").alias("Year"), cal.quarter("__day").alias("Quarter")).agg(
        F.count("order_id").alias("Orders"), F.sum("revenue").alias("revenue")
    )
    out = out.select(
        "Year", "Quarter", cal.quarter_label("Quarter").alias("Period"), "Orders", money_out("revenue").alias("Revenue")
    )
    return sorted_small(out, "Year", "Quarter")


YEARLY_QUARTER_REVENUE_SQL = f"""
WITH {LINES_CTE}
SELECT CAST(year(day) AS INTEGER) AS Year, CAST(quarter(day) AS INTEGER) AS Quarter,
       'Q' || CAST(quarter(day) AS VARCHAR) AS Period, COUNT(order_id) AS Orders,
       {money("SUM(revenue)")} AS Revenue
FROM lines GROUP BY 1, 2, 3 ORDER BY Year, Quarter
"""


def daily_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue and its trailing seven-day average (missing days count as 0).

    Each day's revenue is sent to the seven days whose window contains it and
    summed there: a distributed aggregation over a table of days, with no
    single-partition window.
    """
    daily = _revenue_lines(spark, tables_dir).groupBy("__day").agg(F.sum("revenue").alias("revenue"))
    daily = stored(spark, daily, "daily-revenue")
    spread = daily.select(
        F.explode(F.sequence(F.col("__day"), F.date_add("__day", TRAILING_DAYS - 1))).alias("__day"),
        F.coalesce("revenue", F.lit(0)).alias("revenue"),
    )
    window_sums = spread.groupBy("__day").agg(F.sum("revenue").alias("window_revenue"))
    out = daily.join(window_sums, "__day", "inner").select(
        F.col("__day").alias("FullDate"),
        money_out("revenue").alias("DailyRevenue"),
        ratio_out("window_revenue", F.lit(TRAILING_DAYS)).alias("Avg7"),
    )
    return sorted_small(out, "FullDate")


DAILY_MOVING_AVERAGE_SQL = f"""
WITH {LINES_CTE},
daily AS (SELECT day, SUM(revenue) AS revenue FROM lines GROUP BY day),
windowed AS (
    SELECT d.day, d.revenue,
           (SELECT COALESCE(SUM(COALESCE(e.revenue, 0)), 0) FROM daily e
            WHERE e.day BETWEEN d.day - INTERVAL 6 DAY AND d.day) AS wsum
    FROM daily d
)
SELECT day AS FullDate, {money("revenue")} AS DailyRevenue, {ratio("wsum", "7")} AS Avg7
FROM windowed ORDER BY FullDate
"""


def monthly_category_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month revenue growth per product category.

    Lines are reduced per (product, month) before meeting the product list; the
    previous month comes from a window over each category's months (one row per
    category and month, so each window partition is bounded by the calendar).
    """
    lines = _revenue_lines(spark, tables_dir)
    month_index = cal.year("__day") * 12 + cal.month("__day") - 1
    per_product = lines.groupBy("product_id", month_index.alias("m")).agg(F.sum("revenue").alias("revenue"))
    products = tables.product_catalog(spark, tables_dir).select("product_id", "category")
    monthly = (
        per_product.join(products, "product_id", "inner")
        .groupBy("category", "m")
        .agg(F.sum("revenue").alias("revenue"))
    )
    # One row per category and month with sales: the previous row of the same
    # category is the previous calendar month only when its index is one less.
    w = Window.partitionBy("category").orderBy("m")
    prior = monthly.withColumn("prev_m", F.lag("m").over(w)).withColumn("prev_revenue", F.lag("revenue").over(w))
    prev = F.when(F.col("prev_m") == F.col("m") - 1, F.col("prev_revenue"))
    return prior.select(
        F.col("category").alias("Category"),
        (F.floor(F.col("m") / 12)).cast("int").alias("Year"),
        (F.col("m") % 12 + 1).cast("int").alias("Month"),
        money_out("revenue").alias("Revenue"),
        money_out(prev).alias("PrevRevenue"),
        percent_out(F.col("revenue") - prev, prev).alias("GrowthPercent"),
    )


MONTHLY_CATEGORY_GROWTH_SQL = f"""
WITH {LINES_CTE}, {JOINED_CTE},
monthly AS (
    SELECT category, year(day) * 12 + month(day) - 1 AS m, SUM(revenue) AS revenue
    FROM joined GROUP BY 1, 2
)
SELECT a.category AS Category, CAST(a.m // 12 AS INTEGER) AS Year, CAST(a.m % 12 + 1 AS INTEGER) AS Month,
       {money("a.revenue")} AS Revenue, {money("b.revenue")} AS PrevRevenue,
       {percent("a.revenue - b.revenue", "b.revenue")} AS GrowthPercent
FROM monthly a LEFT JOIN monthly b ON a.category IS NOT DISTINCT FROM b.category AND b.m = a.m - 1
"""


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-revenue products of each category (ties on product id)."""
    per_product = (
        _revenue_lines(spark, tables_dir)
        .groupBy("product_id")
        .agg(F.sum("revenue").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    products = tables.product_catalog(spark, tables_dir).select("product_id", "product_name", "category")
    ranked = top_n_per_group(
        per_product.join(products, "product_id", "inner"),
        ["category"],
        [F.col("revenue").desc(), F.col("product_id").asc()],
        TOP_PRODUCTS,
    )
    return ranked.select(
        F.col("category").alias("Category"),
        F.col("Rank").cast("int").alias("Rank"),
        "product_id",
        "product_name",
        money_out("revenue").alias("Revenue"),
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {LINES_CTE}, {JOINED_CTE},
per_product AS (
    SELECT category, product_id, product_name, SUM(revenue) AS revenue
    FROM joined GROUP BY 1, 2, 3 HAVING SUM(revenue) IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rk
    FROM per_product
)
SELECT category AS Category, CAST(rk AS INTEGER) AS Rank, product_id, product_name, {money("revenue")} AS Revenue
FROM ranked WHERE rk <= 10
"""


def top_customers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five biggest-spending customers of each calendar month (ties on id)."""
    lines = _revenue_lines(spark, tables_dir).where(F.col("customer_id").isNotNull())
    per_customer = (
        lines.groupBy(cal.year("__day").alias("Year"), cal.month("__day").alias("Month"), "customer_id")
        .agg(F.sum("revenue").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    ranked = top_n_per_group(
        per_customer, ["Year", "Month"], [F.col("revenue").desc(), F.col("customer_id").asc()], TOP_CUSTOMERS
    )
    return ranked.select(
        "Year", "Month", F.col("Rank").cast("int").alias("Rank"), "customer_id", money_out("revenue").alias("Revenue")
    )


TOP_CUSTOMERS_PER_MONTH_SQL = f"""
WITH {LINES_CTE},
per_customer AS (
    SELECT CAST(year(day) AS INTEGER) AS Year, CAST(month(day) AS INTEGER) AS Month, customer_id,
           SUM(revenue) AS revenue
    FROM lines WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3 HAVING SUM(revenue) IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY Year, Month ORDER BY revenue DESC, customer_id) AS rk
    FROM per_customer
)
SELECT Year, Month, CAST(rk AS INTEGER) AS Rank, customer_id, {money("revenue")} AS Revenue
FROM ranked WHERE rk <= 5
"""


def approx_unique_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per month from a mergeable HyperLogLog++ sketch.

    The sketch is a fixed-size partial aggregate, so the shuffle carries one
    small buffer per task and month whatever the number of lines.
    """
    lines = tables.order_lines(spark, tables_dir).withColumn("__day", cal.calendar_day("order_date"))
    return lines.groupBy(cal.year("__day").alias("Year"), cal.month("__day").alias("Month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("ApproxCustomers")
    )


def approx_line_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line revenue per category.

    Uses mergeable quantile summaries (bounded partial buffers) with a rank error
    of at most n / 10,000; every value returned is an actual line revenue.
    """
    lines = S.with_revenue(tables.order_lines(spark, tables_dir)).where(F.col("revenue").isNotNull())
    products = product_side(tables.product_catalog(spark, tables_dir), ("product_id", "category"))
    joined = lines.select("product_id", F.col("revenue").cast("double").alias("revenue")).join(
        products, "product_id", "inner"
    )
    q = F.percentile_approx("revenue", list(QUANTILES), QUANTILE_ACCURACY)
    return joined.groupBy("category").agg(q.alias("q")).select(
        F.col("category").alias("Category"),
        F.col("q")[0].alias("P50"),
        F.col("q")[1].alias("P90"),
        F.col("q")[2].alias("P99"),
    )


def category_backfill_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted category, from the product name, for products listed without one."""
    return backfill_categories(tables.product_catalog(spark, tables_dir))


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue forecast per category for the three months after the history.

    Lines are reduced per (product, month) before meeting the product list.
    """
    lines = _revenue_lines(spark, tables_dir)
    month_start = F.make_date(cal.year("__day"), cal.month("__day"), F.lit(1))
    per_product = lines.groupBy("product_id", month_start.alias("order_date")).agg(F.sum("revenue").alias("revenue"))
    products = tables.product_catalog(spark, tables_dir).select("product_id", "category")
    joined = per_product.join(products, "product_id", "inner")
    return forecast(stored(spark, monthly_series(joined), "monthly-revenue"))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers grouped by recency, order count and spend into named segments."""
    return segment(S.with_revenue(tables.order_lines(spark, tables_dir)))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first-order month (cohort): how many of its customers order again in each
    later month, and that share of the cohort.

    Lines are reduced to distinct (customer, month) activity first; the cohort of
    each customer is the minimum of those months.  Both tables are keyed by
    customer, so their join and the final counts run over activity rows, not lines.
    """
    lines = tables.order_lines(spark, tables_dir).where(F.col("customer_id").isNotNull())
    day = cal.calendar_day("order_date")
    active = lines.select("customer_id", (cal.year(day) * 12 + cal.month(day) - 1).alias("m")).distinct()
    active = stored(spark, active, "customer-months")
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("CohortSize"))
    counted = (
        active.join(first, "customer_id")
        .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("MonthsSince"))
        .agg(F.count(F.lit(1)).alias("ActiveCustomers"))
        .join(sizes, "cohort")
    )
    return counted.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("CohortYear"),
        (F.col("cohort") % 12 + 1).cast("int").alias("CohortMonth"),
        F.col("MonthsSince").cast("int").alias("MonthsSince"),
        "ActiveCustomers",
        "CohortSize",
        percent_out("ActiveCustomers", "CohortSize").alias("RetentionPercent"),
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m
    FROM order_lines WHERE customer_id IS NOT NULL
),
first AS (SELECT customer_id, MIN(m) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, COUNT(*) AS size FROM first GROUP BY cohort),
counted AS (
    SELECT f.cohort, a.m - f.cohort AS since, COUNT(*) AS n
    FROM active a JOIN first f ON a.customer_id = f.customer_id GROUP BY 1, 2
)
SELECT CAST(c.cohort // 12 AS INTEGER) AS CohortYear, CAST(c.cohort % 12 + 1 AS INTEGER) AS CohortMonth,
       CAST(c.since AS INTEGER) AS MonthsSince, c.n AS ActiveCustomers, s.size AS CohortSize,
       {percent("c.n", "s.size")} AS RetentionPercent
FROM counted c JOIN sizes s ON c.cohort = s.cohort
"""


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of a calendar month's revenue over matched lines.

    Per (product, month) partials meet the product list; the month total is a
    window sum over each month's categories (a partition holds one row per category).
    """
    lines = _revenue_lines(spark, tables_dir)
    month_index = cal.year("__day") * 12 + cal.month("__day") - 1
    per_product = lines.groupBy("product_id", month_index.alias("m")).agg(F.sum("revenue").alias("revenue"))
    products = tables.product_catalog(spark, tables_dir).select("product_id", "category")
    monthly = (
        per_product.join(products, "product_id", "inner").groupBy("m", "category").agg(F.sum("revenue").alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy("m"))
    return monthly.select(
        (F.floor(F.col("m") / 12)).cast("int").alias("Year"),
        (F.col("m") % 12 + 1).cast("int").alias("Month"),
        F.col("category").alias("Category"),
        money_out("revenue").alias("Revenue"),
        percent_out("revenue", total).alias("SharePercent"),
    )


CATEGORY_REVENUE_SHARE_SQL = f"""
WITH {LINES_CTE}, {JOINED_CTE},
monthly AS (
    SELECT year(day) * 12 + month(day) - 1 AS m, category, SUM(revenue) AS revenue FROM joined GROUP BY 1, 2
),
totals AS (SELECT m, SUM(revenue) AS total FROM monthly GROUP BY m)
SELECT CAST(a.m // 12 AS INTEGER) AS Year, CAST(a.m % 12 + 1 AS INTEGER) AS Month, a.category AS Category,
       {money("a.revenue")} AS Revenue, {percent("a.revenue", "t.total")} AS SharePercent
FROM monthly a JOIN totals t ON a.m = t.m
"""


def return_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product id: units sold on positive lines, units returned on negative lines,
    and returned units as a percentage of sold units."""
    lines = tables.order_lines(spark, tables_dir)
    q = F.col("quantity")
    per_product = lines.groupBy("product_id").agg(
        F.sum(F.when(q > 0, q)).alias("UnitsSold"),
        F.sum(F.when(q < 0, -q)).alias("UnitsReturned"),
    )
    return per_product.select(
        "product_id",
        F.coalesce("UnitsSold", F.lit(0)).cast("long").alias("UnitsSold"),
        F.coalesce("UnitsReturned", F.lit(0)).cast("long").alias("UnitsReturned"),
        percent_out(F.coalesce("UnitsReturned", F.lit(0)), "UnitsSold").alias("ReturnPercent"),
    )


RETURN_RATE_BY_PRODUCT_SQL = f"""
WITH agg AS (
    SELECT product_id,
           COALESCE(SUM(CASE WHEN quantity > 0 THEN quantity END), 0) AS sold,
           COALESCE(SUM(CASE WHEN quantity < 0 THEN -quantity END), 0) AS returned
    FROM order_lines GROUP BY product_id
)
SELECT product_id, CAST(sold AS BIGINT) AS UnitsSold, CAST(returned AS BIGINT) AS UnitsReturned,
       {percent("returned", "sold")} AS ReturnPercent
FROM agg
"""
