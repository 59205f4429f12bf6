"""The eight standard reports over the sales star.

Every report is a sum of *measures*: per fact row, ``rows`` (1), ``orders`` (1
when the order number is present), ``units`` (quantity), ``revenue``,
``revenue_rows`` (1 when revenue is present), ``price_sum`` and ``price_rows``.
Sums of measures can be summed again, so a report reads either the fact rows
or measures already summed per day, per (month, product) and per (customer, product);
``shared_measures`` computes all three in one pass over the fact, so a suite of
reports scans the fact once.

No report shuffles fact rows into a join.  A product list proven small (by a
row count) is joined map-side and each task aggregates right away;
otherwise measures are first summed per product (and calendar month where the
report needs it), and only those partials meet the product dimension.  Either
way a hot product or customer becomes one partial row per group and task
instead of a skewed join partition.  Distinct counts are counts of groups of
two-level partials, never row-level distincts.  Money stays exact decimal
until the final rounding.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.money import money_out, percent_out, ratio_out
from ..operators.joins import has_at_most
from .star import Star

REPORT_NAMES = (
    "category_monthly_revenue",
    "monthly_summary",
    "product_performance",
    "customer_analysis",
    "daily_trend",
    "category_comparison",
    "referential_integrity",
    "revenue_by_period",
)

MEASURES = ("rows", "orders", "units", "revenue", "revenue_rows", "price_sum", "price_rows")

# Largest product list joined map-side (broadcast) to fact rows before aggregating.
MAX_BROADCAST_PRODUCTS = 500_000

# Grouping ids of the three shared measure tables (bit set = column summed away;
# columns in the order date_key, month_day, product_id, customer_id).
DAY_SET = 7
MONTH_PRODUCT_SET = 9
CUSTOMER_PRODUCT_SET = 12


def _flag(c: str) -> F.Column:
    return F.when(F.col(c).isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")


def line_measures(fact: DataFrame) -> DataFrame:
    """The keys and measures of each fact row."""
    return fact.select(
        "date_key",
        "product_id",
        "customer_id",
        F.lit(1).cast("long").alias("rows"),
        _flag("order_id").alias("orders"),
        F.col("quantity").alias("units"),
        "revenue",
        _flag("revenue").alias("revenue_rows"),
        F.col("price").alias("price_sum"),
        _flag("price").alias("price_rows"),
    )


def _sums():
    return [F.sum(m).alias(m) for m in MEASURES]


def summed(measures: DataFrame, *keys) -> DataFrame:
    """Measures summed per ``keys`` (null keys form their own group)."""
    return measures.groupBy(*keys).agg(*_sums())


def shared_measures(fact: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Measures summed per date_key, per (month, product_id) and per (customer_id, product_id)
    in one pass over the fact, tagged by ``set_id``.

    A month is named by one of its days, ``month_day``.  With a date dimension that is its first day there, and a
    day missing there stands for itself, so it still drops out of what meets the dimension.
    """
    rows = line_measures(fact)
    if dates is None:
        rows = rows.withColumn("month_day", F.concat(F.substring("date_key", 1, 7), F.lit("-01")))
    else:
        first = dates.groupBy("year", "month").agg(F.min("date_key").alias("first_day"))
        months = dates.select("date_key", "year", "month").join(first, ["year", "month"]).select("date_key", "first_day")
        rows = rows.join(F.broadcast(months), "date_key", "left").withColumn("month_day", F.coalesce("first_day", "date_key"))
    sets = [["date_key"], ["month_day", "product_id"], ["customer_id", "product_id"]]
    return rows.groupingSets(sets, "date_key", "month_day", "product_id", "customer_id").agg(
        *_sums(), F.grouping_id().cast("int").alias("set_id")
    )


def with_shared_measures(star: Star, path: str) -> Star:
    """Write the star's shared measures to ``path`` and return a star whose reports
    read them (each set is one partition of the written table)."""
    shared = shared_measures(star.fact, None if star.dates_from_fact else star.dim_date)
    shared.write.mode("overwrite").option("compression", "zstd").partitionBy("set_id").parquet(path)
    stored = star.fact.sparkSession.read.schema(shared.schema).parquet(path)
    return replace(star, single_pairs=True, **measure_tables(lambda set_id: stored.where(F.col("set_id") == set_id)))


def measure_tables(stored: Callable[[int], DataFrame]) -> dict[str, DataFrame]:
    """The measure tables of a star, from the stored rows of each set."""
    return {
        "day": stored(DAY_SET).select("date_key", *MEASURES),
        "day_product": stored(MONTH_PRODUCT_SET).select(F.col("month_day").alias("date_key"), "product_id", *MEASURES),
        "customer_product": stored(CUSTOMER_PRODUCT_SET).select("customer_id", "product_id", *MEASURES),
    }


def _day(star: Star) -> DataFrame:
    return star.day if star.day is not None else line_measures(star.fact)


def _day_product(star: Star) -> DataFrame:
    return star.day_product if star.day_product is not None else line_measures(star.fact)


def _customer_product(star: Star) -> DataFrame:
    return star.customer_product if star.customer_product is not None else line_measures(star.fact)


def _pairs(star: Star) -> DataFrame:
    """Measures with one row per (customer_id, product_id)."""
    return star.customer_product if star.single_pairs else summed(_customer_product(star), "customer_id", "product_id")


def sorted_small(df: DataFrame, *order) -> DataFrame:
    """Order a result whose size is bounded by the calendar or the category list.

    The rows are gathered into one partition and sorted there: no range
    partitioning, so no sampling pass re-running the aggregation.  Results that
    grow with the data (per product, per customer) use a distributed sort.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def with_calendar(star: Star, rows: DataFrame) -> DataFrame:
    """Rows keyed by ``date_key`` with full date, year, month, month name and quarter.

    When the date dimension is derived from the fact, the attributes come from
    the key itself; otherwise the rows are inner-joined to the stored date
    dimension (one row per calendar day), so days missing from it drop out.
    """
    if star.dates_from_fact:
        day = cal.day_of_key("date_key")
        return rows.withColumns(
            {
                "full_date": day,
                "year": cal.year(day),
                "month": cal.month(day),
                "month_name": cal.month_name(cal.month(day)),
                "quarter": cal.quarter(day),
            }
        )
    dates = star.dim_date.select("date_key", "full_date", "year", "month", "month_name", "quarter")
    return rows.join(F.broadcast(dates), "date_key", "inner")


def _small_categories(star: Star) -> DataFrame | None:
    """The (product_id, category) list for a map-side join, when it is proven small."""
    categories = star.dim_product.select("product_id", "category")
    return F.broadcast(categories) if has_at_most(categories, MAX_BROADCAST_PRODUCTS) else None


def _monthly(star: Star, *keys: str) -> DataFrame:
    """Measures per (year, month, keys)."""
    return summed(with_calendar(star, _day_product(star)), "year", "month", *keys)


def category_monthly_revenue(star: Star) -> DataFrame:
    """Revenue, orders and units per calendar month and product category.

    Lines whose product is not in the product dimension drop out; a null
    category is one group.  Ordered by year, month, category (null first).
    """
    categories = _small_categories(star)
    if categories is not None:
        rows = _day_product(star).join(categories, "product_id", "inner")
        out = summed(with_calendar(star, rows), "year", "month", "category")
    else:
        monthly = _monthly(star, "product_id")
        joined = monthly.join(star.dim_product.select("product_id", "category"), "product_id", "inner")
        out = summed(joined, "year", "month", "category")
    out = out.select(
        F.col("year").cast("int").alias("Year"),
        F.col("month").cast("int").alias("Month"),
        cal.month_name("month").alias("MonthName"),
        F.col("category").alias("Category"),
        money_out("revenue").alias("TotalRevenue"),
        F.col("orders").cast("long").alias("NumberOfOrders"),
        F.col("units").cast("long").alias("TotalQuantitySold"),
    )
    return sorted_small(out, "Year", "Month", F.col("Category").asc_nulls_first())


def monthly_summary(star: Star) -> DataFrame:
    """Per month: distinct products, orders, units, revenue and mean line revenue.

    No product join: unknown and null products count.  Distinct products are
    the non-null product groups of per-(month, product) partials.
    """
    per_product = _monthly(star, "product_id")
    out = per_product.groupBy("year", "month").agg(F.count("product_id").alias("products"), *_sums())
    out = out.select(
        F.col("year").cast("int").alias("Year"),
        F.col("month").cast("int").alias("Month"),
        cal.month_name("month").alias("MonthName"),
        F.col("products").cast("long").alias("UniqueProducts"),
        F.col("orders").cast("long").alias("TotalOrders"),
        F.col("units").cast("long").alias("TotalQuantity"),
        money_out("revenue").alias("TotalRevenue"),
        ratio_out("revenue", "revenue_rows").alias("AverageOrderValue"),
    )
    return sorted_small(out, "Year", "Month")


def product_partials(star: Star) -> DataFrame:
    """Measures per product id."""
    return summed(_day_product(star), "product_id")


def product_performance(star: Star) -> DataFrame:
    """Per sold catalog product: orders, units, revenue, mean price, profit and margin, best sellers first."""
    return product_performance_by_id(star).drop("product_id")


def product_performance_by_id(star: Star) -> DataFrame:
    """:func:`product_performance` with the ``product_id`` of each row.

    Cost of goods is unit cost times the product's summed quantity, which equals
    the sum of cost × quantity over its lines.  Same-named products stay apart.
    Ordered by revenue descending (nulls last), then product id.
    """
    products = star.dim_product.select("product_id", "product_name", "category", "cost")
    joined = product_partials(star).join(products, "product_id", "inner")
    cogs = F.col("cost") * F.col("units")
    profit = F.col("revenue") - cogs
    return joined.select(
        F.col("product_name").alias("ProductName"),
        F.col("category").alias("Category"),
        F.col("orders").cast("long").alias("TimesOrdered"),
        F.col("units").cast("long").alias("TotalQuantitySold"),
        money_out("revenue").alias("TotalRevenue"),
        ratio_out("price_sum", "price_rows").alias("AverageSellingPrice"),
        money_out(profit).alias("TotalProfit"),
        percent_out(profit, "revenue").alias("ProfitMarginPercent"),
        "product_id",
    ).orderBy(F.col("TotalRevenue").desc_nulls_last(), F.col("product_id").asc_nulls_first())


def customer_analysis(star: Star) -> DataFrame:
    """Per customer id (a null id is one row): orders, units, spend, mean line
    revenue and distinct products.  No join.  Biggest spenders first."""
    out = _pairs(star).groupBy("customer_id").agg(F.count("product_id").alias("products"), *_sums())
    return out.select(
        F.col("customer_id").alias("CustomerID"),
        F.col("orders").cast("long").alias("NumberOfOrders"),
        F.col("units").cast("long").alias("TotalItemsPurchased"),
        money_out("revenue").alias("TotalSpent"),
        ratio_out("revenue", "revenue_rows").alias("AverageOrderValue"),
        F.col("products").cast("long").alias("UniqueProductsPurchased"),
    ).orderBy(F.col("TotalSpent").desc_nulls_last(), F.col("CustomerID").asc_nulls_first())


def daily_trend(star: Star) -> DataFrame:
    """Orders, units and revenue per day that has sales, ordered by date."""
    daily = with_calendar(star, summed(_day(star), "date_key"))
    out = daily.select(
        F.col("date_key").alias("DateKey"),
        F.col("full_date").alias("FullDate"),
        F.col("orders").cast("long").alias("DailyOrders"),
        F.col("units").cast("long").alias("DailyQuantity"),
        money_out("revenue").alias("DailyRevenue"),
    )
    return sorted_small(out, "FullDate")


def category_comparison(star: Star) -> DataFrame:
    """Per category: orders, distinct customers, units, revenue, mean line revenue
    and revenue per customer.  Lines of a null customer add to revenue only.

    Two-level partials ((category, customer), then category) make the
    distinct-customer count a plain count of groups.  A small product list is
    joined map-side first; a larger one meets partials per (product, customer).
    """
    categories = _small_categories(star)
    if categories is not None:
        joined = _customer_product(star).join(categories, "product_id", "inner")
    else:
        joined = _pairs(star).join(star.dim_product.select("product_id", "category"), "product_id", "inner")
    per_customer = summed(joined, "category", "customer_id")
    out = per_customer.groupBy("category").agg(F.count("customer_id").alias("customers"), *_sums())
    out = out.select(
        F.col("category").alias("Category"),
        F.col("orders").cast("long").alias("TotalOrders"),
        F.col("customers").cast("long").alias("UniqueCustomers"),
        F.col("units").cast("long").alias("TotalQuantitySold"),
        money_out("revenue").alias("TotalRevenue"),
        ratio_out("revenue", "revenue_rows").alias("AverageOrderValue"),
        ratio_out("revenue", "customers").alias("RevenuePerCustomer"),
    )
    return sorted_small(out, F.col("TotalRevenue").desc_nulls_last(), F.col("Category").asc_nulls_first())


CHECK_LABELS = (
    "Missing Product References",
    "Missing Date References",
    "Missing Customer References",
)


def _rows_per_key(star: Star) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fact rows counted per product id, per date key and per customer id
    (from shared measures when the star has them)."""
    return (
        summed(_day_product(star), "product_id"),
        summed(_day(star), "date_key"),
        summed(_customer_product(star), "customer_id"),
    )


def _orphan_count(per_key: DataFrame, dim: DataFrame, key: str, label: str, own: bool = False) -> DataFrame:
    """Rows whose key has no dimension row (a null key never matches), counted.

    The anti join sees one row per distinct key rather than every fact row.  In a dimension
    made of the fact's ``own`` keys, only null ones lack a row.
    """
    orphans = per_key.where(F.col(key).isNull()) if own else per_key.join(dim.select(key), key, "left_anti")
    return orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("Count")).select(
        F.lit(label).alias("CheckType"), "Count"
    )


def _integrity_of_own_dimensions(star: Star) -> DataFrame:
    """:func:`referential_integrity` where days and customers come from the fact itself, so only null ones lack a row.

    One scan: rows are counted per product, and only those counts meet the product list.
    """
    without = lambda key: F.count(F.when(F.col(key).isNull(), 1))
    counts = (F.count("*").alias("rows"), without("date_key").alias("no_date"), without("customer_id").alias("no_customer"))
    listed = star.dim_product.select("product_id", F.lit(True).alias("listed"))
    per_product = star.fact.groupBy("product_id").agg(*counts).join(listed, "product_id", "left")
    sums = (F.when(F.col("listed").isNull(), F.col("rows")), F.col("no_date"), F.col("no_customer"))
    found = per_product.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(f"n{i}") for i, c in enumerate(sums)])
    rows = [F.struct(F.lit(label).alias("CheckType"), F.col(f"n{i}").alias("Count")) for i, label in enumerate(CHECK_LABELS)]
    return found.select(F.inline(F.array(*rows)))


def referential_integrity(star: Star) -> DataFrame:
    """Counts of fact rows lacking a product, date or customer dimension row."""
    if star.dates_from_fact and star.day_product is None:
        return _integrity_of_own_dimensions(star)
    by_product, by_date, by_customer = _rows_per_key(star)
    own = star.dates_from_fact
    return (
        _orphan_count(by_product, star.dim_product, "product_id", CHECK_LABELS[0])
        .unionByName(_orphan_count(by_date, star.dim_date, "date_key", CHECK_LABELS[1], own))
        .unionByName(_orphan_count(by_customer, star.dim_customer, "customer_id", CHECK_LABELS[2], own))
    )


def revenue_by_period(star: Star) -> DataFrame:
    """Revenue per quarter number (years merged), then a 'Total' row over all rows.

    Both parts come from one per-day partial of the fact: the total sums every
    partial (date orphans included, one row even for an empty fact), the
    quarters only those that meet the date dimension.
    """
    daily = summed(_day(star), "date_key")
    total = daily.agg(F.sum("revenue").alias("revenue")).select(F.lit("Total").alias("Period"), "revenue")
    quarters = (
        with_calendar(star, daily)
        .groupBy("quarter")
        .agg(F.sum("revenue").alias("revenue"))
        .select(cal.quarter_label("quarter").alias("Period"), "revenue")
    )
    return sorted_small(quarters.unionByName(total).select("Period", money_out("revenue").alias("Revenue")), "Period")


REPORTS = {
    "category_monthly_revenue": category_monthly_revenue,
    "monthly_summary": monthly_summary,
    "product_performance": product_performance,
    "customer_analysis": customer_analysis,
    "daily_trend": daily_trend,
    "category_comparison": category_comparison,
    "referential_integrity": referential_integrity,
    "revenue_by_period": revenue_by_period,
}
