"""Reports kept current from a stream of landed order-line files.

Order lines land as Parquet files; a file-source stream reads each file once
(the checkpoint records which files were processed, so a stopped job resumes
where it left off and counts every line exactly once).

Each micro-batch adds its lines to the totals stored by the one before it, as exact
decimal sums, and stores the result under its own number beside the checkpoint.  A replayed
batch starts from the same earlier totals again, which makes it harmless.  Totals
hold one row per reported group (calendar month × category, or calendar day), so
they grow with the calendar, not with the number of lines, and a line that lands hundreds of
days after its order still revises its own old period.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import calendar as cal
from ..functions.money import money_out
from ..operators.joins import MAX_BROADCAST_PRODUCT_ROWS, has_at_most
from ..plans.star import with_revenue

SUMS = ("revenue", "orders", "units")


def order_line_stream(
    spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A stream over order-line Parquet files landing in ``landing_dir`` (oldest first)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _line_sums(lines: DataFrame, **keys: F.Column) -> DataFrame:
    """Each line's part in the totals: the given keys, revenue, orders (1 if the order number is present) and units."""
    orders = F.col("order_id").isNotNull().cast("long")
    return with_revenue(lines).select(
        *[column.alias(name) for name, column in keys.items()], "revenue", orders.alias("orders"), F.col("quantity").alias("units")
    )


def _total(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMS])


def category_monthly_sums(lines: DataFrame, categories: DataFrame, small: bool) -> DataFrame:
    """Revenue, orders and units to be added up per (year, month, category).

    A small product list is broadcast to the lines; a larger one meets sums per month and product, so
    that a product with a large share of all lines does not burden one task.
    """
    day = cal.calendar_day("order_date")
    sums = _line_sums(lines, year=cal.year(day), month=cal.month(day), product_id=F.col("product_id"))
    if small:
        joined = sums.join(F.broadcast(categories), "product_id", "inner")
    else:
        joined = _total(sums, ("year", "month", "product_id")).join(categories, "product_id", "inner")
    return joined.select("year", "month", "category", *SUMS)


def present_category_monthly_revenue(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.col("year").cast("int").alias("Year"),
        F.col("month").cast("int").alias("Month"),
        cal.month_name("month").alias("MonthName"),
        F.col("category").alias("Category"),
        money_out("revenue").alias("TotalRevenue"),
        F.col("orders").cast("long").alias("NumberOfOrders"),
        F.col("units").cast("long").alias("TotalQuantitySold"),
    )


def present_daily_trend(totals: DataFrame) -> DataFrame:
    return totals.select(
        cal.date_key("day").alias("DateKey"),
        F.col("day").alias("FullDate"),
        F.col("orders").cast("long").alias("DailyOrders"),
        F.col("units").cast("long").alias("DailyQuantity"),
        money_out("revenue").alias("DailyRevenue"),
    )


def run_totals(
    lines: DataFrame, sums, keys: Sequence[str], present, checkpoint: str, out_path: str, name: str, every: str | None = None
):
    """Keep ``out_path`` equal to a report over all lines of a stream.

    ``sums`` turns lines into rows of ``keys`` and :data:`SUMS`, ``present`` turns their totals into the report.
    The totals are stored under ``checkpoint``, which must be one that this function began.  The query name
    is ``name`` plus a short unique suffix, so runs of the same report in one session never clash.  Without
    ``every`` the query consumes the files landed so far and stops (a scheduled run); with ``every`` (such as
    '5 minutes') it keeps running on that trigger and the running query is returned.
    """
    folder = f"{checkpoint.rstrip('/')}/totals"

    def write_batch(batch: DataFrame, number: int) -> None:
        rows, read = sums(batch), batch.sparkSession.read
        schema = _total(rows, keys).schema
        if number:
            rows = rows.unionByName(read.schema(schema).parquet(f"{folder}/{number - 1}"))
        _total(rows, keys).repartition(1).write.mode("overwrite").parquet(f"{folder}/{number}")
        present(read.schema(schema).parquet(f"{folder}/{number}")).write.mode("overwrite").parquet(out_path)

    writer = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .queryName(f"{name}-{uuid.uuid4().hex[:8]}")
        .foreachBatch(write_batch)
    )
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def streaming_category_monthly_revenue(
    spark: SparkSession,
    landing_dir: str,
    lines_schema: StructType,
    products: DataFrame,
    checkpoint: str,
    out_path: str,
    files_per_batch: int | None = None,
    every: str | None = None,
):
    """Consume newly landed order-line files into the category-by-month report.

    Without ``every``: drain what has landed, stop, and return the report as
    stored.  With ``every``: keep running on that trigger and return the query.
    """
    lines = order_line_stream(spark, landing_dir, lines_schema, files_per_batch)
    categories = products.select("product_id", "category")
    small = has_at_most(categories, MAX_BROADCAST_PRODUCT_ROWS)
    query = run_totals(
        lines,
        lambda batch: category_monthly_sums(batch, categories, small),
        ("year", "month", "category"),
        present_category_monthly_revenue,
        checkpoint,
        out_path,
        "category_monthly_revenue",
        every,
    )
    if every:
        return query
    return spark.read.parquet(out_path).orderBy("Year", "Month", F.col("Category").asc_nulls_first())


def streaming_daily_trend(
    spark: SparkSession,
    landing_dir: str,
    lines_schema: StructType,
    checkpoint: str,
    out_path: str,
    files_per_batch: int | None = None,
    every: str | None = None,
):
    """Consume newly landed order-line files into the daily trend report.

    Without ``every``: drain what has landed, stop, and return the report as
    stored.  With ``every``: keep running on that trigger and return the query.
    """
    lines = order_line_stream(spark, landing_dir, lines_schema, files_per_batch)
    query = run_totals(
        lines,
        lambda batch: _line_sums(batch, day=cal.calendar_day("order_date")),
        ("day",),
        present_daily_trend,
        checkpoint,
        out_path,
        "daily_trend",
        every,
    )
    if every:
        return query
    return spark.read.parquet(out_path).orderBy("FullDate")
