"""The sales star: one fact and the product, date and customer dimensions.

``build_star`` turns typed order lines and the product list into the four
tables lazily.  Nothing is collected; each table is a DataFrame whose work runs
on the executors when it is written or aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.money import line_revenue, to_money
from ..operators.keys import number_rows
from ..schema import REVENUE

FACT_COLUMNS = ("order_id", "product_id", "customer_id", "date_key", "quantity", "price", "revenue")
FACT_ORDER = ("order_id", "product_id", "customer_id", "date_key", "quantity", "price")


@dataclass(frozen=True)
class Star:
    """The four star tables.

    ``dates_from_fact`` is true when ``dim_date`` and ``dim_customer`` are by construction the
    fact's own days and customers (a star built from the same lines).  Reports then derive calendar
    attributes from the date key and skip the date join; for a stored star the
    join is kept, so fact days missing from the dimension drop out as in any
    star join.

    ``day``, ``day_product`` and ``customer_product``, when set, are the fact's measures
    already summed per date_key, per (date_key, product_id) and per (customer_id, product_id);
    reports then read those instead of the fact rows.  In ``day_product``, one day may stand for
    all days of its month.  ``single_pairs``: ``customer_product`` has one row per pair.
    """

    fact: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    dim_customer: DataFrame
    dates_from_fact: bool = True
    day: DataFrame | None = None
    day_product: DataFrame | None = None
    customer_product: DataFrame | None = None
    single_pairs: bool = False

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_sales": self.fact,
            "dim_product": self.dim_product,
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
        }


def with_revenue(lines: DataFrame) -> DataFrame:
    """Order lines plus ``revenue`` = quantity × price, exact (decimal)."""
    return lines.withColumn("revenue", line_revenue("quantity", "price").cast(REVENUE))


def fact_projection(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Shape order lines into the seven business columns of the fact, after the columns to ``keep``; no row dropped.

    Accepts typed order lines whose ``order_date`` is a timestamp without zone or
    a date.  Money becomes exact decimal.
    """
    return lines.select(
        *keep,
        F.col("order_id").cast("long").alias("order_id"),
        "product_id",
        "customer_id",
        cal.date_key(cal.calendar_day("order_date")).alias("date_key"),
        F.col("quantity").cast("long").alias("quantity"),
        to_money("price").alias("price"),
        line_revenue("quantity", "price").cast(REVENUE).alias("revenue"),
    )


def dim_product(products: DataFrame) -> DataFrame:
    """The product list as the product dimension: unsold products kept, nothing deduplicated."""
    return products.select("product_id", "product_name", "category", to_money("cost").alias("cost"))


def dim_customer(lines: DataFrame) -> DataFrame:
    """Distinct customer ids of the lines, exact text; a null id gives one null row."""
    return lines.select("customer_id").distinct()


def dim_date_from_days(days: DataFrame, day_col: str = "full_date") -> DataFrame:
    """One row per distinct day with its calendar attributes (distinct first, then derive)."""
    distinct_days = days.select(F.col(day_col).alias("__day")).where(F.col("__day").isNotNull()).distinct()
    return distinct_days.select(*[c.alias(n) for n, c in cal.calendar_columns("__day").items()])


def dim_date(lines: DataFrame) -> DataFrame:
    """Date dimension of order lines: one row per day that has an order; gaps not filled."""
    return dim_date_from_days(lines.select(cal.calendar_day("order_date").alias("full_date")))


def dim_date_from_fact(fact: DataFrame) -> DataFrame:
    """Date dimension of a fact table, from its date keys."""
    return dim_date_from_days(fact.select(cal.day_of_key("date_key").alias("full_date")))


def build_star(lines: DataFrame, products: DataFrame, with_ids: bool = False) -> Star:
    """Build the star from typed order lines and the product list.

    With ``with_ids`` the fact carries gapless ids 1..N in ascending order of its
    business columns (this runs one checkpointed range-partitioning pass).
    """
    fact = fact_projection(lines)
    if with_ids:
        # Revenue follows from the other columns, so it need not be shuffled and stored with them.
        numbered = number_rows(fact.drop("revenue"), FACT_ORDER)
        fact = with_revenue(numbered).select("id", *FACT_COLUMNS)
    return Star(
        fact=fact,
        dim_product=dim_product(products),
        dim_date=dim_date(lines),
        dim_customer=dim_customer(lines),
        dates_from_fact=True,
    )


def star_from_fact(fact: DataFrame, products: DataFrame) -> Star:
    """Build the dimensions that derive from an existing fact table."""
    return Star(
        fact=fact,
        dim_product=dim_product(products),
        dim_date=dim_date_from_fact(fact),
        dim_customer=dim_customer(fact),
        dates_from_fact=True,
    )
