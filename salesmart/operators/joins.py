"""Equi-joins of sales lines to the product dimension.

The product list grows with the business, so it is broadcast only after a
row count proves it small; then lines are joined map-side and a
product selling a large share of all lines costs nothing extra.  A larger list
is joined with a shuffle, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import stored

PRODUCT_ATTRIBUTES = ("product_name", "category", "cost")

# Largest product list broadcast whole (id, name, category, cost) to line-level joins.
MAX_BROADCAST_PRODUCT_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    A plain count: each task returns one partial count (for a Parquet table
    without filters Spark counts from file metadata), so the check stays cheap
    however large the table is.
    """
    return df.count() <= max_rows


def product_side(products: DataFrame, columns=("product_id", *PRODUCT_ATTRIBUTES)) -> DataFrame:
    """The product columns a line-level join needs, broadcast when proven small."""
    side = products.select(*columns)
    return F.broadcast(side) if has_at_most(side, MAX_BROADCAST_PRODUCT_ROWS) else side


def enrich_orders(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left outer join adding product name, category and cost; unmatched lines keep nulls.

    Product ids match exactly (case and spaces matter); a null id matches nothing.
    """
    return lines.join(product_side(products), "product_id", "left").select(*lines.columns, *PRODUCT_ATTRIBUTES)


def join_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join to the product list; orphan and null product ids drop out."""
    return lines.join(product_side(products), "product_id", "inner").select(*lines.columns, *PRODUCT_ATTRIBUTES)


def orphan_rows(rows: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows whose key has no dimension row; a null key counts as missing."""
    return rows.join(dim.select(key), key, "left_anti").select(*rows.columns)


def unmatched_dimension_rows(dim: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Dimension rows that no row references (the referencing keys are deduplicated first)."""
    used = rows.select(key).where(F.col(key).isNotNull()).distinct()
    return dim.join(used, key, "left_anti").select(*dim.columns)


MAX_BROADCAST_KEYS = 200_000


def mark_keys(rows: DataFrame, keys: DataFrame, key: str, flag: str, max_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """``rows`` plus a boolean ``flag`` that is true where ``key`` is among ``keys``.

    The distinct keys are stored and counted.  Up to ``max_keys`` of them are broadcast,
    so ``rows`` are not shuffled; more are joined with a shuffle (adaptive execution
    splits skewed keys).
    """
    distinct = stored(rows.sparkSession, keys.select(key).where(F.col(key).isNotNull()).distinct(), "keys")
    marked = distinct.withColumn(flag, F.lit(True))
    joined = rows.join(F.broadcast(marked) if distinct.count() <= max_keys else marked, key, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).select(*rows.columns, flag)


def orphan_rows_by_key_set(rows: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null or has no dimension row.

    The orphan keys are found first among the distinct keys of ``rows`` (a
    keyed aggregation and an anti join of distinct keys); the rows are then
    marked against that key set, which is usually small enough to broadcast.
    """
    used = rows.select(key).where(F.col(key).isNotNull()).distinct()
    orphan_keys = used.join(dim.select(key), key, "left_anti")
    marked = mark_keys(rows, orphan_keys, key, "__orphan")
    return marked.where(F.col(key).isNull() | F.col("__orphan")).select(*rows.columns)
