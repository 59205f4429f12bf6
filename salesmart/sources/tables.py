"""Readers of the landed input tables (Parquet, one folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines: order_id, product_id, customer_id, order_date, quantity,
    price, received_at, source_file."""
    return read_table(spark, tables_dir, "order_lines")


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed product list: product_id, product_name, category, cost."""
    return read_table(spark, tables_dir, "product_catalog")


def order_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders extract rows, every field as text, with file_name and line_no."""
    return read_table(spark, tables_dir, "order_extract")


def product_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw products extract rows, every field as text, with file_name and line_no."""
    return read_table(spark, tables_dir, "product_extract")
