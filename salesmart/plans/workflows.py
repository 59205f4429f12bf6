"""Loading the warehouse and running its report suite.

``etl_full_refresh`` reads the CSV extracts, validates every field before any
write and only then replaces the four star tables.  ``report_suite`` runs the
eight standard reports over a stored star and writes each result.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators.keys import number_rows, repeated_keys
from ..runtime import work_path
from ..schema import ORDER_CSV_TO_FIELD, PRODUCT_CSV_TO_FIELD, WRITE_ORDER
from ..sources.csv_extracts import read_orders_csv, read_products_csv
from ..sources.warehouse import Warehouse
from . import extracts as X
from . import reports as R
from .star import FACT_COLUMNS, FACT_ORDER, Star, dim_customer, dim_date_from_fact, fact_projection


logger = logging.getLogger(__name__)


class LoadRejected(ValueError):
    """An extract failed validation; nothing was written."""


def _renamed(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()], "file_name")


def stage_extracts(
    spark: SparkSession,
    orders_paths: str | Sequence[str],
    products_paths: str | Sequence[str],
    staging_root: str,
) -> tuple[DataFrame, DataFrame]:
    """Parse both CSV extracts once and store them conformed (typed plus ``bad_fields``)."""
    raw_orders = _renamed(read_orders_csv(spark, orders_paths, with_file=True), ORDER_CSV_TO_FIELD)
    raw_products = _renamed(read_products_csv(spark, products_paths, with_file=True), PRODUCT_CSV_TO_FIELD)
    orders_path, products_path = f"{staging_root}/orders", f"{staging_root}/products"
    raw_order_text = [F.col(c).alias(f"raw_{c}") for c in ORDER_CSV_TO_FIELD.values()]
    raw_product_text = [F.col(c).alias(f"raw_{c}") for c in PRODUCT_CSV_TO_FIELD.values()]
    X.conform_orders(raw_orders, keep=("file_name", *raw_order_text)).write.mode("overwrite").parquet(orders_path)
    X.conform_products(raw_products, keep=("file_name", *raw_product_text)).write.mode("overwrite").parquet(
        products_path
    )
    return spark.read.parquet(orders_path), spark.read.parquet(products_path)


def _describe(row: dict, fields: list[str]) -> str:
    """The file and the raw text of an offending line's bad fields."""
    shown = ", ".join(f"{f}={row.get('raw_' + f)!r}" for f in fields)
    raw = {k[4:]: v for k, v in row.items() if k.startswith("raw_")}
    return f"{row.get('file_name')}: {shown}; line {raw}"


def validate_staged(orders: DataFrame, products: DataFrame) -> None:
    """Raise :class:`LoadRejected` naming an offending line or key, if there is one.

    Each check is a distributed filter that returns at most one row.
    """
    bad = orders.where(F.size("bad_fields") > 0).limit(1).collect()
    if bad:
        row = bad[0].asDict()
        raise LoadRejected(f"orders extract line rejected, bad {_describe(row, row['bad_fields'])}")
    bad = products.where(F.size("bad_fields") > 0).limit(1).collect()
    if bad:
        row = bad[0].asDict()
        raise LoadRejected(f"products extract line rejected, bad {_describe(row, row['bad_fields'])}")
    dup = repeated_keys(products, "product_id").limit(1).collect()
    if dup:
        raise LoadRejected(f"product key {dup[0]['product_id']!r} occurs on {dup[0]['Count']} lines")


def star_from_staged(orders: DataFrame, products: DataFrame) -> Star:
    """The star of validated staged extracts, fact ids 1..N in business-column order."""
    fact = number_rows(fact_projection(orders), FACT_ORDER).select("id", *FACT_COLUMNS)
    return Star(
        fact=fact,
        dim_product=products.select("product_id", "product_name", "category", "cost"),
        dim_date=dim_date_from_fact(fact),
        dim_customer=dim_customer(orders),
        dates_from_fact=True,
    )


def table_counts(spark: SparkSession, warehouse: Warehouse, tables: Sequence[str] = WRITE_ORDER) -> DataFrame:
    """TableName and RowCount of stored tables, counted as read back."""
    parts = [
        warehouse.read(t).agg(F.count(F.lit(1)).alias("RowCount")).select(F.lit(t).alias("TableName"), "RowCount")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def etl_full_refresh(
    spark: SparkSession,
    orders_paths: str | Sequence[str],
    products_paths: str | Sequence[str],
    warehouse: Warehouse,
    staging_root: str,
) -> DataFrame:
    """Full refresh: read and validate both extracts, then replace the four star tables.

    Validation runs as an action over the staged extracts before anything in the
    warehouse is touched, so a rejected load leaves the previous tables intact.
    Tables are written dimensions first, fact last.  Reruns on the same input
    give identical tables, ids included.
    """
    orders, products = stage_extracts(spark, orders_paths, products_paths, staging_root)
    validate_staged(orders, products)
    star = star_from_staged(orders, products)
    warehouse.write_star(star)
    return table_counts(spark, warehouse)


STATUS_SCHEMA = StructType(
    [StructField("Report", StringType()), StructField("Status", StringType()), StructField("RowCount", LongType())]
)


def report_suite(spark: SparkSession, warehouse: Warehouse, out_root: str) -> DataFrame:
    """Run the eight standard reports over the stored star and write each result.

    Refuses a warehouse with no tables before running anything.  The fact is
    scanned once: its measures, summed per (day, product) and per (customer,
    product), are stored and all eight reports read those.  A report that fails,
    for instance because its table is missing, is logged and marked 'failed', and
    the others still run.  Each report's row count is taken from its written result.
    """
    star = warehouse.star()
    if star.fact is not None:
        star = R.with_shared_measures(star, work_path(spark, "measures"))
    statuses = []
    for name, report in R.REPORTS.items():
        path = f"{out_root.rstrip('/')}/{name}"
        try:
            report(star).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
            statuses.append((name, "ok", spark.read.parquet(path).count()))
        except Exception:
            logger.exception("report %s failed", name)
            statuses.append((name, "failed", None))
    return spark.createDataFrame(statuses, STATUS_SCHEMA)


# An example of a question asked in SQL: who buys what in each quarter, returns aside.
BUYERS_BY_QUARTER = """
SELECT d.Year, d.Quarter, p.Category, COUNT(DISTINCT f.CustomerID) AS Buyers, SUM(f.Quantity) AS Units
FROM FactSales f JOIN DimProduct p USING (ProductID) JOIN DimDate d USING (DateKey)
WHERE f.Quantity > 0
GROUP BY ALL
"""


def adhoc_sql(warehouse: Warehouse, text: str) -> DataFrame:
    """Answer a caller's SQL over the stored star (snake_case or PascalCase names)."""
    return warehouse.sql(text)
