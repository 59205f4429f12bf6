"""Jobs that store the star built from the landed tables and read it back.

Each run stores into a fresh folder under the session's checkpoint folder
(shared storage on a cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import workflows as P
from ..plans import star as S
from ..runtime import work_path
from ..sources import tables
from ..sources.warehouse import Warehouse
from . import reports as report_jobs
from .model import SURROGATE_KEY_SQL as NUMBERED_FACT_SQL
from .model import fact_out, stored_star
from .sqltext import LINES_CTE


def _landed_star(spark: SparkSession, tables_dir: str, with_ids: bool) -> S.Star:
    return S.build_star(
        tables.order_lines(spark, tables_dir), tables.product_catalog(spark, tables_dir), with_ids=with_ids
    )


def write_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the product, customer and date dimensions (replacing earlier contents) and
    count each as read back."""
    warehouse = Warehouse(spark, work_path(spark, "warehouse"))
    dims = ("dim_product", "dim_customer", "dim_date")
    warehouse.write_star(_landed_star(spark, tables_dir, with_ids=False), dims)
    return P.table_counts(spark, warehouse, dims)


WRITE_DIMENSIONS_SQL = f"""
WITH {LINES_CTE}
SELECT 'dim_product' AS TableName, COUNT(*) AS RowCount FROM product_catalog
UNION ALL SELECT 'dim_customer', (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id FROM order_lines))
UNION ALL SELECT 'dim_date', COUNT(DISTINCT day) FROM lines
"""


def write_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the numbered fact rows (replacing earlier contents) and return them as read back."""
    warehouse = Warehouse(spark, work_path(spark, "warehouse"))
    warehouse.write_star(_landed_star(spark, tables_dir, with_ids=True), ("fact_sales",))
    return fact_out(warehouse.read("fact_sales"), with_id=True)


WRITE_FACT_SQL = NUMBERED_FACT_SQL


def scan_warehouse_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the product dimension and read the stored table back with its schema."""
    warehouse = Warehouse(spark, work_path(spark, "warehouse"))
    warehouse.write("dim_product", S.dim_product(tables.product_catalog(spark, tables_dir)))
    stored = warehouse.read("dim_product")
    return stored.withColumn("cost", stored["cost"].cast("double"))


SCAN_WAREHOUSE_TABLE_SQL = """
SELECT product_id, product_name, category, cost FROM product_catalog
"""


def reset_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star, reset the warehouse to empty typed tables, and count each table."""
    warehouse = stored_star(spark, tables_dir)
    warehouse.reset()
    return P.table_counts(spark, warehouse)


RESET_WAREHOUSE_SQL = """
SELECT * FROM (VALUES ('dim_product', 0), ('dim_customer', 0), ('dim_date', 0), ('fact_sales', 0))
    AS t(TableName, RowCount)
"""


def report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star, then run and write all eight standard reports; a status per report."""
    warehouse = stored_star(spark, tables_dir)
    return P.report_suite(spark, warehouse, work_path(spark, "reports"))


REPORT_SQL = {name: getattr(report_jobs, name.upper() + "_SQL") for name in P.R.REPORT_NAMES}


def _report_suite_sql() -> str:
    parts = [
        f"SELECT '{name}' AS Report, 'ok' AS Status, (SELECT COUNT(*) FROM ({sql})) AS RowCount"
        for name, sql in REPORT_SQL.items()
    ]
    return "\nUNION ALL\n".join(parts)


REPORT_SUITE_SQL = _report_suite_sql()


def adhoc_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star, then answer the flagship question written as PascalCase ad hoc SQL."""
    warehouse = stored_star(spark, tables_dir)
    return P.adhoc_sql(warehouse, P.BUYERS_BY_QUARTER)


ADHOC_SQL_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS Year, CAST(quarter(order_date) AS INTEGER) AS Quarter, category AS Category,
       COUNT(DISTINCT customer_id) AS Buyers, CAST(SUM(quantity) AS BIGINT) AS Units
FROM order_lines JOIN product_catalog USING (product_id)
WHERE quantity > 0 GROUP BY ALL
"""

