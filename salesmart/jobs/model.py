"""Jobs that shape landed order lines and the product list into the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.money import exact_out
from ..operators.keys import number_rows
from ..plans import star as S
from ..runtime import work_path
from ..sources import tables
from ..sources.warehouse import Warehouse
from .sqltext import LINES_CTE


def fact_out(fact: DataFrame, with_id: bool = False) -> DataFrame:
    """Present fact rows with money as doubles (price exact, revenue unrounded)."""
    cols = (["id"] if with_id else []) + [
        "order_id",
        "product_id",
        "customer_id",
        "date_key",
        "quantity",
        exact_out("price").alias("price"),
        exact_out("revenue").alias("revenue"),
    ]
    return fact.select(*cols)


def derive_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its revenue = quantity × price, exact and unrounded."""
    lines = tables.order_lines(spark, tables_dir)
    return S.with_revenue(lines).withColumn("revenue", exact_out("revenue"))


DERIVE_REVENUE_SQL = f"""
WITH {LINES_CTE}
SELECT order_id, product_id, customer_id, order_date, quantity, price, received_at, source_file,
       CAST(revenue AS DOUBLE) AS revenue
FROM lines
"""


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension: the product list renamed, unsold products kept."""
    return S.dim_product(tables.product_catalog(spark, tables_dir)).withColumn("cost", exact_out("cost"))


DIM_PRODUCT_SQL = """
SELECT product_id, product_name, category, cost FROM product_catalog
"""


def fact_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines shaped into the seven business columns of the fact; no row dropped."""
    return fact_out(S.fact_projection(tables.order_lines(spark, tables_dir)))


FACT_PROJECTION_SQL = f"""
WITH {LINES_CTE}
SELECT order_id, product_id, customer_id, strftime(day, '%Y-%m-%d') AS date_key,
       quantity, price, CAST(revenue AS DOUBLE) AS revenue
FROM lines
"""


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension: distinct customer ids of the lines, null as one row."""
    return S.dim_customer(tables.order_lines(spark, tables_dir))


DIM_CUSTOMER_SQL = """
SELECT DISTINCT customer_id FROM order_lines
"""


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date dimension: one row per day that has an order, with calendar attributes."""
    return S.dim_date(tables.order_lines(spark, tables_dir))


DIM_DATE_SQL = f"""
WITH {LINES_CTE}
SELECT DISTINCT strftime(day, '%Y-%m-%d') AS date_key, day AS full_date,
       CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(day(day) AS INTEGER) AS day, monthname(day) AS month_name,
       CAST(quarter(day) AS INTEGER) AS quarter
FROM lines
"""


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows numbered 1..N without gaps in ascending business-column order."""
    fact = S.fact_projection(tables.order_lines(spark, tables_dir))
    return fact_out(number_rows(fact, S.FACT_ORDER), with_id=True)


SURROGATE_KEY_SQL = f"""
WITH {LINES_CTE},
fact AS (
    SELECT order_id, product_id, customer_id, strftime(day, '%Y-%m-%d') AS date_key,
           quantity, price, CAST(revenue AS DOUBLE) AS revenue
    FROM lines
)
SELECT row_number() OVER (ORDER BY order_id NULLS FIRST, product_id NULLS FIRST,
                                   customer_id NULLS FIRST, date_key NULLS FIRST,
                                   quantity NULLS FIRST, price NULLS FIRST) AS id,
       *
FROM fact
"""


def sample_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three fact rows with the smallest surrogate ids.

    Ids follow the ascending business-column order, so the first three are the
    three smallest rows: a top-3 (no full sort, no numbering pass) gives them.
    """
    fact = S.fact_projection(tables.order_lines(spark, tables_dir))
    keys = [F.col(c).asc_nulls_first() for c in S.FACT_ORDER]
    first = fact.orderBy(*keys).limit(3)
    numbered = first.withColumn("id", F.row_number().over(Window.orderBy(*keys)).cast("long"))
    return fact_out(numbered, with_id=True).orderBy("id")


SAMPLE_SALES_SQL = f"""
SELECT * FROM ({SURROGATE_KEY_SQL}) WHERE id <= 3 ORDER BY id
"""


def stored_star(spark: SparkSession, tables_dir: str) -> Warehouse:
    """Build the star (fact ids included) from the landed tables and store its four tables."""
    warehouse = Warehouse(spark, work_path(spark, "warehouse"))
    lines, products = tables.order_lines(spark, tables_dir), tables.product_catalog(spark, tables_dir)
    warehouse.write_star(S.build_star(lines, products, with_ids=True))
    return warehouse


def build_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the four star tables; return their row counts as read back."""
    return table_counts(stored_star(spark, tables_dir).star().tables())


def table_counts(named: dict[str, DataFrame]) -> DataFrame:
    """One row per table: TableName and RowCount (each count a distributed aggregate)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("RowCount")).select(F.lit(name).alias("TableName"), "RowCount")
        for name, df in named.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


BUILD_STAR_SQL = f"""
WITH {LINES_CTE}
SELECT 'fact_sales' AS TableName, COUNT(*) AS RowCount FROM order_lines
UNION ALL SELECT 'dim_product', COUNT(*) FROM product_catalog
UNION ALL SELECT 'dim_date', COUNT(DISTINCT day) FROM lines
UNION ALL SELECT 'dim_customer', (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id FROM order_lines))
"""


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the star, then count both inputs and the four tables as stored."""
    return audit(spark, tables_dir, stored_star(spark, tables_dir))


def audit(spark: SparkSession, tables_dir: str, warehouse: Warehouse) -> DataFrame:
    """Row counts of the landed inputs beside those of the stored star, so that a bad load shows."""
    inputs = {
        "order_lines": tables.order_lines(spark, tables_dir),
        "product_catalog": tables.product_catalog(spark, tables_dir),
    }
    return table_counts(inputs | warehouse.star().tables())


LOAD_AUDIT_SQL = f"""
WITH {LINES_CTE}
SELECT 'order_lines' AS TableName, COUNT(*) AS RowCount FROM order_lines
UNION ALL SELECT 'product_catalog', COUNT(*) FROM product_catalog
UNION ALL SELECT 'fact_sales', COUNT(*) FROM order_lines
UNION ALL SELECT 'dim_product', COUNT(*) FROM product_catalog
UNION ALL SELECT 'dim_date', COUNT(DISTINCT day) FROM lines
UNION ALL SELECT 'dim_customer', (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id FROM order_lines))
"""
