"""Jobs over the raw extracts: conforming, date parsing, validation and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import conform as C
from ..functions.money import MONEY
from ..plans import extracts as X
from ..plans import quarantine
from ..runtime import work_path
from ..sources import tables


def _sql_clean(col: str, tokens=C.MISSING_TOKENS) -> str:
    token_list = ", ".join("'" + t + "'" for t in tokens)
    return f"(CASE WHEN trim({col}) = '' OR trim({col}) IN ({token_list}) THEN NULL ELSE trim({col}) END)"


def _sql_order_fields() -> dict[str, tuple[str, str]]:
    """DuckDB (typed, is-bad) expressions per order field, mirroring the Spark rules."""
    oid, pid, cid = _sql_clean("order_id"), _sql_clean("product_id"), _sql_clean("customer_id")
    day, qty, price = _sql_clean("order_date"), _sql_clean("quantity"), _sql_clean("price")
    oid_t = f"(CASE WHEN regexp_matches({oid}, '{C.INTEGER_TEXT}') THEN TRY_CAST({oid} AS BIGINT) END)"
    qty_d = f"(CASE WHEN regexp_matches({qty}, '{C.WHOLE_DECIMAL_TEXT}') THEN TRY_CAST({qty} AS DECIMAL(38,18)) END)"
    qty_t = f"(CASE WHEN {qty_d} = floor({qty_d}) THEN TRY_CAST({qty_d} AS BIGINT) END)"
    price_t = f"(CASE WHEN regexp_matches({price}, '{C.PLAIN_DECIMAL_TEXT}') THEN TRY_CAST({price} AS DECIMAL(18,4)) END)"
    day_t = (
        f"(CASE WHEN regexp_matches({day}, '{C.ISO_DAY_TEXT}') "
        f"THEN TRY_CAST(regexp_extract({day}, '{C.ISO_DAY_TEXT}', 1) AS DATE) END)"
    )
    return {
        "order_id": (oid_t, f"({oid} IS NOT NULL AND {oid_t} IS NULL)"),
        "product_id": (pid, "FALSE"),
        "customer_id": (cid, "FALSE"),
        "order_date": (day_t, f"({day_t} IS NULL)"),
        "quantity": (qty_t, f"({qty} IS NOT NULL AND {qty_t} IS NULL)"),
        "price": (price_t, f"({price} IS NOT NULL AND {price_t} IS NULL)"),
    }


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw orders extract as typed columns, with failing fields listed per line."""
    return X.conform_orders(tables.order_extract(spark, tables_dir))


def _conform_types_sql() -> str:
    fields = _sql_order_fields()
    typed = ",\n       ".join(f"{expr} AS {name}" for name, (expr, _) in fields.items())
    flags = ", ".join(f"CASE WHEN {bad} THEN '{name}' END" for name, (_, bad) in fields.items())
    return f"""
SELECT file_name, line_no,
       {typed},
       list_filter([{flags}], lambda x: x IS NOT NULL) AS bad_fields
FROM order_extract
"""


CONFORM_TYPES_SQL = _conform_types_sql()


def parse_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order date text of every raw order line parsed to a date (null if not a real day)."""
    return X.parse_order_dates(tables.order_extract(spark, tables_dir))


PARSE_ORDER_DATE_SQL = f"""
SELECT file_name, line_no, {_sql_order_fields()["order_date"][0]} AS order_date FROM order_extract
"""


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product keys on more than one line of the products extract (no row: the key is clean)."""
    return X.repeated_product_keys(tables.product_extract(spark, tables_dir))


PRIMARY_KEY_CHECK_SQL = f"""
SELECT k AS ProductID, COUNT(*) AS Count
FROM (SELECT {_sql_clean("product_id", C.KEY_MISSING_TOKENS)} AS k FROM product_extract)
WHERE k IS NOT NULL GROUP BY k HAVING COUNT(*) > 1
"""


def extract_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bad field and repeated product key in both raw extracts."""
    return X.extract_problems(tables.order_extract(spark, tables_dir), tables.product_extract(spark, tables_dir))


def _extract_validation_sql() -> str:
    f = _sql_order_fields()
    order_parts = []
    for name in ("order_id", "quantity", "price"):
        order_parts.append(
            f"SELECT 'order_extract' AS Source, file_name, line_no, '{name}' AS Field, {name} AS Value, "
            f"'unparseable' AS Problem FROM order_extract WHERE {f[name][1]}"
        )
    day_clean = _sql_clean("order_date")
    order_parts.append(
        "SELECT 'order_extract', file_name, line_no, 'order_date', order_date, 'unparseable' FROM order_extract "
        f"WHERE {day_clean} IS NOT NULL AND {f['order_date'][0]} IS NULL"
    )
    order_parts.append(
        "SELECT 'order_extract', file_name, line_no, 'order_date', order_date, 'missing' FROM order_extract "
        f"WHERE {day_clean} IS NULL"
    )
    key = _sql_clean("product_id")
    cost = _sql_clean("cost")
    cost_t = f"(CASE WHEN regexp_matches({cost}, '{C.PLAIN_DECIMAL_TEXT}') THEN TRY_CAST({cost} AS DECIMAL(18,4)) END)"
    product_parts = [
        "SELECT 'product_extract', file_name, line_no, 'product_id', product_id, 'missing' FROM product_extract "
        f"WHERE {key} IS NULL",
        "SELECT 'product_extract', file_name, line_no, 'product_id', product_id, 'duplicate key' FROM product_extract "
        f"WHERE {key} IN (SELECT k FROM (SELECT {key} AS k FROM product_extract) WHERE k IS NOT NULL "
        "GROUP BY k HAVING COUNT(*) > 1)",
        "SELECT 'product_extract', file_name, line_no, 'cost', cost, 'unparseable' FROM product_extract "
        f"WHERE {cost} IS NOT NULL AND {cost_t} IS NULL",
    ]
    return "\nUNION ALL\n".join(order_parts + product_parts)


EXTRACT_VALIDATION_SQL = _extract_validation_sql()


def quarantine_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the good lines of both raw extracts, set bad ones aside with their reasons, and return the stored fact."""
    loaded = quarantine.load(
        spark, tables.order_extract(spark, tables_dir), tables.product_extract(spark, tables_dir), work_path(spark, "quarantine")
    )
    fact = loaded.read("fact_sales")
    return fact.withColumn("revenue", F.col("revenue").cast(MONEY))


QUARANTINE_LOAD_SQL = f"""
SELECT file_name, line_no, order_id, product_id, customer_id, strftime(order_date, '%Y-%m-%d') AS date_key, quantity, price,
       CAST(quantity * price AS DECIMAL(18,4)) AS revenue
FROM ({CONFORM_TYPES_SQL}) WHERE len(bad_fields) = 0
"""
