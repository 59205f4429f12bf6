"""Conforming and validating the raw order and product extracts.

Raw extracts arrive as text: ``file_name``, ``line_no`` and one text column per
field (``order_id, product_id, customer_id, order_date, quantity, price`` for
orders; ``product_id, product_name, category, cost`` for products).  Everything
here is a column expression or a keyed aggregation, so conforming and
validation run as ordinary distributed scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import conform as C
from ..operators.joins import mark_keys

ORDER_SOURCE = "order_extract"
PRODUCT_SOURCE = "product_extract"
UNPARSEABLE = "unparseable"
MISSING = "missing"
DUPLICATE_KEY = "duplicate key"


def conform_orders(raw: DataFrame, keep: Sequence[str | Column] = ("file_name", "line_no")) -> DataFrame:
    """Typed order columns plus ``bad_fields``, the failing field names in column order.

    Fields are trimmed; empty text and missing-value tokens become null.  An
    unparseable field becomes null and is listed; a null order date is listed too.
    """
    rules = C.order_field_rules()
    return raw.select(
        *keep,
        *[typed.alias(name) for name, (typed, _) in rules.items()],
        C.bad_field_list(rules).alias("bad_fields"),
    )


def conform_products(raw: DataFrame, keep: Sequence[str | Column] = ("file_name", "line_no")) -> DataFrame:
    """Typed product columns (cost as decimal) plus ``bad_fields``."""
    rules = C.product_field_rules()
    return raw.select(
        *keep,
        *[typed.alias(name) for name, (typed, _) in rules.items()],
        C.bad_field_list(rules).alias("bad_fields"),
    )


def parse_order_dates(raw: DataFrame) -> DataFrame:
    """file_name, line_no and the order date parsed to a calendar date (null if not a real day)."""
    return raw.select("file_name", "line_no", C.parse_order_date("order_date").alias("order_date"))


def repeated_product_keys(
    raw_products: DataFrame, tokens: Sequence[str] = C.KEY_MISSING_TOKENS, key: str = "product_id"
) -> DataFrame:
    """Trimmed non-missing product keys on more than one line: ProductID, Count.

    Counted with a keyed aggregation (partial counts per task), so a key on a
    large share of lines costs no more than any other.
    """
    cleaned = raw_products.select(C.clean_text(key, tokens).alias("ProductID"))
    return (
        cleaned.where(F.col("ProductID").isNotNull())
        .groupBy("ProductID")
        .agg(F.count(F.lit(1)).alias("Count"))
        .where(F.col("Count") > 1)
    )


def _problem(field: str, raw_value: Column, condition: Column, problem: str) -> Column:
    return F.when(
        condition,
        F.struct(F.lit(field).alias("Field"), raw_value.alias("Value"), F.lit(problem).alias("Problem")),
    )


def _explode_problems(df: DataFrame, source: str, problems: list[Column]) -> DataFrame:
    return (
        df.select("file_name", "line_no", F.explode(F.array_compact(F.array(*problems))).alias("p"))
        .select(F.lit(source).alias("Source"), "file_name", "line_no", "p.Field", "p.Value", "p.Problem")
    )


def order_problems(raw_orders: DataFrame) -> DataFrame:
    """One row per bad order field: unparseable values and missing order dates."""
    rules = C.order_field_rules()
    problems = []
    for name in C.ORDER_FIELDS:
        typed, bad = rules[name]
        text = C.clean_text(name)
        if name == "order_date":
            problems.append(_problem(name, F.col(name), text.isNotNull() & typed.isNull(), UNPARSEABLE))
            problems.append(_problem(name, F.col(name), text.isNull(), MISSING))
        elif name in ("order_id", "quantity", "price"):
            problems.append(_problem(name, F.col(name), bad, UNPARSEABLE))
    return _explode_problems(raw_orders, ORDER_SOURCE, problems)


def product_problems(raw_products: DataFrame) -> DataFrame:
    """One row per bad product field: unparseable cost, missing id, and every line
    of a product id that occurs on more than one line."""
    rules = C.product_field_rules()
    _, cost_bad = rules["cost"]
    key = C.clean_text("product_id")
    dup_keys = (
        raw_products.select(key.alias("__key"))
        .where(F.col("__key").isNotNull())
        .groupBy("__key")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select("__key")
    )
    marked = mark_keys(raw_products.withColumn("__key", key), dup_keys, "__key", "__dup")
    problems = [
        _problem("product_id", F.col("product_id"), F.col("__key").isNull(), MISSING),
        _problem("product_id", F.col("product_id"), F.col("__dup"), DUPLICATE_KEY),
        _problem("cost", F.col("cost"), cost_bad, UNPARSEABLE),
    ]
    return _explode_problems(marked, PRODUCT_SOURCE, problems)


def extract_problems(raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Every problem in both extracts: Source, file_name, line_no, Field, Value, Problem."""
    return order_problems(raw_orders).unionByName(product_problems(raw_products))
