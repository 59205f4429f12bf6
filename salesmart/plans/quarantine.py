"""Loading dirty extracts: good lines go into the star, bad ones aside with their reasons.

Each extract is conformed once and staged; good and bad lines are then read from the
staged rows, so together they are exactly the lines read.  The star tables and the two
quarantine tables are published together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ..functions import conform as C
from ..operators.joins import mark_keys
from ..runtime import stored
from ..schema import DIM_PRODUCT, FACT_SALES
from ..sources.warehouse import Warehouse
from . import extracts as X
from .star import dim_customer, dim_date_from_fact, fact_projection

SOURCE = [StructField("file_name", StringType()), StructField("line_no", LongType())]


def _set_aside(fields: tuple[str, ...]) -> StructType:
    return StructType([*SOURCE, *(StructField(f, StringType()) for f in fields), StructField("reasons", ArrayType(StringType()))])


# Fact rows carry the file and line they came from in place of a number.
SCHEMAS = {
    "fact_sales": StructType(SOURCE + [f for f in FACT_SALES.fields if f.name != "id"]),
    "dim_product": StructType(SOURCE + DIM_PRODUCT.fields),
    "quarantined_orders": _set_aside(C.ORDER_FIELDS),
    "quarantined_products": _set_aside(C.PRODUCT_FIELDS),
}


def _staged(spark: SparkSession, raw: DataFrame, conform, fields: tuple[str, ...]) -> DataFrame:
    """The extract's lines conformed, with their original text as ``raw_`` columns, read once and stored."""
    text = [F.col(f).alias(f"raw_{f}") for f in fields]
    return stored(spark, conform(raw, keep=("file_name", "line_no", *text)), "staged")


def _quarantined(bad: DataFrame, fields: tuple[str, ...], reasons: Column) -> DataFrame:
    return bad.select("file_name", "line_no", *[F.col(f"raw_{f}").alias(f) for f in fields], reasons.alias("reasons"))


def load(spark: SparkSession, orders: DataFrame, products: DataFrame, root: str) -> Warehouse:
    """Store the good lines of both raw extracts as a star and the bad ones as quarantine tables.

    An order line is bad if a field doesn't convert or it has no order date.  A product line is
    bad if its cost doesn't convert, it has no key, or its key is on another line too (then all of them are
    set aside, since none is known to be right).  A good order line stays even if its product was set aside.
    Each quarantined line keeps its original text and its reasons, such as 'price unparseable'.
    """
    orders = _staged(spark, orders, X.conform_orders, C.ORDER_FIELDS)
    no_day = C.clean_text("raw_order_date").isNull()
    why = F.transform(
        "bad_fields", lambda f: F.concat_ws(" ", f, F.when((f == "order_date") & no_day, X.MISSING).otherwise(X.UNPARSEABLE))
    )
    good = orders.where(F.size("bad_fields") == 0)
    lines = fact_projection(good, keep=("file_name", "line_no"))

    products = _staged(spark, products, X.conform_products, C.PRODUCT_FIELDS)
    repeated = products.where("product_id IS NOT NULL").groupBy("product_id").count().where("count > 1")
    products = mark_keys(products, repeated, "product_id", "repeated")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("product_id").isNull(), f"product_id {X.MISSING}"),
            F.when(F.col("repeated"), f"product_id {X.DUPLICATE_KEY}"),
            F.when(F.array_contains("bad_fields", "cost"), f"cost {X.UNPARSEABLE}"),
        )
    )
    products = products.withColumn("reasons", reasons)

    warehouse = Warehouse(spark, root, SCHEMAS)
    warehouse.write_tables(
        {
            "dim_product": products.where(F.size("reasons") == 0),
            "dim_customer": dim_customer(lines),
            "dim_date": dim_date_from_fact(lines),
            "fact_sales": lines,
            "quarantined_orders": _quarantined(orders.where(F.size("bad_fields") > 0), C.ORDER_FIELDS, why),
            "quarantined_products": _quarantined(products.where(F.size("reasons") > 0), C.PRODUCT_FIELDS, F.col("reasons")),
        }
    )
    return warehouse
