"""Schemas and names of the input tables and the star schema."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from .functions.money import MONEY

REVENUE = DecimalType(38, 4)

FACT_SALES = StructType(
    [
        StructField("id", LongType()),
        StructField("order_id", LongType()),
        StructField("product_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("date_key", StringType()),
        StructField("quantity", LongType()),
        StructField("price", MONEY),
        StructField("revenue", REVENUE),
    ]
)

DIM_PRODUCT = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("cost", MONEY),
    ]
)

DIM_DATE = StructType(
    [
        StructField("date_key", StringType()),
        StructField("full_date", DateType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("month_name", StringType()),
        StructField("quarter", IntegerType()),
    ]
)

DIM_CUSTOMER = StructType([StructField("customer_id", StringType())])

STAR_SCHEMAS = {
    "fact_sales": FACT_SALES,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
}

# Star tables in the order a load writes them: dimensions first, fact last.
WRITE_ORDER = ("dim_product", "dim_customer", "dim_date", "fact_sales")

# PascalCase spellings under which reports and ad hoc SQL may also name the
# star tables and their columns.
PASCAL_TABLES = {
    "fact_sales": "FactSales",
    "dim_product": "DimProduct",
    "dim_date": "DimDate",
    "dim_customer": "DimCustomer",
}
PASCAL_COLUMNS = {
    "id": "ID",
    "order_id": "OrderID",
    "product_id": "ProductID",
    "customer_id": "CustomerID",
    "date_key": "DateKey",
    "sales_month": "SalesMonth",
    "quantity": "Quantity",
    "price": "Price",
    "revenue": "Revenue",
    "product_name": "ProductName",
    "category": "Category",
    "cost": "Cost",
    "full_date": "FullDate",
    "year": "Year",
    "month": "Month",
    "day": "Day",
    "month_name": "MonthName",
    "quarter": "Quarter",
}

# Header names of the CSV extracts and the column each one feeds.
ORDER_CSV_COLUMNS = ("OrderID", "ProductID", "CustomerID", "OrderDate", "Quantity", "Price")
PRODUCT_CSV_COLUMNS = ("ProductID", "ProductName", "Category", "Cost")
ORDER_CSV_TO_FIELD = dict(
    zip(ORDER_CSV_COLUMNS, ("order_id", "product_id", "customer_id", "order_date", "quantity", "price"))
)
PRODUCT_CSV_TO_FIELD = dict(zip(PRODUCT_CSV_COLUMNS, ("product_id", "product_name", "category", "cost")))

CONFORMED_ORDERS = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("order_id", LongType()),
        StructField("product_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("order_date", DateType()),
        StructField("quantity", LongType()),
        StructField("price", MONEY),
        StructField("bad_fields", ArrayType(StringType())),
    ]
)
