"""Headed CSV extract files read into text columns by header name.

Spark's CSV reader takes the column order from one file and binds every other
file by position, so files that list their columns in another order would be
silently mixed up.  Here each file's own header is read first (one distributed
pass over the text, keeping the first line of each file), files are grouped by
header, and each group is read with the schema its header names.  Every field
is kept as text; an empty field is null.  A missing path or a required column
absent from a file's header is an error.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..schema import ORDER_CSV_COLUMNS, PRODUCT_CSV_COLUMNS


class ExtractError(ValueError):
    """A CSV extract cannot be read as required."""


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def file_headers(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per file: its path (a URI, percent-encoded) and its first line.

    The first line of a file is the first record of the split that starts at
    byte 0; the row position within a task orders the records of that split.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(_as_list(paths))
    located = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("pos"),
        "value",
    )
    return located.where(F.col("start") == 0).groupBy("path").agg(F.min_by("value", "pos").alias("header"))


def empty_file(spark: SparkSession, paths: Sequence[str]) -> str | None:
    """A file without any byte under the paths, if there is one; Spark's readers skip such files.

    Names that start with '_' or '.' are not data.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    for pattern in map(path, paths):
        files = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
        for found in files.globStatus(pattern) or []:
            listed = files.listFiles(found.getPath(), True)
            while listed.hasNext():
                status = listed.next()
                if status.getLen() == 0 and status.getPath().getName()[0] not in "_.":
                    return status.getPath().toString()
    return None


def _parse_header(line: str) -> list[str]:
    return next(csv.reader([line]))


def read_csv_extract(
    spark: SparkSession,
    paths: str | Sequence[str],
    required: Sequence[str],
    multiline: bool = False,
    with_file: bool = False,
) -> DataFrame:
    """Read headed CSV files; return the ``required`` columns (text) by header name.

    ``multiline`` allows quoted fields spanning lines (files are then read whole,
    not split).  With ``with_file`` a ``file_name`` column holds each row's file.
    """
    headers = file_headers(spark, paths)
    empty = empty_file(spark, _as_list(paths))
    if empty:
        raise ExtractError(f"{empty} is empty; a header is required")
    groups = headers.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
    if not groups:
        raise ExtractError(f"no CSV files found under {paths!r}")
    parts = []
    for group in groups:
        names = _parse_header(group["header"])
        missing = [c for c in required if c not in names]
        if missing:
            raise ExtractError(f"required columns {missing} missing in {sorted(group['paths'])[:3]}")
        schema = StructType([StructField(n if n else f"_c{i}", StringType()) for i, n in enumerate(names)])
        df = (
            spark.read.schema(schema)
            .option("header", "true")
            .option("enforceSchema", "false")
            .option("escape", '"')
            .option("multiLine", "true" if multiline else "false")
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv([unquote(p) for p in group["paths"]])
        )
        cols = [F.col(c) for c in required]
        if with_file:
            cols.append(F.col("_metadata.file_path").alias("file_name"))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_orders_csv(spark: SparkSession, paths: str | Sequence[str], **options) -> DataFrame:
    """Orders extract files: OrderID, ProductID, CustomerID, OrderDate, Quantity, Price as text."""
    return read_csv_extract(spark, paths, ORDER_CSV_COLUMNS, **options)


def read_products_csv(spark: SparkSession, paths: str | Sequence[str], **options) -> DataFrame:
    """Products extract files: ProductID, ProductName, Category, Cost as text."""
    return read_csv_extract(spark, paths, PRODUCT_CSV_COLUMNS, **options)
