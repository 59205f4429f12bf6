"""The stored star: four Parquet tables under one root folder.

A write puts whole tables into a folder of its own and then publishes them by a new
manifest, a small file that names each table's folder.  Readers follow the newest
manifest, so a failed write changes nothing and the four tables always belong
together.  Views register each table under its snake_case name and under a
PascalCase name whose columns are PascalCase too, so SQL written either way runs
unchanged.

The fact is stored in one folder per calendar month.  A question about a period reads
only its months: give the days to :meth:`Warehouse.read`, or filter the views' ``sales_month``.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..plans.star import Star
from ..schema import PASCAL_COLUMNS, PASCAL_TABLES, STAR_SCHEMAS, WRITE_ORDER


FACT = "fact_sales"
MONTH = "sales_month"  # the month of date_key, as yyyy-MM


class EmptyWarehouse(RuntimeError):
    """The warehouse holds no star tables."""


class Warehouse:
    """A folder holding ``fact_sales``, ``dim_product``, ``dim_date`` and ``dim_customer``.

    ``schemas`` replaces the declared columns of these tables or adds further ones.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = STAR_SCHEMAS | (schemas or {})

    def _files(self):
        """The Hadoop file system of the root, and its class of paths."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        return path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _manifests(self) -> list[str]:
        files, path = self._files()
        folder = path(f"{self.root}/manifests")
        names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
        return sorted(name for name in names if name.endswith(".json"))

    def current(self) -> dict[str, str]:
        """Folder of each published table, by table name."""
        manifests = self._manifests()
        if not manifests:
            return {}
        files, path = self._files()
        stream = files.open(path(f"{self.root}/manifests/{manifests[-1]}"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish(self, written: dict[str, str]) -> None:
        """Make staged tables current, in one step: the rename of a complete manifest."""
        files, path = self._files()
        manifests = self._manifests()
        number = int(manifests[-1].removesuffix(".json")) + 1 if manifests else 1
        draft = path(f"{self.root}/manifests/{uuid.uuid4().hex}.draft")
        stream = files.create(draft)
        try:
            stream.write(bytearray(json.dumps(self.current() | written).encode()))
        finally:
            stream.close()
        if not files.rename(draft, path(f"{self.root}/manifests/{number:012d}.json")):
            raise RuntimeError(f"another write to {self.root} was published meanwhile")

    def path(self, table: str) -> str:
        return self.current()[table]

    def write_tables(self, tables: dict[str, DataFrame]) -> None:
        """Replace the contents of the given tables together, or of none if a write fails."""
        self.publish(self.stage(tables))

    def stage(self, tables: dict[str, DataFrame], partition_by: str | None = None) -> dict[str, str]:
        """Write tables that nobody sees before :meth:`publish`; returns their folders.

        Tables with a declared schema take its columns; others are stored as they are, in one
        folder per value of ``partition_by`` if given.
        """
        folder, written = f"{self.root}/tables/{uuid.uuid4().hex}", {}
        for number, (table, df) in enumerate(tables.items()):
            written[table] = f"{folder}/{table if table in self.schemas else number}"
            if table in self.schemas:
                df = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schemas[table].fields])
            if table == FACT:
                # Few files per month, whatever the input's partitions; a month with many rows still spreads over tasks.
                df = df.withColumn(MONTH, F.substring("date_key", 1, 7)).hint("rebalance", MONTH)
                df.write.option("compression", "zstd").partitionBy(MONTH).parquet(written[table])
            elif partition_by:
                df.write.partitionBy(partition_by).parquet(written[table])
            else:
                df.write.parquet(written[table])
        return written

    def read_parts(self, folders: list[str], part: str, schema: StructType) -> DataFrame:
        """The rows of one partition, such as ``set_id=7``, of several staged tables; a table may lack it."""
        files, path = self._files()
        present = []
        for folder in folders:
            names = [status.getPath().getName() for status in files.listStatus(path(folder))]
            if any(name.endswith(".parquet") for name in names):
                raise ValueError(f"{folder} is not partitioned: it was stored by an earlier version and must be loaded anew")
            present += [f"{folder}/{part}"] if part in names else []
        return self.spark.read.schema(schema).parquet(*present) if present else self.spark.createDataFrame([], schema)

    def write(self, table: str, df: DataFrame) -> None:
        """Replace a table's contents with ``df`` (columns in the declared order)."""
        self.write_tables({table: df})

    def write_star(self, star: Star, tables: tuple[str, ...] = WRITE_ORDER) -> None:
        """Write star tables in load order: dimensions first, the fact last."""
        named = star.tables()
        self.write_tables({table: named[table] for table in tables})

    def reset(self) -> None:
        """Replace all four tables with empty typed tables, so a rerun never accumulates rows."""
        self.write_tables({table: self.spark.createDataFrame([], STAR_SCHEMAS[table]) for table in WRITE_ORDER})

    def read(self, table: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
        """Read a stored table with its declared schema.

        Days (yyyy-MM-dd, both included) keep only the fact rows of that period and read only its months.
        """
        rows = self._stored(table)
        if table != FACT:
            return rows
        if first_day:
            rows = rows.where((F.col(MONTH) >= first_day[:7]) & (F.col("date_key") >= first_day))
        if last_day:
            rows = rows.where((F.col(MONTH) <= last_day[:7]) & (F.col("date_key") <= last_day))
        return rows.drop(MONTH)

    def _stored(self, table: str) -> DataFrame:
        schema = StructType(list(self.schemas[table].fields))
        return self.spark.read.schema(schema.add(MONTH, StringType()) if table == FACT else schema).parquet(self.path(table))

    def tables(self) -> list[str]:
        """Names of the star tables present in the warehouse."""
        current = self.current()
        return [t for t in STAR_SCHEMAS if t in current]

    def star(self, first_day: str | None = None, last_day: str | None = None) -> Star:
        """The stored star, with the fact rows of a period if days are given; a missing table is None.

        Reports join the stored date dimension.
        """
        present = self.tables()
        if not present:
            raise EmptyWarehouse(f"no star tables under {self.root}")
        fact, product, date, customer = (
            self.read(t, first_day, last_day) if t in present else None for t in (FACT, "dim_product", "dim_date", "dim_customer")
        )
        return Star(fact=fact, dim_product=product, dim_date=date, dim_customer=customer, dates_from_fact=False)

    def register_views(self) -> list[str]:
        """Register every present table as a temp view under both spellings."""
        names = []
        for table in self.tables():
            df = self._stored(table)
            df.createOrReplaceTempView(table)
            pascal = df.select(*[F.col(c).alias(PASCAL_COLUMNS.get(c, c)) for c in df.columns])
            pascal.createOrReplaceTempView(PASCAL_TABLES[table])
            names += [table, PASCAL_TABLES[table]]
        return names

    def sql(self, text: str) -> DataFrame:
        """Answer a caller's SQL over the stored star (snake_case or PascalCase names)."""
        if not self.register_views():
            raise EmptyWarehouse(f"no star tables under {self.root}")
        return self.spark.sql(text)
