"""Append-only load of newly landed order files into a stored fact.

Each run loads the landing files (``source_file``) not loaded before, exactly
once, even when a run stops midway and is repeated:

* every attempt writes its fact and new dimension rows under a name of its own;
* the file ledger is written last and is the commit: it records the attempt, and
  readers and later runs see only recorded attempts, so what an interrupted run
  left behind never shows;
* fact ids continue after the largest committed id (gapless within a load);
* only days and customer ids not already stored are added to the dimensions;
* new files are found among the distinct file names first, so the landed
  lines are filtered against a small (size-checked, broadcast) set of names;
* the new lines are read once, for numbering; dimensions and ledger come from the stored rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators.joins import mark_keys
from ..operators.keys import number_rows
from ..plans.star import FACT_COLUMNS, dim_customer, dim_date_from_fact, fact_projection
from ..runtime import stored
from ..schema import DIM_CUSTOMER, DIM_DATE, FACT_SALES

LEDGER = StructType(
    [
        StructField("source_file", StringType()),
        StructField("lines", LongType()),
        StructField("last_id", LongType()),
        StructField("attempt", StringType()),
        StructField("load_id", LongType()),
    ]
)


class IncrementalFactLoad:
    """A stored fact with date and customer dimensions, fed file by file."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: StructType) -> DataFrame | None:
        full = StructType(schema.fields + [StructField("attempt", StringType())])
        try:
            df = self.spark.read.schema(full).parquet(self._path(name))
        except AnalysisException:
            return None
        return df

    def _write(self, df: DataFrame, name: str, attempt: str) -> None:
        df.write.parquet(f"{self._path(name)}/attempt={attempt}")

    def ledger(self) -> DataFrame | None:
        fields = [f for f in LEDGER.fields if f.name != "attempt"]
        return self._read("loaded_files", StructType(fields))

    def committed(self) -> tuple[int, int]:
        """(last committed load number, largest committed fact id); (0, 0) when empty."""
        ledger = self.ledger()
        if ledger is None:
            return 0, 0
        row = ledger.agg(F.max("load_id").alias("l"), F.max("last_id").alias("i")).first()
        return int(row["l"] or 0), int(row["i"] or 0)

    def _table(self, name: str, schema: StructType) -> DataFrame | None:
        """The rows of committed attempts."""
        df, ledger = self._read(name, schema), self.ledger()
        if df is None or ledger is None:
            return None
        return df.join(ledger.select("attempt").distinct(), "attempt", "left_semi")

    def fact(self) -> DataFrame:
        """The committed fact rows (ids unique, 1..N over all committed loads)."""
        df = self._table("fact_sales", FACT_SALES)
        if df is None:
            return self.spark.createDataFrame([], FACT_SALES)
        return df.select(*[f.name for f in FACT_SALES.fields])

    def dimension(self, name: str) -> DataFrame:
        schema = {"dim_date": DIM_DATE, "dim_customer": DIM_CUSTOMER}[name]
        df = self._table(name, schema)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.select(*[f.name for f in schema.fields])

    def load(self, landed_lines: DataFrame) -> int | None:
        """Load the landed lines of files not loaded before; return the load number,
        or None when there was nothing new."""
        last_load, last_id = self.committed()
        ledger = self.ledger()
        new_files = landed_lines.select("source_file").distinct()
        if ledger is not None:
            done = ledger.select("source_file")
            new_files = new_files.join(done, "source_file", "left_anti")
        new_files = stored(self.spark, new_files, "new-files")
        if new_files.isEmpty():
            return None
        new_lines = mark_keys(landed_lines, new_files, "source_file", "__new").where("__new").drop("__new")
        load_id, attempt = last_load + 1, uuid.uuid4().hex

        numbered = number_rows(fact_projection(new_lines, keep=("source_file",)), (), start=last_id + 1)
        self._write(numbered.select("id", *FACT_COLUMNS), "fact_sales", attempt)
        fact = self.spark.read.schema(FACT_SALES).parquet(f"{self._path('fact_sales')}/attempt={attempt}")

        new_days = dim_date_from_fact(fact)
        known_days = self._table("dim_date", DIM_DATE)
        if known_days is not None:
            new_days = new_days.join(known_days.select("date_key"), "date_key", "left_anti")
        self._write(new_days, "dim_date", attempt)

        new_customers = dim_customer(fact)
        known_customers = self._table("dim_customer", DIM_CUSTOMER)
        if known_customers is not None:
            k = known_customers.select(F.col("customer_id").alias("__known"))
            new_customers = new_customers.join(
                k, new_customers["customer_id"].eqNullSafe(k["__known"]), "left_anti"
            )
        self._write(new_customers, "dim_customer", attempt)

        files = numbered.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
        max_id = fact.agg(F.max("id")).first()[0]
        ids = {"last_id": F.lit(max_id).cast("long"), "load_id": F.lit(load_id).cast("long")}
        self._write(files.withColumns(ids), "loaded_files", attempt)
        return load_id
