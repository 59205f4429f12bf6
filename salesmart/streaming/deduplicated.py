"""A stored sales table kept free of lines that landed twice while order files stream in.

Each line is compared with those seen before in keyed streaming state.  A copy lands at the time of
its original, so the state only holds lines that landed within ``keep`` of the newest one and
stays bounded on an endless stream.  The checkpoint holds state and progress, and the stored table's own log
names the files of finished batches, so a job that stops and resumes neither loses nor repeats lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .reports import order_line_stream

LANDED_AT = "received_at"


def deduplicated_sales(
    spark: SparkSession,
    landing_dir: str,
    lines_schema: StructType,
    checkpoint: str,
    out_path: str,
    keep: str = "7 days",
    files_per_batch: int | None = None,
    every: str | None = None,
):
    """Append newly landed order lines to ``out_path``, each distinct line once.

    Lines are copies if all their columns agree, nulls included.  Files must land in order of
    ``received_at``, up to ``keep``: a line that lands later than that after newer ones is dropped,
    since its copies are forgotten.  Without ``every``: drain what has landed, stop, and return the stored
    lines.  With ``every`` (such as '5 minutes'): keep running on that trigger and return the query.
    """
    lines = order_line_stream(spark, landing_dir, lines_schema, files_per_batch)
    # Watermarks need an instant; equal wall-clock times give equal instants, so copies stay copies.
    timed = lines.withColumn("landed", F.col(LANDED_AT).cast("timestamp"))
    once = timed.withWatermark("landed", keep).dropDuplicates(timed.columns).drop("landed")
    writer = (
        once.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .queryName(f"deduplicated_sales-{uuid.uuid4().hex[:8]}")
    )
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return stored_sales(spark, out_path, lines_schema)


def stored_sales(spark: SparkSession, out_path: str, lines_schema: StructType) -> DataFrame:
    """The lines of all finished batches."""
    return spark.read.schema(lines_schema).parquet(out_path)
