"""Key operators: gapless surrogate ids, key uniqueness and repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import stored
from .joins import mark_keys

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    id_col: str = "id",
    start: int | F.Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps, ascending on ``order_cols``
    (nulls first, text by code point); rows equal on every key take consecutive
    ids in any order.  Without ``order_cols``, rows are numbered as they come and not shuffled.

    Distributed: a unique tie-breaker is added, rows are range-partitioned on
    the keys plus the tie-breaker (so one hot key or a large group of identical
    rows still spreads over many partitions), sorted within partitions, and
    stored once as Parquet with their partition and position.  A running sum over
    the partitions' row counts gives each its offset, which is broadcast back; it has
    one row per partition.  Without ``partitions``, their number follows the input's size.
    """
    spark = df.sparkSession
    tie, part, local = "__tie", "__part", "__local"
    keys = [F.col(c).asc_nulls_first() for c in order_cols]
    position = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _PARTITION_BITS)
    ranged = df
    if keys:
        ranged = (
            df.withColumn(tie, F.monotonically_increasing_id())
            .repartitionByRange(partitions or sized_partitions(df), *keys, F.col(tie))
            .sortWithinPartitions(*keys, F.col(tie))
            .drop(tie)
        )
    ranged = stored(spark, ranged.select("*", F.spark_partition_id().alias(part), position.alias(local)), "numbered")
    before = F.sum("count").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    offsets = ranged.groupBy(part).count().select(part, F.coalesce(before, F.lit(0)).alias("__offset"))
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    numbered = ranged.join(F.broadcast(offsets), part).withColumn(
        id_col, (F.col("__offset") + F.col(local) + start_col).cast("long")
    )
    return numbered.drop(part, local, "__offset")


def sized_partitions(df: DataFrame, partition_bytes: int = 256 << 20) -> int:
    """Partitions for a shuffle of ``df``: the session's number, or more where they would exceed ``partition_bytes``.

    The size is that of the tables read.  Spark's estimate for a join is the product of both sides, which
    would give a few joined files thousands of partitions.
    """
    read = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(str(read.apply(i).stats().sizeInBytes())) for i in range(read.size()))
    known = size < 1 << 60  # data without statistics report more than that
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // partition_bytes) if known else 1)


def repeated_keys(df: DataFrame, key: str, count_col: str = "Count") -> DataFrame:
    """Non-null key values that occur on more than one row, with their row counts."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col)).where(
        F.col(count_col) > 1
    )


def repeated_rows(df: DataFrame, count_col: str = "Copies") -> DataFrame:
    """Distinct rows that occur two or more times, nulls equal to nulls, with their copy count.

    Rows are first counted by a hash of eight bytes; only those whose hash occurs again are compared
    whole.  So no task holds all of its distinct rows in memory.
    """
    cols = df.columns
    hashed = df.withColumn("__hash", F.xxhash64(*cols))
    again = mark_keys(hashed, repeated_keys(hashed, "__hash"), "__hash", "__again").where("__again")
    return again.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
