"""Top-n per group.

``row_number() <= n`` over a window is planned by Spark with a partial
per-task group limit before the shuffle (``WindowGroupLimit``), so each task
sends at most n rows per group; a group holding a large share of all rows
never arrives whole at one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "Rank"
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order`` and number them 1..n."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
