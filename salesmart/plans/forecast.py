"""Revenue forecast per category from its monthly history.

Model, per category: a least-squares linear trend over the month index plus an
additive calendar-month effect (the mean residual of that month of the year).
The fit needs only sums per category (n, Σt, Σy, Σt², Σty), so it is a pair
of grouped aggregations over the monthly table; no data is collected and no
per-group Python runs.  Forecasts cover the months after the last month with
sales in the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar as cal

HORIZON_MONTHS = 3


def monthly_series(lines_with_category: DataFrame) -> DataFrame:
    """category, t (months since year 0), revenue as double; from lines with revenue and category."""
    day = cal.calendar_day("order_date")
    return lines_with_category.groupBy(
        "category", (cal.year(day) * 12 + cal.month(day) - 1).alias("t")
    ).agg(F.sum("revenue").cast("double").alias("y")).where(F.col("y").isNotNull())


def fit_trend(series: DataFrame) -> DataFrame:
    """Per category: intercept a and slope b of y ≈ a + b·t (b = 0 with one month)."""
    s = series.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").cast("double").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).cast("double").alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    return s.select("category", slope.alias("b"), ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("a"))


def seasonal_effects(series: DataFrame, trend: DataFrame) -> DataFrame:
    """Per category and calendar month (0..11): mean residual after the trend."""
    fit = trend.withColumnRenamed("category", "fit_category")
    resid = series.join(fit, series["category"].eqNullSafe(fit["fit_category"])).select(
        "category", (F.col("t") % 12).alias("moy"), (F.col("y") - F.col("a") - F.col("b") * F.col("t")).alias("r")
    )
    return resid.groupBy("category", "moy").agg(F.avg("r").alias("s"))


def forecast(series: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Category, Year, Month, ForecastRevenue for the ``horizon`` months after the history."""
    trend = fit_trend(series)
    season = seasonal_effects(series, trend)
    last = series.agg(F.max("t")).first()[0]
    if last is None:
        last = 0
    grid = trend.withColumn("t", F.explode(F.array(*[F.lit(last + k) for k in range(1, horizon + 1)])))
    season = season.withColumnRenamed("category", "season_category")
    with_season = grid.join(
        season,
        grid["category"].eqNullSafe(season["season_category"]) & ((grid["t"] % 12) == season["moy"]),
        "left",
    )
    value = F.col("a") + F.col("b") * F.col("t") + F.coalesce(F.col("s"), F.lit(0.0))
    return with_season.select(
        F.col("category").alias("Category"),
        F.floor(F.col("t") / 12).cast("int").alias("Year"),
        (F.col("t") % 12 + 1).cast("int").alias("Month"),
        F.round(value, 2).alias("ForecastRevenue"),
    )
