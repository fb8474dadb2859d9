"""Next-day traffic forecast per URL from its daily history.

Each URL's daily hits over the whole observed period (days without hits
count as 0) are fitted with an ordinary least-squares line, and the line
is extended one day past the last observed day (never below 0).  The fit
needs only per-URL sums of ``y`` and ``x * y`` over the days that have
hits: the sums over all days of ``x`` and ``x**2`` have closed forms, so
zero days are never materialised and no URL x day grid is built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType)

# Fixed origin for day numbers; sums are shifted to the observed period afterwards.
ORIGIN = dt.date(1970, 1, 1)

FORECAST_SCHEMA = StructType([
    StructField("request", StringType()),
    StructField("history_days", LongType()),
    StructField("total_hits", LongType()),
    StructField("mean_daily_hits", DoubleType()),
    StructField("trend_per_day", DoubleType()),
    StructField("forecast_date", DateType()),
    StructField("forecast_hits", DoubleType()),
])


def linear_trend_forecast(spark: SparkSession, daily: DataFrame, key_col: str = "request",
                          date_col: str = "date", hits_col: str = "hits") -> DataFrame:
    """Forecast for the day after the last date in ``daily`` (key, date, hits).

    One aggregation per key collects the sums with days counted from a
    fixed origin, plus the key's first and last dates; the period's bounds
    then come from those per-key rows (kept in memory), so the input is
    read once.
    """
    x_abs = F.datediff(F.col(date_col), F.lit(ORIGIN)).cast("double")
    per_key = (daily.groupBy(key_col)
               .agg(F.sum(hits_col).cast("long").alias("total_hits"),
                    F.sum(x_abs * F.col(hits_col)).alias("sum_xy_abs"),
                    F.min(date_col).alias("first"), F.max(date_col).alias("last"))
               .persist())
    bounds = per_key.agg(F.min("first").alias("first"), F.max("last").alias("last")).first()
    if bounds is None or bounds["first"] is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    first: dt.date = bounds["first"]
    last: dt.date = bounds["last"]
    days = (last - first).days + 1
    offset = float((first - ORIGIN).days)
    sum_x = days * (days - 1) / 2.0
    sum_xx = (days - 1) * days * (2 * days - 1) / 6.0
    denom = days * sum_xx - sum_x * sum_x
    s_y = F.col("total_hits").cast("double")
    sum_xy = F.col("sum_xy_abs") - F.lit(offset) * s_y
    slope = (F.lit(0.0) if denom == 0
             else (F.lit(float(days)) * sum_xy - F.lit(sum_x) * s_y) / F.lit(denom))
    intercept = (s_y - slope * F.lit(sum_x)) / F.lit(float(days))
    forecast = F.greatest(intercept + slope * F.lit(float(days)), F.lit(0.0))
    return per_key.select(
        F.col(key_col).alias("request"),
        F.lit(days).cast("long").alias("history_days"),
        "total_hits",
        (s_y / F.lit(float(days))).alias("mean_daily_hits"),
        slope.alias("trend_per_day"),
        F.lit(last + dt.timedelta(days=1)).alias("forecast_date"),
        forecast.alias("forecast_hits"),
    )
