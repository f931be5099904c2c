"""Daily download forecasts per tool from the KPI history.

Model per tool, fitted on the whole history or on its last ``history_days``
days (days without a KPI row count as zero downloads):

* a linear trend ``intercept + slope * t`` (``regr_intercept`` /
  ``regr_slope`` aggregates, t = days relative to the last history day);
* a weekday factor: the tool's mean on that weekday over its overall mean;
* an interval of +-1.96 x the in-sample root mean squared error.

Forecasts are clipped at zero.  Everything is per-tool aggregation over a
calendar of (tool, day) rows, so it scales with tools x history days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST_COLUMNS = ["tool_key", "forecast_date", "horizon_days", "forecast_downloads",
                    "lower_bound", "upper_bound", "history_days", "trend_per_day"]


def daily_history(kpis: DataFrame, start: F.Column, last: F.Column) -> DataFrame:
    """Each tool's downloads ``y`` on every day from ``start`` to ``last``, zero where
    there is no KPI row, with the weekday ``wd`` and the days ``t`` since ``last``."""
    observed = (kpis.where(F.col("tool_key").isNotNull() & F.col("date").isNotNull())
                .groupBy("tool_key", "date").agg(F.sum("total_downloads").alias("y")))
    tools = observed.where(F.col("date") >= start).select("tool_key").distinct()
    calendar = tools.select("tool_key", F.explode(F.sequence(start, last)).alias("date"))
    return (calendar.join(observed, ["tool_key", "date"], "left")
            .select("tool_key", "date", F.coalesce("y", F.lit(0)).cast("double").alias("y"),
                    F.datediff("date", last).cast("double").alias("t"),
                    F.weekday("date").alias("wd")))


def download_forecast(kpis: DataFrame, horizon: int = 7, history_days: int | None = None,
                      as_of: date | None = None) -> DataFrame:
    """Forecast downloads for the ``horizon`` days after ``as_of`` (default: the last KPI date).

    Every tool in the history gets a forecast; ``history_days`` shortens it.
    """
    last = F.lit(as_of) if as_of is not None else kpis.agg(F.max("date")).scalar()
    start = F.date_sub(last, history_days - 1) if history_days else kpis.agg(F.min("date")).scalar()
    hist = daily_history(kpis.where(F.col("date") <= last) if as_of is not None else kpis, start, last)
    trend = hist.groupBy("tool_key").agg(
        F.coalesce(F.regr_slope("y", "t"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("y", "t"), F.avg("y")).alias("intercept"),
        F.avg("y").alias("mean_y"))
    weekly = (hist.groupBy("tool_key", "wd").agg(F.avg("y").alias("wd_mean"))
              .join(trend.select("tool_key", "mean_y"), "tool_key")
              .select("tool_key", "wd",
                      F.when(F.col("mean_y") > 0, F.col("wd_mean") / F.col("mean_y"))
                      .otherwise(F.lit(1.0)).alias("factor")))
    fitted = (hist.join(trend, "tool_key").join(weekly, ["tool_key", "wd"])
              .withColumn("fit", F.greatest(F.lit(0.0), (F.col("intercept") + F.col("slope") * F.col("t"))
                                            * F.col("factor"))))
    spread = fitted.groupBy("tool_key").agg(
        F.sqrt(F.avg((F.col("y") - F.col("fit")) ** 2)).alias("rmse"))
    future = (trend.select("tool_key", "slope", "intercept",
                           F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
              .withColumn("forecast_date", F.date_add(last, F.col("h")))
              .withColumn("wd", F.weekday("forecast_date")))
    point = F.greatest(F.lit(0.0), (F.col("intercept") + F.col("slope") * F.col("h"))
                       * F.coalesce(F.col("factor"), F.lit(1.0)))
    return (future.join(weekly, ["tool_key", "wd"], "left").join(spread, "tool_key")
            .select("tool_key", "forecast_date", F.col("h").alias("horizon_days"),
                    point.alias("forecast_downloads"),
                    F.greatest(F.lit(0.0), point - F.lit(1.96) * F.col("rmse")).alias("lower_bound"),
                    (point + F.lit(1.96) * F.col("rmse")).alias("upper_bound"),
                    (F.datediff(last, start) + 1).alias("history_days"),
                    F.col("slope").alias("trend_per_day")))
