"""Forecast hourly rating activity from daily, weekly and yearly seasonality.

Ratings are aggregated by hour first, so downstream row counts are bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    hour,
    lit,
    month,
    sequence,
    unix_date,
    weekday,
)

from reelmart.functions.measures import or_zero
from reelmart.functions.predicates import all_not_null
from reelmart.functions.wall_clock import HOUR, timestamp_from_date, date_of, hour_start
from reelmart.jobs import job
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import materialize

SEASONALITIES = {"hour": hour, "weekday": weekday, "month": month}


def hourly_counts(ratings: DataFrame) -> DataFrame:
    """Count ratings per hour from the first rating date to the last, filling gaps with zero."""
    timestamped = ratings.where(all_not_null("rated_at"))
    counts = timestamped.groupBy(hour_start("rated_at").alias("hour_start")).agg(
        count("*").alias("rating_count")
    )
    dates = sequence(date_of(F.min("rated_at")), date_of(F.max("rated_at")))
    hour_spine = (
        timestamped.agg(dates.alias("dates"))
        .select(explode("dates").alias("date"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .select(timestamp_from_date("date", col("hour") * HOUR).alias("hour_start"))
    )
    return hour_spine.join(counts, "hour_start", "left").select(
        "hour_start", or_zero("rating_count")
    )


def forecast_hours(
    history: DataFrame, future: DataFrame, damping: float = 20
) -> DataFrame:
    """Add a ``forecast`` to ``future``: the mean of ``history`` times each seasonal factor.

    A factor is the ratio of observed to expected ratings, smoothed towards 1 by adding ``damping``
    to both counts. It defaults to 1 for any hour, weekday or month missing from the history.
    """
    level = history.agg(avg("rating_count")).first()[0] or 0.0
    factor = (F.sum("rating_count") + damping) / (count("*") * level + damping)
    forecast = future.withColumn("forecast", lit(level))
    for name, extract_date_part in SEASONALITIES.items():
        date_part = extract_date_part("hour_start").alias(name)
        factors = history.groupBy(date_part).agg(factor.alias("factor"))
        scaled = (col("forecast") * coalesce("factor", lit(1.0))).alias("forecast")
        forecast = forecast.select("*", date_part).join(factors, name, "left")
        forecast = forecast.select(*future.columns, scaled)
    return forecast


def backtest(ratings: DataFrame, held_out_days: int = 364) -> DataFrame:
    """Return hourly actuals and forecasts for the last ``held_out_days``, fit on earlier data."""
    counts = materialize(hourly_counts(ratings), "hourly-counts")
    (last_day,) = counts.agg(F.max(unix_date(date_of("hour_start")))).first()
    is_held_out = unix_date(date_of("hour_start")) > (last_day or 0) - held_out_days
    return forecast_hours(counts.where(~is_held_out), counts.where(is_held_out))


@job
def activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hourly rating activity forecast on the last 364 days."""
    return backtest(open_tables(spark, data_dir).ratings)
