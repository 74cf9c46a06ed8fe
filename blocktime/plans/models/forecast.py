"""Forecast daily departures per airport several weeks ahead."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.functions.conditions import all_not_null
from blocktime.plans.models.evaluation import EvaluationResult
from blocktime.sources.tables import read_flights
from blocktime.workspace import materialize

FIRST_FORECAST_DAY = datetime.date(2024, 12, 1)

_BASELINE_DAYS = 28


def forecast_departures(
    flights: DataFrame,
    start_date: datetime.date = FIRST_FORECAST_DAY,
    horizon_days: int = 28,
    half_life_days: float = 7,
) -> EvaluationResult:
    """Forecast daily departures per origin from `start_date` and evaluate them against the actual counts.

    The forecast is the origin's level times a weekday seasonal factor estimated from the full network history.
    The level is exponentially weighted with a half-life of `half_life_days`, because services are added and
    discontinued over time. The baseline is the unweighted mean of the last four weeks.
    """
    daily_counts = materialize(
        flights.filter(all_not_null("origin", "flightdate"))
        .groupBy("origin", F.datediff("flightdate", F.lit(start_date)).alias("day"))
        .agg(F.count("*").alias("departures"))
    )
    history = daily_counts.filter("day < 0")
    weekday_profile, history_days = _compute_weekday_profile(history)
    decay = 0.5 ** (1 / half_life_days)
    total_weight = sum(
        weekday_profile[-lag % 7] * decay**lag for lag in range(1, history_days + 1)
    )
    levels = history.groupBy("origin").agg(
        (F.sum(F.col("departures") * F.pow(decay, -F.col("day"))) / total_weight).alias(
            "level"
        ),
        F.expr(
            f"sum(if(day >= -{_BASELINE_DAYS}, departures, 0)) / {_BASELINE_DAYS} AS baseline"
        ),
    )
    forecasts = (
        levels.withColumn("day", F.expr(f"explode(sequence(0, {horizon_days - 1:d}))"))
        .join(daily_counts.filter("day >= 0"), ["origin", "day"], "left")
        .select(
            "origin",
            F.date_add(F.lit(start_date), "day").alias("forecast_date"),
            F.expr("coalesce(departures, 0) AS departures"),
            (F.col("level") * F.get(F.lit(weekday_profile), F.col("day") % 7)).alias(
                "forecast"
            ),
            "baseline",
        )
    )
    errors = forecasts.selectExpr(
        "sum(pow(forecast - departures, 2)) AS forecast_squared_error",
        "sum(pow(baseline - departures, 2)) AS baseline_squared_error",
    )
    return EvaluationResult(forecasts.drop("baseline"), errors.first().asDict())


def _compute_weekday_profile(history: DataFrame) -> tuple[list[float], int]:
    """Return weekday traffic relative to the daily mean (indexed by day modulo 7) and the history length in days."""
    weekday_stats = (
        history.groupBy(F.expr("pmod(day, 7)"))
        .agg(F.sum("departures"), F.min("day"))
        .collect()
    )
    history_days = max(
        (-first_day for _, _, first_day in weekday_stats), default=_BASELINE_DAYS
    )
    totals = {weekday: total for weekday, total, _ in weekday_stats}
    mean = sum(totals.values()) / history_days
    occurrences = [(history_days + weekday) // 7 for weekday in range(7)]
    profile = [
        totals.get(weekday, 0) / n / mean if n and mean else 1.0
        for weekday, n in enumerate(occurrences)
    ]
    return profile, history_days


def airport_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily departures per airport and log the forecast and baseline squared errors."""
    return forecast_departures(read_flights(spark, data_dir)).reported(
        "traffic forecast"
    )
