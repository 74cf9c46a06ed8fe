"""Per-flight predictions. Each model trains on flights before a split date and scores those on or after it."""

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.functions.clock import scheduled_hour
from blocktime.functions.conditions import COMPLETED, LATE_MINUTES, all_not_null
from blocktime.operators.effects import Scorecard
from blocktime.plans.models.evaluation import EvaluationResult, area_under_roc
from blocktime.sources.tables import read_flights

FIRST_SCORED_DAY = datetime.date(2024, 7, 1)


def _categorical_features() -> dict[str, Column]:
    return {name: F.col(name) for name in ("uniquecarrier", "origin", "dest")}


def _split_by_date(
    flights: DataFrame, split_date: datetime.date
) -> tuple[DataFrame, DataFrame]:
    is_test = F.col("flightdate") >= split_date
    return flights.filter(~is_test), flights.filter(is_test)


def predict_arrival_delay(
    flights: DataFrame,
    split_date: datetime.date = FIRST_SCORED_DAY,
    en_route_limit: int = 30,
) -> EvaluationResult:
    """Predict arrival delay at departure as the departure delay plus carrier and airport en-route effects.

    During training, en-route delay is clipped to +/- `en_route_limit` minutes so that outliers misdated by a day
    do not distort the fit.
    """
    train, test = _split_by_date(
        flights.filter(COMPLETED).filter(all_not_null("depdelay", "arrdelay")),
        split_date,
    )
    en_route_delay = F.expr(
        f"greatest(least(arrdelay - depdelay, {en_route_limit:d}), -{en_route_limit:d})"
    )
    scored = Scorecard.fit(
        train, _categorical_features(), en_route_delay, prior_rows=50
    ).predict(test, "en_route")
    metrics = scored.selectExpr(
        "avg(abs(arrdelay - depdelay - en_route)) AS model_mae",
        "avg(abs(arrdelay - depdelay)) AS baseline_mae",
    )
    predictions = scored.selectExpr(
        "record_id", "arrdelay", "depdelay + en_route AS predicted_arrdelay"
    )
    return EvaluationResult(predictions, metrics.first().asDict())


def predict_late_arrival(
    flights: DataFrame, split_date: datetime.date = FIRST_SCORED_DAY
) -> EvaluationResult:
    """Predict late arrival probability at booking from carrier, airports, month, weekday and scheduled hour."""
    labeled = (
        flights.filter(COMPLETED)
        .withColumns(
            {
                "sched_hour": scheduled_hour(),
                "is_late": F.col("arrdelay") >= LATE_MINUTES,
            }
        )
        .filter(all_not_null("arrdelay", "sched_hour"))
    )
    time_features = {
        "month": F.month("flightdate"),
        "weekday": F.weekday("flightdate"),
        "hour": F.col("sched_hour"),
    }
    return _predict_risk(
        *_split_by_date(labeled, split_date),
        _categorical_features() | time_features,
        "is_late",
        "late_probability",
        200,
    )


def predict_cancellation(
    flights: DataFrame, split_date: datetime.date = FIRST_SCORED_DAY
) -> EvaluationResult:
    """Predict cancellation probability from carrier, airports and month. Time-of-day columns would leak the label."""
    labeled = flights.filter("cancelled IN (0, 1)").withColumn(
        "is_cancelled", F.expr("cancelled = 1")
    )
    features = _categorical_features() | {"month": F.month("flightdate")}
    return _predict_risk(
        *_split_by_date(labeled, split_date),
        features,
        "is_cancelled",
        "cancel_probability",
        500,
    )


def _predict_risk(
    train: DataFrame,
    test: DataFrame,
    features: Mapping[str, Column],
    label_col: str,
    probability_col: str,
    prior_rows: float,
) -> EvaluationResult:
    model = Scorecard.fit(train, features, F.col(label_col), prior_rows, log_odds=True)
    predictions = model.predict(test, probability_col).select(
        "record_id", label_col, probability_col
    )
    return EvaluationResult(
        predictions,
        {"area_under_roc": area_under_roc(predictions, label_col, probability_col)},
    )


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict arrival delays at departure and log the model and baseline MAE."""
    return predict_arrival_delay(read_flights(spark, data_dir)).reported(
        "arrival delay"
    )


def late_arrival_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability at booking of arriving at least 15 minutes late and log the ROC AUC."""
    return predict_late_arrival(read_flights(spark, data_dir)).reported("late arrival")


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a scheduled flight is cancelled and log the ROC AUC."""
    return predict_cancellation(read_flights(spark, data_dir)).reported("cancellation")
