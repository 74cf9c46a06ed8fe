"""Tests for model holdout performance, agreement with exact solutions and target leakage."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from blocktime.catalog import QUERIES
from blocktime.plans.models.delay_patterns import cluster_origins_by_delay
from blocktime.plans.models.flight_risks import (
    predict_arrival_delay,
    predict_cancellation,
    predict_late_arrival,
)
from blocktime.plans.models.forecast import forecast_departures
from blocktime.sources.tables import read_flights
from tests.comparing import assert_same_rows, duckdb_rows, collect_sorted_rows
from tests.datasets import day, make_flight, make_dataframe

SCORING_PERIOD_FILTER = "flightdate >= DATE '2024-07-01'"
COMPLETED_FILTER = "cancelled = 0 AND diverted = 0"
VALID_DEPARTURE_FILTER = (
    "depdelay IS NOT NULL AND deptime BETWEEN 0 AND 2400 AND deptime % 100 < 60"
)
MODELS = {
    predict_arrival_delay: f"arrdelay FROM flights WHERE {COMPLETED_FILTER} AND depdelay + arrdelay IS NOT NULL",
    predict_late_arrival: f"arrdelay >= 15 FROM flights WHERE {COMPLETED_FILTER} AND arrdelay IS NOT NULL AND {VALID_DEPARTURE_FILTER}",
    predict_cancellation: "cancelled = 1 FROM flights WHERE cancelled IN (0, 1)",
}


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("model", MODELS)
def test_every_holdout_row_is_scored(spark, data_dir, model):
    predictions = collect_sorted_rows(model(read_flights(spark, data_dir)).predictions)
    expected = duckdb_rows(
        data_dir, f"SELECT record_id, {MODELS[model]} AND {SCORING_PERIOD_FILTER}"
    )
    assert_same_rows([row[:2] for row in predictions], expected)
    values = np.array([row[2] for row in predictions], float)
    assert np.isfinite(values).all() and (
        model is predict_arrival_delay or 0 <= values.min() <= values.max() <= 1
    )


@pytest.mark.parametrize("model", MODELS)
def test_no_target_leakage_from_holdout_rows(spark, odd_dir, model):
    flights = read_flights(spark, odd_dir)
    overrides = {"arrdelay": "40 - arrdelay", "arrtime": "NULL"}
    if model is predict_cancellation:
        overrides |= {
            "cancelled": "1 - cancelled",
            "deptime": "NULL",
            "depdelay": "NULL",
        }
    perturbed = flights.withColumns(
        {
            name: F.expr(f"if({SCORING_PERIOD_FILTER}, {value}, {name})")
            for name, value in overrides.items()
        }
    )
    before, after = (
        collect_sorted_rows(model(df).predictions)
        for df in (flights, perturbed.repartition(5))
    )
    assert [row[::2] for row in before] == [row[::2] for row in after]
    assert before != after


def test_arrival_delay_model_beats_departure_delay_baseline(spark, sample_dir):
    flights = read_flights(spark, sample_dir)
    result = predict_arrival_delay(flights)
    scored = result.predictions.join(
        flights.select("record_id", "depdelay"), "record_id"
    ).toPandas()
    model_mae, baseline_mae = (
        (scored.arrdelay - scored[name]).abs().mean()
        for name in ("predicted_arrdelay", "depdelay")
    )
    assert result.metrics == pytest.approx(
        {"model_mae": model_mae, "baseline_mae": baseline_mae}
    )
    assert model_mae <= 0.95 * baseline_mae


@pytest.mark.parametrize(
    ("model", "least_area"), [(predict_late_arrival, 0.6), (predict_cancellation, 0.68)]
)
def test_classifiers_meet_minimum_auc_and_are_calibrated(
    spark, sample_dir, model, least_area
):
    result = model(read_flights(spark, sample_dir))
    _, labels, probabilities = map(
        np.array, zip(*collect_sorted_rows(result.predictions))
    )
    n_positive = labels.sum()
    ranks = pd.Series(probabilities).rank().to_numpy()
    auc = (
        (ranks[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (~labels).sum()
    )
    assert result.metrics["area_under_roc"] == pytest.approx(auc) and auc >= least_area
    assert probabilities.mean() == pytest.approx(labels.mean(), rel=0.25)


@pytest.mark.parametrize("model", MODELS)
def test_models_without_training_rows(spark, model):
    result = model(
        make_dataframe(
            spark,
            "flights",
            [make_flight(1, flightdate=day("2024-08-01"), origin=None)],
        )
    )
    assert np.isfinite(result.predictions.first()[2])


def test_forecast_covers_horizon_without_lookahead(spark, data_dir):
    flights = read_flights(spark, data_dir)
    forecast = collect_sorted_rows(forecast_departures(flights).predictions)
    expected = duckdb_rows(
        data_dir,
        """SELECT o.origin, DATE '2024-12-01' + n::INTEGER AS day, count(f.origin)
           FROM (SELECT DISTINCT origin FROM flights WHERE origin IS NOT NULL AND flightdate < DATE '2024-12-01') o
           JOIN range(28) days(n) ON true
           LEFT JOIN flights f ON f.origin = o.origin AND f.flightdate = DATE '2024-12-01' + n::INTEGER
           GROUP BY ALL""",
    )
    assert_same_rows([row[:3] for row in forecast], expected)
    history_only_forecast = forecast_departures(
        flights.where("flightdate < DATE '2024-12-01'")
    ).predictions
    assert_same_rows(
        history_only_forecast.drop("departures"),
        [(*row[:2], row[3]) for row in forecast],
    )
    assert all(0 <= row[3] < np.inf for row in forecast)


@pytest.mark.parametrize("first_day", ["2024-04-01", "2024-09-01", "2024-12-01"])
def test_forecast_beats_recent_mean_baseline(spark, sample_dir, first_day):
    metrics = forecast_departures(
        read_flights(spark, sample_dir), day(first_day)
    ).metrics
    assert metrics["forecast_squared_error"] < metrics["baseline_squared_error"]


def test_forecast_captures_weekly_seasonality(spark):
    dates = [day("2024-12-28") - datetime.timedelta(n) for n in range(80)]
    flights = [
        make_flight(0, flightdate=date)
        for date in dates
        for _ in range(date.weekday() + 1)
    ]
    result = forecast_departures(make_dataframe(spark, "flights", flights))
    assert result.metrics == pytest.approx(
        {"forecast_squared_error": 0, "baseline_squared_error": 28 * 4}
    )


def test_delay_effects_match_closed_form_ridge_solution(spark, data_dir):
    factors = ["uniquecarrier", "origin", "dest"]
    completed_rows = duckdb_rows(
        data_dir,
        f"SELECT {', '.join(factors)}, arrdelay FROM flights WHERE {COMPLETED_FILTER}",
    )
    flights_pdf = pd.DataFrame(completed_rows, columns=[*factors, "arrdelay"]).dropna()
    design = pd.get_dummies(flights_pdf[factors], prefix_sep="=", dtype=float)
    x = design.to_numpy()
    y = (flights_pdf.arrdelay - flights_pdf.arrdelay.mean()).to_numpy()
    effects = np.linalg.solve(x.T @ x + 10 * np.eye(x.shape[1]), x.T @ y)
    expected = [
        (*term.split("=", 1), int(n), float(e))
        for term, n, e in zip(design.columns, x.sum(axis=0), effects)
    ]
    assert_same_rows(
        QUERIES["carrier_airport_delay_effects"](spark, data_dir),
        expected,
        tolerance=1e-7,
    )


def test_delay_effects_are_zero_for_single_flight(spark, tmp_path):
    make_dataframe(spark, "flights", [make_flight(1, arrdelay=7.0)]).write.parquet(
        str(tmp_path / "flights.parquet")
    )
    effects = QUERIES["carrier_airport_delay_effects"](spark, str(tmp_path))
    assert_same_rows(
        effects,
        [
            ("uniquecarrier", "AA", 1, 0.0),
            ("origin", "LAX", 1, 0.0),
            ("dest", "SFO", 1, 0.0),
        ],
    )


def test_clustering_converges(spark, data_dir):
    actual = collect_sorted_rows(QUERIES["airport_delay_clusters"](spark, data_dir))
    periods = ["minute < 720", "minute BETWEEN 720 AND 1019", "minute >= 1020"]
    expected = duckdb_rows(
        data_dir,
        f"""SELECT origin, {", ".join(f"avg((depdelay >= 15)::INTEGER) FILTER ({period})" for period in periods)}
            FROM (SELECT *, ((deptime // 100 * 60 + deptime % 100 - depdelay) % 1440 + 1440) % 1440 AS minute
                  FROM flights)
            WHERE cancelled = 0 AND origin IS NOT NULL AND flightdate IS NOT NULL AND {VALID_DEPARTURE_FILTER}
            GROUP BY origin HAVING {" AND ".join(f"count(*) FILTER ({period}) >= 20" for period in periods)}""",
    )
    assert_same_rows([row[:4] for row in actual], expected)
    points = np.array([row[1:4] for row in actual])
    cluster_ids = np.array([row[4] for row in actual])
    assert list(dict.fromkeys(cluster_ids)) == [1, 2, 3, 4]
    distances = np.linalg.norm(
        points[:, None] - [points[cluster_ids == n].mean(axis=0) for n in (1, 2, 3, 4)],
        axis=2,
    )
    assert [row[5] for row in actual] == pytest.approx(
        distances[np.arange(len(actual)), cluster_ids - 1]
    )
    assert [row[5] for row in actual] == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize(("kinds", "clusters"), [(1, 1), (3, 3), (5, 4)])
def test_clustering_with_few_distinct_points(spark, kinds, clusters):
    flights = [
        make_flight(
            0,
            origin=f"A{n:02d}",
            deptime=hhmm,
            depdelay=20.0 * (n % kinds >> period & 1),
        )
        for n in range(30)
        for period, hhmm in enumerate((900, 1400, 2000))
    ]
    actual = cluster_origins_by_delay(
        make_dataframe(spark, "flights", flights), min_flights=1
    )
    assert {row.cluster_no for row in actual.collect()} == set(range(1, clusters + 1))
