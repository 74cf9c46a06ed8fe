"""Tests for the six standard rankings: expected results, output files, invariants and query plans."""

from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blocktime.operators.ranking import endpoint_traffic
from blocktime.plans.rankings import definitions, top_ten
from blocktime.plans.rankings.adhoc import run_sql
from blocktime.plans.rankings.published import publish_ranking
from blocktime.plans.rankings.reports import (
    AIRPORT_REPORT,
    CARRIER_REPORT,
    WEEKDAY_REPORT,
    rank_airports,
    run_report,
)
from blocktime.plans.rankings.robustness import (
    compute_correction_impact,
    rank_with_shrinkage,
)
from blocktime.sinks.serving import LoadReport, OnTie, ServingTable
from blocktime.sources.flight_csv import read_flights_csv
from blocktime.sources.tables import read_flights
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.datasets import GOLDEN_LINES, make_flight, make_dataframe, write_files


@pytest.fixture
def golden_csv(tmp_path) -> str:
    files = {
        "a.csv": "\n".join(GOLDEN_LINES[:5]),
        "deeper/b.csv": "\r\n".join(GOLDEN_LINES[5:]),
    }
    return write_files(tmp_path / "csv", files)


def read_output_lines(output_dir: Path) -> list[str]:
    (part_file,) = output_dir.glob("part-*.csv")
    return part_file.read_text().splitlines()


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (AIRPORT_REPORT, "airport,Sum ORD,7 CMI,6 JFK,2 LAX,2 PHX,2 SFO,2 DFW,1 ,0"),
        (
            CARRIER_REPORT,
            "UniqueCarrier,AvgDelay ZZ, WN,-5.0 AA,0.5 UA,3.0 DL,9.0 B6,20.0",
        ),
        (
            WEEKDAY_REPORT,
            "FlightDate,AvgDelay FRIDAY,-5.0 THURSDAY,-5.0 SUNDAY,3.0 SATURDAY,9.0 MONDAY,20.0",
        ),
    ],
)
def test_report_writes_single_sorted_file(
    spark, golden_csv, tmp_path, report, expected
):
    run_report(spark, report, golden_csv, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == expected.split()
    assert spark.table("ontime").count() == len(GOLDEN_LINES)


def test_report_fails_if_output_dir_exists(spark, golden_csv, tmp_path):
    output_dir = write_files(tmp_path / "out", {"keep.txt": "mine"})
    with pytest.raises(FileExistsError):
        run_report(spark, CARRIER_REPORT, golden_csv, output_dir)
    assert [path.name for path in Path(output_dir).iterdir()] == ["keep.txt"]


def test_weekday_report_is_printed_and_respects_top_n(
    spark, golden_csv, tmp_path, capsys
):
    run_report(spark, WEEKDAY_REPORT, golden_csv, str(tmp_path / "out"), top_n=1)
    assert "FRIDAY" in capsys.readouterr().out
    assert read_output_lines(tmp_path / "out") == ["FlightDate,AvgDelay", "FRIDAY,-5.0"]


@pytest.mark.parametrize(
    ("ranking", "expected"),
    [
        (
            definitions.ORIGIN_CARRIERS,
            [
                ("CMI", "AA", 1.0, 1),
                ("CMI", "WN", 1.0, 2),
                ("CMI", "DL", 7.0, 3),
                ("LAX", "UA", 7.0, 1),
            ],
        ),
        (
            definitions.ORIGIN_DESTS,
            [("CMI", "ORD", 1.0, 1), ("CMI", "DFW", 7.0, 2), ("LAX", "PHX", 7.0, 1)],
        ),
        (
            definitions.ROUTE_CARRIERS,
            [
                ("CMI", "ORD", "AA", -5.0, 1),
                ("CMI", "ORD", "WN", -5.0, 2),
                ("JFK", "SFO", "ZZ", None, 1),
                ("JFK", "SFO", "B6", 20.0, 2),
                ("LAX", "PHX", "UA", 3.0, 1),
            ],
        ),
        (definitions.ORIGIN_DESTS.for_airports(["JFK"]), [("JFK", "SFO", 7.0, 1)]),
    ],
)
def test_published_ranking(spark, golden_csv, tmp_path, ranking, expected):
    ranked, report = publish_ranking(
        read_flights_csv(spark, golden_csv), ranking, str(tmp_path)
    )
    expected_stored = [row[:-1] for row in expected if row[-2] is not None]
    assert_same_rows(ranked, expected)
    assert_same_rows(
        ServingTable(spark, str(tmp_path), ranking.table).read(), expected_stored
    )
    assert report == LoadReport(
        ranking.table.name,
        len(expected_stored),
        len(expected) - len(expected_stored),
        0,
    )


def test_overwrite_policy_stores_one_row_per_tie(spark, golden_csv, tmp_path):
    ranking = definitions.ORIGIN_CARRIERS
    _, report = publish_ranking(
        read_flights_csv(spark, golden_csv), ranking, str(tmp_path), OnTie.OVERWRITE
    )
    stored = ServingTable(spark, str(tmp_path), ranking.table).read()
    assert_same_rows(
        stored, [("CMI", "WN", 1.0), ("CMI", "DL", 7.0), ("LAX", "UA", 7.0)]
    )
    assert report.overwritten == 1


def test_adhoc_sql_output_preserves_order(spark, golden_csv, tmp_path):
    statement = "SELECT flightnum, deptime FROM ontime WHERE uniquecarrier = :carrier ORDER BY deptime DESC"
    run_sql(spark, golden_csv, statement, str(tmp_path / "out"), {"carrier": "WN"})
    assert read_output_lines(tmp_path / "out") == [
        "flightnum,deptime",
        "336,800",
        "335,757",
    ]


def test_correction_can_remove_carrier_from_ranking(spark):
    flights = [
        make_flight(1, depdelay=1.0),
        make_flight(2, cancelled=1.0),
        make_flight(3, uniquecarrier="BB", depdelay=5.0),
    ]
    assert_same_rows(
        compute_correction_impact(make_dataframe(spark, "flights", flights)),
        [
            ("LAX", "AA", 1, 1.0, 1, None, None, None, None),
            ("LAX", "BB", 1, 5.0, 2, 1, 5.0, 1, 1),
        ],
    )


def test_shrinkage_prevents_single_flight_carrier_from_ranking_first(spark):
    delays = {"LUCKY": [-20], "GOOD": [-35, 25] * 100, "POOR": [-25, 35] * 100}
    flights = [
        make_flight(0, uniquecarrier=carrier, arrdelay=float(d))
        for carrier in delays
        for d in delays[carrier]
    ]
    ranked = (
        rank_with_shrinkage(make_dataframe(spark, "flights", flights))
        .orderBy("rk")
        .collect()
    )
    assert [row.uniquecarrier for row in ranked] == ["GOOD", "LUCKY", "POOR"]
    assert ranked[1].credibility < 0.1 and ranked[0].credibility > 0.9


_codes = st.sampled_from(["LAX", "lax", "SFO", "É", "", None])
_flags = st.sampled_from([0.0, 0.0, 1.0, None])
_flights = st.lists(
    st.fixed_dictionaries(
        {
            "flightdate": st.none() | st.dates(),
            "uniquecarrier": _codes,
            "origin": _codes,
            "dest": _codes,
            "arrdelay": st.none() | st.integers(-3, 3).map(float),
            "cancelled": _flags,
            "diverted": _flags,
        }
    ),
    max_size=30,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(_flights)
def test_ranking_invariants(spark, flight_specs):
    flights = make_dataframe(
        spark,
        "flights",
        [make_flight(n, **overrides) for n, overrides in enumerate(flight_specs)],
    )
    endpoint_counts = Counter(
        row[column] for row in flight_specs for column in ("origin", "dest")
    )
    totals = {
        airport: total
        for airport, total in rank_airports(flights)
        .select("airport", "total")
        .collect()
    }
    assert totals == {
        airport: 0 if airport is None else n for airport, n in endpoint_counts.items()
    }

    weekdays = {
        row["flightdate"].strftime("%A").upper()
        for row in flight_specs
        if row["cancelled"] == row["diverted"] == 0
        and None not in (row["flightdate"], row["arrdelay"])
    }
    assert {
        row.weekday for row in definitions.WEEKDAYS.rank(flights).collect()
    } == weekdays

    full_ranking = collect_sorted_rows(definitions.CARRIERS.rank(flights))
    assert collect_sorted_rows(
        definitions.CARRIERS.rank(flights.repartition(3), top_n=2)
    ) == [r for r in full_ranking if r[-1] <= 2]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_endpoint_traffic_uses_single_scan_with_column_pruning(spark, sample_dir):
    plan = get_executed_plan(endpoint_traffic(read_flights(spark, sample_dir)))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "ReadSchema: struct<origin:string,dest:string>" in plan


def test_top_ten_uses_predicate_pushdown_and_window_group_limit(
    spark, sample_dir, capsys
):
    top_ten.top_ten_carriers_per_origin(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(cancelled,0.0)" in plan
        and "partial_avg" in plan
        and "WindowGroupLimit" in plan
    )
    assert (
        "ReadSchema: struct<uniquecarrier:string,origin:string,depdelay:double,cancelled:double>"
        in plan
    )
