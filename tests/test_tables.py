"""Tests for versioned tables, serving tables and the jobs that maintain them."""

import json

import pyarrow.parquet as pq
import pytest

from blocktime import files
from blocktime.plain_sql import load_plain_sql
from blocktime.plans.quality.corrections import CurrentFlights, flight_corrections_merge
from blocktime.plans.quality.restatement import restate
from blocktime.plans.quality.rules import validate
from blocktime.plans.rankings.top_ten import top_ten_carriers_per_origin
from blocktime.plans.serving.keyed_load import serving_keyed_upsert, upsert_rankings
from blocktime.plans.serving.lookups import (
    answer_lookups,
    explain_misses,
    publish_all_airports,
)
from blocktime.plans.serving.refresh import IncrementalRanking
from blocktime.sinks.serving import (
    CARRIERS_FROM_ORIGIN,
    CARRIERS_ON_ROUTE,
    LoadReport,
    ServingTable,
)
from blocktime.sinks.versioned import VersionedTable
from blocktime.sources.tables import read_flights, read_table
from tests.comparing import assert_same_rows, duckdb_rows, collect_sorted_rows
from tests.datasets import day, make_flight, make_dataframe, parse_utc_timestamp

ENTRY_SCHEMA = "origin string, uniquecarrier string, avgdelay double"


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a callable that makes the next table commit fail after its data is written."""
    write_text = files.write_text

    def fail_once(*_):
        monkeypatch.setattr(files, "write_text", write_text)
        raise InterruptedError

    return lambda: monkeypatch.setattr(files, "write_text", fail_once)


def test_partitioned_table_replace_append_and_upsert(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "a table"), ["part"])

    def make_df(*rows):
        return spark.createDataFrame(rows, "key string, value int, part int")

    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_df(("a", 1, 1), ("b", 1, 2), (None, 1, None)))
    first_snapshot_df = table.read()
    for _ in range(2):
        table.append(make_df(("c", 1, 2)), batch="once")
    table.upsert(make_df(("b", 2, 2), (None, 2, None)), ["key"])
    assert_same_rows(
        table.read(), [("a", 1, 1), ("b", 2, 2), ("c", 1, 2), (None, 2, None)]
    )
    assert_same_rows(
        table.read_partitions_of(make_df(("z", 0, None))), [(None, 2, None)]
    )
    assert len(table.unused_folders()) == 1
    assert first_snapshot_df.count() == 3
    with pytest.raises(ValueError, match="holds"):
        table.append(make_df(("d", 1, 1)).drop("value"))
    table.replace(make_df())
    assert table.read().count() == 0


def test_appends_are_compacted_and_replayed_batches_ignored(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("blocktime.sinks.versioned.APPENDS_PER_MERGE", 3)
    table = VersionedTable(spark, str(tmp_path), ["part"])
    for batch_id in (0, 1, 1, 2, 3, 4, 0, 5, 6, 7):
        table.append(
            spark.range(2 * batch_id, 2 * batch_id + 2).selectExpr(
                "id", "nullif(id % 3, 0) AS part"
            ),
            batch_id,
        )
    assert_same_rows(table.read(), [(n, n % 3 or None) for n in range(16)])
    version = table.version()
    assert (
        version.number,
        len(version.folders),
        version.deliveries,
        version.last_stream_batch,
    ) == (8, 4, [], 7)


def test_commits_do_not_list_directories_or_accumulate_batch_ids(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path))
    staged = table.stage(spark.range(1))
    batch_ids = ["", "a/b: é", *map(str, range(16))]
    table.commit(staged)
    monkeypatch.setattr(files, "glob", lambda *_: pytest.fail("a folder was listed"))
    for version_number, batch_id in enumerate(batch_ids, 2):
        assert not table.has_applied(batch_id)
        table.commit(staged, batch_id)
        assert (table.version().number, table.version().deliveries) == (
            version_number,
            [batch_id],
        )
    assert all(map(table.has_applied, batch_ids))


def test_failure_between_receipt_and_version_writes_leaves_batch_unapplied(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path))
    write_text = files.write_text

    def fail_on_version_write(spark, path, text):
        if path.endswith(".json"):
            raise InterruptedError
        write_text(spark, path, text)

    table.append(spark.range(1), "first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", fail_on_version_write)
        table.append(spark.range(1, 2), "second")
    for batch_id in ("second", "first", "second"):
        table.append(spark.range(1, 2), batch_id)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_read_raises_when_first_version_is_missing(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(2):
        table.append(spark.range(1))
    min(tmp_path.glob("_versions/*.json")).unlink()
    with pytest.raises(FileNotFoundError, match="removed"):
        table.read("id long")


def test_failed_replace_preserves_previous_ranking(spark, tmp_path, stop_before_commit):
    table = ServingTable(spark, str(tmp_path), CARRIERS_FROM_ORIGIN)
    old_rows = [("LAX", "AA", 1.0), ("SFO", "AA", 2.0)]
    new_rows = [("LAX", "BB", 3.0)]
    table.replace(spark.createDataFrame(old_rows, ENTRY_SCHEMA))
    stop_before_commit()
    with pytest.raises(InterruptedError):
        table.replace(spark.createDataFrame(new_rows, ENTRY_SCHEMA))
    assert collect_sorted_rows(table.read()) == old_rows
    table.replace(spark.createDataFrame(new_rows, ENTRY_SCHEMA))
    assert collect_sorted_rows(table.read()) == new_rows


@pytest.mark.parametrize(
    "schema",
    [
        "origin string, carrier string, avgdelay double",
        ENTRY_SCHEMA.replace("double", "float"),
        f"{ENTRY_SCHEMA}, rk bigint",
    ],
)
def test_serving_table_rejects_schema_mismatch(spark, tmp_path, schema):
    table = ServingTable(spark, str(tmp_path), CARRIERS_FROM_ORIGIN)
    for load in (table.replace, table.upsert):
        with pytest.raises(ValueError, match="takes the columns"):
            load(spark.createDataFrame([], schema))
    assert not table.store.exists()


@pytest.mark.parametrize("compact", [False, True])
def test_lookup_returns_top_entries_and_files_are_sorted(spark, tmp_path, compact):
    origins = ["LAX", "SFO", "", "É/:%", "007"]
    entries = [
        (o, dest, f"C{n}", float(-n))
        for o in origins
        for dest in ("ORD", "IAH")
        for n in range(12)
    ]
    table = ServingTable(spark, str(tmp_path), CARRIERS_ON_ROUTE, compact)
    table.replace(
        spark.createDataFrame(entries, ENTRY_SCHEMA.replace(",", ", dest string,", 1))
    )
    assert_same_rows(table.read(), entries)
    for origin in origins:
        assert [
            row.uniquecarrier for row in table.lookup(origin, "ORD", 2).collect()
        ] == ["C11", "C10"]
    assert table.lookup("LAX", "ORD").count() == 10
    assert table.lookup("LAX").count() == table.lookup("lax", "ORD").count() == 0
    for path in tmp_path.rglob("*.parquet"):
        sort_keys = [
            (row["origin"], row["dest"], row["avgdelay"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_lookup_prunes_other_origin_partitions(spark, tmp_path):
    table = ServingTable(spark, str(tmp_path), CARRIERS_FROM_ORIGIN)
    table.replace(
        spark.createDataFrame([("LAX", "AA", 1.0), ("SFO", "AA", 2.0)], ENTRY_SCHEMA)
    )
    # Corrupt the other origin's file so the lookup fails if it reads that partition.
    (other_origin_file,) = tmp_path.rglob("*=SFO/*.parquet")
    other_origin_file.write_bytes(b"spoilt")
    assert collect_sorted_rows(table.lookup("LAX")) == [("LAX", "AA", 1.0)]


def test_upsert_by_primary_key(spark, tmp_path):
    table = ServingTable(spark, str(tmp_path), CARRIERS_FROM_ORIGIN)
    initial_rows = [
        ("LAX", "AA", 1.0),
        ("LAX", "ZZ", 1.0),
        ("LAX", None, 1.0),
        ("LAX", "BB", None),
        ("SFO", None, 2.0),
    ]
    assert table.upsert(
        spark.createDataFrame(initial_rows, ENTRY_SCHEMA)
    ) == LoadReport("top10airlinesfromx", 2, 1, 2)
    table.upsert(
        spark.createDataFrame([("LAX", "CC", 1.0), ("LAX", "ZZ", 5.0)], ENTRY_SCHEMA)
    )
    assert_same_rows(
        table.read(), [("LAX", "CC", 1.0), ("LAX", "ZZ", 5.0), ("SFO", None, 2.0)]
    )


def test_export_overwrites_table_in_external_store(spark, tmp_path, store_connector):
    table = ServingTable(spark, str(tmp_path), CARRIERS_FROM_ORIGIN)
    options = {"store": str(tmp_path)}
    with pytest.raises(FileNotFoundError):
        table.export(store_connector, options)
    table.replace(
        spark.createDataFrame(
            [("LAX", "AA", 1.0), ("LAX", "ZZ", 1.0), ("SFO", None, 2.0)], ENTRY_SCHEMA
        )
    )
    table.export(store_connector, options)
    exported = json.loads((tmp_path / "top10airlinesfromx.json").read_text())
    assert exported["overwrite"] and exported["columns"] == [
        "origin",
        "uniquecarrier",
        "avgdelay",
    ]
    assert_same_rows(exported["rows"], [("LAX", "ZZ", 1.0), ("SFO", None, 2.0)])
    with pytest.raises(ValueError, match="not to a path"):
        table.export("parquet", {"Path": str(tmp_path)})


def test_upsert_rankings_is_idempotent(spark, odd_dir, tmp_path):
    first_df, first_reports = upsert_rankings(
        read_flights(spark, odd_dir), str(tmp_path)
    )
    second_df, second_reports = upsert_rankings(
        read_flights(spark, odd_dir), str(tmp_path)
    )
    assert (
        collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
        and first_reports == second_reports
    )
    assert sum(report.stored for report in first_reports) == first_df.count()
    assert (
        sum(report.overwritten for report in first_reports)
        == sum(row.overwritten for row in first_df.collect())
        > 0
    )


def test_keyed_upsert_partitions_by_origin(spark, odd_dir):
    data_files = [
        path
        for path in serving_keyed_upsert(spark, odd_dir).inputFiles()
        if "/top10" in path
    ]
    assert sum("/origin_code=LAX/" in path for path in data_files) == 3 and all(
        "/origin_code=" in path for path in data_files
    )


def test_replayed_load_is_reported_as_skipped(spark, tmp_path):
    table = ServingTable(spark, str(tmp_path), CARRIERS_FROM_ORIGIN)
    reports = [
        table.replace(
            spark.createDataFrame([("LAX", "AA", 1.0)], ENTRY_SCHEMA), batch="run"
        )
        for _ in range(2)
    ]
    assert [(report.stored, report.skipped) for report in reports] == [
        (1, False),
        (0, True),
    ]


def test_incremental_refresh_rejects_table_without_running_totals(spark, tmp_path):
    ServingTable(spark, str(tmp_path), CARRIERS_FROM_ORIGIN).replace(
        spark.createDataFrame([("LAX", "AA", 1.0)], ENTRY_SCHEMA)
    )
    with pytest.raises(ValueError, match="lacks the counts"):
        IncrementalRanking(spark, str(tmp_path)).apply(
            make_dataframe(spark, "flights", [make_flight(1)]), "first"
        )


def test_every_lookup_has_result_or_miss_reason(spark, odd_dir, tmp_path):
    publish_all_airports(read_flights(spark, odd_dir), str(tmp_path))
    lookups_df = read_table(spark, odd_dir, "ranking_lookups")
    hit_count = (
        answer_lookups(lookups_df, str(tmp_path)).select("lookup_id").distinct().count()
    )
    misses = explain_misses(lookups_df, str(tmp_path)).collect()
    assert (
        hit_count + sum(row.n_lookups for row in misses)
        == lookups_df.distinct().count()
    )
    assert len({row.reason for row in misses}) == 5


def test_incremental_refresh_matches_full_recompute(
    spark, odd_dir, tmp_path, stop_before_commit
):
    flights_df = read_flights(spark, odd_dir)
    table = IncrementalRanking(spark, str(tmp_path))
    batches = [flights_df.filter(f"pmod(hash(record_id), 3) = {n}") for n in range(3)]
    assert table.apply(batches[0], "0")
    stop_before_commit()
    with pytest.raises(InterruptedError):
        table.apply(batches[1], "1")
    assert [table.apply(batches[n], str(n)) for n in (1, 2, 0, 2)] == [
        True,
        True,
        False,
        False,
    ]
    assert_same_rows(
        table.entries(),
        collect_sorted_rows(top_ten_carriers_per_origin(spark, odd_dir, n=1000)),
    )


def test_merges_are_commutative_and_idempotent(
    spark, odd_dir, tmp_path, stop_before_commit
):
    flights_df = read_flights(spark, odd_dir)
    table = CurrentFlights(spark, str(tmp_path))
    batches = [flights_df.filter(f"pmod(hash(record_id), 2) = {n}") for n in range(2)]
    table.merge(batches[1])
    stop_before_commit()
    with pytest.raises(InterruptedError):
        table.merge(batches[0])
    for batch_df in batches:
        table.merge(batch_df)
    assert_same_rows(
        table.read(), duckdb_rows(odd_dir, load_plain_sql(flight_corrections_merge))
    )
    non_null_keys_df = flights_df.dropna(
        subset=["flightdate", "uniquecarrier", "flightnum", "origin", "dest"]
    )
    assert (
        table.quarantine.read().count() == flights_df.count() - non_null_keys_df.count()
    )


def test_merge_rewrites_only_affected_month_partitions(spark, tmp_path):
    table = CurrentFlights(spark, str(tmp_path))
    table.merge(
        make_dataframe(
            spark,
            "flights",
            [make_flight(1), make_flight(2, flightdate=day("2023-01-01"))],
        )
    )
    table.merge(make_dataframe(spark, "flights", [make_flight(3, arrdelay=None)]))
    assert len(list(tmp_path.glob("current/data/*/flight_year=2023"))) == 1
    assert collect_sorted_rows(table.read().select("record_id", "arrdelay")) == [
        (2, 0.0),
        (3, None),
    ]


def test_restatement_preserves_published_metrics(spark, tmp_path):
    on_time_records = [
        make_flight(
            1, arrdelay=10.0, received_at=parse_utc_timestamp("2024-04-07T23:59:59")
        ),
        make_flight(2, uniquecarrier="BB"),
    ]
    late_record = make_flight(
        3, arrdelay=20.0, received_at=parse_utc_timestamp("2024-04-08")
    )
    restate(make_dataframe(spark, "flights", on_time_records), str(tmp_path))
    restated_df = restate(
        make_dataframe(spark, "flights", [*on_time_records, late_record]), str(tmp_path)
    )
    march = day("2024-03-01")
    assert collect_sorted_rows(restated_df) == [(march, "AA", 1, 10.0, 1, 15.0)]
    for table_name, expected_metrics in (
        ("published", (1, 10.0)),
        ("current", (2, 15.0)),
    ):
        stored_df = VersionedTable(spark, str(tmp_path / table_name)).read()
        assert collect_sorted_rows(stored_df) == [
            (march, "AA", *expected_metrics),
            (march, "BB", 1, 0.0),
        ]


def test_union_of_clean_and_quarantined_rows_equals_input(spark, odd_dir, tmp_path):
    flights_df = read_flights(spark, odd_dir)
    quarantine_df = validate(flights_df, str(tmp_path / "out"))
    clean_df = spark.read.parquet(str(tmp_path / "out" / "clean"))
    assert collect_sorted_rows(
        clean_df.unionByName(quarantine_df.drop("broken_rules"))
    ) == collect_sorted_rows(flights_df)
    assert (
        clean_df.count() > 0
        and quarantine_df.filter("size(broken_rules) = 0").count() == 0
    )
