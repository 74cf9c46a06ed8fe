"""Tests for intermediate table storage, cleanup and partitioning."""

import atexit
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from blocktime import files
from blocktime.plans.network.pagerank import pagerank
from blocktime.tuning import (
    repartition_small_scan,
    create_loop_session,
    session_settings,
)
from blocktime.workspace import (
    discarding_steps,
    materialize,
    get_shared_folder,
    run_concurrently,
)
from tests.datasets import make_flight, make_dataframe


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_materialized_single_partition_is_read_as_multiple_partitions(spark):
    with session_settings(spark, {"spark.sql.files.openCostInBytes": 1}):
        materialized_df = materialize(spark.range(0, 1_000_000, 1, 1))
        partition_sizes = [
            n
            for _, n in materialized_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) <= 500_000


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_local_session_removes_temp_dir_at_exit(monkeypatch):
    checkpoint_dirs, exit_handlers = [None], []
    monkeypatch.setattr(
        atexit,
        "register",
        lambda *args, **kwargs: exit_handlers.append(partial(*args, **kwargs)),
    )
    spark_context = SimpleNamespace(
        master="local",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    (temp_dir,) = {
        Path(get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context)))
        for _ in range(2)
    }
    (clean_up,) = exit_handlers
    assert temp_dir.is_dir()
    clean_up()
    assert not temp_dir.exists()


def test_file_size_is_none_unless_path_matches_single_file(spark, tmp_path):
    (tmp_path / "a").write_text("abc")
    (tmp_path / "b").touch()
    sizes = [
        files.get_single_file_size(spark, f"{tmp_path}/{pattern}")
        for pattern in ("a", "a*", "b", "*", "", "c")
    ]
    assert sizes == [3, 3, 0, None, None, None]


def test_discarding_steps_removes_only_tables_materialized_in_its_scope(
    spark, tmp_path
):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            existing_df = materialize(spark.range(3))
            with discarding_steps(spark):
                assert (
                    materialize(
                        *run_concurrently(spark, [lambda: materialize(existing_df)])
                    ).count()
                    == 3
                )
                assert len(list(tmp_path.glob("*/step-*"))) == 3
    assert len(list(tmp_path.glob("*/step-*"))) == 1
    assert existing_df.count() == 3


def test_remove_temp_path_rejects_paths_not_created_by_this_process(spark, tmp_path):
    with pytest.raises(ValueError, match="not made by this process"):
        files.remove_temp_path(spark, str(tmp_path))
    assert tmp_path.exists()


def test_session_settings_are_restored_after_failure(spark):
    config_keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")
    original_values = [spark.conf.get(key, None) for key in config_keys]
    with pytest.raises(InterruptedError), session_settings(
        spark, dict.fromkeys(config_keys, 77)
    ):
        raise InterruptedError
    assert (
        [spark.conf.get(key, None) for key in config_keys]
        == original_values
        == ["4", None]
    )


def test_only_scans_with_too_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(spark.range(0, 99, 1, 1), "id").rdd.getNumPartitions()
        == parallelism
    )
    partitioned_df = spark.range(0, 99, 1, parallelism)
    assert repartition_small_scan(partitioned_df, "id") is partitioned_df


def test_pagerank_retains_only_last_iteration(spark):
    checkpoint_dir = Path(get_shared_folder(spark))
    dirs_before = set(checkpoint_dir.glob("*/step-*"))
    chained_flights = [
        make_flight(n, origin=f"A{n}", dest=f"A{n + 1}") for n in range(15)
    ]
    assert pagerank(make_dataframe(spark, "flights", chained_flights)).count() == 16
    assert len(set(checkpoint_dir.glob("*/step-*")) - dirs_before) == 2


def test_loop_session_inherits_settings_without_modifying_parent(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        loop_session = create_loop_session(spark, 10)
    assert loop_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert [
        session.conf.get("spark.sql.adaptive.enabled")
        for session in (spark, loop_session)
    ] == ["true", "false"]
