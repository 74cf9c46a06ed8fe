import json
import os
from pathlib import Path

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from blocktime.session import start_session
from tests.datasets import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session with a large UTC offset and daylight saving, to catch results that depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the shared sample dataset of 50,000 flights."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to a small edge-case dataset with many nulls, ties, duplicates and boundary values."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def store_connector(spark) -> str:
    """Fake key-value store connector that records each write in `<store>/<table>.json`."""

    class Writer(DataSourceWriter):
        def __init__(self, target: str, **call_args):
            self.target, self.call = target, call_args

        def write(self, rows):
            message = WriterCommitMessage()
            message.rows = list(map(list, rows))
            return message

        def commit(self, messages):
            rows = [row for message in messages for row in message.rows]
            Path(self.target).write_text(json.dumps(self.call | {"rows": rows}))

    class Store(DataSource):
        def writer(self, schema, overwrite):
            return Writer(
                "{store}/{table}.json".format_map(self.options),
                columns=schema.names,
                overwrite=overwrite,
            )

    spark.dataSource.register(Store)
    return Store.name()
