import os

import pytest
from pyspark.sql import DataFrameWriter

from aisleseat.session import build_session
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import get_physical_plan, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "aisleseat-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            # Tests run many tiny queries, so planning and warm-up dominate their runtime.
            "spark.buffer.pageSize": "1m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset with DST to verify that no result depends on the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_folder(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return a dataset directory with enough posts to train the models."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in EDGE_CASE_TABLES}
    )


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Run a test against the small, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def training_dir(request):
    """Run a classifier test against the medium and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_dir", "odd_dir"])
def corpus_dir(request):
    """Run a topic model test against the small and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable broadcasts and partition coalescing to test large-data code paths on small data."""
    configure(
        {
            "spark.aisleseat.broadcastBytes": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plans of checkpoints and Parquet writes, which the final plan omits."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet

    def spy_checkpoint(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df, *args, **kwargs)

    def spy_parquet(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans
