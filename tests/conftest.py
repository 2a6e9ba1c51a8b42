from __future__ import annotations

import os

import hypothesis
import pytest

from chartverse.session import build_session
from chartverse.sources.workspace import Workspace
from tests.tables import make_edge_case_tables, write_tables

# Each example is a whole column of values and runs one Spark job, so examples are large and shrinking is disabled.
hypothesis.settings.register_profile(
    "spark",
    deadline=None,
    phases=[hypothesis.Phase.generate],
    database=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01",
            returncode=pytest.ExitCode.USAGE_ERROR,
        )
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(overrides):
        for name, value in overrides.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def rows_read(spark):
    """Count the input records that all tasks read from files during an action. A cached batch counts as one record."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm

    def get_input_records_by_stage():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages = context.statusStore().stageList(
            None, False, False, no_quantiles, jvm.java.util.ArrayList()
        )
        return {
            stage.stageId(): stage.inputRecords()
            for stage in map(stages.apply, range(stages.size()))
        }

    def count_rows_read(action):
        baseline = get_input_records_by_stage()
        action()
        return sum(
            count
            for stage_id, count in get_input_records_by_stage().items()
            if stage_id not in baseline
        )

    return count_rows_read
