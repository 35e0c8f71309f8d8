"""Shared test fixtures. ``TEST_DATA_DIR`` points to the folder containing the sample data sets."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import DataFrameWriter

from careledger.jobs import JOBS
from careledger.session import build_session
from tests.building import make_arrow_table, write_data_folder
from tests.comparing import assert_same_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "catalogue"),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_folder("sf0.1")


@pytest.fixture
def check_job(spark, tmp_path):
    """Return a function that runs a job on small input tables and checks its schema and rows."""

    def check(
        job_name: str, tables: dict, expected_schema: str, *expected_rows: tuple
    ) -> None:
        assert_same_rows(
            JOBS[job_name](spark, write_data_folder(tmp_path, tables)),
            make_arrow_table(expected_rows, expected_schema),
        )

    return check


@pytest.fixture
def shuffles(spark, monkeypatch) -> list[set[str]]:
    """Record the input column names of each shuffle planned for a Parquet write during the test."""
    shuffle_columns = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **options):
        execution = writer._df._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
        shuffle_columns.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return shuffle_columns


@pytest.fixture
def rows_read(spark):
    """Return a function that runs an action and counts the rows its tasks read from storage."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def count_input_records(action) -> int:
        first_job_id = jvm_context.dagScheduler().numTotalJobs()
        action()
        jvm_context.listenerBus().waitUntilEmpty()
        job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
        stage_ids = {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        # Spark evicts skipped stages from the status store first. They read no rows, so ignore them.
        retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
        return sum(
            jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in retained_stage_ids
        )

    return count_input_records


@pytest.fixture
def configure(spark):
    """Return a function that overrides session settings for the duration of one test."""
    original_settings: dict[str, str] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(original_settings)
