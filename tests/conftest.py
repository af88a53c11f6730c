"""Shared fixtures. ``TEST_DATA_DIR`` points to the sample tables, grouped by scale factor."""

import logging
import os
from functools import partial
from pathlib import Path
from uuid import uuid4

import pytest
from hypothesis import HealthCheck, settings

from crewledger.session import build_session
from crewledger.sources.versions import VersionedTable
from tests.building import source_frame, write_tables
from tests.comparing import physical_plan
from tests.messy import generate_messy_tables

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        # On tiny tables, runtime is dominated by code compilation and zeroing memory pages.
        "spark.buffer.pageSize": "2m",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("crewledger-tests", options)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(generate_messy_tables(0), [])
    )


@pytest.fixture
def table(spark):
    """Build a source table from dictionaries that specify only the relevant columns."""
    return partial(source_frame, spark)


@pytest.fixture
def configure(spark):
    """Override session configuration for the duration of a test."""
    original_conf = {}

    def set_conf(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def low_skew_limits(monkeypatch):
    """Lower the hot-key thresholds so that small tables exercise the skew-handling code paths."""
    monkeypatch.setattr("crewledger.operators.pages.PAGE_ROWS", 12)
    monkeypatch.setattr("crewledger.operators.ordered.CHUNK_BITS", 3)
    monkeypatch.setattr("crewledger.operators.skew.ROWS_PER_SALT", 10)


@pytest.fixture
def write_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each versioned table's latest write, keyed by table name."""
    plans, original_stage = {}, VersionedTable.stage

    def record_plan(table, rows, **options):
        plans[Path(table.path).name] = physical_plan(rows)
        return original_stage(table, rows, **options)

    monkeypatch.setattr(VersionedTable, "stage", record_plan)
    return plans


@pytest.fixture
def rows_read(spark):
    """Return a function that runs an action and counts the rows its tasks read from files."""
    sc = spark.sparkContext._jsc.sc()

    def count_input_records(action) -> int:
        tag = uuid4().hex
        sc.addJobTag(tag)
        try:
            action()
        finally:
            sc.removeJobTag(tag)
        sc.listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc.statusStore()
        jobs = (
            tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)
        )
        stages = {
            stage_id: tracker.getStageInfo(stage_id)
            for job in jobs
            for stage_id in job.stageIds()
        }
        # In a long-running session, Spark immediately evicts skipped stages from the status store.
        retained_stages = (info.get() for info in stages.values() if info.isDefined())
        executed_stage_ids = (
            info.stageId() for info in retained_stages if info.numCompletedTasks()
        )
        return sum(
            store.lastStageAttempt(stage_id).inputRecords()
            for stage_id in executed_stage_ids
        )

    return count_input_records


@pytest.fixture
def reports(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, logger="crewledger")
    return caplog
