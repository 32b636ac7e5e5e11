"""Fixtures shared by all tests."""

import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelscope.session import build_session
from tests import awkward, crawls
from tests.build import write_data_folder

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    # Far from UTC and with daylight saving, to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.driver.memory": "4g",
    # Thousands of tiny jobs favour fast JIT compilation and a small, reused heap over peak throughput.
    "spark.driver.extraJavaOptions": (
        "-Xmn512m -XX:+UseParallelGC -XX:+UseTransparentHugePages "
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
    ),
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session("reelscope tests", TEST_SETTINGS)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def executed_plans(spark: SparkSession, configure) -> Callable[[], list[str]]:
    """Return a function listing the physical plans run since its last call, planned as if every table were large."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.ui.explainMode": "simple",
        }
    )
    status_store = spark._jsparkSession.sharedState().statusStore()
    seen_ids = set()

    def get_new_plans() -> list[str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        runs = status_store.executionsList(
            max(status_store.executionsCount() - 100, 0), 100
        )
        plans = {
            run.executionId(): run.physicalPlanDescription()
            for run in map(runs.apply, range(runs.size()))
        }
        new_plans = [
            plan for execution_id, plan in plans.items() if execution_id not in seen_ids
        ]
        seen_ids.update(plans)
        return new_plans

    get_new_plans()
    return get_new_plans


@pytest.fixture
def work_done(spark: SparkSession) -> Callable[[Callable], dict[str, int]]:
    """Return a function that runs Spark actions and reports their `rows_read` from files and `bytes_shuffled`."""
    sc = spark.sparkContext

    def measure(actions: Callable) -> dict[str, int]:
        sc.setLocalProperty("spark.jobGroup.id", job_group := uuid.uuid4().hex)
        try:
            actions()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        stage_ids = {
            sid
            for job in tracker.getJobIdsForGroup(job_group)
            for sid in tracker.getJobInfo(job).stageIds
        }
        stages = [
            status_store.lastStageAttempt(sid)
            for sid in stage_ids
            if tracker.getStageInfo(sid)
        ]
        read = (stage.inputRecords() for stage in stages)
        shuffled = (stage.shuffleWriteBytes() for stage in stages)
        return {"rows_read": sum(read), "bytes_shuffled": sum(shuffled)}

    return measure


@pytest.fixture(scope="module")
def start_cases(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[..., dict[str, Future]]]:
    """Run the selected cases of a parametrised test concurrently, since Spark is mostly idle on small data.

    Each case calls `run_case` with its parameters. The returned futures are keyed by case name.
    """
    pool = ThreadPoolExecutor(max_workers=8)

    def submit_cases(test: Callable, run_case: Callable) -> dict[str, Future]:
        cases = [item for item in request.session.items if item.function is test]
        return {
            case.name: pool.submit(run_case, **case.callspec.params) for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def crawls_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("crawls"), **crawls.tables())
