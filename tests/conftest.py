import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from botsieve.operators.joins import BROADCAST_LIMIT_SETTING
from botsieve.session import build_session, overriding
from tests import traffic

_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a fractional-hour UTC offset to expose time zone dependencies.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_dataset_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables covering edge cases."""
    return traffic.write_tables(tmp_path_factory.mktemp("odd"), traffic.odd_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return traffic.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so every join runs as if both sides were large."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, settings):
        yield


@pytest.fixture
def side_by_side(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[..., None]:
    """Run ``check(session, **parameters)`` concurrently for all selected cases of a test.

    Single-threaded query planning dominates on tiny inputs, so this saves most of a slow test's
    runtime. Each case gets its own session and still passes or fails independently.
    """

    def run(check: Callable[..., None]) -> None:
        if _OUTCOME_KEY not in request.node.stash:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                for case in cases:
                    session = spark.newSession()
                    case.stash[_OUTCOME_KEY] = pool.submit(
                        check, session, **case.callspec.params
                    )
        request.node.stash[_OUTCOME_KEY].result()

    return run
