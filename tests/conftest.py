import os

import pytest

from postingmill import scratch
from postingmill.session import REQUIRED_SETTINGS, build_session
from postingmill.sources.dataset import DatasetReader
from postingmill.sources.landing import LandingZone
from postingmill.sources.store import PostingStore
from tests.awkward import write_edge_case_dataset
from tests.builders import write_dataset


@pytest.fixture(scope="session", autouse=True)
def spark():
    # Use a time zone with DST and a large UTC offset, since results must not depend on it.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    scratch.clear(session)


@pytest.fixture(scope="module", autouse=True)
def default_arrow_batches(spark):
    """Reset the Arrow batch size before each module, as corpus operators leave it set."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


@pytest.fixture
def plain_session(spark):
    """Simulate a caller-provided session with the library's required settings disabled."""
    session = spark.newSession()
    for config_key in REQUIRED_SETTINGS:
        session.conf.set(config_key, "false")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium(spark) -> DatasetReader:
    return DatasetReader(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def zone(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing zone"))


@pytest.fixture
def store(spark, tmp_path) -> PostingStore:
    return PostingStore(spark, str(tmp_path / "store"))
