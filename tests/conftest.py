import os
import uuid
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tallymill.schemas import INPUT_TABLES
from tallymill.session import build_session, with_settings
from tests.frames import make_arrow_table, write_tables
from tests.odd_tables import make_edge_case_rows

# Each Hypothesis example runs a Spark job, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Disable automatic broadcast joins and partition coalescing so even tiny inputs are spread over several tasks.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Some tests lose shuffle output far more often than a cluster would.
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in INPUT_TABLES}
    )


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a DDL schema."""
    return lambda rows, schema: spark.createDataFrame(
        make_arrow_table(rows, schema), schema
    )


@pytest.fixture
def db(spark, tmp_path) -> str:
    """Create a new catalog database at a path that requires escaping."""
    args = {
        "name": f"test_{uuid.uuid4().hex}",
        "location": str(tmp_path / "tables 100%"),
    }
    spark.sql("CREATE DATABASE IDENTIFIER(:name) LOCATION :location", args=args)
    return args["name"]


@pytest.fixture
def as_if_large(spark):
    with with_settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request, spark):
    """Run a test against both the small-input and large-input code paths."""
    with with_settings(spark, LARGE_DATA_CONFIG if request.param == "large" else {}):
        yield


@pytest.fixture
def foreign_session(spark):
    """Apply settings that must not affect results: a time zone with daylight saving, and ANSI mode disabled."""
    with with_settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        yield
