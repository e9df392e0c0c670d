import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ripplecast.operators.lookup import MAX_BROADCAST_BYTES_KEY
from ripplecast.session import build_session, configured
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("tests", local_cores=8)
    session.sparkContext.setLogLevel("ERROR")
    # Use a non-UTC time zone to catch results that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    """Path to the dataset with 500 training rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    """Path to the dataset with 5,000 training rows, enough for models to learn a signal."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    """Path to the dataset with 50,000 training rows, enough for well-calibrated probabilities."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tiny: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the tiny dataset plus nulls, extreme values, unusual text and a hot key with a third of the rows."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(tiny, data_dir)
    return data_dir


@pytest.fixture(params=["broadcast", "join"])
def either_lookup(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test twice: with default settings and with lookup table broadcasting disabled."""
    with configured(
        spark, {MAX_BROADCAST_BYTES_KEY: 0} if request.param == "join" else {}
    ):
        yield


@pytest.fixture
def collected_bytes(spark, monkeypatch):
    sizes, dataframe_cls = [], type(spark.range(1))
    to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes
