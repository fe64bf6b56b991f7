import os
from collections.abc import Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import quick_settings, samples
from tillwise.operators.sampling import stratified_split
from tillwise.session import local_session
from tillwise.sources.tables import LINE_SCHEMA, create_local_df


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(cores=8, memory="8g")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the standard tables with about 200 customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to the standard tables with about 2,000 customers, enough to measure accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to the standard tables with about 20,000 customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return samples.write_tables(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def worked_lines(spark) -> DataFrame:
    return create_local_df(spark, samples.EXAMPLE_LINES, LINE_SCHEMA)


@pytest.fixture(scope="session")
def planted_split(spark) -> DataFrame:
    """Stratified split of synthetic customers.

    The label depends on ``samples.SYNTHETIC_FEATURES`` in a known way.
    """
    return stratified_split(
        create_local_df(
            spark, samples.make_synthetic_customers(), samples.SYNTHETIC_SCHEMA
        )
    )


@pytest.fixture
def as_if_large(monkeypatch) -> None:
    quick_settings.lower_size_thresholds(monkeypatch)


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def set_conf(spark) -> Iterator:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    with ExitStack() as stack:

        def override_conf(key: str, value: str) -> None:
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)

        yield override_conf
