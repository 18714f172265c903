import pytest

from fairweather.session import build_session
from tests.awkward import write_edge_case_datasets
from tests.support import LARGE_DATA_SETTINGS, require_sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force small inputs through the large-data code paths for one test."""
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def sample():
    """Return the directory of the smallest sample datasets."""
    return require_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a directory of small edge-case datasets with nulls, duplicates, ties and boundary values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_datasets(data_dir)
    return str(data_dir)
