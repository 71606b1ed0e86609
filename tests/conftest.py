import itertools
import os
from pathlib import Path

import pytest

from lakedock.session import build_session
from lakedock.skew import ROWS_PER_SLICE_SETTING
from lakedock.sources import blobs, storage
from lakedock.sources.warehouse import Warehouse
from tests.helpers import STOP_MESSAGE


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Allow extra stage retries, since some tests repeatedly force the loss of shuffle output.
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings):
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
def tiny_slices(configure):
    """Lower the slice size so a few rows trigger the skew handling used for hot keys in large tables."""
    configure({ROWS_PER_SLICE_SETTING: "3"})


@pytest.fixture
def tiny_pieces(monkeypatch):
    """Lower the chunk size so tiny files are passed by location and read in chunks, like multi-gigabyte files."""
    monkeypatch.setattr(blobs, "PIECE_BYTES", 8)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Provide an empty warehouse. Teardown drops its databases from the session catalog to free the table names."""
    yield Warehouse(spark, str(tmp_path / "warehouse"))
    for database in ("shop", "film"):
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Simulate a job crash on the nth commit to a table whose path contains the given substring."""
    original_publish = storage.publish_text

    def inject_failure(table, nth=1, stored=False):
        countdown = itertools.count(nth - 1, -1)

        def publish_or_fail(spark, location, text):
            should_fail = table in location and next(countdown) == 0
            if stored or not should_fail:
                original_publish(spark, location, text)
            if should_fail:
                raise RuntimeError(STOP_MESSAGE)

        monkeypatch.setattr(storage, "publish_text", publish_or_fail)

    return inject_failure


def _dataset(name):
    dataset_dir = Path(os.environ["TEST_DATA_DIR"]) / name
    if not dataset_dir.is_dir():
        pytest.skip(f"there is no dataset {name}")
    return str(dataset_dir)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request):
    """Parametrize over the sample dataset and a variant with extra nulls and duplicates."""
    return _dataset(request.param)


@pytest.fixture(scope="session")
def small_data_dir():
    return _dataset("sf0.001")
