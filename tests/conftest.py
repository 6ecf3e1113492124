import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_datasets
from wattloom.operators import blocks
from wattloom.session import build_session
from wattloom.sources.versions import VersionedOutput


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST and a half-hour offset, to catch timezone-dependent results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The inputs are tiny, so the optimising JIT compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_datasets(data_dir)
    return str(data_dir)


@pytest.fixture
def stop_at_publish(monkeypatch: pytest.MonkeyPatch):
    """Return a context manager that fails the job just before it publishes an output whose basename contains ``name``."""
    original_publish = VersionedOutput.publish

    @contextmanager
    def inject_failure(name: str):
        def publish_or_fail(output: VersionedOutput, *args, **kwargs):
            if name in output.path.rpartition("/")[2]:
                raise RuntimeError("stopped by the test")
            original_publish(output, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(VersionedOutput, "publish", publish_or_fail)
            yield

    return inject_failure


@pytest.fixture
def tiny_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Use two-day blocks so that gaps, lags and warm-up periods cross many block boundaries."""
    monkeypatch.setattr(blocks, "BLOCK_HOURS", 48)
