"""Shared fixtures: the Spark session, sample extracts and the nightly tables built from them."""

import pytest

from pricepact.plans.nightly.queries import nightly_refresh
from pricepact.session import build_session
from tests.support import write_dirty_extracts, get_sample_folder, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            # Allow two attempts per task so tests can inject a task failure.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def rough_sample(spark, tmp_path_factory):
    return write_dirty_extracts(
        get_sample_folder("sf0.01"), tmp_path_factory.mktemp("extracts")
    )


@pytest.fixture(scope="session")
def published(spark, rough_sample, tmp_path_factory):
    """Publish the nightly tables from the dirty sample extracts and return the output directory."""
    output_dir = str(tmp_path_factory.mktemp("published"))
    nightly_refresh(spark, rough_sample, output_dir=output_dir)
    return output_dir
