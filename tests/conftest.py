"""Fixtures shared by all tests."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from logmoat.jobs.training import train_suite
from logmoat.plans.models import archive_scoring_bundle, feature_matrix_export
from logmoat.primitives.lookup import BROADCAST_LIMIT_SETTING
from logmoat.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.comparison import collect_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize tests over the realistic dataset and the synthetic edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def trained(spark, medium_dir, tmp_path_factory):
    """Train a model bundle and return the feature matrix, bundle path and metrics."""
    output_dir = tmp_path_factory.mktemp("trained")
    feature_matrix = feature_matrix_export(spark, medium_dir)
    metrics = collect_rows(
        train_suite(feature_matrix, output_dir / "bundle", output_dir / "metrics")
    )
    return SimpleNamespace(
        matrix=feature_matrix, bundle_path=output_dir / "bundle", metrics=metrics
    )


@pytest.fixture(scope="session")
def scoring_bundle(spark, medium_dir):
    return archive_scoring_bundle(spark, medium_dir)


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a function that writes input tables to a new directory. Omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def apply_settings(settings):
        for key, value in settings.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure):
    """Disable broadcasts and partition coalescing to exercise the code paths for large inputs."""
    configure(
        {
            BROADCAST_LIMIT_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
