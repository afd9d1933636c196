"""Fixtures shared by all tests."""

import itertools
import os
from collections.abc import Callable, Iterator
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up_tables import (
    DAYLIGHT_SAVING_ZONE,
    write_empty_tables,
    write_edge_case_tables,
    write_seasonal_tables,
)
from zonecast.models import boosting, trials
from zonecast.session import session_builder, session_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        session_builder("zonecast tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def daylight_saving(spark: SparkSession) -> Iterator[None]:
    """Use a session time zone in which 2024-03-10 02:30 falls in the DST gap."""
    with session_settings(spark, {"spark.sql.session.timeZone": DAYLIGHT_SAVING_ZONE}):
        yield


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Spread small test data across many partitions to simulate a large dataset."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def few_trees(monkeypatch: pytest.MonkeyPatch) -> None:
    """Cap the tree count for model workflow tests; accuracy tests fit full-size models."""

    def fit_small_model(train_df, features, settings):
        capped_settings = replace(settings, tree_count=min(settings.tree_count, 4))
        return boosting.fit_model(train_df, features, capped_settings)

    monkeypatch.setattr(trials, "fit_model", fit_small_model)


@pytest.fixture
def fail_once(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Simulate a single crash immediately after the nth call to a function completes."""

    def patch(target: object, name: str, after_call: int = 1) -> None:
        original = getattr(target, name)
        call_counter = itertools.count(1)

        def failing_wrapper(*args, **kwargs):
            result = original(*args, **kwargs)
            if next(call_counter) == after_call:
                raise RuntimeError("simulated crash")
            return result

        monkeypatch.setattr(target, name, failing_wrapper)

    return patch


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def seasonal_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_seasonal_tables(tmp_path_factory.mktemp("seasonal"))
