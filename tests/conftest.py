"""Shared pytest fixtures for the Spark session and test datasets."""

import os
import pickle
from dataclasses import replace
from pathlib import Path

import pytest

from aircast.ml.models import CANDIDATE_LEARNERS
from aircast.session import build_session
from tests import awkward_data
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so use one with a large, fractional-hour UTC offset.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    """Path to a dataset with about 1,300 history snapshots."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    """Path to a dataset with about 13,000 history snapshots, enough for the models to reach their expected accuracy."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Path to a dataset in which every input table contains schema-valid edge cases."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Path to a dataset in which every input table is empty."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def brief_training(monkeypatch):
    """Train with fewer trees and epochs, for tests that check job behavior rather than model accuracy."""
    overrides = {
        "random_forest": {"trees": 8},
        "boosted_deep": {"rounds": 3},
        "boosted_light": {"rounds": 3},
        "neural_network": {"epochs": 3},
    }
    for name, hyperparams in overrides.items():
        monkeypatch.setitem(
            CANDIDATE_LEARNERS, name, replace(CANDIDATE_LEARNERS[name], **hyperparams)
        )


@pytest.fixture
def broadcasts(spark, monkeypatch) -> list[bytes]:
    """Capture every value broadcast during a test, in the pickled form that executors receive."""
    payloads = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: payloads.append(pickle.dumps(value)) or original_broadcast(value),
    )
    return payloads
