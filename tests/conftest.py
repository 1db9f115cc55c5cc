"""Shared fixtures for Spark sessions and test data."""

import os
from pathlib import Path

import pytest

from featurerec.matching.join import FeatureJoin
from featurerec.plans.scratch import CHECKPOINT_DIR, IterationCheckpointer
from featurerec.plans.tiles import explode_blocks
from featurerec.session import session_builder
from featurerec.sources.files import Folder
from tests import awkward
from tests.support import TEST_SPARK_CONF, final_plan, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = TEST_SPARK_CONF | {CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared"))}
    session = (
        session_builder("featurerec tests")
        .master("local[*]")
        .config(map=conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def hot_spark(spark):
    """Return a session that treats a feature shared by only a few items as a hot key."""
    return create_session(spark, "parts")


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    awkward.write_tables(data_dir)
    return data_dir


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes the named table's next write fail just before it commits."""
    original_touch = Folder.touch
    tables_to_fail = set()

    def touch_or_fail(folder, name):
        table_name = Path(folder.path).parent.name
        if table_name in tables_to_fail:
            tables_to_fail.remove(table_name)
            raise InterruptedError(table_name)
        original_touch(folder, name)

    monkeypatch.setattr(Folder, "touch", touch_or_fail)
    return tables_to_fail.add


@pytest.fixture
def shipped_shares(monkeypatch):
    """Record the fraction of matches that each feature join shuffles to its query items."""
    fractions = []
    original_gathered = FeatureJoin.gathered

    def record_and_gather(join, blocks, fan_out):
        fractions.append(
            explode_blocks(blocks).count()
            / sum(band.pairs for band in join.fan_out.bands)
        )
        return original_gathered(join, blocks, fan_out)

    monkeypatch.setattr(FeatureJoin, "gathered", record_and_gather)
    return fractions


@pytest.fixture
def loop_plans(monkeypatch):
    """Record the physical plan of each iteration state checkpointed during the test."""
    plans = []
    original_advance = IterationCheckpointer.advance

    def record_and_advance(checkpointer, state):
        plans.append(final_plan(state))
        return original_advance(checkpointer, state)

    monkeypatch.setattr(IterationCheckpointer, "advance", record_and_advance)
    return plans
