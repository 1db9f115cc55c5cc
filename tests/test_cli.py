"""Test the command-line interface."""

from pathlib import Path

import pytest
from featurerec.jobs.publish import read_published
from featurerec.queries import streams
from featurerec.queries.run import QUERIES
from featurerec.sources.tables import CHANGES, MOVIES
from tests.support import rows


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in documentation] == []
