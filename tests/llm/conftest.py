"""The corpus operators' functions run in Python workers, which need the library."""

from __future__ import annotations

import pytest

from reelstats.session import ship_library


@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    ship_library(spark)
