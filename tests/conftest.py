"""Shared fixtures: a Spark session and a synthetic loan book."""

from __future__ import annotations

import pytest

from duewatch.session import build_session
from tests.books import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("duewatch tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def book(tmp_path_factory) -> str:
    """Return a data directory with a small loan book covering every kind of data quality issue."""
    return write_tables(tmp_path_factory.mktemp("book"), make_edge_case_tables())
