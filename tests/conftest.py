"""Shared fixtures: one local SparkSession and the sample data folders.

The folder holding the sample scales (sf0.001, sf0.01, sf0.1 and odd) comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
from pathlib import Path

import duckdb
import pytest

ROOT = str(Path(__file__).resolve().parents[1])
sys.path.insert(0, ROOT)
# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

from playmarts.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, app_name="playmarts-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck_over(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw source of ``data_dir`` as a view of its name."""
    con = duckdb.connect()
    for name in ["pbp", "player_stats", "rosters", "schedules"]:
        con.execute(f"create view {name} as select * from read_parquet('{data_dir}/{name}.parquet')")
    return con
