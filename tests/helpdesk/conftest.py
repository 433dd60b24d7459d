"""Fixtures that expose the help desk tables as a data directory for Spark and as DuckDB views."""

import os

import duckdb
import pytest

from quayside.helpdesk.declarations import INPUT_TABLES
from quayside.helpdesk.workspace import input_path


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in [*INPUT_TABLES, "load_specs"]:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'"
            )
        yield connection
