import os

import duckdb
import pytest


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to a sample dataset of 1,000 realistic documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sql(data_dir):
    """Return a function that runs DuckDB SQL against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return lambda statement: connection.execute(statement).fetchall()
