"""Each query with reference SQL gives the same rows as that SQL in DuckDB."""

import duckdb
import pytest

from uploadpulse import schemas
from uploadpulse.plans import batch, compare, maintenance, reference_sql

QUERIES = {name: getattr(module, name) for module in (batch, maintenance) for name in reference_sql.oracles() if hasattr(module, name)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def views(folder):
    """The tables of a folder as DuckDB views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in schemas.TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference(spark, folder, name):
    import os

    if not os.path.exists(f"{folder}/upload_events.parquet"):
        pytest.skip("no such folder")
    ref = compare.rows_of(views(folder).execute(reference_sql.oracles()[name]).df())
    got = compare.spark_rows(QUERIES[name](spark, folder))
    assert got == ref, compare.differences(got, ref)
