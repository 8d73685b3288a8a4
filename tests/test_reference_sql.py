"""Every query that has reference SQL returns the same rows and columns as DuckDB running it.

The statements (``marketlake/plans/sql``) state each result plainly over the raw tables; the
Spark plans add pre-aggregation, broadcasts and written intermediate tables. Both run on the
smallest extract and on the odd extract with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from marketlake import catalog
from marketlake.plans.reference_sql import reference_names, reference_sql

from row_compare import same_rows

EXTRACTS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def duck(data_root):
    connections = {}
    for extract in EXTRACTS:
        folder = os.path.join(data_root, extract)
        if not os.path.isdir(folder):
            continue
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        connections[extract] = con
    yield connections
    for con in connections.values():
        con.close()


@pytest.mark.parametrize("extract", EXTRACTS)
@pytest.mark.parametrize("name", reference_names())
def test_query_matches_reference_sql(spark, data_root, duck, name, extract):
    if extract not in duck:
        pytest.skip(f"extract {extract} not present")
    folder = os.path.join(data_root, extract)
    result = getattr(catalog, name)(spark, folder)
    got = result.collect()
    expected = duck[extract].execute(reference_sql(name))
    columns = [d[0] for d in expected.description]
    assert result.columns == columns
    assert same_rows(got, expected.fetchall())
