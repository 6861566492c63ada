"""Every query with reference SQL returns exactly the SQL's rows."""

import importlib

import pytest

from freightlanes.sqlcheck import all_reference_sql
from tests.conftest import dataset_dir
from tests.helpers import assert_same_rows, duckdb_rows

QUERY_MODULES = [
    importlib.import_module(f"freightlanes.queries.{m}") for m in ("lanes", "orders", "ingest")
]


def query_function(name):
    for module in QUERY_MODULES:
        f = getattr(module, name, None)
        if callable(f):
            return f
    raise LookupError(name)


SQL = all_reference_sql()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, dataset):
    root = dataset_dir(dataset)
    df = query_function(name)(spark, root)
    cols, expected = duckdb_rows(root, SQL[name])
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)
