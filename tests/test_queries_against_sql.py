"""Check every query that has a reference SQL statement against DuckDB's result for that statement."""

from importlib import import_module

import pytest

from basketweave.queries.catalog import get_all_queries
from tests.support import assert_same_rows


def _queries_with_sql():
    for name, query in get_all_queries().items():
        if statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        ):
            yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, db, query, statement):
    result_df = query(spark, data_dir)
    expected = db.sql(statement)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
