"""Compare each corpus query that has a reference SQL statement with DuckDB's result for that statement."""

import duckdb
import pytest

from basketweave.llm import queries, queries_sql
from basketweave.sources.tables import table_path
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(queries_sql) if name.isupper()]
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    db = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        db.read_parquet(table_path(corpus_dir, table)).create_view(table)
    result = getattr(queries, name)(spark, corpus_dir)
    expected = db.sql(getattr(queries_sql, name.upper()))
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
