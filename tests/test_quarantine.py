import pytest

from basketweave.sinks.quarantine import get_valid_rows
from basketweave.sources.formats import parse_edges
from basketweave.sources.lines import LINE_SCHEMA
from tests.support import collect_rows


@pytest.mark.parametrize(
    "origin",
    [{}, {"file_name": "edges.txt", "line_no": 1}],
    ids=["plain", "with origin"],
)
def test_origin_columns_are_always_kept_in_quarantine_and_optional_for_valid_rows(
    spark, tmp_path, origin
):
    # The malformed line is synthetic test data.
    lines_df = spark.createDataFrame(
        [("edges.txt", 1, "1 2"), ("edges.txt", 2, "oops")], LINE_SCHEMA
    ).coalesce(1)
    (valid_row,) = get_valid_rows(
        parse_edges(lines_df), str(tmp_path / "quarantine"), with_origin=bool(origin)
    ).collect()
    assert valid_row.asDict() == {"src": 1, "dst": 2, **origin}
    assert collect_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        ("edges.txt", 2, "oops")
    ]
