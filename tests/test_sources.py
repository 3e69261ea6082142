import csv
import gzip
import io
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from basketweave.sources.formats import parse_csv, parse_edges, parse_json
from basketweave.sources.lines import read_feed
from tests.support import assert_same_rows, physical_plan, collect_rows, write_file


def make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "raw_line string")


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 0}
    )
    files = {
        "a.txt": ["x" * (n % 17) for n in range(400)],
        "b.txt": ["", "y" * 1000, "z"],
        "c.txt": ["only"],
    }
    for name, lines in files.items():
        write_file(tmp_path / name, lines)
    (tmp_path / "d.txt.gz").write_bytes(gzip.compress(b"one\r\ntwo"))
    files["d.txt.gz"] = ["one", "two"]
    feed_df = read_feed(
        spark, str(tmp_path), lambda df: df.selectExpr("*", "false AS is_valid")
    )
    assert_same_rows(
        [
            (Path(path).name, line_number, line)
            for path, line_number, line, _ in collect_rows(feed_df)
        ],
        [
            (name, line_number, line)
            for name, lines in files.items()
            for line_number, line in enumerate(lines, 1)
        ],
    )


def test_json_must_be_exactly_one_standard_object(spark):
    # These lines are intentionally malformed.
    malformed = [
        "",
        "null",
        "[{}]",
        "{} {}",
        "{},{}",
        '{"a":"x",}',
        "{'a':'x'}",
        '{"n":NaN}',
        '{"n":04}',
        '{"z":"\\q"}',
    ]
    malformed += [
        '{"a":"\\q","n":1}',
        '{"a":"x"',
        "{}]}",
        '{},{"_seal":"1"}]}',
        "{} // note",
    ]
    parsed_df = parse_json(
        make_lines_df(spark, malformed), {"a": "string", "n": "double"}
    )
    assert collect_rows(parsed_df) == [(line, False, None, None) for line in malformed]


def test_non_numeric_value_is_null_without_affecting_other_fields(spark):
    cases = {
        "4": 4.0,
        "4.10": 4.1,
        "-25e-1": -2.5,
        '"4"': None,
        "true": None,
        "[4]": None,
        '{"n":4}': None,
    }
    lines_df = make_lines_df(spark, [f'{{"n":{n},"a":"\\u00e9"}}' for n in cases])
    parsed_df = parse_json(lines_df, {"a": "string", "n": "double"})
    assert [row[1:] for row in collect_rows(parsed_df)] == [
        (True, "é", value) for value in cases.values()
    ]


def test_filters_do_not_parse_a_line_twice(spark):
    lines_df = make_lines_df(spark, ["x"])
    assert (
        physical_plan(
            parse_json(lines_df, {"a": "string"}).filter("is_valid AND a > ''")
        ).count("from_json")
        == 1
    )
    assert (
        physical_plan(parse_csv(lines_df, {"a": 1, "b": 2}).filter("is_valid")).count(
            "from_csv"
        )
        == 1
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text("a0 ,\"#\\\t'é", max_size=4), min_size=1, max_size=5),
        min_size=60,
    ),
    st.booleans(),
)
def test_csv_round_trip(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    parsed_df = parse_csv(
        make_lines_df(spark, buffer.getvalue().splitlines()), {"a": 1, "c": 3}
    )
    expected = [
        (a or None, c or None, bool(a and c))
        for a, _, c, *_ in ([*record, "", ""] for record in records)
    ]
    assert [row[1:] for row in collect_rows(parsed_df)] == expected


def test_parse_edges_with_numeric_and_string_ids(spark):
    lines_df = make_lines_df(
        spark, ["007 7 0.5", "v1 2", "1  2", "1\t2", f"{10**18} 1"]
    )
    assert collect_rows(
        parse_edges(lines_df).filter("is_valid").select("src", "dst")
    ) == [(7, 7)]
    string_edges_df = (
        parse_edges(lines_df, numeric_ids=False).filter("is_valid").select("src", "dst")
    )
    assert collect_rows(string_edges_df) == [
        ("007", "7"),
        ("v1", "2"),
        (str(10**18), "1"),
    ]
