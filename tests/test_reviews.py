from basketweave.operators.reviews.counts import review_summary
from basketweave.operators.reviews.ratings import backtest_ratings
from basketweave.operators.reviews.sketches import (
    build_city_reviewer_sketches,
    estimate_reviewers,
    find_heavy_hitters,
)
from tests.support import collect_rows

SCHEMA = "review_id string, user_id string, business_id string, stars double, review_date string"


def test_reports_return_one_row_for_empty_input(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert collect_rows(review_summary(empty_df)) == [(0, 0, 0, (), 0, ())]
    sketches_df = build_city_reviewer_sketches(
        empty_df, spark.createDataFrame([], "business_id string, city string")
    )
    assert collect_rows(estimate_reviewers(sketches_df)) == [(True, None, 0)]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id < 2000 THEN 'early' WHEN id % 3 = 0 THEN '' WHEN id % 200 = 1 THEN 'light' ELSE string(id) END"
    counts = {
        key: n
        for key, n, _ in collect_rows(
            find_heavy_hitters(
                spark.range(400_000).selectExpr(f"{key_expr} AS key"), "key"
            )
        )
    }
    assert counts.keys() == {"early", ""}
    assert abs(counts["early"] - 2000) <= 400 and abs(counts[""] - 398_000 / 3) <= 400


def test_future_ratings_do_not_leak_into_predictions(spark):
    train_rows = [
        ("r1", "kind", "b", 5.0, "2018"),
        ("r2", "harsh", "b", 1.0, "2018"),
        ("r3", None, None, 3.0, "2017"),
    ]

    def get_predictions(stars):
        test_rows = [
            (*ids, stars, "2019")
            for ids in (("x", "kind", "b"), ("y", "harsh", "new"), ("z", None, None))
        ]
        return dict(
            collect_rows(
                backtest_ratings(
                    spark.createDataFrame(train_rows + test_rows, SCHEMA), 2019
                ).drop("stars")
            )
        )

    predictions = get_predictions(1.0)
    assert predictions == get_predictions(5.0)
    assert predictions["y"] < predictions["z"] == 3.0 < predictions["x"]
