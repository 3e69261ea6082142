import numpy as np
import pyarrow as pa
import pytest

from basketweave.llm.search import (
    TILE_VALUES,
    _prune_by_upper_bound,
    _BlockedVectors,
    nearest_neighbours,
)
from tests.llm.corpora import make_df, with_clashing_columns
from tests.support import assert_same_rows

INTEGERS = "vec_id bigint, embedding array<bigint>"
DOUBLES = "vec_id bigint, embedding array<double>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize(
    "limits", [{}, {TILE_VALUES: 2_000}], ids=["one tile", "many tiles"]
)
def test_integer_search_with_many_ties_matches_brute_force(spark, configure, limits):
    configure(limits)
    rng = np.random.default_rng(9)
    vectors = (
        rng.integers(-2, 3, (500, 21)).tolist()
        + [[2] * 21] * 200
        + [[0] * 21, [], [5], [2**30 + 1] * 3, [2**30] * 3]
    )
    valid_rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    edge_case_rows = [
        valid_rows[0],
        (None, [9] * 21),
        (1_000, None),
        (1_001, [9, None]),
    ]
    queries = valid_rows[::7] + valid_rows[-4:]
    result = nearest_neighbours(
        *(
            with_clashing_columns(make_df(spark, rows + edge_case_rows, INTEGERS))
            for rows in (queries, valid_rows)
        ),
        5,
    )
    assert_same_rows(result, brute_force_top_k(queries, valid_rows, 5))


@pytest.mark.parametrize("k", [3, 400])
def test_double_search_matches_brute_force(spark, k):
    valid_rows = list(
        enumerate(
            (
                np.random.default_rng(10).normal(size=(300, 40)) * 0.8 ** np.arange(40)
            ).tolist()
        )
    )
    vectors = make_df(
        spark, [*valid_rows, (-1, [float("nan")]), (-2, [float("inf")])], DOUBLES
    )
    assert_same_rows(
        nearest_neighbours(vectors.filter("vec_id < 9"), vectors, k),
        brute_force_top_k(valid_rows[:9], valid_rows, k),
    )


def test_upper_bound_prunes_before_reading_last_block():
    values = np.random.default_rng(11).normal(size=(200, 32)) * 0.5 ** np.arange(32)
    vectors = _BlockedVectors.of(
        pa.table({"vec_id": range(200), "embedding": values.tolist()}), 4
    )
    scores = values @ values.T
    thresholds = np.sort(scores)[:, -3]
    # Inflate the last block without updating the norms, so any pair not pruned before that block would be returned.
    vectors.blocks[-1] = 100
    row, column = _prune_by_upper_bound(vectors, vectors, thresholds)
    assert (
        set(zip(*np.nonzero(scores >= thresholds[:, None]))) <= set(zip(row, column))
        and len(row) < 4 * 200
    )


def test_scores_saturate_on_bigint_overflow(spark):
    vectors = make_df(
        spark, [(1, [2**40]), (2, [2**40]), (3, [-(2**40)]), (4, [3])], INTEGERS
    )
    result = nearest_neighbours(vectors.filter("vec_id = 1"), vectors, 3).orderBy(
        "rank"
    )
    assert [row.score for row in result.collect()] == [2**63 - 1, 3 * 2**40, 1 - 2**63]


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = make_df(spark, [(1, [1])], INTEGERS)
    empty_df = make_df(spark, [], INTEGERS)
    assert (
        nearest_neighbours(non_empty_df, empty_df, 2).collect()
        == nearest_neighbours(empty_df, non_empty_df, 2).collect()
        == []
    )
