import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product

from basketweave.llm.queries import balanced_shards
from basketweave.llm.recipe import read_corpus_table
from basketweave.llm.sharding import _compute_quotas, assign_shards
from basketweave.plans.limits import BROADCAST_ROWS, HOT_KEY_ROWS, PARTITION_ROWS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_df,
    with_clashing_columns,
)


def size(row) -> int:
    return len((row.text or "").encode()) + 1


def assert_shards_balanced_and_contiguous(rows, n_shards: int) -> None:
    mean_size = sum(map(size, rows)) / n_shards
    assert {row.shard for row in rows} <= set(range(n_shards))
    for shard in range(n_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(map(size, shard_rows)) - mean_size) <= 1.5 * max(map(size, rows))


def shards_by_text(rows) -> dict[str, Counter]:
    shards = defaultdict(Counter)
    for row in rows:
        shards[row.text][row.shard] += 1
    return shards


def test_query_balances_bytes_and_colocates_duplicate_texts(spark, corpus_dir):
    docs = read_corpus_table(spark, corpus_dir, "documents")
    rows = balanced_shards(spark, corpus_dir).join(docs, "doc_id", "full").collect()
    assert_shards_balanced_and_contiguous(rows, 16)
    assert all(
        (row.size, row.text_crc32) == (size(row), zlib.crc32((row.text or "").encode()))
        for row in rows
    )
    assert all(len(shards) == 1 for shards in shards_by_text(rows).values())


def test_hot_group_fills_shard_without_splitting_small_groups(spark, configure):
    configure({BROADCAST_ROWS: 0, HOT_KEY_ROWS: 100, PARTITION_ROWS: 50})
    texts = (
        ["the same text"] * 400
        + [f"pair {i // 2}" for i in range(100)]
        + [f"single {i}" for i in range(700)]
    )
    input_rows = [
        *enumerate(texts + EDGE_CASE_TEXTS[:-2]),
        (400, "pair 0"),
        (None, "pair 1"),
        (None, None),
    ]
    rows = assign_shards(
        with_clashing_columns(make_df(spark, input_rows)).selectExpr(
            "*", "'old' AS slot"
        ),
        5,
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert_clashing_columns_preserved(rows)
    assert_shards_balanced_and_contiguous(rows, 5)
    shards = shards_by_text(rows)
    assert (
        max(shards.pop("the same text").values()) * 14 > 0.85 * sum(map(size, rows)) / 5
    )
    assert all(len(shard_counts) == 1 for shard_counts in shards.values())


def test_groups_that_fit_in_one_shard_are_not_split(spark):
    texts = [f"group {i % 40:04}" for i in range(1_600)] + [
        f"alone {i:04}" for i in range(1_600)
    ]
    rows = assign_shards(make_df(spark, enumerate(texts))).collect()
    assert_shards_balanced_and_contiguous(rows, 16)
    assert all(len(shards) == 1 for shards in shards_by_text(rows).values())


def test_splits_fewer_groups_than_shards_when_all_rows_are_linked(spark):
    rows = assign_shards(
        make_df(spark, [(i, f"pair {i // 2:04}") for i in range(3_000)])
    ).collect()
    assert_shards_balanced_and_contiguous(rows, 16)
    assert sum(len(shards) > 1 for shards in shards_by_text(rows).values()) < 16


def test_small_graph_edge_cut_matches_brute_force_minimum(spark):
    pairs = [
        *combinations(range(0, 12, 2), 2),
        *combinations(range(1, 12, 2), 2),
        (0, 1),
        (4, 7),
    ]
    docs = make_df(spark, [(i, f"{i:02}") for i in range(16)])
    links = make_df(spark, pairs, "src bigint, dst bigint")
    shard_by_doc = dict(
        assign_shards(docs, 2, links).select("doc_id", "shard").collect()
    )
    bisections = (
        assignment for assignment in product((0, 1), repeat=16) if sum(assignment) == 8
    )
    assert sum(shard_by_doc.values()) == 8
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in pairs) == min(
        sum(s[a] != s[b] for a, b in pairs) for s in bisections
    )


def test_few_intra_community_links_cross_shards(spark):
    rng = random.Random(6)
    pairs = [
        (a, b) for a in range(400) for b in range(a // 10 * 10, a) if rng.random() < 0.7
    ]
    links = make_df(
        spark,
        [*pairs, pairs[0], (1, None), (2, 9_999), (3, 3)],
        "src bigint, dst bigint",
    )
    rows = assign_shards(
        make_df(spark, [(i, f"{i:03}") for i in range(400)]), 4, links, min_gain=0.2
    ).collect()
    assert_shards_balanced_and_contiguous(rows, 4)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in pairs) < 0.2 * len(pairs)


def test_quotas_allow_only_balanced_exchanges_between_full_shards():
    assert _compute_quotas([10, 10, 10], {(0, 1): 4, (1, 2): 4, (2, 0): 4}, 10) == {}
    assert _compute_quotas([10, 10, 7], {(0, 1): 8, (1, 0): 2, (0, 2): 3}, 10) == {1: 2}


def test_handles_empty_input_and_fewer_rows_than_shards(spark):
    assert assign_shards(make_df(spark, [])).collect() == []
    assert_shards_balanced_and_contiguous(
        assign_shards(make_df(spark, enumerate(EDGE_CASE_TEXTS[-3:]))).collect(), 16
    )
