import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from basketweave.operators.baskets import lattice, mining, segments
from basketweave.operators.baskets.containment import count_itemsets, match_bundles
from basketweave.operators.baskets.exploring import preview_itemsets, top_itemsets
from basketweave.operators.baskets.mining import frequent_itemsets
from basketweave.operators.baskets.model import Baskets, Support
from basketweave.operators.baskets.overlap import find_overlapping_baskets
from basketweave.operators.baskets.recommending import (
    backtest_recommendations,
    recommend_items,
)
from basketweave.operators.baskets.son import SonSearch
from basketweave.plans.limits import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    MINING_TASK_ENTRIES,
    WIDE_BASKET_ITEMS,
)
from tests import brute_force as brute
from tests.support import assert_same_rows, collect_rows

PLAN_CONFS = {
    "small data": {},
    "wide baskets": {WIDE_BASKET_ITEMS: 4},
    "large data": {
        WIDE_BASKET_ITEMS: 6,
        MINING_TASK_ENTRIES: 40,
        BROADCAST_ROWS: 0,
        HOT_KEY_ROWS: 30,
    },
}


def make_basket_items_df(spark, baskets):
    rows = [
        (f"b{number}", item) for number, items in enumerate(baskets) for item in items
    ]
    edge_case_rows = [*rows[:3], (None, "a"), ("b0", None)]
    return spark.createDataFrame(
        rows + edge_case_rows, "basket string, item string"
    ).coalesce(2)


def make_baskets(spark, baskets):
    return Baskets.of(make_basket_items_df(spark, baskets), "basket", "item")


def counted(supports):
    return [(itemset, len(itemset), support) for itemset, support in supports.items()]


@pytest.fixture(scope="module")
def skewed():
    """Return skewed baskets: most contain item ``a``, some are duplicates, and three contain every item."""
    rng, items = random.Random(3), "abcdefghijkl"
    random_baskets = [
        {item for i, item in enumerate(items) if rng.random() < 1.6 / (i + 2)}
        for _ in range(90)
    ]
    return random_baskets + [set("cdkl")] * 5 + [set(items)] * 3


@pytest.mark.parametrize("plan", PLAN_CONFS)
def test_frequent_itemsets_match_brute_force_for_every_plan(
    spark, configure, skewed, plan
):
    configure(PLAN_CONFS[plan])
    assert_same_rows(
        frequent_itemsets(make_baskets(spark, skewed), 6),
        counted(brute.itemsets(skewed, 6)),
    )


def test_finds_itemsets_that_occur_only_in_wide_baskets(spark, configure):
    configure({WIDE_BASKET_ITEMS: 3})
    baskets = (
        [set("abcd")] * 40 + [set("abce")] * 30 + [set("ab")] * 5 + [set("ad")] * 28
    )
    assert_same_rows(
        frequent_itemsets(make_baskets(spark, baskets), 68),
        counted(brute.itemsets(baskets, 68)),
    )


def test_mining_matches_spark_ml_fpgrowth(spark, skewed):
    transactions_df = spark.createDataFrame(
        [(sorted(items),) for items in skewed], "items array<string>"
    )
    model = FPGrowth(minSupport=6.5 / len(skewed)).fit(transactions_df)
    expected = [
        (sorted(items), len(items), support)
        for items, support in model.freqItemsets.collect()
    ]
    assert_same_rows(frequent_itemsets(make_baskets(spark, skewed), 7), expected)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    baskets=st.lists(
        st.sets(st.sampled_from(["", "10", "9", "a", "A", "é"])), max_size=12
    ),
    support=st.integers(1, 3),
    max_size=st.integers(1, 4),
)
def test_mining_matches_brute_force(spark, baskets, support, max_size):
    expected = {
        itemset: n
        for itemset, n in brute.itemsets(baskets, support).items()
        if len(itemset) <= max_size
    }
    assert_same_rows(
        frequent_itemsets(make_baskets(spark, baskets), support, max_size),
        counted(expected),
    )


@pytest.mark.parametrize("n_wide", [1, 2, 100])
def test_wide_baskets_are_not_expanded_into_item_pairs(
    spark, configure, monkeypatch, n_wide
):
    """All 100,000 items are frequent, so projecting the wide baskets would produce up to five billion entries."""
    configure({WIDE_BASKET_ITEMS: 500})
    entry_counts, original_finish = [], mining._finish
    monkeypatch.setattr(
        mining,
        "_finish",
        lambda rows, n, max_size: entry_counts.append(n)
        or original_finish(rows, n, max_size),
    )
    basket_expr = f"explode(array(-1 - id div {100_000 // n_wide}, id div 2)) AS basket"
    result = frequent_itemsets(
        Baskets.of(
            spark.range(100_000).selectExpr(basket_expr, "id AS item"), "basket", "item"
        ),
        2,
    )
    assert_same_rows(
        result.groupBy("size", "support").count(), [(1, 2, 100_000), (2, 2, 50_000)]
    )
    assert entry_counts == [100_000]


def test_item_in_every_basket_generates_no_overlap_candidates(spark):
    pairs = spark.range(100_000).selectExpr(
        "explode(array(-1, id div 2)) AS basket", "id AS item"
    )
    overlaps = find_overlapping_baskets(Baskets.of(pairs, "item", "basket"), 2)
    assert_same_rows(overlaps.groupBy("n_common").count(), [(2, 50_000)])


@pytest.mark.parametrize("plan", PLAN_CONFS)
def test_count_itemsets_matches_brute_force_for_every_plan(
    spark, configure, skewed, plan
):
    configure(PLAN_CONFS[plan])
    candidates = [
        ("a",),
        ("a", "b"),
        ("a", "b"),
        ("c", "d", "k", "l"),
        ("a", "unknown"),
        tuple("abcdefghijkl"),
    ]
    supports = {
        itemset: sum(basket >= set(itemset) for basket in skewed)
        for itemset in candidates
    }
    itemsets = spark.createDataFrame(
        [(itemset,) for itemset in candidates], "itemset array<string>"
    )
    assert_same_rows(
        count_itemsets(make_baskets(spark, skewed), itemsets),
        [row for row in supports.items() if row[1]],
    )


@pytest.mark.parametrize("n_chunks", [1, 3])
def test_son_frequent_itemsets_are_independent_of_chunk_count(spark, skewed, n_chunks):
    candidates = SonSearch.of(
        make_basket_items_df(spark, skewed), "basket", "item", 16, n_chunks
    ).counted_candidates()
    assert_same_rows(
        candidates.filter("is_frequent").drop("is_frequent"),
        counted(brute.itemsets(skewed, 16)),
    )


@pytest.mark.parametrize(
    ("plan", "min_common"), [("small data", 1), ("wide baskets", 2), ("large data", 4)]
)
def test_overlap_matches_brute_force(spark, configure, skewed, plan, min_common):
    configure(PLAN_CONFS[plan])
    keyed_baskets = sorted((f"b{number}", items) for number, items in enumerate(skewed))
    expected = [
        (a, b, len(x & y))
        for (a, x), (b, y) in combinations(keyed_baskets, 2)
        if len(x & y) >= min_common
    ]
    assert_same_rows(
        find_overlapping_baskets(make_baskets(spark, skewed), min_common), expected
    )


def test_top_itemsets_avoids_combinatorial_explosion_on_identical_wide_baskets(spark):
    items = [f"{n:02d}" for n in range(40)]
    expected = [(rank, ("00", item), 2, 2) for rank, item in enumerate(items[1:31], 1)]
    assert_same_rows(top_itemsets(make_baskets(spark, [items, items]), 30), expected)


def test_top_itemsets_returns_all_when_fewer_than_limit(spark):
    expected = [(1, "bc", 2), (2, "ab", 1), (3, "ac", 1), (4, "abc", 1)]
    result = top_itemsets(make_baskets(spark, ["abc", "bc", "d"]), 10)
    assert_same_rows(
        result, [(rank, tuple(items), len(items), n) for rank, items, n in expected]
    )


def test_preview_extrapolates_support_from_sample(spark):
    """Basket n contains the primes that divide n."""
    pairs = spark.range(60_000).selectExpr(
        "id", "explode(filter(array(2, 3, 5, 101), p -> id % p = 0)) AS prime"
    )
    estimates = {
        itemset: n
        for itemset, _, n in collect_rows(
            preview_itemsets(pairs, "id", "prime", Support(share=0.07))
        )
    }
    products = {(2,): 2, (3,): 3, (5,): 5, (2, 3): 6, (2, 5): 10, (3, 5): 15}
    assert estimates == {
        itemset: pytest.approx(60_000 / product, rel=0.2)
        for itemset, product in products.items()
    }
    assert estimates[(2,)] != 30_000


def test_recommendations_rank_by_rules_then_popularity(spark):
    history = make_baskets(spark, ["ax"] * 20 + ["p"] * 30 + ["q"] * 25)
    result = backtest_recommendations(
        history, make_baskets(spark, ["az", "pz", "a"]), k=3
    )
    assert_same_rows(
        result, [("b0", "z", ("x", "p", "q")), ("b1", "z", ("q", "a", "x"))]
    )


def test_support_thresholds_are_exact_and_inclusive():
    assert [Support(share=0.07).among(n) for n in (0, 100, 101)] == [1, 7, 8]
    assert Support(count=5, share=0.005).among(1001) == 6
    with pytest.raises(ValueError):
        Support(count=0)


def test_unrelated_wide_baskets_do_not_affect_recommendations(spark):
    wide_baskets = [{f"{number}-{i}" for i in range(101)} for number in range(18)]
    history = make_baskets(
        spark, [set("ax")] * 20 + [set("p")] * 30 + [set("q")] * 25 + wide_baskets
    )
    assert collect_rows(
        recommend_items(history, make_baskets(spark, [set("a")]), 1)
    ) == [("b0", ("x",))]


def test_preview_samples_small_input(spark):
    pairs = spark.range(1_000).selectExpr("id AS basket", "id AS item")
    assert_same_rows(
        preview_itemsets(pairs, "basket", "item", Support(1), hits=1)
        .select("support")
        .distinct(),
        [(2,)],
    )


def test_join_based_apriori_matches_brute_force(spark, skewed):
    assert_same_rows(
        mining.apriori(make_baskets(spark, skewed), 16),
        counted(brute.itemsets(skewed, 16)),
    )


def test_lattice_operations_match_brute_force(spark, skewed):
    supports = {
        frozenset(s): support for s, support in brute.itemsets(skewed, 7).items()
    }
    n_baskets = len(skewed)
    rows = [
        (sorted(itemset), len(itemset), support)
        for itemset, support in supports.items()
    ]
    itemsets_df = spark.createDataFrame(
        rows, "itemset array<string>, size int, support bigint"
    ).coalesce(1)

    unions = {
        a | b
        for a, b in combinations(supports, 2)
        if len(a) == len(b) == len(a | b) - 1
    }
    assert_same_rows(
        lattice.next_candidates(itemsets_df),
        [(sorted(u), sum(u - {x} in supports for x in u)) for u in unions],
    )
    rules = [
        (sorted(s - {x}), x, k, k / supports[s - {x}])
        for s, k in supports.items()
        if len(s) > 1
        for x in s
    ]
    confident_rules = [
        (*rule, rule[3] * n_baskets / supports[frozenset(rule[1])])
        for rule in rules
        if rule[3] >= 0.5
    ]
    assert_same_rows(
        lattice.association_rules(itemsets_df, n_baskets, 0.5), confident_rules
    )
    superset_supports = {
        s: [k for other, k in supports.items() if other > s] for s in supports
    }
    closed = [
        (sorted(s), len(s), k, not superset_supports[s])
        for s, k in supports.items()
        if k not in superset_supports[s]
    ]
    assert_same_rows(lattice.closed_itemsets(itemsets_df), closed)
    ranked = enumerate(
        sorted(map(sorted, supports), key=lambda itemset: (len(itemset), itemset)), 1
    )
    assert_same_rows(
        lattice.sort_itemsets(itemsets_df).select("itemset_rank", "itemset"), ranked
    )


def test_support_threshold_is_computed_per_segment(spark):
    rows = [(1, "p", "a"), (1, "q", "a"), (1, "q", "b"), (1, "r", "a"), (2, "s", "b")]
    baskets = Baskets.of(
        spark.createDataFrame(rows, "month int, basket string, item string"),
        "basket",
        "item",
        F.col("month"),
    )
    min_support = Support(share=0.5)
    assert_same_rows(
        segments.itemsets_per_scope(baskets, min_support),
        [(1, ["a"], 1, 3, 3), (2, ["b"], 1, 1, 1)],
    )
    expected = [
        (["a"], 1, 3, 3, True),
        (["a"], 2, 0, 1, False),
        (["b"], 1, 1, 3, False),
        (["b"], 2, 1, 1, True),
    ]
    assert_same_rows(segments.itemsets_across_scopes(baskets, min_support), expected)


def test_bundle_matches_baskets_containing_all_its_items(spark):
    bundles = spark.createDataFrame(
        [(1, ["b", "a", "a", None]), (2, []), (3, ["z"])],
        "bundle_id int, product_ids array<string>",
    )
    matches = match_bundles(
        make_baskets(spark, [set("ab"), set("abcd"), set("ac")]), bundles
    )
    assert_same_rows(matches, [(1, "b0", 0), (1, "b1", 2)])
