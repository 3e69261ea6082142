"""Check that estimates stay within their error bounds and that models beat simple baselines on held-out data."""

import math
from collections import Counter
from statistics import fmean

import pytest

from basketweave.queries import (
    baskets,
    loading_sql,
    reviews,
    reviews_sql,
    social,
    social_sql,
)
from tests import brute_force as brute
from tests.support import collect_rows


@pytest.fixture(scope="module")
def friends(db):
    return brute.build_adjacency(db.sql(social_sql.FRIEND_PAIRS).fetchall())


@pytest.fixture(scope="module")
def purchase_rows(db):
    return db.sql(loading_sql.NORMALIZE_PURCHASES).fetchall()


def group_by_community(rows):
    return brute.group_by_key((community, member) for member, community, *_ in rows)


def assert_connected_and_scored(friends, rows):
    communities = group_by_community(rows)
    assert sorted(row[0] for row in rows) == sorted(friends)
    for community_id, members in communities.items():
        assert community_id == min(members)
        assert (
            len(
                brute.components(
                    {vertex: friends[vertex] & members for vertex in members}
                )
            )
            == 1
        )
    (reported_modularity,) = {row[-1] for row in rows}
    assert reported_modularity == pytest.approx(
        float(brute.modularity(friends, communities.values()))
    )
    return reported_modularity


def test_approx_distinct_reviewers_within_tolerance(spark, data_dir, db):
    exact = db.sql(
        """SELECT grouping(city) = 1, city, count(DISTINCT user_id) FROM reviews JOIN businesses USING (business_id)
           WHERE user_id IS NOT NULL GROUP BY ROLLUP (city)"""
    ).fetchall()
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(reviews.approx_distinct_reviewers(spark, data_dir))
    }
    assert estimates == {
        row[:2]: pytest.approx(row[2], rel=0.05, abs=2) for row in exact
    }


def test_approx_heavy_businesses_within_tolerance(spark, data_dir, db):
    exact = {
        key: n
        for key, n in db.sql(reviews_sql.COUNT_BY_KEY).fetchall()
        if key is not None
    }
    total = sum(exact.values())
    estimates = collect_rows(reviews.approx_heavy_businesses(spark, data_dir))
    assert {key for key, n in exact.items() if 200 * n >= total} <= {
        key for key, _, _ in estimates
    }
    for key, n, n_total in estimates:
        assert (
            n_total == total
            and 250 * exact[key] >= total
            and 1000 * abs(n - exact[key]) <= total
        )


def test_approx_basket_size_quantiles_within_tolerance(spark, data_dir, purchase_rows):
    sizes = {
        "rows": list(Counter(basket for basket, _ in purchase_rows).values()),
        "products": list(map(len, brute.group_by_key(purchase_rows).values())),
    }
    estimates = collect_rows(baskets.approx_basket_size_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(
        (metric, pct) for metric in sizes for pct in (25, 50, 75, 90, 99)
    )
    for metric, pct, size in estimates:
        assert size in sizes[metric]
        assert 100 * fmean(s < size for s in sizes[metric]) <= pct + 0.5
        assert 100 * fmean(s <= size for s in sizes[metric]) >= pct - 0.5


def test_approx_frequent_itemsets_within_tolerance(spark, data_dir, purchase_rows):
    all_baskets = brute.group_by_key(purchase_rows).values()
    min_support = max(5, len(all_baskets) / 200)
    estimates = {
        itemset: support
        for itemset, _, support in collect_rows(
            baskets.approx_frequent_itemsets(spark, data_dir)
        )
    }
    exact = brute.itemsets(all_baskets, min_support / 2)
    assert (
        fmean(
            itemset in estimates
            for itemset, n in exact.items()
            if n >= 1.25 * min_support
        )
        >= 0.99
    )
    assert estimates == {
        itemset: pytest.approx(exact[itemset], rel=0.2, abs=0.4 * min_support)
        for itemset in estimates
    }


def test_approx_edge_betweenness_within_tolerance(spark, data_dir, friends):
    estimates = {
        (a, b): score
        for a, b, score in collect_rows(social.approx_edge_betweenness(spark, data_dir))
    }
    exact, is_close = brute.betweenness(friends), []
    assert estimates.keys() == exact.keys()
    assert estimates != pytest.approx(
        exact, rel=1e-3
    ), "the largest component was not sampled"
    for component in brute.components(friends):
        edges = [edge for edge in exact if edge[0] in component]
        is_close += [
            abs(estimates[edge] - exact[edge]) <= 0.03 * math.comb(len(component), 2)
            for edge in edges
        ]
        assert sum(map(estimates.get, edges)) == pytest.approx(
            sum(map(exact.get, edges)), rel=0.2
        )
    top_edges = sorted(exact, key=lambda edge: (-exact[edge], edge))[
        : math.ceil(len(exact) / 10)
    ]
    assert sum(map(estimates.get, top_edges)) == pytest.approx(
        sum(map(exact.get, top_edges)), rel=0.2
    )
    assert fmean(is_close) >= 0.99


def test_approx_reach_within_tolerance(spark, data_dir, friends):
    estimates = {
        (member, hops): n
        for member, hops, n in collect_rows(social.approx_reach(spark, data_dir))
    }
    assert len(estimates) == 3 * len(friends)
    reach_bitsets = {vertex: 1 << i for i, vertex in enumerate(friends)}
    is_close = []
    for hops in (1, 2, 3):
        previous_bitsets = dict(reach_bitsets)
        for vertex, neighbors in friends.items():
            for neighbor in neighbors:
                reach_bitsets[vertex] |= previous_bitsets[neighbor]
            exact = reach_bitsets[vertex].bit_count()
            assert estimates[vertex, hops] >= estimates.get((vertex, hops - 1), 1)
            assert abs(estimates[vertex, hops] - exact) <= max(3, 0.3 * exact)
            is_close.append(abs(estimates[vertex, hops] - exact) <= max(1, 0.1 * exact))
    assert fmean(is_close) >= 0.95


def test_modularity_communities_beat_label_propagation_and_converge(
    spark, data_dir, friends
):
    rows = collect_rows(social.modularity_communities(spark, data_dir))
    assert assert_connected_and_scored(friends, rows) >= float(
        brute.modularity(friends, brute.label_propagation_communities(friends))
    )
    community_of = {member: community for member, community, _ in rows}
    edges = brute.list_edges(friends)
    volume = {
        community: sum(len(friends[vertex]) for vertex in members)
        for community, members in group_by_community(rows).items()
    }
    cross_edge_counts = Counter(
        frozenset((community_of[a], community_of[b]))
        for a, b in edges
        if community_of[a] != community_of[b]
    )
    for (a, b), n in cross_edge_counts.items():
        assert n / len(edges) - volume[a] * volume[b] / (2 * len(edges) ** 2) <= 0.001


def test_girvan_newman_splits_only_the_giant_component(spark, data_dir, friends):
    rows = collect_rows(social.girvan_newman_large_graph(spark, data_dir))
    components = sorted(brute.components(friends), key=len)
    assert (
        assert_connected_and_scored(friends, rows)
        >= float(brute.modularity(friends, components)) + 0.3
    )
    communities = group_by_community(rows)
    assert all(
        communities[min(component)] == component for component in components[:-1]
    )


def test_inferred_club_accuracy_is_comparable_to_majority_vote(
    spark, data_dir, db, friends
):
    clubs = dict(db.sql("SELECT member_id, club_id FROM members").fetchall())
    known_clubs = {
        member: club
        for member, club in clubs.items()
        if club is not None and member % 5
    }
    rows = collect_rows(social.infer_member_clubs(spark, data_dir))
    assert sorted(member for member, _ in rows) == sorted(
        clubs.keys() - known_clubs.keys()
    )
    candidate_clubs = {}
    for component in brute.components(friends):
        candidate_clubs |= dict.fromkeys(
            component,
            {known_clubs[vertex] for vertex in component if vertex in known_clubs},
        )
    assert all(club in (candidate_clubs.get(member) or {None}) for member, club in rows)

    held_out = [(member, club) for member, club in rows if clubs[member] is not None]
    votes = [
        brute.most_common(
            known_clubs[v] for v in friends.get(member, ()) if v in known_clubs
        )
        for member, _ in held_out
    ]
    baseline_hits = sum(
        vote == clubs[member] for (member, _), vote in zip(held_out, votes)
    )
    assert (
        sum(club == clubs[member] for member, club in held_out) >= 0.95 * baseline_hits
    )


def test_predicted_stars_beat_mean_baseline(spark, data_dir, db):
    valid_reviews_sql = f"(SELECT DISTINCT * FROM {reviews_sql.REVIEWS_WITH_YEAR} WHERE stars BETWEEN 1 AND 5)"
    (train_mean,) = db.sql(
        f"SELECT avg(stars) FROM {valid_reviews_sql} WHERE review_year < 2019"
    ).fetchall()[0]
    rows = collect_rows(reviews.predict_review_stars(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        db.sql(
            f"SELECT review_id, stars FROM {valid_reviews_sql} WHERE review_year >= 2019"
        ).fetchall()
    )
    assert all(1 <= predicted <= 5 for _, _, predicted in rows)
    rmse = math.sqrt(fmean((stars - predicted) ** 2 for _, stars, predicted in rows))
    assert rmse <= 0.9 * math.sqrt(
        fmean((stars - train_mean) ** 2 for _, stars, _ in rows)
    )


def test_recommendations_are_no_worse_than_popularity_baseline(
    spark, data_dir, purchase_rows
):
    all_baskets = brute.group_by_key(purchase_rows)
    test_baskets = {
        key: items
        for key, items in all_baskets.items()
        if key.split("-")[0].endswith("/20")
    }
    popularity = Counter(
        item
        for key, items in all_baskets.items()
        if key not in test_baskets
        for item in items
    )
    ranked_items = sorted(popularity, key=lambda item: (-popularity[item], item))
    rows = collect_rows(baskets.recommend_basket_products(spark, data_dir))
    held_out = [
        (key, max(items)) for key, items in test_baskets.items() if len(items) > 1
    ]
    assert sorted(row[:2] for row in rows) == sorted(held_out)
    hits = baseline_hits = 0
    for key, held_out_item, recommended in rows:
        input_items = test_baskets[key] - {held_out_item}
        n_candidates = len(popularity) - sum(item in popularity for item in input_items)
        assert len(set(recommended)) == len(recommended) == min(5, n_candidates)
        assert all(
            item in popularity and item not in input_items for item in recommended
        )
        hits += held_out_item in recommended
        baseline_hits += (
            held_out_item
            in [
                item
                for item in ranked_items[: len(input_items) + 5]
                if item not in input_items
            ][:5]
        )
    assert hits >= baseline_hits or len(rows) < 500
