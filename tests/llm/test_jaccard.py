import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from basketweave.llm.buckets import BUCKET_FAN_OUT, concat_records
from basketweave.llm.jaccard import CELL_BYTES, Candidates, NearDuplicates
from basketweave.llm.signatures import (
    COMMON_SIGNATURE_THRESHOLD,
    PartEnum,
    _count_shared_signatures,
    _divert_common_signatures,
)
from basketweave.plans.limits import BROADCAST_ROWS, PARTITION_ROWS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_clashing_columns_preserved,
    edited,
    make_df,
    random_words,
    split,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def shingle_set(text, width):
    words = split(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def similar_pairs(sets, threshold):
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) > 0
    ]


def brute_force_groups(sets, threshold):
    group_ids = {doc_id: doc_id for doc_id in sets}
    for a, b in similar_pairs(sets, threshold):
        if (low := min(group_ids[a], group_ids[b])) != (
            high := max(group_ids[a], group_ids[b])
        ):
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return group_ids


def make_near_duplicate_texts(rng, cluster_sizes):
    """Generate clusters of texts that differ by a few edits, so many pairs fall near any similarity threshold."""
    originals = [
        random_words(rng, rng.choice([3, 8, 20, 45, 70, 130])) for _ in cluster_sizes
    ]
    return [
        " ".join(edited(rng, words, rng.randrange(5)))
        for words, n in zip(originals, cluster_sizes)
        for _ in range(n)
    ]


def compute_kept_signatures(scheme, texts, common):
    """Run the signature steps without Spark, using two blocks and one bucket."""
    blocks = [
        scheme._sign(pa.array(texts[i::2]), np.arange(i, len(texts), 2), 1)
        for i in range(2)
    ]
    signature_counts = _count_shared_signatures(
        concat_records(
            *(_divert_common_signatures(block, common, 1) for block in blocks)
        ),
        common,
        1,
    )
    signatures_by_doc = defaultdict(set)
    for row in scheme._keep_rarest(signature_counts).to_pylist():
        signatures_by_doc[row["doc_id"]].add(row["signature"])
    return signatures_by_doc


@pytest.mark.parametrize("threshold", ["0.3", "0.6", "0.8", "0.85", "0.95"])
@pytest.mark.parametrize(("width", "common"), [(1, 3), (3, 100)])
def test_similar_sets_always_share_a_signature(threshold, width, common):
    texts = list(
        {
            shingle_set(text, width): text
            for text in make_near_duplicate_texts(random.Random(threshold), [12] * 25)
        }.values()
    )
    signatures = compute_kept_signatures(
        PartEnum(width, Fraction(threshold)), texts, common
    )
    pairs = similar_pairs(
        {i: shingle_set(text, width) for i, text in enumerate(texts)},
        Fraction(threshold),
    )
    assert len(pairs) > 10 and all(signatures[a] & signatures[b] for a, b in pairs)


def test_shared_boilerplate_produces_no_candidates():
    rng = random.Random(7)
    boilerplate = random_words(rng, 100)
    assert not compute_kept_signatures(
        PartEnum(4, Fraction("0.85")),
        [" ".join(boilerplate + random_words(rng, 150)) for _ in range(500)],
        256,
    )


@pytest.mark.parametrize(
    "limits", [{}, {CELL_BYTES: 8_000, BROADCAST_ROWS: 0}], ids=["small", "tiled"]
)
def test_similarity_join_returns_each_pair_exactly_once(spark, configure, limits):
    configure(limits)
    rng = random.Random(10)
    base_words = random_words(rng, 200)
    texts = (
        make_near_duplicate_texts(rng, [50, 30, *[3] * 10])
        + [" ".join(base_words[i : i + 60]) for i in range(0, 140, 2)]
        + EDGE_CASE_TEXTS * 2
    )
    texts_by_id = dict(zip(rng.sample(range(10**6), len(texts)), texts))
    sets = {doc_id: shingle_set(text, 3) for doc_id, text in texts_by_id.items()}
    canonical_ids = {
        a: min(b for b in sets if b == a or sets[a] and sets[a] == sets[b])
        for a in sets
    }
    pairs = similar_pairs(sets, Fraction("0.8"))
    canonical_pairs = {
        tuple(sorted((canonical_ids[a], canonical_ids[b])))
        for a, b in pairs
        if sets[a] != sets[b]
    }

    result = NearDuplicates.find(
        make_df(spark, [*texts_by_id.items(), (None, texts[0])]), width=3, threshold=0.8
    )
    assert (
        result.candidates.members.groupBy("doc_id").count().filter("count > 1").count()
        > 5
    )
    assert_same_rows(result.originals(), [*canonical_ids.items(), (None, None)])
    assert_same_rows(
        result.pairs(),
        [
            (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a, b in canonical_pairs
        ],
    )
    expected_link_counts = [
        (doc_id, sum(doc_id in pair for pair in pairs))
        for doc_id in [*texts_by_id, None]
    ]
    assert_same_rows(
        result.link_counts().select("doc_id", "n_links"), expected_link_counts
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {
            CELL_BYTES: 4_000,
            COMMON_SIGNATURE_THRESHOLD: 4,
            BUCKET_FAN_OUT: 3,
            BROADCAST_ROWS: 0,
            PARTITION_ROWS: 50,
        },
    ],
    ids=["small", "tiled"],
)
def test_groups_match_brute_force(spark, configure, limits):
    configure(limits)
    rng = random.Random(8)
    base_words = random_words(rng, 200)
    texts = make_near_duplicate_texts(rng, [60, 60, 30, *[3] * 20]) + [
        " ".join(base_words[i : i + 60]) for i in range(0, 140, 4)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e f",
        "A b c d e f g",
        "a b c d e",
    ]
    texts_by_id = dict(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))
    sets = {doc_id: shingle_set(text, 3) for doc_id, text in texts_by_id.items()}
    group_ids = brute_force_groups(sets, Fraction("0.8"))

    min_id = min(texts_by_id)
    docs = with_clashing_columns(
        make_df(
            spark, [*texts_by_id.items(), (min_id, texts_by_id[min_id]), (None, "one")]
        )
    )
    result = NearDuplicates.find(docs, width=3, threshold=0.8)
    expected = [
        (doc_id, len(sets[doc_id]), group_ids[doc_id])
        for doc_id in [*texts_by_id, min_id]
    ] + [(None, 1, None)]
    assert sorted(map(tuple, result.groups().collect()), key=str) == sorted(
        expected, key=str
    )
    for a, b, similarity in result.links.collect():
        assert similarity == len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
    deduplicated_rows = result.deduplicated().collect()
    assert_clashing_columns_preserved(deduplicated_rows)
    assert sorted((row.doc_id for row in deduplicated_rows), key=str) == sorted(
        {*group_ids.values(), None}, key=str
    )


@pytest.fixture
def compared_tiles(monkeypatch):
    """Record the components in each tile for every comparison pass."""
    passes, original_span = [], Candidates.span

    def spy_span(self, tiles, n_places):
        passes.append(defaultdict(list))
        for row in tiles.collect():
            passes[-1][row.tile].append(row.component)
        return original_span(self, tiles, n_places)

    monkeypatch.setattr(Candidates, "span", spy_span)
    return passes


def check_groups_with_shared_signature(spark, monkeypatch, texts):
    """Check groups against brute force in the worst case, where all texts share one signature."""
    constant_signature_exprs = ["doc_id", "0L AS signature", "true AS is_common"]
    monkeypatch.setattr(
        PartEnum,
        "rare_signatures",
        lambda _, docs, __: docs.selectExpr(*constant_signature_exprs),
    )
    result = NearDuplicates.find(
        make_df(spark, enumerate(texts)), width=1, threshold=0.8
    )
    group_ids = brute_force_groups(
        {i: shingle_set(text, 1) for i, text in enumerate(texts)}, Fraction("0.8")
    )
    assert_same_rows(
        result.groups().select("doc_id", "component_id"), group_ids.items()
    )
    return result, len(set(group_ids.values()))


def test_skips_comparisons_between_distant_clusters(
    spark, configure, monkeypatch, compared_tiles
):
    configure(
        {CELL_BYTES: 20_000, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    rng = random.Random(11)
    base_words = random_words(rng, 200)
    texts = [
        " ".join(base_words[i : i + 100] + random_words(rng, 1))
        for i in (0, 20, 50)
        for _ in range(100)
    ]
    result, n_groups = check_groups_with_shared_signature(spark, monkeypatch, texts)
    assert n_groups == 3 and sum(
        len(tile) for tiles in compared_tiles for tile in tiles.values()
    ) == 2 * len(texts)
    assert result.candidates.texts.rdd.getNumPartitions() > 1


def test_single_link_at_threshold_merges_two_clusters(
    spark, configure, monkeypatch, compared_tiles
):
    configure({CELL_BYTES: 10_000})
    rng = random.Random(12)
    base_words = random_words(rng, 200)
    # Only the first two texts link their clusters, sharing exactly 80 of 100 words.
    # The third cluster's similarity to the second is just below the threshold.
    texts = [" ".join(base_words[:90]), " ".join(base_words[10:100])]
    texts += [
        " ".join(base_words[i : i + 90] + random_words(rng, 1))
        for i in (0, 0, 10, 21)
        for _ in range(50)
    ]
    texts += [" ".join(base_words[:78] + random_words(rng, 12)) for _ in range(20)]
    assert check_groups_with_shared_signature(spark, monkeypatch, texts)[1] == 22
    _, second_pass = compared_tiles
    assert all(len(set(tile)) > 1 for tile in second_pass.values()) and any(
        {0, 1} <= set(tile) for tile in second_pass.values()
    )


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_ROWS: 1}], ids=["broadcast", "sifted"]
)
def test_different_texts_with_same_id_are_separate_documents(spark, configure, limits):
    configure(limits)
    rng = random.Random(9)
    a, b, c, d = (" ".join(random_words(rng, n)) for n in (24, 34, 44, 54))
    rows = [
        (1, a),
        (5, f"{a} x"),
        (5, b),
        (5, b),
        (5, c),
        (5, c),
        (8, f"{b} x"),
        (9, d),
        (9, f"{d} x"),
        (None, a),
    ]
    result = NearDuplicates.find(make_df(spark, rows, "doc_id int, text string"))
    expected_groups = [1, 1, 5, 5, 5, 5, 5, 9, 9, None]
    assert_same_rows(
        result.groups(),
        [
            (i, len(split(text)) - 4, group)
            for (i, text), group in zip(rows, expected_groups)
        ],
    )
    assert sorted(sorted(link[:2]) for link in result.links.collect()) == [
        [1, 5],
        [5, 8],
        [9, 9],
    ]
    deduplicated_rows = [
        (i, text.removesuffix(" x")) for i, text in result.deduplicated().collect()
    ]
    assert_same_rows(deduplicated_rows, [(1, a), (5, b), (5, c), (9, d), (None, a)])


def test_empty_input_returns_no_rows(spark):
    result = NearDuplicates.find(make_df(spark, []))
    assert result.groups().collect() == result.deduplicated().collect() == []
    assert result.pairs().collect() == result.link_counts().collect() == []
