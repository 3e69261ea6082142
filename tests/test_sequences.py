"""Tests for sequential pattern mining and association rule backtests."""

import random
import re
from collections import Counter
from datetime import date, datetime

import pytest

from basketweave.cli import main
from basketweave.operators.baskets import sequences
from basketweave.operators.baskets.cleaning import get_dated_purchases
from basketweave.operators.baskets.sequences import frequent_sequences
from basketweave.plans.limits import BROADCAST_ROWS, HOT_KEY_ROWS
from basketweave.queries.baskets import purchase_sequences
from tests import brute_force as brute
from tests.support import assert_same_rows, collect_rows, write_file

PURCHASE_SCHEMA = "txn_date string, customer_id string, product_id string"


def brute_force_patterns(events, min_support):
    """Return ``(pattern, n_steps, support)`` for each frequent pattern by tracking all of its end positions."""
    baskets = brute.group_by_key(
        ((customer, time), item) for customer, time, item in events
    )
    histories = [
        [baskets[c, t] for t in sorted(times)]
        for c, times in brute.group_by_key(baskets).items()
    ]
    patterns = []
    stack = [((), [(history, [-1]) for history in histories])]
    while stack:
        pattern, matches = stack.pop()
        extensions = [
            (
                pattern,
                (),
                [
                    (history, range(ends[0] + 1, len(history)))
                    for history, ends in matches
                ],
            )
        ]
        extensions += [(pattern[:-1], pattern[-1], matches)] if pattern else []
        for prefix, last, projected in extensions:
            supports = Counter(
                item
                for history, steps in projected
                for item in set().union(*(history[t] for t in steps))
            )
            for item in (
                item
                for item, n in supports.items()
                if n >= min_support and (not last or item > last[-1])
            ):
                extended = (*prefix, (*last, item))
                new_matches = (
                    (history, [t for t in steps if item in history[t]])
                    for history, steps in projected
                )
                patterns.append((extended, len(extended), supports[item]))
                stack.append((extended, [match for match in new_matches if match[1]]))
    return patterns


def mine_sequences(spark, events, support, **options):
    events_df = spark.createDataFrame(
        events, "who int, `when` int, what string"
    ).coalesce(2)
    return frequent_sequences(events_df, "who", "when", "what", support, **options)


def test_patterns_match_hand_computed_example(spark):
    histories = {1: ["ab", "c", "a"], 2: ["ab", "a", "c"], 3: ["c", "ab"], 4: ["abc"]}
    events = [
        (customer, t, item)
        for customer, baskets in histories.items()
        for t, items in enumerate(baskets)
        for item in items
    ]
    expected = {
        "a": 4,
        "b": 4,
        "c": 4,
        "ab": 4,
        "a a": 2,
        "a c": 2,
        "b a": 2,
        "b c": 2,
        "c a": 2,
    }
    expected |= {"ab a": 2, "ab c": 2}
    rows = [
        (list(map(list, text.split())), len(text.split()), n)
        for text, n in expected.items()
    ]
    assert_same_rows(
        mine_sequences(
            spark, [*events, *events, (None, 9, "a"), (3, None, "a"), (3, 9, None)], 2
        ),
        rows,
    )
    assert_same_rows(brute_force_patterns(events, 2), rows)


def test_patterns_match_brute_force_with_small_blocks_and_skew(
    spark, configure, monkeypatch
):
    """Customer 0 is a hot key: it buys every item every day and accounts for a third of the rows."""
    configure({BROADCAST_ROWS: 60, HOT_KEY_ROWS: 500})
    monkeypatch.setattr(sequences, "BLOCK_BASKETS", 300)
    monkeypatch.setattr(sequences, "WORDS_AT_ONCE", 50)
    rng = random.Random(7)
    customers = (
        customer for customer in range(1, 1_500) for _ in range(rng.randrange(9))
    )
    events = [
        (customer, rng.randrange(5), rng.choice("aaabbcd")) for customer in customers
    ]
    events += [(0, day, item) for day in range(150) for item in "abcdefghijklmnopqrst"]
    expected = [
        row for row in brute_force_patterns(events, 100) if sum(map(len, row[0])) <= 3
    ]
    assert_same_rows(mine_sequences(spark, events, 100, max_items=3), expected)


@pytest.mark.parametrize(
    "events", [[], [(1, 1, "a"), (2, 1, "b")]], ids=["no rows", "no frequent item"]
)
def test_returns_no_patterns_without_frequent_items(spark, events):
    assert mine_sequences(spark, events, 2).count() == 0


def test_dated_purchases_drop_invalid_dates_and_empty_ids(spark):
    dates = ['"01/02/2020"', "2/29/2020", "2/29/2019", "13/1/2020", "1/2/20"]
    dates += ["001/2/2020", "1/2/2020\n", "2020-01-02", None]
    purchases_df = spark.createDataFrame(
        [*((text, "007", "000") for text in dates), ("1/2/2020", '""', "1")],
        PURCHASE_SCHEMA,
    )
    assert collect_rows(get_dated_purchases(purchases_df)) == [
        ("7", date(2020, 1, 2), "000"),
        ("7", date(2020, 2, 29), "000"),
    ]


def test_purchase_sequences_match_brute_force(spark, data_dir, db):
    def clean_row(row):
        date_text, *ids = ((value or "").replace('"', "") for value in row)
        try:
            day = re.fullmatch(r"[0-9/]+", date_text) and datetime.strptime(
                date_text, "%m/%d/%Y"
            )
        except ValueError:
            day = None
        customer, product = (value.lstrip("0") or value for value in ids)
        return customer, day, product

    purchases = db.sql(
        "SELECT txn_date, customer_id, product_id FROM purchases"
    ).fetchall()
    events = list(filter(all, map(clean_row, purchases)))
    min_support = max(5, len({customer for customer, _, _ in events}) / 20)
    assert_same_rows(
        purchase_sequences(spark, data_dir),
        [row for row in brute_force_patterns(events, min_support) if row[1] > 1],
    )


def test_backtest_evaluates_rules_on_holdout_till_files(spark, tmp_path):
    train_baskets = {1: "12", 2: "12", 3: "34", 4: "34", 5: "56", 6: "56"}
    holdout_baskets = {1: "12", 2: "12", 3: "1", 4: "1", 5: "13", 6: "56"}
    rows = [
        ("1/1/2020", str(customer), item)
        for customer, items in train_baskets.items()
        for item in items
    ]
    spark.createDataFrame(rows, PURCHASE_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "purchases")
    )
    lines = [
        f"5/1/2020,{customer},,,,00{item}"
        for customer, items in holdout_baskets.items()
        for item in items
    ]
    tills_path = write_file(
        tmp_path / "tills.csv", ["header", *lines, "a line made up to be unreadable"]
    )
    main(
        [
            "backtest-rules",
            "2",
            "0.5",
            str(tmp_path / "purchases"),
            tills_path,
            str(tmp_path / "out"),
        ]
    )
    outcomes = {
        "12": (2, 0.4, False),
        "21": (2, 1.0, True),
        "34": (0, 0.0, False),
        "43": (0, None, False),
    }
    outcomes |= dict.fromkeys(["56", "65"], (1, 1.0, False))
    expected = [([a], b, 2, 1.0, *outcome) for (a, b), outcome in outcomes.items()]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out/rules")), expected)
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 1
