"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from basketweave.llm.personal_data import LOOSE_PATTERNS, PersonalDataScan
from basketweave.llm.queries import personal_data_spans
from basketweave.llm.recipe import read_corpus_table
from basketweave.plans.limits import BROADCAST_ROWS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_df,
    with_clashing_columns,
)


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    )
    return 12 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(4)
    fragments = [
        "a@b.c",
        "x",
        "@",
        ".",
        "-",
        "+",
        " ",
        "😀",
        "\n",
        "_",
        "1",
        "0255",
        "256",
        "1.2.3",
        "+1 (555) 010",
        "4111" + "1" * 12,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)
    ] + EDGE_CASE_TEXTS[:-2]
    texts += ["1 " * 20_000, "a@b" + ".c" * 20_000, "9.9.9.9 " * 3_000]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, texts[2]),
        (None, "a@b.c"),
        (None, "so a@b.c"),
    ]
    docs = with_clashing_columns(make_df(spark, rows)).selectExpr("*", "'old' AS spans")
    annotated_rows = PersonalDataScan.find(docs).annotated().collect()
    assert len(annotated_rows) == len(rows)
    assert_clashing_columns_preserved(annotated_rows)
    for row in annotated_rows:
        assert [
            (s.kind, s.start, s.end) for s in row.spans if s.origin == "base"
        ] == find_reference_spans(row.text)
    assert {
        span.kind for row in annotated_rows for span in row.spans
    } >= REFERENCE_RULES.keys()


def test_patterns_generalise_from_seeds_to_unseen_identifiers(spark, configure):
    configure({BROADCAST_ROWS: 0})
    local_numbers = [f"555-01{i}" for i in range(10, 20)]
    texts = [
        *(f"Ring us on +1 202 555 01{i} today" for i in range(10, 70)),
        *(f"ring us on {number} today" for number in local_numbers),
        *(f"Hotline: {number}" for number in local_numbers),
        "Hotline: 0800-FLOWERS",
        "Ring us on 4111111111111112 today",
        *(f"Order A-1000{i} shipped" for i in range(10)),
        *["Order +1 202 555 0199 shipped"] * 200,
        f"key {'0f' * 16}, mail 1.2.3.4@example.org.",
        "y" * 300_000 + " 1",
    ]
    scan = PersonalDataScan.find(make_df(spark, enumerate(texts)))
    redacted = {texts[row.doc_id]: row.text for row in scan.redacted().collect()}
    assert redacted["ring us on 555-0110 today"] == "ring us on [phone] today"
    assert redacted["Hotline: 0800-FLOWERS"] == "Hotline: [phone]"
    assert redacted[texts[-2]] == "key [key], mail [email]."
    for unchanged_text in (
        "Order A-10003 shipped",
        "Ring us on 4111111111111112 today",
        texts[-1],
    ):
        assert redacted[unchanged_text] == unchanged_text
    confidences = {row.pattern: row.confidence for row in scan.patterns.collect()}
    assert (
        confidences["us on {}"] > confidences["hotline: {}"]
        and "order {}" not in confidences
    )


def test_redacts_keys_in_any_context_and_preserves_dates(spark):
    hex_key = "0f" * 16
    repeated_ips = "9.9.9.9 é😀 " * 20_000
    expected = {
        f"{'abcdef' * 20}1": "[key]",
        f"id AKIA{'Q' * 16}.": "id [key].",
        f"key_{hex_key}": "key_[key]",
        f"https://example.org/v2/{hex_key}": "https://example.org/v2/[key]",
        f"write to{' ' * 500}user@localhost{' ' * 500}today": f"write to{' ' * 500}[email]{' ' * 500}today",
        repeated_ips: repeated_ips.replace("9.9.9.9", "[ip]"),
        **{
            f"write to user{i}@example.org today": "write to [email] today"
            for i in range(10)
        },
        **{
            text: text
            for text in (
                "we moved to 2024-05-03 instead",
                "we moved to v1.12.4 instead",
            )
        },
        **{text: text for text in ("a" * 99, "", None)},
    }
    rows = (
        PersonalDataScan.find(make_df(spark, enumerate(expected)))
        .redacted()
        .select("doc_id", "text")
        .collect()
    )
    assert dict(rows) == dict(enumerate(expected.values()))


def test_bootstrap_converges_to_reference_result(spark):
    """Each context pattern relies on numbers labelled by earlier ones, so reaching the last takes seven iterations."""
    rng = random.Random(5)
    numbers = [
        *(f"+1 202 555 01{i}" for i in range(10, 18)),
        *(f"555-01{i}" for i in range(10, 17)),
    ]
    edges = {
        (context, number)
        for offset, context in enumerate("abcdefg")
        for number in numbers[offset : offset + 9]
    }
    noise_values = [
        *numbers,
        *(f"u{i}@example.org" for i in range(9)),
        *(f"v1.{i}.40" for i in range(9)),
    ]
    edges |= {(rng.choice("wxyz"), rng.choice(noise_values)) for _ in range(40)}
    kinds = {
        value: find_reference_spans(value)[0][0]
        for _, value in edges
        if find_reference_spans(value)
    }
    while True:
        candidates_by_value = defaultdict(list)
        for context in {context for context, _ in edges}:
            values = [value for edge_context, value in edges if edge_context == context]
            votes, n = Counter(kinds[value] for value in values if value in kinds), len(
                values
            )
            k, kind = max(((k, kind) for kind, k in votes.items()), default=(0, None))
            confidence = (k + 0.5 - math.sqrt(k * (n - k) / n + 0.25)) / (n + 1)
            for value in values if k >= 3 and confidence >= 0.7 else ():
                if value not in kinds and re.search(LOOSE_PATTERNS[kind], value):
                    candidates_by_value[value].append((confidence, kind))
        if not candidates_by_value:
            break
        kinds |= {
            value: max(candidates)[1]
            for value, candidates in candidates_by_value.items()
        }

    rows = (
        PersonalDataScan.find(make_df(spark, enumerate(map(": ".join, edges))))
        .annotated()
        .collect()
    )
    assert kinds[numbers[-1]] == "phone"
    assert {(row.text, *span[:3]) for row in rows for span in row.spans} == {
        (f"{context}: {value}", 3, 3 + len(value), kinds[value])
        for context, value in edges
        if value in kinds
    }


def test_empty_input_returns_no_rows(spark):
    assert PersonalDataScan.find(make_df(spark, [])).redacted().collect() == []


def test_query_returns_spans_and_checksum_per_document(spark, corpus_dir):
    docs = read_corpus_table(spark, corpus_dir, "documents")
    for row in (
        personal_data_spans(spark, corpus_dir).join(docs, "doc_id", "right").collect()
    ):
        expected = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_reference_spans(row.text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span and not span.startswith("key")
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_RULES
        )
