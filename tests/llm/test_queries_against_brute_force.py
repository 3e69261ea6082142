"""Compare the built-in corpus queries, including digests, with brute-force Python on a small edge-case dataset."""

import math
import random
import re
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketweave.llm import queries
from basketweave.sources.tables import table_path
from tests.llm.corpora import EDGE_CASE_TEXTS, ascii_lower, edited, random_words, split
from tests.llm.test_jaccard import brute_force_groups, shingle_set
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def items():
    rng = random.Random(1)
    return {
        2: " ".join(random_words(rng, 40)),
        10: ", ".join(random_words(rng, 13)).upper(),
        11: "Short: item",
        12: None,
        13: "?!",
    }


@pytest.fixture(scope="module")
def texts(items):
    rng = random.Random(2)
    original = random_words(rng, 150)
    passage = random_words(rng, 60)
    benchmark_words = split(items[2])
    word_lists = [
        original,
        original,
        *(edited(rng, original, n_edits) for n_edits in range(1, 9)),
    ]
    word_lists += [
        random_words(rng, 30) + passage[:n] + random_words(rng, 5)
        for n in (60, 49, 50, 60)
    ]
    word_lists += [
        benchmark_words[:n] + random_words(rng, n_extra)
        for n, n_extra in [(12, 5), (13, 247), (13, 248), (40, 0)]
    ]
    word_lists += [[*benchmark_words, items[10].lower(), "short-ITEM"]]
    doc_texts = [
        rng.choice([" ", "\n", " \t "]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(10**12), len(doc_texts)), doc_texts))


@pytest.fixture(scope="module")
def vectors():
    random_vectors = (
        np.random.default_rng(3).normal(0, 0.02, (70, 8)).astype(np.float32).tolist()
    )
    edge_cases = {
        20: None,
        21: [math.nan] * 8,
        22: [None, *random_vectors[0][1:]],
        23: [-math.inf] * 8,
        40: [0.0] * 8,
        41: random_vectors[0],
    }
    return dict(enumerate(random_vectors)) | edge_cases


@pytest.fixture(scope="module")
def folder(tmp_path_factory, texts, items, vectors):
    path = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "benchmark": {"item_id": list(items), "text": list(items.values())},
        "embeddings": {
            "vec_id": list(vectors),
            "embedding": pa.array(list(vectors.values()), pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), table_path(path, name))
    return path


def digest(text):
    return sha256(text.encode()).hexdigest()


def windows(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def test_repeated_passages(spark, folder, texts):
    seen, expected = set(), []
    for doc_id in sorted(texts):
        words = split(texts[doc_id])
        removed = {
            i + k
            for i, window in enumerate(windows(words, 50))
            if window in seen
            for k in range(50)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        expected.append((doc_id, len(words), len(removed), digest(deduplicated_text)))
        seen.update(windows(words, 50))
    assert_same_rows(queries.repeated_passages(spark, folder), expected)


def test_benchmark_contamination(spark, folder, texts, items):
    expected = []
    for doc_id, text in texts.items():
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for item_id, item in items.items():
            if width := min(13, len(split_words(item))):
                item_windows = set(windows(split_words(item), width))
                for start in (
                    i
                    for i, window in enumerate(windows(words, width))
                    if window in item_windows
                ):
                    hit_positions.update(range(start, start + width))
                    matched_ids.add(str(item_id))
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest(",".join(sorted(matched_ids))),
                is_contaminated,
            )
        )
    result = queries.benchmark_contamination(spark, folder)
    assert_same_rows(
        result.select(
            "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        ),
        expected,
    )


def test_near_duplicate_groups(spark, folder, texts):
    shingles = {doc_id: shingle_set(text, 4) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(shingles[doc_id]), group)
        for doc_id, group in brute_force_groups(shingles, Fraction("0.85")).items()
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, folder), expected)


def test_nearest_vectors(spark, folder, vectors):
    valid_vectors = {
        i: v
        for i, v in vectors.items()
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    quantized = {
        i: [math.floor(64 * x) for x in vector] for i, vector in valid_vectors.items()
    }
    expected = []
    for query_id in (i for i in quantized if i % 20 == 0):
        scores = {
            i: math.sumprod(quantized[query_id], vector)
            for i, vector in quantized.items()
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:20]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)
        ]
    assert_same_rows(queries.nearest_vectors(spark, folder), expected)
