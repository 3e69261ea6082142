import hashlib
import json
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from basketweave.llm import queries
from basketweave.llm.alignment import A_FILE, B_FILE, Aligner, LinkCounts, WordAligner
from basketweave.llm.encoders import ByteLevelEncoder
from basketweave.llm.lattice import tokenizer_file
from basketweave.plans.limits import BROADCAST_ROWS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_df,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, plain

TRICKY = [
    " leading and trailing  ",
    "it's  two   spaces \n\n and   　　 wide \u0085ones\t x",
    "<|endoftext|> and <s> </s> <unk> <0x41> are plain text",
    "a mark ▁ that reads as a space",
    "unbelievably antidisestablishmentarian 1234567",
]
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "'s",
    "'",
    "the",
    "ing",
    "7",
    "é",
    "漢",
    "😀",
    ".",
    "▁",
]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(tokenizer_file(A_FILE))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(B_FILE)
    )


@cache
def shared_aligner():
    aligner = Aligner.load()
    return WordAligner(aligner.a, aligner.b, cuts_words=True, memo_bytes=2_000)


@cache
def aligned(text):
    """Return the expected ``(a_ids, b_ids, groups, links)`` by mapping each byte of the full text to its token pair."""
    tokenizer_a, tokenizer_b = libraries()
    a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text or "")
    pieces = [tokenizer_b.id_to_piece(i).replace("▁", " ") for i in b_ids]
    b_bytes = [
        bytes([int(piece[1:-1], 16)]) if tokenizer_b.is_byte(i) else piece.encode()
        for i, piece in zip(b_ids, pieces)
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return (), (), (), ()
    lengths = [len(tokenizer_a.id_to_token(i)) for i in a_ids], list(map(len, b_bytes))
    byte_to_tokens = list(
        zip(
            *([i for i, n in enumerate(side) for _ in range(n)] for side in lengths),
            strict=True,
        )
    )
    shared_boundaries = sorted(
        set(accumulate(lengths[0])) & set(accumulate(lengths[1]))
    )
    return plain(
        [
            a_ids,
            b_ids,
            [[i + 1 for i in byte_to_tokens[end - 1]] for end in shared_boundaries],
            sorted(set(byte_to_tokens)),
        ]
    )


def notation(text):
    a_ids, b_ids, groups, _ = aligned(text)
    return ";".join(
        f"{','.join(map(str, a_ids[a_start:a_end]))}|{','.join(map(str, b_ids[b_start:b_end]))}"
        for (a_start, b_start), (a_end, b_end) in pairwise([(0, 0), *groups])
    )


def counted(rows):
    """Return the expected summary rows, and each A token's most frequent ID pairs with their document counts."""
    doc_pairs = [
        [(a[i], b[j]) for i, j in links]
        for a, b, _, links in (aligned(text) for _, text in rows)
    ]
    counts = Counter(pair for pairs in doc_pairs for pair in set(pairs))
    max_counts = defaultdict(int)
    for (a, _), n in counts.items():
        max_counts[a] = max(max_counts[a], n)
    doc_stats = [
        (
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(map(counts.get, pairs)),
        )
        for pairs in doc_pairs
    ]
    summary = [
        (i, *map(len, aligned(text)), *stats, notation(text))
        for (i, text), stats in zip(rows, doc_stats)
    ]
    return summary, [
        (*pair, n) for pair, n in counts.items() if n == max_counts[pair[0]]
    ]


def test_alignments_match_full_text_reference(spark):
    rows = [
        (i % 4 or None, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, *TRICKY, *TRICKY[:2]])
    ]
    actual = Aligner.load().align(with_clashing_columns(make_df(spark, rows))).collect()
    assert_clashing_columns_preserved(actual)
    assert_same_rows(
        [(row.doc_id, row.a_ids, row.b_ids, row.groups, row.links) for row in actual],
        [(i, *aligned(text)) for i, text in rows],
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_splitting_and_cache_eviction_preserve_tokens(texts):
    actual = pa.record_batch(shared_aligner().align(pa.array(texts, pa.string())))
    assert plain(actual.to_pylist()) == tuple(map(aligned, texts))
    assert shared_aligner().summarize(pa.array(texts, pa.string()))[
        "groups"
    ].to_pylist() == list(map(notation, texts))


def test_cache_stays_within_size_limit():
    rng, aligner = random.Random(1), shared_aligner()
    for _ in range(30):
        aligner.summarize(pa.array([" ".join(random_words(rng, 5))]))
        assert sum(part.nbytes for part in aligner.memo) <= aligner.memo_bytes


def test_tokenizer_with_cross_word_merges_encodes_full_texts():
    aligner = Aligner.load()
    spec = json.loads(aligner.a.content)
    spec["pre_tokenizer"]["use_regex"] = False
    no_split_encoder = ByteLevelEncoder(json.dumps(spec).encode())
    assert (
        aligner.a.restarts_at_words
        and aligner.b.restarts_at_words
        and not no_split_encoder.restarts_at_words
    )

    reference_tokenizer = Tokenizer.from_file(tokenizer_file(A_FILE))
    reference_tokenizer.pre_tokenizer = ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    actual = WordAligner(
        no_split_encoder, aligner.b, cuts_words=False, memo_bytes=0
    ).align(pa.array(TRICKY[:2]))
    assert actual["a_ids"].to_pylist() == [
        reference_tokenizer.encode(f" {text}").ids for text in TRICKY[:2]
    ]


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_ROWS: 10}], ids=["broadcast", "rare pairs shuffled"]
)
def test_link_counts_with_ties_and_duplicate_rows(spark, configure, limits):
    configure(limits)
    rng = random.Random(2)
    rows = [
        (i % 7 or None, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, *TRICKY, *TRICKY])
    ]
    rows += [(i, " ".join(random_words(rng, 12, 300))) for i in range(40)]
    counts = LinkCounts.of(
        Aligner.load().summarize(with_clashing_columns(make_df(spark, rows)))
    )
    expected_summary, expected_best_pairs = counted(rows)
    actual = counts.annotated().collect()
    assert_clashing_columns_preserved(actual)
    columns = (
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups",
    )
    assert_same_rows(
        [[row[name] for name in columns] for row in actual], expected_summary
    )
    assert_same_rows(counts.best_partners(), expected_best_pairs)


def test_empty_input_has_no_links(spark):
    counts = LinkCounts.of(Aligner.load().summarize(make_df(spark, [])))
    assert counts.annotated().count() == counts.best_partners().count() == 0


def test_token_alignments_query_hashes_groups(spark, corpus_dir, tmp_path):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    rows = [*docs.select("doc_id", "text").collect(), (-1, None), (-2, "▁")]
    make_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in counted(rows)[0]
    ]
    assert_same_rows(queries.token_alignments(spark, str(tmp_path)), expected)
