import random
import struct

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer, models

from basketweave.llm.queries import token_counts
from basketweave.llm.recipe import read_corpus_table
from basketweave.llm.tokens import UnigramTokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    make_df,
    with_clashing_columns,
)


def unigram_model_file(pieces, scores) -> bytes:
    """Serialize a SentencePiece model protobuf with ``<unk>``, the given pieces and otherwise default settings."""
    typed_pieces = [
        (b"<unk>", 0, 2),
        *((piece, score, 1) for piece, score in zip(pieces, scores)),
    ]
    entries = [
        struct.pack(
            f"<BB{len(piece)}sBfBB", 10, len(piece), piece, 21, score, 24, piece_type
        )
        for piece, score, piece_type in typed_pieces
    ]
    return b"".join(bytes([10, len(entry)]) + entry for entry in entries)


def encoded_lengths(tokenizer: UnigramTokenizer, texts) -> list[int]:
    """Return reference token counts from the ``tokenizers`` library, using the same vocabulary."""
    vocab = [
        (piece.decode(), float(np.float32(score)))
        for piece, score in zip(tokenizer.pieces, tokenizer.scores)
    ]
    special_tokens = [("<unk>", 0.0)] + [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256)
    ]
    encoder = Tokenizer(
        models.Unigram(special_tokens + vocab, 0, tokenizer.byte_fallback)
    )
    return [
        len(encoder.encode(tokenizer.normalize(text)).ids) if text else 0
        for text in texts
    ]


def counts(spark, tokenizer, texts) -> list[int]:
    rows = tokenizer.count(
        with_clashing_columns(make_df(spark, [(None, text) for text in texts]))
    ).collect()
    assert_clashing_columns_preserved(rows)
    return [row.n_tokens for row in rows]


def test_breaks_ties_by_longest_last_piece(spark):
    scores = {b"a": -1, b"b": -1, b"c": -5, b"d": -1, b"abc": -3, b"cd": -2}
    assert counts(
        spark, UnigramTokenizer(list(scores), list(scores.values())), ["abcd", "abc"]
    ) == [3, 1]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_counts_match_encoded_lengths_with_many_ties_and_unknown_characters(
    spark, byte_fallback
):
    rng = random.Random(2)
    pieces = sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("abé\n漢", k=rng.randint(2, 4))) for _ in range(60)),
        }
    )
    tokenizer = UnigramTokenizer(
        [p.encode() for p in pieces],
        [-rng.randint(1, 4) for _ in pieces],
        byte_fallback,
    )
    texts = [
        "".join(rng.choices("aaabbbé\n漢😀z", k=rng.randrange(60))) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    assert counts(spark, tokenizer, texts) == encoded_lengths(tokenizer, texts)


def test_counts_match_sentencepiece_for_unigram_model(spark, tmp_path):
    default_tokenizer = UnigramTokenizer.load()
    path = tmp_path / "unigram.model"
    path.write_bytes(
        unigram_model_file(default_tokenizer.pieces, default_tokenizer.scores)
    )
    texts = [
        "Counting  tokens needs no list.",
        "Größere Bäume\nwachsen",
        "a𓀀𓀀b\tc",
        "the<s>end",
        *EDGE_CASE_TEXTS[1:-2],
    ]
    encoded = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert counts(spark, UnigramTokenizer.load(str(path)), texts) == list(
        map(len, encoded)
    )


def test_token_counts_are_exact_for_full_documents(spark, corpus_dir):
    rows = (
        token_counts(spark, corpus_dir)
        .join(read_corpus_table(spark, corpus_dir, "documents"), "doc_id")
        .collect()
    )
    assert [row.n_tokens for row in rows] == encoded_lengths(
        UnigramTokenizer.load(), [row.text for row in rows]
    )


def test_handles_empty_input_and_null_or_empty_texts(spark):
    tokenizer = UnigramTokenizer([b"a"], [-1.0])
    assert counts(spark, tokenizer, []) == []
    assert counts(spark, tokenizer, [None, ""]) == [0, 0]


def test_model_type_determines_score_conversion_even_for_integer_scores(tmp_path):
    (tmp_path / "whole.model").write_bytes(
        unigram_model_file([b"a", b"b", b"ab"], [-1, -2, -7])
    )
    assert list(UnigramTokenizer.load(str(tmp_path / "whole.model")).scores) == [
        -1,
        -2,
        -7,
    ]
    assert np.exp(UnigramTokenizer.load().scores).sum() == pytest.approx(1)
