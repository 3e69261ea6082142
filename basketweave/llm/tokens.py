"""Count the tokens of a unigram tokenizer without materialising them.

The Viterbi search tracks a piece count alongside each best score, so it needs no back-pointers and
never builds a token list.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.llm.arrays import run_sums
from basketweave.llm.columns import with_struct_fields
from basketweave.llm.lattice import Lattice, PieceMatcher, WordCache, tokenizer_file
from basketweave.llm.text import TextBuffer, binary_array, apply_blockwise

MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece scores an out-of-vocabulary character this far below the least likely piece.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramTokenizer:
    """A tokenizer over UTF-8 ``pieces`` with log-probability ``scores``; ``normalize`` preprocesses each text.

    Follows SentencePiece's rules. The segmentation with the highest total score is chosen, with ties broken
    by the longest last piece, then the piece before it, and so on. With ``byte_fallback``, an unknown character
    becomes one token per byte; otherwise each run of unknown characters is one token. Scores are rounded to
    single precision and summed in double precision, so rounding error never breaks a tie at any text length.
    """

    pieces: Sequence[bytes]
    scores: Sequence[float]
    byte_fallback: bool = True
    normalize: Callable[[str], str] = str

    @classmethod
    def load(cls, path: str | None = None) -> UnigramTokenizer:
        """Load the pieces, scores and normaliser from a SentencePiece model file.

        A BPE model stores merge ranks instead of probabilities, so its pieces are assigned probabilities by
        rank using Zipf's law. The resulting unigram token counts only approximate the BPE counts.
        """
        model = sentencepiece.SentencePieceProcessor(
            model_file=path or tokenizer_file(MODEL_FILE)
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if not _is_unigram(model):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        has_byte_pieces = any(map(model.is_byte, range(len(model))))
        return cls(
            [model.id_to_piece(i).encode() for i in ids],
            scores,
            has_byte_pieces,
            model.normalize,
        )

    def count(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, the token count of the full ``text`` excluding BOS and EOS; 0 if it is null or empty."""
        cache = WordCache(partial(self._best_paths, PieceMatcher(self.pieces)))
        counts = apply_blockwise(
            partial(self._count_block, cache),
            "n_tokens bigint",
            F.make_valid_utf8("text"),
        )
        return with_struct_fields(docs, counts)

    @cached_property
    def _may_join(self) -> np.ndarray:
        """A lookup table of the byte pairs that can be adjacent within a piece or a UTF-8 character."""
        may_join = np.zeros((256, 256), bool)
        pieces = TextBuffer.of(pa.array(self.pieces, pa.binary()))
        second_byte_idx = np.delete(
            np.arange(len(pieces.data)),
            np.append(pieces.bounds[:-1], pieces.bounds[1:] - 1),
        )
        may_join[pieces.data[second_byte_idx - 1], pieces.data[second_byte_idx]] = (
            may_join[:, 0x80:0xC0]
        ) = True
        return may_join

    def _count_block(self, cache: WordCache, texts: pa.Array) -> dict:
        """Count the tokens of each text by splitting it at positions that no piece can span.

        Every path passes through those positions, so the segments between them can be solved independently.
        """
        encoded = [
            self.normalize(text).encode() if text else b"" for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        bounds = np.cumsum([0, *map(len, encoded)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        first_segment = np.searchsorted(segment_bounds, bounds)
        n_tokens, starts_unknown, ends_unknown = cache.columns(
            binary_array(data, segment_bounds)
        )
        follows_unknown = np.append(0, ends_unknown)
        follows_unknown[first_segment] = 0
        return {
            "n_tokens": run_sums(
                n_tokens - starts_unknown * follows_unknown[:-1], first_segment
            )
        }

    def _best_paths(self, matcher: PieceMatcher, segments: pa.Array) -> np.ndarray:
        """Return the token count of each segment's Viterbi path, and whether it starts and ends with an unknown token."""
        unknown_id = len(self.pieces)
        lattice = self._with_unknown_characters(matcher.lattice(segments))
        scores = np.asarray(self.scores, np.float32).astype(np.float64)
        scores = np.append(scores, scores.min() - UNKNOWN_PENALTY)
        best_scores = np.zeros(len(lattice.words.data))
        n_tokens, starts_unknown, ends_unknown = path_stats = np.zeros(
            (3, len(best_scores)), np.int64
        )
        for start, end, piece, group_starts in lattice.steps():
            path_scores = best_scores[start] + scores[piece]
            best_scores[end[group_starts]] = np.maximum.reduceat(
                path_scores, group_starts
            )
            tied_edges = np.flatnonzero(path_scores == best_scores[end])
            longest_edges = tied_edges[np.searchsorted(tied_edges, group_starts)]
            start = start[longest_edges]
            end = end[longest_edges]
            is_unknown = piece[longest_edges] == unknown_id
            if self.byte_fallback:
                n_tokens[end] = n_tokens[start] + np.where(is_unknown, end - start, 1)
            else:
                n_tokens[end] = n_tokens[start] + 1 - is_unknown * ends_unknown[start]
                starts_unknown[end] = np.where(
                    n_tokens[start] == 0, is_unknown, starts_unknown[start]
                )
                ends_unknown[end] = is_unknown
        return path_stats[:, lattice.last_nodes].T

    def _with_unknown_characters(self, lattice: Lattice) -> Lattice:
        """Add an unknown-token edge for each character that has no single-character piece."""
        words = lattice.words
        nodes = np.flatnonzero(words.data & 0xC0 != 0x80)
        prev_node = np.zeros(len(words.data), np.int64)
        lacks_piece = np.zeros(len(words.data), bool)
        prev_node[nodes[1:]], lacks_piece[nodes] = nodes[:-1], True
        lacks_piece[words.bounds[:-1]] = lacks_piece[
            lattice.end[lattice.start == prev_node[lattice.end]]
        ] = False
        end = np.flatnonzero(lacks_piece)
        insert_positions = np.searchsorted(lattice.end, end, side="right")
        unknown_edges = (prev_node[end], end, len(self.pieces))
        return Lattice(
            words,
            *(
                np.insert(column, insert_positions, values)
                for column, values in zip(lattice[1:], unknown_edges)
            ),
        )


def _is_unigram(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which SentencePiece rejects for all other model types."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
