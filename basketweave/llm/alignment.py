"""Align the output of two tokenizers on the same text and count linked token id pairs across a corpus.

Token end offsets (in bytes) shared by both tokenizers split the two id sequences into groups. Within a group,
two tokens are linked if their byte ranges overlap. Both tokenizers encode each word independently, so a task
encodes and aligns each distinct word once, then assembles the text alignments from the cached results.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.llm.arrays import run_indices, concat_ranges, run_sums, find_runs
from basketweave.llm.columns import unused_column_name, with_struct_fields
from basketweave.llm.encoders import Encoder
from basketweave.llm.lattice import tokenizer_file
from basketweave.llm.lookup import look_up
from basketweave.llm.text import binary_array, apply_blockwise, list_array
from basketweave.plans.joins import no_hot_keys, lookup_join, with_group_totals
from basketweave.plans.limits import BROADCAST_ROWS
from basketweave.plans.lineage import checkpoint, checkpoint_with_count, stage_measured

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"

# Size limits for the per-task word cache and for blocks. Blocks are small because alignments are larger than the text.
MEMO_BYTES, BLOCK_BYTES = 64 << 20, 1 << 20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# An id pair is packed into one integer, with the B id in this many low bits and the A id above them.
ID_BITS = 21

ALIGNED_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, "
    "groups array<struct<a_end: int, b_end: int>>, links array<struct<a: int, b: int>>"
)
SUMMARY_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    "groups string, pairs array<bigint>, pair_links array<int>"
)

# Move codes: the next link advances in A, in B, or in both (at the end of a group).
A_ENDS, B_ENDS, BOTH_END = 1, 2, 3


class Path(NamedTuple):
    """Alignment path for a text span: both id sequences, plus one move per link indicating which tokens end there."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    moves: np.ndarray

    @classmethod
    def of(
        cls,
        a_ids: np.ndarray,
        a_ends: np.ndarray,
        b_ids: np.ndarray,
        b_ends: np.ndarray,
    ) -> Path:
        """Build a path from token ids and their cumulative end offsets in bytes. The final offsets must match.

        A's end offsets are looked up in a hash table of B's. The shared offsets come out in order and split
        both sequences into groups. A group of p and q tokens has p + q - 1 links: one per interior token
        boundary, in offset order, and one for the end of the group.
        """
        b_index = pc.index_in(a_ends, pa.array(b_ends))
        a_last_idx = np.flatnonzero(b_index.is_valid())
        b_last_idx = b_index.drop_null().to_numpy()
        tagged_offsets = [a_ends[a_last_idx] << 2 | BOTH_END]
        for ends, last_idx, move in (
            (a_ends, a_last_idx, A_ENDS),
            (b_ends, b_last_idx, B_ENDS),
        ):
            n_inner = np.diff(last_idx, prepend=-1) - 1
            tagged_offsets.append(
                ends[concat_ranges(last_idx - n_inner, n_inner)] << 2 | move
            )
        return cls(
            a_ids, b_ids, (np.sort(np.concatenate(tagged_offsets)) & 3).astype(np.int8)
        )

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A and B token indices of each link."""
        advances_a = self.moves != B_ENDS
        advances_b = self.moves != A_ENDS
        return np.cumsum(advances_a) - advances_a, np.cumsum(advances_b) - advances_b


@dataclass(frozen=True)
class Aligner:
    """Aligns the output of two tokenizers. Each text is prefixed with one space before encoding.

    A text that is null, empty, or does not round-trip through both tokenizers gets empty lists and zero
    counts. Special token strings are treated as ordinary text.
    """

    a: Encoder
    b: Encoder

    @classmethod
    def load(cls, a_path: str | None = None, b_path: str | None = None) -> Aligner:
        """Load both tokenizers. Defaults to the byte-level BPE and SentencePiece BPE files in ``TOKENIZER_DIR``."""
        return cls(
            Encoder.load(a_path or tokenizer_file(A_FILE)),
            Encoder.load(b_path or tokenizer_file(B_FILE)),
        )

    def align(self, docs: DataFrame) -> DataFrame:
        """Add ``a_ids``, ``b_ids``, ``groups`` (exclusive end indices) and ``links`` (token index pairs)."""
        return with_struct_fields(
            docs,
            apply_blockwise(
                self._words().align, ALIGNED_SCHEMA, "text", block_bytes=BLOCK_BYTES
            ),
        )

    def summarize(self, docs: DataFrame) -> DataFrame:
        """Add the compact alignment summary used by ``LinkCounts``.

        ``n_a, n_b, n_groups, n_links`` are counts. ``groups`` formats the ids as ``a1,a2|b1;a3|b2,b3``. ``pairs``
        holds the distinct linked id pairs, and ``pair_links`` holds the link count for each pair.
        """
        return with_struct_fields(
            docs,
            apply_blockwise(
                self._words().summarize, SUMMARY_SCHEMA, "text", block_bytes=BLOCK_BYTES
            ),
        )

    def _words(self) -> WordAligner:
        return WordAligner(
            self.a,
            self.b,
            self.a.restarts_at_words and self.b.restarts_at_words,
            MEMO_BYTES,
        )


@dataclass(frozen=True)
class LinkCounts:
    """Materialized ``documents`` and the document frequencies (``counts``) of their linked id pairs.

    ``counts`` has columns ``pair, a_id, b_id, n_documents, is_best``. ``is_best`` marks the pair with the highest
    document frequency for each A id, including ties. Duplicate rows count as separate documents.
    """

    documents: DataFrame
    n_documents: int
    counts: DataFrame
    n_pairs: int

    @classmethod
    def of(cls, summaries: DataFrame) -> LinkCounts:
        """Aggregate ``Aligner.summarize`` output. All columns are materialized, so drop unneeded ones first."""
        with_row_id = summaries.withColumn(
            unused_column_name(summaries), F.monotonically_increasing_id()
        )
        documents, n_documents = stage_measured(with_row_id, "count(*)")
        doc_freqs = (
            documents.select(F.explode("pairs").alias("pair"))
            .groupBy("pair")
            .agg(F.count("*").alias("n_documents"))
        )
        id_exprs = (
            f"INT(shiftright(pair, {ID_BITS})) AS a_id",
            f"INT(pair % {1 << ID_BITS}) AS b_id",
        )
        counts, n_pairs = checkpoint_with_count(
            doc_freqs.selectExpr("pair", *id_exprs, "n_documents")
        )
        with_max = with_group_totals(
            counts, "a_id", "max(n_documents) AS most", n_groups=n_pairs
        )
        flagged = with_max.selectExpr(*counts.columns, "n_documents = most AS is_best")
        return cls(documents, n_documents, checkpoint(flagged), n_pairs)

    def best_partners(self) -> DataFrame:
        """Return ``a_id, b_id, n_documents`` for the best pairs, as a mapping from vocabulary A to vocabulary B."""
        return self.counts.filter("is_best").select("a_id", "b_id", "n_documents")

    def annotated(self) -> DataFrame:
        """Return the documents with ``n_best`` (links of best pairs) and ``count_sum`` (pair counts summed over links)."""
        key = self.documents.columns[-1]
        links = self.documents.select(
            F.col(key).alias("key"),
            "pair_links",
            F.posexplode("pairs").alias("at", "pair"),
        )
        sums = (
            self._with_counts(links.selectExpr("key", "pair", "pair_links[at] AS n"))
            .groupBy("key")
            .agg(
                F.expr("sum(IF(is_best, n, 0)) AS n_best"),
                F.expr("sum(n * n_documents) AS count_sum"),
            )
        )
        docs = self.documents.drop("pairs", "pair_links")
        joined, match_col = look_up(
            docs, F.col(key), sums, self.n_documents, one_to_one=True
        )
        totals = {
            name: F.coalesce(F.col(match_col)[name], F.lit(0))
            for name in ("n_best", "count_sum")
        }
        return joined.withColumns(totals).drop(key, match_col)

    def _with_counts(self, links: DataFrame) -> DataFrame:
        """Join pair counts to links. The most frequent pairs are broadcast, so the remaining shuffle has no hot keys."""
        counts = self.counts.select("pair", "n_documents", "is_best")
        limit = BROADCAST_ROWS.of(links)
        if self.n_pairs <= limit:
            return lookup_join(links, counts, ["pair"], lookup_rows=self.n_pairs)
        top_pairs = checkpoint(
            counts.orderBy(F.desc("n_documents"), "pair").limit(limit)
        )
        matched, unmatched = (
            lookup_join(links, top_pairs, ["pair"], how, lookup_rows=limit)
            for how in ("inner", "left_anti")
        )
        return matched.unionByName(
            lookup_join(unmatched, counts, ["pair"], hot=no_hot_keys(unmatched))
        )


@dataclass
class WordAligner:
    """Aligns the blocks of a single task, caching word alignments in ``memo``.

    A word is a text span that starts at an isolated space. If ``cuts_words`` is false, each text is one word.
    """

    a: Encoder
    b: Encoder
    cuts_words: bool
    memo_bytes: int
    memo: list[pa.RecordBatch] = field(default_factory=list)

    def align(self, texts: pa.Array) -> dict:
        words, offsets = self._words_of(texts)
        path, (a_offsets, b_offsets, link_offsets) = _concat_word_paths(words, offsets)
        text_idx = run_indices(np.diff(link_offsets))
        is_group_end = path.moves == BOTH_END
        a_idx, b_idx = (
            (indices - starts[text_idx]).astype(np.int32)
            for indices, starts in zip(path.links(), (a_offsets, b_offsets))
        )
        group_ends = pa.StructArray.from_arrays(
            [a_idx[is_group_end] + 1, b_idx[is_group_end] + 1], ["a_end", "b_end"]
        )
        return {
            "a_ids": pa.ListArray.from_arrays(a_offsets, path.a_ids),
            "b_ids": pa.ListArray.from_arrays(b_offsets, path.b_ids),
            "groups": list_array(len(texts), text_idx[is_group_end], group_ends),
            "links": pa.ListArray.from_arrays(
                link_offsets, pa.StructArray.from_arrays([a_idx, b_idx], ["a", "b"])
            ),
        }

    def summarize(self, texts: pa.Array) -> dict:
        words, offsets = self._words_of(texts)
        path, text_offsets = _concat_word_paths(words, offsets)
        (n_a, n_b, n_links), (a_idx, b_idx) = (
            np.diff(text_offsets).astype(np.int64),
            path.links(),
        )
        link_keys = np.sort(
            (run_indices(n_links) << ID_BITS | path.a_ids[a_idx]) << ID_BITS
            | path.b_ids[b_idx]
        )
        run_starts, pair_links = find_runs(link_keys)
        text_idx, pairs = np.divmod(link_keys[run_starts], 1 << 2 * ID_BITS)
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_a + n_b - n_links,
            "n_links": n_links,
            "groups": pc.binary_join(
                pa.ListArray.from_arrays(offsets, words["groups"]), ";"
            ),
            "pairs": list_array(len(texts), text_idx, pa.array(pairs)),
            "pair_links": list_array(
                len(texts), text_idx, pa.array(pair_links, pa.int32())
            ),
        }

    def _words_of(self, texts: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the aligned words, in order, and each text's offset into them. Texts without tokens are left empty."""
        raw_words, n_words = _split_words(texts, self.cuts_words)
        dict_encoded = raw_words.dictionary_encode()
        alignments = self._recall(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        fails_round_trip = ~alignments["is_spelt"].to_numpy(zero_copy_only=False)
        has_tokens = (
            run_sums(fails_round_trip[codes], np.append(0, np.cumsum(n_words))) == 0
        )
        words = alignments.drop_columns(["word", "is_spelt"]).take(
            codes[np.repeat(has_tokens, n_words)]
        )
        return words, np.append(0, np.cumsum(n_words * has_tokens)).astype(np.int32)

    def _recall(self, words: pa.Array) -> pa.RecordBatch:
        """Look up or compute alignments for distinct ``words``. When the cache is full, evict all other words."""
        cached = [
            batch.filter(is_requested)
            for batch, is_requested in zip(self.memo, self._asked(words))
        ]
        is_miss = pc.invert(
            pc.is_in(
                words, pa.chunked_array([batch["word"] for batch in cached], words.type)
            )
        )
        computed = self._align_words(words.filter(is_miss))
        alignments = pa.concat_batches([*cached, computed])
        self.memo.append(computed)
        if sum(batch.nbytes for batch in self.memo) > self.memo_bytes:
            self.memo = [alignments]
        return alignments.take(pc.index_in(words, alignments["word"]))

    def _asked(self, words: pa.Array) -> list[np.ndarray]:
        """Return one mask per cached batch, marking the entries that appear in ``words``."""
        is_requested = pc.is_in(
            pa.chunked_array([batch["word"] for batch in self.memo], words.type), words
        )
        return np.split(
            is_requested.to_numpy(),
            np.cumsum([len(batch) for batch in self.memo], dtype=int),
        )

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        """Encode the words, then align them in a single pass as one concatenated text."""
        strings = [word.decode(errors="replace") for word in words.to_pylist()]
        encoders = (self.a, self.b)
        encoded = [encoder.encode(strings) for encoder in encoders]
        round_trips = pc.and_(
            *(
                pc.equal(_decode_token_bytes(ids, encoder), words)
                for ids, encoder in zip(encoded, encoders)
            )
        )
        a_ids, b_ids = (
            pc.if_else(round_trips, ids, pa.scalar([], ids.type)) for ids in encoded
        )
        path = Path.of(
            *_flatten_with_end_offsets(a_ids, self.a),
            *_flatten_with_end_offsets(b_ids, self.b),
        )

        (a_idx, b_idx), is_group_end = path.links(), path.moves == BOTH_END
        word_idx = run_indices(pc.list_value_length(a_ids).to_numpy())[a_idx]
        formatted_ids = _format_id_groups(
            path.a_ids, a_idx[is_group_end]
        ), _format_id_groups(path.b_ids, b_idx[is_group_end])
        groups = pc.binary_join_element_wise(*formatted_ids, "|")
        return pa.record_batch(
            {
                "word": words,
                "is_spelt": round_trips,
                "a_ids": a_ids,
                "b_ids": b_ids,
                "moves": list_array(len(words), word_idx, pa.array(path.moves)),
                "groups": pc.binary_join(
                    list_array(len(words), word_idx[is_group_end], groups), ";"
                ),
            }
        )


def _split_words(texts: pa.Array, split_on_spaces: bool) -> tuple[pa.Array, np.ndarray]:
    """Prefix non-empty texts with a space and optionally split before each isolated space not followed by whitespace."""
    empty, space = pa.array([b"", b" "], pa.large_binary())
    text_bytes = texts.cast(pa.large_binary()).fill_null(empty)
    prefixed = pc.binary_join_element_wise(
        pc.if_else(pc.equal(text_bytes, empty), empty, space), text_bytes, empty
    )
    text_offsets = np.frombuffer(prefixed.buffers()[1], np.int64, len(texts) + 1)
    data = np.frombuffer(prefixed.buffers()[2] or b"", np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_on_spaces:
        spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
        precedes_word = (data[spaces + 1] > ord(" ")) & ~np.isin(
            data[spaces + 1], UNICODE_SPACE_LEAD_BYTES
        )
        is_boundary[spaces[precedes_word & (data[spaces - 1] != ord(" "))]] = True
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, word_offsets).cast(pa.binary()), np.diff(
        np.searchsorted(word_offsets, text_offsets)
    )


def _decode_token_bytes(ids: pa.Array, encoder: Encoder) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets, encoder.token_bytes.take(ids.values)), b""
    )


def _flatten_with_end_offsets(
    ids: pa.Array, encoder: Encoder
) -> tuple[np.ndarray, np.ndarray]:
    flat_ids = ids.flatten().to_numpy()
    return flat_ids, np.cumsum(
        pc.binary_length(encoder.token_bytes).to_numpy()[flat_ids], dtype=np.int64
    )


def _format_id_groups(ids: np.ndarray, last_idx: np.ndarray) -> pa.Array:
    """Format each group of ids as a comma-separated string. ``last_idx`` holds each group's last index."""
    offsets = np.append(0, last_idx + 1).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, pa.array(ids).cast(pa.string())), ","
    )


def _concat_word_paths(
    words: pa.RecordBatch, offsets: np.ndarray
) -> tuple[Path, list[np.ndarray]]:
    """Concatenate the word paths and return the result with per-text offsets into each of its three arrays."""
    columns = [words[name] for name in Path._fields]
    return Path(*(column.values.to_numpy() for column in columns)), [
        column.offsets.to_numpy()[offsets] for column in columns
    ]
