"""PartEnum signatures of shingle sets (Arasu, Ganti and Kaushik, 2006). Similar sets always share a signature.

Sets of similar size form a band, within which a Jaccard threshold bounds the number k of shingles in
which two sets differ. Each band hashes the shingles into more than k / 2 groups of three parts, so some
group has at most one difference and matches on two parts. Each pair of parts in a group is a signature.

Signatures consisting only of boilerplate would match unrelated texts. To avoid this, signatures are counted
across the corpus and each set keeps only its rarest: just enough that k differences cannot change them all.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketweave.llm.arrays import (
    is_first,
    mix_hash64,
    run_indices,
    concat_ranges,
    find_duplicate_hashes,
    run_sums,
    find_runs,
    hash_to_range,
)
from basketweave.llm.buckets import Buckets, Records, choose_bucket_count
from basketweave.llm.text import TextBuffer, rolling_hashes
from basketweave.plans.limits import ConfigLimit

# Cap on a signature's document frequency. The cap only makes the rarity ordering less precise, and it avoids
# skew: a hot signature is resolved in any task that sees this many of its records, instead of all in one task.
COMMON_SIGNATURE_THRESHOLD = ConfigLimit("commonSignatureHolders", 256)

# An arbitrary odd base for shingle hashes.
SHINGLE_BASE = 0xA0761D6478BD642D

PARTS = 3

# Half a group per difference would suffice. The extra groups let a set drop its most common signatures.
GROUPS_PER_DIFFERENCE = Fraction(2, 3)
SPARE_GROUPS = 2

# A signature is a 36-bit hash with a 4-bit prefix that sorts signatures covering many shingles first.
# Its bucket contributes additional bits.
HASH_BITS, MOST_SHINGLES, BUCKET_BITS = 36, 15, 23


class Shingles(NamedTuple):
    """The 64-bit hashes of each text's distinct shingles, grouped by text, and the shingle count per text."""

    hashes: np.ndarray
    text: np.ndarray
    sizes: np.ndarray

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent hashes of each shingle set."""
        bounds = np.append(0, np.cumsum(self.sizes))
        return run_sums(self.hashes, bounds), run_sums(mix_hash64(self.hashes), bounds)


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for shingles of ``width`` words and a Jaccard similarity of at least ``threshold``."""

    width: int
    threshold: Fraction

    def shingles(self, texts: pa.Array) -> Shingles:
        words = TextBuffer.of(texts).lower().words()
        widths = np.minimum(words.counts, self.width)
        n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
        text_idx = run_indices(n_shingles)
        first_word = concat_ranges(words.bounds[:-1], n_shingles)
        hashes = mix_hash64(
            rolling_hashes(
                words.hashes(), first_word, first_word + widths[text_idx], SHINGLE_BASE
            )
        )
        is_new = is_first(hashes + mix_hash64(text_idx))
        return Shingles(
            hashes[is_new],
            text_idx[is_new],
            np.bincount(text_idx[is_new], minlength=len(texts)),
        )

    def rare_signatures(self, docs: DataFrame, n_shingles: int) -> DataFrame:
        """Return ``doc_id, signature, is_common`` such that the smallest ids of any two similar sets share a signature.

        Intermediate records are ``bucket, signature, doc_id, size, group, count``. They are shuffled by
        signature to be counted, and those with a shared signature are then shuffled by document.
        """
        signatures_per_shingle = 2 * PARTS * GROUPS_PER_DIFFERENCE * 2 * self._slack
        n_buckets = choose_bucket_count(docs, n_shingles * signatures_per_shingle)
        common = max(2, COMMON_SIGNATURE_THRESHOLD.of(docs))
        build_signatures = partial(self._sign, n_buckets=n_buckets)
        divert_common = partial(
            _divert_common_signatures, common=common, n_buckets=n_buckets
        )
        counted = Buckets.of(docs, n_buckets, build_signatures, divert_common).regroup(
            partial(_count_shared_signatures, common=common, n_buckets=n_buckets)
        )
        rarest = counted.reduce(
            self._keep_rarest, "doc_id bigint, signature bigint, n_holders bigint"
        )
        return rarest.selectExpr(
            "doc_id", "signature", f"n_holders = {common} AS is_common"
        )

    @property
    def _slack(self) -> Fraction:
        """The maximum symmetric difference of two similar sets, as a fraction of their summed sizes."""
        return (1 - self.threshold) / (1 + self.threshold)

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """The maximum set size per band. Bands are wide enough that similar sets fall in the same or adjacent bands."""
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 36:
            upper_bounds.append(
                int(upper_bounds[-1] * max(self.threshold**-2, Fraction(9, 8))) + 1
            )
        return np.array(upper_bounds)

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the band index, group count and maximum differences for each size's band and the next, as two columns.

        Two sets are matched in the larger set's band. A set with no possible match in the next band has no groups there.
        """
        band = np.searchsorted(self._band_tops, sizes)[:, None] + np.arange(2)
        upper_bound = self._band_tops[band]
        max_match_size = _multiply_floor(sizes, 1 / self.threshold)
        n_groups = (
            _multiply_floor(
                _multiply_floor(2 * upper_bound, self._slack), GROUPS_PER_DIFFERENCE
            )
            + SPARE_GROUPS
        )
        n_groups *= np.column_stack([sizes > 0, max_match_size > upper_bound[:, 0]])
        return (
            band,
            n_groups,
            _multiply_floor(
                sizes[:, None] + np.minimum(upper_bound, max_match_size[:, None]),
                self._slack,
            ),
        )

    def _sign(self, texts: pa.Array, ids: np.ndarray, n_buckets: int) -> Records:
        """Build all signature records for the first text of each distinct shingle set."""
        hashes, text_idx, sizes = shingles = self.shingles(texts)
        band, n_groups, _ = self._bands(sizes * is_first(shingles.digests()[0]))
        group_offsets = np.cumsum(n_groups).reshape(-1, 2) - n_groups
        sums = np.zeros(PARTS * n_groups.sum(), np.uint64)
        counts = np.zeros(PARTS * n_groups.sum(), np.int64)
        for offsets, group_counts in zip(group_offsets.T, n_groups.T):
            in_band = np.flatnonzero(group_counts[text_idx])
            part = PARTS * offsets[text_idx[in_band]] + hash_to_range(
                hashes[in_band], PARTS * group_counts[text_idx[in_band]]
            )
            np.add.at(sums, part, hashes[in_band])
            counts += np.bincount(part, minlength=len(counts))

        def sum_other_parts(values: np.ndarray) -> np.ndarray:
            return (
                np.repeat(sum(values[part::PARTS] for part in range(PARTS)), PARTS)
                - values
            )

        n_per_band = PARTS * n_groups.ravel()
        n_per_text = PARTS * n_groups.sum(axis=1)
        signature_hashes = mix_hash64(
            sum_other_parts(sums)
            + mix_hash64(concat_ranges(band.ravel() << 40, n_per_band))
        )
        sparsity = np.maximum(MOST_SHINGLES - sum_other_parts(counts), 0)
        signature = sparsity << HASH_BITS | signature_hashes.view(np.int64) & (
            (1 << HASH_BITS) - 1
        )
        doc_idx = run_indices(n_per_text)
        group = concat_ranges(0, n_per_text) // PARTS
        return (
            hash_to_range(signature_hashes, n_buckets),
            signature,
            ids[doc_idx],
            sizes[doc_idx],
            group,
            np.ones_like(group),
        )

    def _keep_rarest(self, records: Records) -> pa.Table:
        """Apply a prefix filter per set and band, keeping just enough rare signatures to tolerate k differences.

        One difference changes all but one signature of a group, and changing the last takes a second.
        Unshared signatures are absent from ``records`` but count first towards the prefix. All sets use the
        same ordering, so two similar sets both keep the rarest signature they share.
        """
        _, signature, doc_id, size, group, count = records
        order = np.lexsort([signature, count, group, size, doc_id])
        order = order[find_runs(signature[order], group[order], doc_id[order])[0]]
        signature, doc_id, size, group, count = (
            column[order] for column in records[1:]
        )
        set_starts, set_lengths = find_runs(doc_id, size)
        _, n_groups, max_differences = self._bands(size[set_starts])
        set_idx = run_indices(set_lengths)
        set_band = 2 * set_idx + (group >= n_groups[set_idx, 0])

        _, n_shared = find_runs(set_band, group)
        rank_in_group = concat_ranges(PARTS - n_shared, n_shared)
        cost = (rank_in_group == 0) | (rank_in_group == PARTS - 1)
        order = np.lexsort([signature, count, set_band])
        set_band, cost = set_band[order], cost[order]
        band_starts, band_lengths = find_runs(set_band)
        cumulative_cost = np.cumsum(cost)
        suffix_cost = (
            np.repeat(cumulative_cost[band_starts + band_lengths - 1], band_lengths)
            - cumulative_cost
            + cost
        )
        selected = order[
            2 * n_groups.ravel()[set_band] - suffix_cost
            <= max_differences.ravel()[set_band]
        ]
        return pa.table(
            {
                "doc_id": doc_id[selected],
                "signature": signature[selected],
                "n_holders": count[selected],
            }
        )


def _multiply_floor(values: np.ndarray, factor: Fraction) -> np.ndarray:
    """Multiply ``values`` by ``factor`` in exact integer arithmetic, rounding down."""
    return values * factor.numerator // factor.denominator


def _group_shared_signatures(
    records: Records,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of records sharing a signature, a first-record mask, and the total count of their signature."""
    bucket, signature, doc_id, _, _, count = records
    active_indices = np.flatnonzero(count)
    indices, lengths = find_duplicate_hashes(
        mix_hash64(signature << BUCKET_BITS ^ bucket)[active_indices],
        doc_id[active_indices],
    )
    indices = active_indices[indices]
    totals = run_sums(count[indices], np.append(0, np.cumsum(lengths)))
    return indices, concat_ranges(0, lengths) == 0, np.repeat(totals, lengths)


def _route_to_document_buckets(
    records: Records, indices: np.ndarray, n_buckets: int
) -> None:
    """Re-bucket the records at ``indices`` by document, in place. The old bucket becomes part of the signature."""
    bucket, signature, doc_id = records[:3]
    signature[indices] = signature[indices] << BUCKET_BITS ^ bucket[indices]
    bucket[indices] = hash_to_range(mix_hash64(doc_id[indices]), n_buckets)


def _divert_common_signatures(records: Records, common: int, n_buckets: int) -> Records:
    """Keep the count of each already common signature on one record; re-bucket the rest by document with count 0."""
    count, (indices, is_first_record, totals) = records[-1], _group_shared_signatures(
        records
    )
    count[indices] = np.where(
        totals >= common, common * is_first_record, count[indices]
    )
    _route_to_document_buckets(records, indices[count[indices] == 0], n_buckets)
    return records


def _count_shared_signatures(records: Records, common: int, n_buckets: int) -> Records:
    """Return the records of shared signatures with their final counts."""
    count, (indices, _, totals) = records[-1], _group_shared_signatures(records)
    count[indices] = np.minimum(totals, common)
    _route_to_document_buckets(records, np.flatnonzero(count > 1), n_buckets)
    count[count == 0] = common
    return [column[count > 1] for column in records]
