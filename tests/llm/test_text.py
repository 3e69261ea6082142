from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketweave.llm.arrays import merge_intervals, find_duplicate_hashes
from basketweave.llm.buckets import (
    _coalesce_parts,
    _pack,
    _compute_hop_strides,
    _unpack,
)
from basketweave.llm.text import TextBuffer, blocks, rolling_hashes
from tests.llm.corpora import ascii_lower, to_intervals, split

TEXTS = st.lists(st.none() | st.text("aAé\x00 \n\t", max_size=40), max_size=6)


def hashes_match_one_to_one(hashes, values) -> bool:
    return len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@settings(deadline=None)
@given(TEXTS)
def test_word_and_window_hashes_match_iff_values_are_equal(texts):
    words = TextBuffer.of(pa.array(texts, pa.string())).lower().words()
    expected = [split(ascii_lower(text)) for text in texts]
    flat_words = [word for text in expected for word in text]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().cast(pa.string()).to_pylist() == flat_words
    assert hashes_match_one_to_one(words.hashes().tolist(), flat_words)
    _, starts = words.windows(2)
    assert hashes_match_one_to_one(
        rolling_hashes(words.hashes(), starts, starts + 2, 3).tolist(),
        [(*flat_words[i : i + 2],) for i in starts],
    )


def test_blocks_are_size_bounded_and_preserve_all_rows():
    texts = pa.array(["abcd", None, "x" * 50, "", *["abc"] * 20])
    text_blocks = [block.to_pylist() for (block,) in blocks([texts], 10)]
    assert sum(text_blocks, []) == texts.to_pylist()
    assert all(
        sum(len(text or "") for text in block[:-1]) < 10 for block in text_blocks
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 3, 2**63, 2**63 + 1, 2**64 - 1])))
def test_find_duplicate_hashes_distinguishes_low_bits(values):
    indices, _ = find_duplicate_hashes(np.array(values, np.uint64))
    assert indices.tolist() == sorted(
        (i for i, v in enumerate(values) if values.count(v) > 1), key=values.__getitem__
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([-(2**63), 0, 2**63 - 1]),
            st.integers(0, 20),
            st.integers(1, 5),
        )
    )
)
def test_merged_intervals_are_maximal(rows):
    keys, starts, lengths = np.array(rows, np.int64).reshape(-1, 3).T
    expected = [
        (key, *interval)
        for key in sorted(set(keys))
        for interval in to_intervals(
            p
            for row_key, start, n in rows
            if row_key == key
            for p in range(start, start + n)
        )
    ]
    assert list(zip(*merge_intervals(keys, starts, starts + lengths))) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(-(2**63), 2**63 - 1)), min_size=1
    ),
    st.integers(1, 4),
)
def test_pack_unpack_round_trip(rows, stride):
    packed = _pack(list(np.array(rows, np.int64).T.copy()), stride)
    assert sorted(zip(*_unpack(packed))) == sorted(rows)
    for i, block_id in enumerate(packed["block"].to_pylist()):
        assert set(_unpack(packed.slice(i, 1))[0] // stride) == {block_id // stride}


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1)))
    ),
    st.integers(1, 12),
)
def test_coalesced_blocks_of_different_widths_round_trip(parts, n_records):
    coalesced = list(
        _coalesce_parts(
            (list(np.array(part, np.int64).reshape(-1, 2).T.copy()) for part in parts),
            n_records,
        )
    )
    assert all(
        n_records <= len(records[0]) < n_records + max(map(len, parts))
        for records in coalesced[:-1]
    )
    unpacked = [
        row for records in coalesced for row in zip(*_unpack(_pack(records, 1_000)))
    ]
    assert unpacked == [row for part in parts for row in part]


@given(st.integers(1, 10**9), st.integers(2, 40_000))
def test_hop_strides_are_nested_and_respect_fan_out(n_buckets, fan_out):
    strides = _compute_hop_strides(n_buckets, fan_out)
    assert strides[-1] == 1 and all(
        stride % next_stride == 0 for stride, next_stride in pairwise(strides)
    )
    assert all(
        stride / next_stride <= fan_out + 1
        for stride, next_stride in pairwise([n_buckets, *strides])
    )


def test_fan_out_is_split_evenly_across_two_hops():
    assert _compute_hop_strides(40_000, 32_768) == [200, 1]
