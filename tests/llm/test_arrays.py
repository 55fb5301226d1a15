"""Test the executor-side array helpers against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rinkcast.llm.arrays import code_points, slice_by_size
from rinkcast.llm.count_runs import iter_runs, pack_run, unpack
from rinkcast.llm.planes import (
    BIT_PLANES,
    BYTE_PLANES,
    compress_planes,
    decompress_planes,
)
from rinkcast.llm.words import NOT_WHITE_SPACE, Words

TEXTS = st.lists(
    st.none() | st.text("aAb\0É \n 😀", max_size=40), min_size=1, max_size=8
)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_respects_text_boundaries_and_hashes_full_tokens(texts):
    words = Words.split(
        pa.array(["skipped", *texts])[1:], NOT_WHITE_SPACE, lower_ascii=True
    )
    expected = [
        re.findall(rb"[^ \n]+", (text or "").encode().lower()) for text in texts
    ]
    tokens = words.spelled(np.arange(len(words.starts))).to_pylist()
    assert tokens == sum(expected, [])
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_invalid_utf8_decodes_to_replacement_characters():
    # The invalid UTF-8 is synthetic test data.
    codes, offsets = code_points(
        pa.array([b"a\xff", None, "é".encode()]).view(pa.string())
    )
    assert (codes.tolist(), offsets.tolist()) == ([97, 0xFFFD, 233], [0, 2, 2, 3])


@given(st.lists(st.integers(0, 20), max_size=30))
def test_slices_cover_all_rows_within_size_limit(sizes):
    chunks = [sizes[row_slice] for row_slice in slice_by_size(np.array(sizes, int), 10)]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk) <= 10 or len(chunk) == 1 for chunk in chunks)


@pytest.mark.parametrize("plane_bits", [BYTE_PLANES, BIT_PLANES])
@given(values=st.lists(st.integers(0, 2**32 - 1), max_size=50))
@settings(deadline=None)
def test_planes_round_trip(plane_bits, values):
    frames = compress_planes(np.array(values, np.uint32), plane_bits)
    assert (
        decompress_planes(frames, len(values), np.dtype("<u4"), plane_bits).tolist()
        == values
    )


@given(st.lists(st.integers(0, 2**63 - 1)), st.lists(st.integers(-(2**63), 2**63 - 1)))
@settings(deadline=None)
def test_runs_round_trip(keys, values):
    columns = [sorted(keys), values]
    (run,) = iter_runs(
        [pack_run(3, 1, [np.array(column, np.int64) for column in columns])]
    )
    assert [column.tolist() for column in unpack(run)] == columns
