"""Tests for the vectorized helpers against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterworks.llm.arrays import CsrMatrix, offsets_to_segment_ids
from meterworks.llm.words import (
    to_code_point_offsets,
    tokenize_alphanumeric,
    hash_shingles,
    iter_batch_slices,
    tokenize_whitespace,
)

text_lists = st.lists(
    st.none() | st.text("abAB1 \n\t.\0éÉ—水", max_size=60), max_size=6
)
fast_settings = settings(max_examples=150, deadline=None, database=None)


def assert_one_to_one(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@fast_settings
@given(text_lists, st.integers(1, 5))
def test_shingles_and_hashes_map_one_to_one(texts, width):
    doc_words = [(text or "").encode().lower().split() for text in texts]
    expected = [
        [tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))]
        for w in doc_words
    ]
    hashes, byte_lengths, offsets = hash_shingles(
        tokenize_whitespace(pa.array(["cut off", *texts], pa.string())[1:]), width
    )
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert byte_lengths.tolist() == [
        len(b"".join(shingle)) for shingles in expected for shingle in shingles
    ]
    assert_one_to_one(
        hashes.tolist(), [shingle for shingles in expected for shingle in shingles]
    )


@fast_settings
@given(text_lists)
def test_alphanumeric_tokenizer_ignores_case_and_punctuation_and_tracks_offsets(texts):
    expected = [
        match for text in texts for match in re.finditer(r"\w+", (text or "").lower())
    ]
    array = pa.array(texts, pa.string())
    words = tokenize_alphanumeric(array)
    assert_one_to_one(words.hashes.tolist(), [match[0] for match in expected])
    spans = to_code_point_offsets(
        array,
        offsets_to_segment_ids(words.bounds),
        np.stack((words.starts, words.ends)),
    )
    assert list(zip(*spans.tolist())) == [match.span() for match in expected]


def test_slices_cover_batch_and_split_after_long_text():
    slices = list(
        iter_batch_slices(pa.array(["a", None, "b" * 5000, "c", "d"]), size=1000)
    )
    assert slices == [slice(0, 3), slice(3, 5)]


def test_sparse_matrix_multiplication_matches_dense():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 9, 60)
    columns = rng.integers(0, 16, 60)
    other = rng.normal(size=(16, 10))
    dense = np.zeros((10, 16))
    np.add.at(dense, (rows, columns), 1)
    sparse = CsrMatrix.counting(rows, columns, 10, 4)
    np.testing.assert_allclose(sparse.times(other), dense @ other)
    np.testing.assert_allclose(sparse.transposed(16).times(other.T), dense.T @ other.T)
    row_norms = np.linalg.norm(
        sparse.tf_idf(np.arange(1.0, 17)).times(np.eye(16)), axis=1
    )
    np.testing.assert_allclose(row_norms, dense.any(axis=1))
