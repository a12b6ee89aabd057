"""Round-trip tests for sequence packing, and tests of the cutting-stock solver against known optima."""

import os
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterworks.llm.cutting_stock import solve_cutting_stock, solve_lp_relaxation
from meterworks.llm.packing import pack_documents, build_training_sequences
from meterworks.llm.queries import load_word_vocabulary
from meterworks.llm.tokens import CachingEncoder, Vocabulary
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose

EDGE_CASE_FRAGMENTS = [
    *"aIJ7 \n.,!'<é水İΣ̸̌̇ \x1c\0",
    "'S",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def encoders():
    return CachingEncoder(load_word_vocabulary()), CachingEncoder(
        replace(load_word_vocabulary(), by_word=False)
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=8).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    per_word, full_text = (encoder.encode(pa.array(texts)) for encoder in encoders)
    assert [array.tolist() for array in per_word] == [
        array.tolist() for array in full_text
    ]


def build_length_histogram(capacity, counts):
    return np.bincount(list(counts), list(counts.values()), capacity + 1).astype(int)


def test_column_generation_reaches_textbook_optimum():
    demand = build_length_histogram(100, {45: 97, 36: 610, 31: 395, 14: 211})
    assert solve_lp_relaxation(demand, gap=0)[1].sum() == pytest.approx(452.25)
    assert sum(count for _, count in solve_cutting_stock(demand)) == 453


def test_column_generation_finds_perfect_packing_missed_by_greedy_initialization():
    demand = build_length_histogram(100, dict.fromkeys((37, 29, 34, 42, 23, 35), 1000))
    assert solve_lp_relaxation(demand, iterations=0)[1].sum() == pytest.approx(2250)
    assert sum(count for _, count in solve_cutting_stock(demand)) == 2000


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.sampled_from([1, 2, 7, 1000, 10**10]), max_size=15
    )
)
def test_plan_meets_demand_exactly_and_stays_near_lp_optimum(counts):
    demand = build_length_histogram(40, counts)
    plan = solve_cutting_stock(demand)
    assert all(0 < pattern @ np.arange(41) <= 40 for pattern, _ in plan)
    assert np.array_equal(
        sum((pattern * count for pattern, count in plan), 0 * demand), demand
    )
    assert sum(count for _, count in plan) <= solve_lp_relaxation(demand, gap=0)[
        1
    ].sum() * 1.001 + len(counts)


def test_packs_every_token_exactly_once_with_little_padding(spark):
    rng = random.Random(1)
    vocabulary = load_word_vocabulary()
    rows = [
        *enumerate(prose(rng, round(rng.lognormvariate(5.5, 1))) for _ in range(400)),
        *make_edge_case_rows(),
    ]
    rows += [(1000 + i, "ba ke lo") for i in range(300)]
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    packed_df = pack_documents(make_documents_df(spark, rows), vocabulary)
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in build_training_sequences(packed_df).collect()
    }

    assert Counter(
        (c.doc_id, c.start, c.doc_tokens, *c.ids) for c in chunks
    ) == Counter(
        (doc_id, start, len(ids), *ids[start : start + 2048])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 2048)
    )
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].input_ids[chunk.offset :][: chunk.length]
            == chunk.ids
        )
        assert chunk.ids_crc32 == zlib.crc32(np.array(chunk.ids, "<u4"))
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        len(s.input_ids) == (s.length if s.length.bit_count() == 1 else 2048)
        for s in sequences.values()
    )
    assert sum(chunk.length for chunk in chunks) > 0.99 * 2048 * len(sequences)


def test_packs_with_bpe_tokenizer_and_skips_unneeded_padding(spark):
    vocabulary = Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=50256
    )
    packed_df = pack_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]), vocabulary, capacity=10
    )
    assert list(map(tuple, build_training_sequences(packed_df, 10).collect())) == [
        (0, [64, 275, 50256, 50256], [0, 3], 4)
    ]
