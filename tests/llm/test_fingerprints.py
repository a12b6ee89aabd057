"""Tests for Merkle tree fingerprints: root hash equality and locating edits."""

import random

import pyarrow as pa
import pytest

from meterworks.llm.fingerprints import LEVELS, compare_texts, fingerprint_documents
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose


def compare_pairs(spark, pairs):
    table = pa.table(
        {
            "number": range(len(pairs)),
            "a": [a for a, _ in pairs],
            "b": [b for _, b in pairs],
        }
    )
    rows = (
        spark.createDataFrame(table)
        .select("number", compare_texts("a", "b")[0])
        .collect()
    )
    return [comparison for _, comparison in sorted(rows)]


def test_root_hashes_match_iff_texts_match_and_each_level_covers_text(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab.\n é", k=rng.randint(0, 5))) for _ in range(600)]
    texts += [text for _, text in make_edge_case_rows()]
    rows = sorted(
        fingerprint_documents(make_documents_df(spark, enumerate(texts))).collect()
    )
    pairs = {
        (text or "", row.fingerprint) for text, row in zip(texts, rows, strict=True)
    }
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root_hash for _, root_hash in pairs})
    )
    for text, row in zip(texts, rows):
        for level in LEVELS:
            assert "".join(
                (text or "")[node.start : node.end]
                for node in row.nodes
                if node.level == level
            ) == (text or "")


def test_locates_edits_at_sentence_level(spark):
    rng = random.Random(2)
    lines = [f"{prose(rng, 9)}. {prose(rng, 9)}.\n" for _ in range(300)]
    before = "".join([*lines[:100], "First. Old wördé. Last.\n", *lines[100:]])
    after = "".join(
        ["A new opening.\n", *lines[:100], "First. New one! Last.\n", *lines[100:]]
    )
    (diff,) = compare_pairs(spark, [(before, after)])
    assert [before[start:end] for start, end in diff.removed] == ["Old wördé. "]
    assert [after[start:end] for start, end in diff.added] == [
        "A new opening.\n",
        "New one! ",
    ]
    assert diff.likeness == pytest.approx(1 - 35 / (len(before) + len(after)))


def test_similarity_of_empty_unrelated_reordered_and_repeated_texts(spark):
    diffs = compare_pairs(
        spark,
        [(None, ""), ("", "a"), ("a", "b"), ("a\nb\n", "b\na\n"), ("a\na\na\n", "a\n")],
    )
    assert [row.likeness for row in diffs] == [1, 0, 0, 1, 0.5]
    assert [row.fingerprint == row.other_fingerprint for row in diffs] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_insertion_preserves_other_section_digests(spark):
    rng = random.Random(3)
    text = "\n".join(prose(rng, 12) for _ in range(400))
    rows = fingerprint_documents(
        make_documents_df(spark, [(None, text), (None, f"new\n{text}")])
    ).collect()
    digests_a, digests_b = (
        {bytes(node.digest) for node in row.nodes if node.level == "section"}
        for row in rows
    )
    assert len(digests_a) > 20
    assert len(digests_a ^ digests_b) <= 2
