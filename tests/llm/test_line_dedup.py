"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from meterworks.llm import frames, line_dedup
from meterworks.llm.line_dedup import (
    remove_duplicate_lines,
    find_duplicate_lines,
    deduplicate_document_lines,
)
from tests.compare import get_query_plan, collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    collect_and_check_passthrough,
    prose,
)


def brute_force_line_dedup(texts, threshold):
    seen, results = [], []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), []
        for line_number, line in enumerate(lines):
            tokens = set(line.lower().split())
            if tokens and any(
                len(tokens & other) >= threshold * len(tokens | other) for other in seen
            ):
                removed.append(line_number)
            seen.append(tokens)
        results.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                removed,
            )
        )
    return results


@pytest.mark.parametrize("threshold", ["0.9", "0.8", "0.6"])
def test_removes_exactly_the_lines_matching_an_earlier_line(
    spark, monkeypatch, threshold
):
    # Sample the whole corpus so that n-grams of the most duplicated lines are treated as skewed keys.
    monkeypatch.setattr(frames, "_SKEW_SAMPLE", 1.0)
    rng = random.Random(threshold)
    originals = [prose(rng, rng.choice([1, 3, 9, 10, 20, 45, 120])) for _ in range(80)]
    lines = [
        apply_random_edits(
            rng, rng.choice(originals[: rng.choice([2, 80, 80])]), rng.randint(0, 7)
        )
        for _ in range(700)
    ]
    lines += [
        "",
        " ",
        originals[5].upper(),
        "\t".join(originals[6].split()[::-1]) + "\r",
    ] * 2
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    result_df = remove_duplicate_lines(
        make_documents_df(spark, enumerate(texts)), float(threshold)
    )
    assert "Python" not in get_query_plan(result_df)
    assert collect_sorted_rows(result_df) == brute_force_line_dedup(
        texts, Fraction(threshold)
    )


def test_default_threshold_matches_one_changed_word_in_nine_but_not_in_eight(spark):
    rows = list(
        enumerate(
            [
                "a b c d e f g h i",
                "a b c d e f g h j",
                "k l m n o p q r",
                "k l m n o p q s",
            ]
        )
    )
    docs_df = make_documents_df(spark, rows)
    assert collect_sorted_rows(find_duplicate_lines(docs_df), "doc_id", "number") == [
        (1, 0)
    ]
    assert collect_sorted_rows(
        remove_duplicate_lines(docs_df), "doc_id", "removed_lines"
    ) == [(0, []), (1, [0]), (2, []), (3, [])]
    assert sorted(
        collect_and_check_passthrough(deduplicate_document_lines(docs_df))
    ) == [rows[0], *rows[2:]]


def test_does_not_materialize_token_sets_for_lines_sharing_only_rarest_words(
    spark, monkeypatch
):
    # Synthetic line pairs. The two words a pair shares are rarer than the words repeated within each line.
    texts = [
        " ".join(
            [
                f"x{line // 2}",
                f"y{line // 2}",
                *[f"w{line}_{word}" for word in range(20)] * 8,
            ]
        )
        for line in range(40)
    ]
    stored_dfs = {}

    def stored_spy(df, label):
        stored_dfs[label] = frames.stored(df, label)
        return stored_dfs[label]

    monkeypatch.setattr(line_dedup, "stored", stored_spy)
    duplicates_df = find_duplicate_lines(
        make_documents_df(spark, enumerate([*texts, f"{texts[0]} more"]))
    )
    assert collect_sorted_rows(duplicates_df, "doc_id", "number") == [(40, 0)]
    assert stored_dfs["line_sets"].count() == 2


@pytest.mark.usefixtures("as_if_large")
def test_keeps_edge_case_rows_and_drops_fully_duplicated_document(spark):
    rows = [(2, "a b\n\nb a"), (None, "c\nA B"), (1, "a b\nd"), *make_edge_case_rows()]
    deduplicated_rows = collect_and_check_passthrough(
        deduplicate_document_lines(make_documents_df(spark, rows))
    )
    assert Counter(deduplicated_rows) == Counter(
        [(None, "c"), (1, "a b\nd"), *make_edge_case_rows()]
    )


def test_updates_n_chars_and_handles_many_lines_in_linear_time(spark):
    numbers = "\n".join(map(str, range(30_000)))
    rows = [(1, "é\né\nf"), (2, None), (3, f"{numbers}\n{numbers}")]
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.lit(5).cast("long")
    )
    lengths = sorted(
        (row[0], row[-1]) for row in deduplicate_document_lines(docs_df).collect()
    )
    assert lengths == [(1, 3), (2, 5), (3, len(numbers))]


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        remove_duplicate_lines(make_documents_df(spark, []), 0)


@pytest.mark.parametrize("size", [160, 330])
def test_does_not_materialize_token_sets_for_long_lines_sharing_only_rarest_words(
    spark, monkeypatch, size
):
    # Synthetic line pairs, too long for a 64-bit parity signature to distinguish.
    texts = [
        " ".join(
            [
                f"x{line // 2}",
                f"y{line // 2}",
                *[f"w{line}_{word}" for word in range(size)] * 8,
            ]
        )
        for line in range(20)
    ]
    stored_dfs = {}
    monkeypatch.setattr(
        line_dedup,
        "stored",
        lambda df, label: stored_dfs.setdefault(label, frames.stored(df, label)),
    )
    duplicates_df = find_duplicate_lines(
        make_documents_df(spark, enumerate([*texts, f"{texts[0]} more"]))
    )
    assert collect_sorted_rows(duplicates_df, "doc_id", "number") == [(20, 0)]
    assert stored_dfs["line_sets"].count() == 2


def test_threshold_boundary_is_exact_for_long_lines_of_varying_length(spark):
    # Each synthetic line is followed by an 80% prefix (at the threshold) and a suffix one word shorter (below it).
    texts = []
    for size in (100, 120, 195, 240, 600):
        words = [f"w{size}_{word}" for word in range(size)]
        texts += map(" ".join, (words, words[: 4 * size // 5], words[size // 5 + 1 :]))
    deduplicated_rows = collect_and_check_passthrough(
        deduplicate_document_lines(make_documents_df(spark, enumerate(texts)))
    )
    assert sorted(deduplicated_rows) == [
        (doc_id, text) for doc_id, text in enumerate(texts) if doc_id % 3 != 1
    ]
