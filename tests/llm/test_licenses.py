"""Tests for license detection on complete notices, edited notices and notices missing a key phrase."""

import random

import pytest

from meterworks.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from meterworks.llm.licenses import scan_licenses
from tests.compare import get_query_plan, collect_sorted_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows


def test_matches_every_template_at_its_offset_without_python_udf_or_shuffle(spark):
    docs_df = make_documents_df(
        spark,
        [
            (index, f"/* ba ké\n * {t.text.upper()} */")
            for index, t in enumerate(TEMPLATES)
        ],
    )
    result_df = scan_licenses(docs_df)
    assert "Python" not in get_query_plan(result_df)
    assert get_query_plan(result_df).count("Exchange") == get_query_plan(docs_df).count(
        "Exchange"
    )
    for row in result_df.collect():
        assert (row.doc_id, TEMPLATES[row.doc_id].label, 2, 1.0) in row.matches


def test_edited_notice_matches_only_if_key_phrases_are_intact(spark):
    notice = NOTICES[0].text
    texts = [
        notice.replace("any person obtaining", "every natural person who gets").replace(
            "associated ", ""
        ),
        notice.replace("free of charge", "for a charge"),
        " ".join(sorted(notice.split())),
    ]
    edited, missing_phrase, reordered = collect_sorted_rows(
        scan_licenses(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "labels",
        "score",
    )
    assert edited[1] == ["mit"] and 0.7 <= edited[2] < 1
    assert missing_phrase[1:] == reordered[1:] == ([], 0)


def test_finds_all_matches_including_overlaps(spark):
    rng = random.Random(1)
    phrases = [["a", "a"], ["a", "b", "a"], ["k"]]
    doc_words = [
        rng.choices(["a", "A", "b", "k", "K", "aé"], k=rng.randint(0, 30))
        for _ in range(200)
    ]
    docs_df = make_documents_df(
        spark, enumerate("-\n".join(words) for words in doc_words)
    )
    for row in scan_licenses(
        docs_df, [LicenseTemplate("any", " ".join(phrase)) for phrase in phrases]
    ).collect():
        words = [word.replace("A", "a") for word in doc_words[row.doc_id]]
        assert [(match.template, match.first_word) for match in row.matches] == [
            (template_index, start)
            for template_index, phrase in enumerate(phrases)
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]


def test_edge_case_rows_have_no_matches_and_repeated_mentions_are_all_counted(spark):
    results = (
        scan_licenses(
            make_documents_df(
                spark, [(1, "MIT license " * 20_000), *make_edge_case_rows()]
            )
        )
        .filter("score >= 0")
        .collect()
    )
    assert sorted(len(row.matches) for row in results) == [0] * len(
        make_edge_case_rows()
    ) + [20_000]
    assert {row.doc_id for row in results if row.n_words == 0} == {9000, 9001, 9002}


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="word"):
        scan_licenses(make_documents_df(spark, []), [LicenseTemplate("none", "...")])
