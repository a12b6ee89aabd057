"""Tests for PII rules against reference regexes, and for context bootstrapping. All identifiers are synthetic."""

import random
import re

from meterworks.llm.personal_data import BootstrapSettings, find_personal_data
from tests.compare import get_query_plan
from tests.llm.corpus import make_documents_df, make_edge_case_rows


def _digits(value):
    return [int(digit) for digit in value if digit.isdigit()]


def _is_valid_card_number(value):
    digits = _digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(_digits(value)) <= 15),
}
FRAGMENTS = [
    *"a_.@+- (7💧é\n",
    "b@c.d",
    "1.2.3",
    ".0255",
    ".256",
    "4111 1111-1111 1111",
    "+1 (555) 010-0199",
    "0" * 7,
]


def detected_kinds_by_value(result_df, texts):
    spans = (
        (row.doc_id, span)
        for row in result_df.collect()
        for span in row.spans
        if not span.by_rule
    )
    return {texts[doc_id][span.start : span.end]: span.kind for doc_id, span in spans}


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(1500)]
    result_df = find_personal_data(make_documents_df(spark, enumerate(texts)))
    assert "Python" not in get_query_plan(result_df)
    results = sorted(result_df.collect())
    for text, row in zip(texts, results, strict=True):
        expected = [
            (*match.span(), kind)
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [span[:3] for span in row.spans if span.by_rule] == sorted(expected)
        assert not any(
            s.start < end and start < s.end
            for s in row.spans
            if not s.by_rule
            for start, end, _ in expected
        )
    assert {span.kind for row in results for span in row.spans} == set(REFERENCE_RULES)


def test_bootstrapping_iteratively_finds_new_values_from_seed_contexts(spark):
    texts = [f"Please call +1 555 010 01{number:02} now" for number in range(60)]
    texts += [
        f"{prefix} 555-02{number:02} now"
        for number in range(12)
        for prefix in ("Please call", "Or dial")
    ]
    texts += [
        "Or dial 555-0300 now",
        "See page 100-120 now",
        "Please call 4111111111111112 now",
        "See 555-0200.",
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    first_iteration = {f"555-02{number:02}": "phone" for number in range(12)}
    assert (
        detected_kinds_by_value(
            find_personal_data(docs_df, settings=BootstrapSettings(iterations=1)), texts
        )
        == first_iteration
    )
    assert detected_kinds_by_value(
        find_personal_data(docs_df), texts
    ) == first_iteration | {"555-0300": "phone"}


def test_learns_new_kind_from_custom_seeds_but_not_from_one_repeated_seed(spark):
    texts = [f"Patient no. PX-{number:05} was seen" for number in range(9)]
    texts += ["Host 10.0.0.1 is up"] * 50 + ["Host 123456 is up"]
    seeds_df = spark.createDataFrame(
        [(f"PX-{number:05}", "patient") for number in range(8)],
        "value string, kind string",
    )
    result_df = find_personal_data(make_documents_df(spark, enumerate(texts)), seeds_df)
    assert detected_kinds_by_value(result_df, texts) == {
        f"PX-{number:05}": "patient" for number in range(9)
    }


def test_handles_edge_case_rows_and_long_texts_without_quadratic_time_or_stack_overflow(
    spark,
):
    long_texts = [
        "a" * 200_000 + "@",
        "1 " * 100_000,
        "a@b" + ".c" * 50_000,
        "a@b.c, " * 10_000,
        "1" + "." * 100_000,
    ]
    results = find_personal_data(
        make_documents_df(spark, [*enumerate(long_texts), *make_edge_case_rows()])
    ).collect()
    assert len(results) == len(long_texts + make_edge_case_rows())
    assert {row.doc_id: len(row.spans) for row in results if row.spans} == {
        2: 1,
        3: 10_000,
    }
