"""Tests for language identification on held-out texts in synthetic languages."""

import random
from statistics import mean

import pyarrow as pa
import pytest

from meterworks.llm.language import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows

# Language "bb" is written in two scripts, Latin and Cyrillic.
LANGUAGE_SYLLABLES = [
    ("aa", "ta na ri ko mu"),
    ("bb", "sch ung ei ör ta"),
    ("bb", "да ни ко ст ль"),
    ("cc", "qu eau oi na ré"),
]


def generate_text(rng, syllables):
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(rng.randint(20, 90))
    )


def labelled_df(spark):
    rng = random.Random(1)
    rows = [
        {"lang": lang, "text": generate_text(rng, syllables)}
        for lang, syllables in LANGUAGE_SYLLABLES * 100
    ]
    rows += [
        {"lang": None, "text": "ta"},
        {"lang": "dd", "text": None},
        {"lang": "dd", "text": "12"},
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        labelled_df(spark), LanguageSettings(rows_per_language=80)
    )


def test_classifies_held_out_texts_in_either_script(spark, model):
    rng = random.Random(2)
    docs_df = make_documents_df(
        spark,
        enumerate(
            generate_text(rng, syllables).title()
            for _, syllables in LANGUAGE_SYLLABLES * 25
        ),
    )
    predictions = identify_languages(docs_df, model).collect()
    assert all(
        row.nearest_lang == LANGUAGE_SYLLABLES[row.doc_id % 4][0] for row in predictions
    )
    # A single centroid midway between the two scripts could score at most 0.71 against either.
    assert mean(row.score for row in predictions if row.nearest_lang == "bb") > 0.75
    assert sum(row.rejected for row in predictions) <= 10


def test_rejects_unknown_language_and_marks_text_without_letters_undetermined(
    spark, model
):
    docs_df = make_documents_df(
        spark, enumerate(["wyx pfj tana glyph vex", None, "", "12 … !"])
    )
    predictions = collect_sorted_rows(
        identify_languages(docs_df, model), "doc_id", "nearest_lang", "rejected", "lang"
    )
    assert predictions == [
        (0, "aa", True, "und"),
        *((doc_id, "und", True, "und") for doc_id in (1, 2, 3)),
    ]


def test_returns_one_prediction_per_edge_case_row(spark, model):
    predictions = identify_languages(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in predictions)
    assert {row.doc_id for row in predictions if row.nearest_lang == "und"} == {
        9000,
        9001,
        9002,
        9006,
    }


def test_fit_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(labelled_df(spark), LanguageSettings(max_languages=2))
