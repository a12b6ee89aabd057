"""License detection using a positional inverted index of rare words, implemented in pure Spark SQL.

The first pass computes the document frequency of each template word. Each template is then indexed by its
highest-IDF words and their offsets. Occurrences of those words in a file are looked up in the index, and each posting
votes for the start position of its template. Where enough votes agree, the text is scored against the template and
must contain all its key phrases. The second pass is row-local, so it shuffles no text and is immune to key skew.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.frames import select_texts
from meterworks.llm.license_templates import TEMPLATES, LicenseTemplate

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_INDEXED_WORDS = 2
_WORDS_PER_EDIT = 6
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATE_METADATA_SCHEMA = (
    "array<struct<label: string, size: int, slack: int, votes: int, phrases: array<string>,"
    " words: array<struct<word: string, weight: double>>>>"
)


def _tokenize(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _json_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _compute_idf(tokenized_docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute IDF weights over all files.

    Collects one document frequency per vocabulary word, plus the total file count keyed by the empty string.
    """
    matched_words = F.array_distinct(
        F.filter("words", lambda word: word.isin(vocabulary))
    )
    doc_freqs = dict(
        tokenized_docs.select(
            F.explode(F.array_append(matched_words, "")).alias("word")
        )
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_inverted_index(
    templates: Sequence[LicenseTemplate], idf: dict[str, float]
) -> tuple[dict[str, list[dict]], list[dict]]:
    """Return the posting list of each indexed word and the metadata needed to verify each template.

    A template tolerates ``slack`` inserted or deleted words, so it is indexed by that many additional words.
    """
    postings = defaultdict(list)
    template_metadata = []
    for template_id, template in enumerate(templates):
        words = _tokenize(template.text)
        slack = len(words) // _WORDS_PER_EDIT if template.key_phrases else 0
        offsets_by_idf = sorted(
            range(len(words)),
            key=lambda offset: (-idf[words[offset]], -len(words[offset]), offset),
        )
        for offset in offsets_by_idf[: _INDEXED_WORDS + slack]:
            postings[words[offset]].append({"template": template_id, "offset": offset})
        template_metadata.append(
            {
                "label": template.label,
                "size": len(words),
                "slack": slack,
                "votes": min(_INDEXED_WORDS, len(words)),
                "phrases": [
                    f" {' '.join(_tokenize(phrase))} "
                    for phrase in template.key_phrases or [template.text]
                ],
                "words": [{"word": word, "weight": idf[word]} for word in words],
            }
        )
    return postings, template_metadata


def _collect_votes(postings: dict[str, list[dict]]) -> Column:
    """Return a sorted array of (template, start, offset) votes, one per posting of each indexed word in the row."""
    words = F.col("words")
    index = _json_literal(postings, _POSTINGS_SCHEMA)
    positions = F.array_compact(
        F.transform(
            words, lambda word, position: F.when(word.isin(list(postings)), position)
        )
    )

    def get_votes_at(position: Column) -> Column:
        return F.transform(
            index[words[position]],
            lambda posting: F.struct(
                posting.template.alias("template"),
                (position - posting.offset).alias("start"),
                posting.offset,
            ),
        )

    return F.sort_array(F.flatten(F.transform(positions, get_votes_at)))


def _find_candidates(template_metadata: Column) -> Column:
    """Return the first vote of each run in which enough postings agree on a template's start position."""
    votes = F.col("votes")

    def is_run_start(vote: Column, index: Column) -> Column:
        template = template_metadata[vote.template]

        def agrees_with(other: Column) -> Column:
            within_tolerance = (other.template == vote.template) & (
                F.abs(other.start - vote.start) <= template.slack
            )
            return F.coalesce(within_tolerance, F.lit(False))

        return agrees_with(F.get(votes, index + template.votes - 1)) & ~agrees_with(
            F.get(votes, index - 1)
        )

    return F.filter(votes, is_run_start)


def _verify_candidates(template_metadata: Column, min_score: float) -> Column:
    def with_region(vote: Column) -> Column:
        template = template_metadata[vote.template]
        region_start = F.greatest(vote.start - template.slack, F.lit(0))
        region = F.slice(
            "words",
            region_start + 1,
            vote.start + template["size"] + template.slack - region_start,
        )
        return vote.withField("region", region)

    def score_candidate(candidate: Column) -> Column:
        template = template_metadata[candidate.template]
        region = candidate.region

        def sum_weights(words: Column) -> Column:
            return F.aggregate(words, F.lit(0.0), lambda acc, word: acc + word.weight)

        score = sum_weights(
            F.filter(template.words, lambda w: F.array_contains(region, w.word))
        ) / sum_weights(template.words)
        region_text = F.concat_ws(" ", F.lit(""), region, F.lit(""))
        return F.when(
            F.forall(template.phrases, lambda phrase: region_text.contains(phrase)),
            F.struct(
                candidate.template.alias("template"),
                template.label.alias("label"),
                F.greatest(candidate.start, F.lit(0)).cast("long").alias("first_word"),
                score.alias("score"),
            ),
        )

    scored_candidates = F.transform(
        F.transform(_find_candidates(template_metadata), with_region), score_candidate
    )
    return F.filter(scored_candidates, lambda match: match.score >= min_score)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Match each document against the license templates.

    Returns one row per input row with ``doc_id``, ``n_words``, all ``matches``, their sorted distinct ``labels`` and
    the highest ``score``. Each match has a ``template`` index, ``label``, zero-based ``first_word`` and ``score``
    (the fraction of the template's IDF weight found in the matched region).

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Null or empty text
    yields no words, no matches and a score of 0.
    """
    if not templates or not all(_tokenize(template.text) for template in templates):
        raise ValueError("templates are needed, each with at least one word")
    lowercase_text = F.translate("text", ascii_uppercase, ascii_lowercase)
    tokenized_docs = select_texts(docs).select(
        "doc_id",
        F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    postings, template_metadata = _build_inverted_index(
        templates, _compute_idf(tokenized_docs, vocabulary)
    )
    # The explode blocks pushdown of downstream filters, which would otherwise re-tokenize the text for every vote.
    matches = F.explode(
        F.array(
            _verify_candidates(
                _json_literal(template_metadata, _TEMPLATE_METADATA_SCHEMA), min_score
            )
        )
    )
    return (
        tokenized_docs.withColumn("votes", _collect_votes(postings))
        .withColumn("matches", matches)
        .selectExpr(
            "doc_id",
            "CAST(size(words) AS LONG) AS n_words",
            "matches",
            "sort_array(array_distinct(matches.label)) AS labels",
            "coalesce(array_max(matches.score), 0D) AS score",
        )
    )
