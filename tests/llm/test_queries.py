"""Tests for the predefined corpus queries and the pipeline, on sample and empty tables."""

import hashlib
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meterworks.llm import queries, queries_sql
from meterworks.llm.frames import stored
from tests.compare import collect_sorted_rows
from tests.llm.corpus import VOCABULARY, apply_random_edits, make_edge_case_rows, prose

TABLES = ("documents", "labels", "benchmark")


def write_corpus(output_dir, sample_dir, **rows_by_table):
    for table in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.license_labels, queries_sql.LICENSE_NAME_POSITIONS_SQL),
        (queries.similar_documents, queries_sql.SHINGLE_COMPONENTS_SQL),
    ],
    ids=["license_labels", "similar_documents"],
)
def test_exact_columns_match_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        assert collect_sorted_rows(
            query(spark, sample_dir), *expected.columns
        ) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    ("query", "table", "correct", "accuracy"),
    [
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.93),
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
        (queries.document_languages, "documents", "lang_pred = lang", 0.97),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, table, correct, accuracy):
    held_out_df = (
        query(spark, sample_dir)
        .filter("held_out")
        .join(queries.read_table(spark, sample_dir, table), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({correct}))").first()[0] >= accuracy


def test_flags_documents_containing_a_benchmark_item_as_contaminated(spark, sample_dir):
    items = [
        text.lower()
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = sorted(
        (doc["doc_id"], any(item in doc["text"].lower() for item in items))
        for doc in docs
    )
    assert (
        collect_sorted_rows(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_similar_documents_counts_direct_links(spark, sample_dir, tmp_path):
    # Texts offset by one word share 29 of 31 shingles and are linked; those offset by two share 28 of 32 and are not.
    shifted_texts = [" ".join(VOCABULARY[start : start + 32]) for start in (0, 0, 1, 2)]
    corpus_dir = write_corpus(
        tmp_path, sample_dir, documents=list(enumerate([*shifted_texts, "a b c", None]))
    )
    results = collect_sorted_rows(
        queries.similar_documents(spark, corpus_dir),
        "doc_id",
        "component_id",
        "n_links",
    )
    assert results == [(0, 0, 2), (1, 0, 2), (2, 0, 3), (3, 0, 1), (4, 4, 0), (5, 5, 0)]


def test_personal_data_spans_are_sorted_by_kind_then_offset(
    spark, sample_dir, tmp_path
):
    # The addresses are synthetic.
    corpus_dir = write_corpus(
        tmp_path,
        sample_dir,
        documents=[(1, "💧 10.0.0.1 a@b.example c@d.example"), (2, None)],
    )
    spans = "email:11:22,email:23:34,ip:2:10"
    assert collect_sorted_rows(queries.personal_data_spans(spark, corpus_dir)) == [
        (1, 2, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.license_labels,
        queries.similar_documents,
        queries.deduplicated_lines,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.packed_sequences,
        queries.personal_data_spans,
        queries.document_languages,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path, query):
    assert (
        query(
            spark, write_corpus(tmp_path, sample_dir, benchmark=[(1, "a b c d e f")])
        ).collect()
        == []
    )


def test_each_pipeline_stage_drops_expected_documents(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    clean_docs = dict(
        enumerate(f"{prose(rng, 100)}\n{prose(rng, 100)}" for _ in range(100))
    )
    # "grok" is a placeholder for an insult.
    toxic_docs = {
        doc_id: f"{prose(rng, 30)} grok {prose(rng, 9)} grok"
        for doc_id in range(100, 125)
    }
    benchmark_item = prose(rng, 40)
    unique_line = prose(rng, 60)
    injected_docs = {
        200: clean_docs[0],
        201: f"{unique_line}\n{clean_docs[1].splitlines()[0]}",
        202: apply_random_edits(rng, clean_docs[2].replace("\n", " "), 1),
        203: f"{prose(rng, 80)} {benchmark_item} {prose(rng, 80)}",
    }
    rows = [*(clean_docs | toxic_docs | injected_docs).items(), *make_edge_case_rows()]
    labels = [(doc_id, 1, int(doc_id in toxic_docs)) for doc_id in range(120)]
    corpus_dir = write_corpus(
        tmp_path,
        sample_dir,
        documents=rows,
        labels=labels,
        benchmark=[(0, benchmark_item)],
    )

    docs_df, dropped_ids = queries.read_table(spark, corpus_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stored(stage(spark, docs_df, corpus_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id"))
                )
            ]
        )
        docs_df = filtered_df
    assert dropped_ids == [list(toxic_docs), [200], [202, 9007], [203]]
    assert collect_sorted_rows(docs_df.filter("doc_id = 201"), "text", "n_chars") == [
        (unique_line, len(unique_line))
    ]
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert collect_sorted_rows(
        chunks_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")
