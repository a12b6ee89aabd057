"""Round-trip tests for CSV exports."""

import csv
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from meterworks.sinks.csv_export import export_csv, export_sql_file, read_export
from tests.tables import make_df

# Synthetic edge-case strings for quoting, escaping and encoding.
TEXTS = [
    "",
    " a ",
    'say "hi"',
    "a,b",
    "\\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo\r",
    "#note",
    "é水💧",
    '""',
    "null",
    "7",
]


def make_text_df(spark, texts):
    return make_df(spark, "text string", [{"text": text} for text in texts])


def test_csv_round_trips_through_spark_and_python_readers(spark, tmp_path):
    export_dir = tmp_path / "export"
    header = export_csv(
        make_text_df(spark, [*TEXTS, None]).toDF("a.b.text").repartition(2),
        str(export_dir),
    )
    expected = sorted([*TEXTS, "null"])
    assert (
        sorted(row[0] for row in read_export(spark, str(export_dir), header).collect())
        == expected
    )
    records = []
    for path in export_dir.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            assert next(csv_file) == '"b.text"\n'
            records += [
                text for (text,) in csv.reader(csv_file, quoting=csv.QUOTE_NONNUMERIC)
            ]
    assert sorted(records) == expected


def test_export_infers_header_and_fails_if_output_exists(spark, tmp_path):
    sql_file = tmp_path / "query.sql"
    export_dir = tmp_path / "export"
    sql_file.write_text(
        "SELECT 1.50 AS `a.id`, DATE '2024-01-31' AS `b.id`, CAST(NULL AS INT) AS n;"
    )
    assert export_sql_file(spark, sql_file, str(export_dir)) == ["id", "id", "n"]
    assert [path.read_text() for path in export_dir.glob("*.csv")] == [
        '"id","id","n"\n"1.50","2024-01-31","null"\n'
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        export_sql_file(spark, sql_file, str(export_dir))
