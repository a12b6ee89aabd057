"""Helpers for order-independent comparison of results with each other and with DuckDB."""

import io
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from meterworks.schemas import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _order(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot misalign the compared rows."""
    exact_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    float_values = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return [isinstance(value, float) for value in row], exact_values, float_values


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(_to_tuples(df.select(*columns or "*").toArrow()), key=_order)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def stored_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the query plan of every DataFrame written or checkpointed inside the ``with`` block."""
    dataframe_cls, plans = type(spark.range(0)), []

    def with_plan_capture(method):
        def wrapper(df, *args):
            plans.append(get_query_plan(df))
            return method(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "write",
            property(with_plan_capture(dataframe_cls.write.fget)),
        )
        patch.setattr(
            dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
        )
        yield plans


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual_df.columns == expected.column_names
    assert expected.num_rows > 0, "the tables do not exercise this query"
    if "double" not in dict(actual_df.dtypes).values():
        actual_rows = Counter(_to_tuples(actual_df.toArrow()))
        expected_rows = Counter(_to_tuples(expected))
        unexpected = list(actual_rows - expected_rows)
        missing = list(expected_rows - actual_rows)
        assert not (
            unexpected or missing
        ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
        return
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual_df),
        sorted(_to_tuples(expected), key=_order),
        strict=True,
    ):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} is not {expected_row}"
