"""Export query results to a directory of CSV files."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meterworks.schemas import TEXT

NULL_TEXT = "null"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, output_dir: str) -> list[str]:
    """Write ``df`` as CSV in parallel, quoting all values, and return the header. Fails if ``output_dir`` exists.

    Table prefixes (everything up to and including the first dot) are stripped from column names.
    """
    header = [name.split(".", 1)[-1] for name in df.columns]
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(header))))
    string_df = renamed_df.select(
        *(
            F.coalesce(F.col(name).cast(TEXT), F.lit(NULL_TEXT))
            for name in renamed_df.columns
        )
    )
    string_df.toDF(*header).write.csv(
        output_dir, mode="errorifexists", quoteAll=True, **_CSV_OPTIONS
    )
    return header


def export_sql_file(
    spark: SparkSession, sql_file: str | Path, output_dir: str
) -> list[str]:
    """Run the query in ``sql_file`` against the session's tables and views, and export the result as CSV."""
    return export_csv(spark.sql(Path(sql_file).read_text(encoding="utf-8")), output_dir)


def read_export(spark: SparkSession, export_dir: str, header: list[str]) -> DataFrame:
    """Read a CSV export as string columns, preserving values exactly as written."""
    schema = StructType([StructField(name, TEXT) for name in header])
    return spark.read.csv(export_dir, schema, multiLine=True, **_CSV_OPTIONS).fillna("")
