"""Load input tables from files or the catalog and validate them against their declared schemas."""

import re
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterworks.schemas import INPUT_SCHEMAS
from meterworks.session import clone_session

SPLIT_BYTES_CONF = "spark.meterworks.readingSplitBytes"
_DEFAULT_SPLIT_BYTES = 16 * 2**20
_SPARK_SPLIT_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_READING_TABLES = ("readings_a", "readings_b")


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate ``df`` against ``schema`` and select the declared columns in order. Extra columns are dropped.

    Passing the schema to the Parquet reader is not enough, because it silently fills missing columns with nulls.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df if df.columns == schema.names else df.select(*schema.names)


def _parse_byte_size(size: str) -> int:
    """Parse a size string such as ``128m`` into bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


def _read_with_split_size(
    spark: SparkSession, table_name: str, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read a table, capping the input split size of the readings tables to avoid shuffle spill.

    A reading takes about ten bytes on disk but over a hundred in the shuffle buffer, so a default-sized split would
    need more than a gigabyte. A scan takes its split size from the session that created it, hence the cloned session.
    """
    if table_name not in _READING_TABLES:
        return read_fn(spark)
    max_split_bytes = _parse_byte_size(
        spark.conf.get(SPLIT_BYTES_CONF, str(_DEFAULT_SPLIT_BYTES))
    )
    scan_session = clone_session(spark)
    scan_session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    scan_session.conf.set(
        _SPARK_SPLIT_BYTES_CONF,
        min(max_split_bytes, _parse_byte_size(spark.conf.get(_SPARK_SPLIT_BYTES_CONF))),
    )
    df = read_fn(scan_session)
    # Rebind to the caller's session: a union uses its left side's session, and the optimizer prunes the empty side.
    return spark.createDataFrame([], df.schema).limit(0).union(df)


class Inputs:
    """Input tables by name. Each is lazily loaded and validated on first access."""

    def __init__(self, table_loader: Callable[[str], DataFrame]) -> None:
        self._open_table = table_loader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, input_dir: str) -> Self:
        """Read tables from ``<input_dir>/<table_name>.parquet``, each either a file or a directory."""
        return cls(
            lambda table_name: _read_with_split_size(
                spark,
                table_name,
                lambda session: session.read.parquet(
                    f"{input_dir}/{table_name}.parquet"
                ),
            )
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Self:
        """Read tables from a database in the session's catalog."""
        return cls(
            lambda table_name: _read_with_split_size(
                spark,
                table_name,
                lambda session: session.table(f"{database}.{table_name}"),
            )
        )

    def replacing(self, **overrides: DataFrame) -> Self:
        """Return a copy with the given tables overridden, for example by tables from a relational database."""
        unknown_tables = sorted(overrides.keys() - INPUT_SCHEMAS.keys())
        if unknown_tables:
            raise ValueError(f"not input tables: {', '.join(unknown_tables)}")
        return type(self)(
            lambda table_name: (
                overrides[table_name] if table_name in overrides else self[table_name]
            )
        )

    def __getitem__(self, table_name: str) -> DataFrame:
        if table_name not in self._opened:
            self._opened[table_name] = conform_to_schema(
                self._open_table(table_name), INPUT_SCHEMAS[table_name], table_name
            )
        return self._opened[table_name]
