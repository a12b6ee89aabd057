"""Managed Parquet tables in the session's catalog. All writes go through Spark SQL."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Partition = tuple


class WriteResult(NamedTuple):
    """The row count and partitions produced by a write."""

    rows: int
    partitions: set[Partition]


def insert(
    df: DataFrame,
    table_name: str,
    overwrite: bool,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> WriteResult:
    """Insert ``df`` by column position, collecting the row count and partition values in the same pass."""
    metrics = [F.count("*").alias("rows")]
    if partition_by:
        metrics.append(F.collect_set(F.struct(*partition_by)).alias("partitions"))
    observation = Observation()
    df = df.observe(observation, *metrics)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.insertInto(table_name, overwrite=overwrite)
    observed_metrics = observation.get
    return WriteResult(
        observed_metrics["rows"],
        {tuple(values) for values in observed_metrics.get("partitions", ())},
    )


class _CatalogTable:
    """A catalog table, created with the given schema if it does not exist."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.name = name
        self.columns = schema.names
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        statement = f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet"
        if partition_by:
            statement += f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(partition_by)})"
        spark.sql(statement)

    def read(self) -> DataFrame:
        """Refresh and read the table, so writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(self.columns)

    def properties(self) -> dict[str, str]:
        """Return the table properties, which writers use to track their progress."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def set_properties(self, properties: Mapping[str, object]) -> None:
        assignments = ", ".join(
            f"'{key}' = '{value}'" for key, value in properties.items()
        )
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({assignments})")

    def unset_properties(self, *keys: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} UNSET TBLPROPERTIES ({', '.join(map(repr, keys))})"
        )


class Table(_CatalogTable):
    """An unpartitioned table, used as a fully overwritten snapshot or an append-only log."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table and return the number of rows written. An empty ``df`` empties the table."""
        return insert(df.select(self.columns), self.name, overwrite=True).rows

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""
        return insert(df.select(self.columns), self.name, overwrite=False).rows

    def clear(self) -> None:
        """Truncate the table."""
        self.spark.sql(f"TRUNCATE TABLE {self.name}")


class PartitionedTable(_CatalogTable):
    """A table updated by dynamic partition overwrite, with rows sorted within each file."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, name, schema, partition_by)
        self._partition_by = list(partition_by)
        self._order = [*partition_by, *sort_by]

    def replace_partitions(
        self, df: DataFrame, stale_partitions: Collection[Partition] = ()
    ) -> WriteResult:
        """Overwrite the partitions present in ``df``, and drop any ``stale_partitions`` that receive no rows.

        The rebalance hint writes one file per small partition and splits large partitions across tasks.
        """
        data_columns = [name for name in self.columns if name not in self._partition_by]
        rebalanced_df = df.select(*data_columns, *self._partition_by).hint(
            "rebalance", *self._partition_by
        )
        result = insert(rebalanced_df, self.name, True, self._partition_by, self._order)
        self.drop_partitions(set(stale_partitions) - result.partitions)
        return result

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop the given partitions without scanning them."""
        specs = [
            ", ".join(
                f"{name} = '{value}'"
                for name, value in zip(self._partition_by, partition)
            )
            for partition in partitions
        ]
        if specs:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({'), PARTITION ('.join(specs)})"
            )

    def partitions(self) -> list[Partition]:
        """Return the partition values as strings, using only catalog metadata."""
        paths = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [
            tuple(part.split("=", 1)[1] for part in path.split("/"))
            for (path,) in paths
        ]
