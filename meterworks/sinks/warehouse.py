"""The catalog database that holds the output tables."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from meterworks import schemas
from meterworks.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from meterworks.operators.seeds import last_closings, last_readings
from meterworks.session import get_checkpoint_dir, generate_unique_name
from meterworks.sinks.audit_log import AuditLog
from meterworks.sinks.fact_table import FactTable, FeedDay
from meterworks.sinks.seed_table import SeedTable
from meterworks.sinks.tables import Table


class Warehouse:
    """The output tables of one deployment. The database and each table are created on first use."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.database = database
        statement = f"CREATE DATABASE IF NOT EXISTS {database}"
        if location is not None:
            escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
            statement += f" LOCATION '{escaped_location}'"
        spark.sql(statement)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the checkpoint directory, for runs that must not touch production tables."""
        database = generate_unique_name("meterworks")
        return cls(spark, database, f"{get_checkpoint_dir(spark)}/{database}")

    def qualified(self, table_name: str) -> str:
        """Return the database-qualified name of a table in this warehouse."""
        return f"{self.database}.{table_name}"

    @cached_property
    def reads_hourly(self) -> FactTable:
        """Fact table of consumption between consecutive readings."""
        return FactTable(self.spark, self.qualified("reads_hourly"), SECONDS_PER_HOUR)

    @cached_property
    def reads_daily(self) -> FactTable:
        """Fact table of consumption between the closing readings of consecutive days."""
        return FactTable(self.spark, self.qualified("reads_daily"), SECONDS_PER_DAY)

    @cached_property
    def next_read(self) -> Table:
        """Table of each route's next billing read date."""
        return Table(self.spark, self.qualified("next_read"), schemas.NEXT_READ_SCHEMA)

    @cached_property
    def projected_consumption(self) -> Table:
        """Table of each meter's projected consumption at the end of its billing period."""
        return Table(
            self.spark,
            self.qualified("projected_consumption"),
            schemas.PROJECTED_CONSUMPTION_SCHEMA,
        )

    @cached_property
    def alerts_audit(self) -> AuditLog:
        """Audit log of all alert delivery attempts."""
        return AuditLog(self.spark, self.qualified("alerts_audit"))

    def hourly_seeds(self, feed: str) -> SeedTable:
        """Return the seed table of each meter's latest reading up to the hourly table's high-water mark."""
        return SeedTable(
            self.spark, self.qualified(f"hourly_seeds_{feed}"), last_readings
        )

    def daily_seeds(self, feed: str) -> SeedTable:
        """Return the seed table of each meter's latest closing readings before the daily lookback window."""
        return SeedTable(
            self.spark, self.qualified(f"daily_seeds_{feed}"), last_closings
        )

    def output_tables(self) -> dict[str, FactTable | Table]:
        """Return the five tables read by downstream systems, creating any that are missing."""
        return {
            "reads_hourly": self.reads_hourly,
            "reads_daily": self.reads_daily,
            "next_read": self.next_read,
            "projected_consumption": self.projected_consumption,
            "alerts_audit": self.alerts_audit,
        }

    def recover(self) -> None:
        """Complete any writes left unfinished by an interrupted run. Only the tables' writer may call this."""
        for table in (self.reads_hourly, self.reads_daily, self.alerts_audit):
            table.recover()

    def purge_facts(
        self, first_day: date, known_regular: Mapping[FactTable, Collection[FeedDay]]
    ) -> None:
        """Delete expired and irregular rows from both fact tables, without scanning ``known_regular`` partitions."""
        for table in (self.reads_hourly, self.reads_daily):
            table.purge(first_day, known_regular.get(table, ()))

    def store(self, table_name: str, df: DataFrame) -> DataFrame:
        """Overwrite an intermediate table, such as the alerts pending delivery, and return the stored rows."""
        table = Table(self.spark, self.qualified(table_name), df.schema)
        table.replace(df)
        return table.read()
