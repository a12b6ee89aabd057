"""Shared streaming infrastructure: the file source, query configuration and date-partitioned state."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from meterworks.operators.relations import null_safe_join, broadcast_if_small
from meterworks.operators.retention import RETENTION_MONTHS, first_retained_day
from meterworks.operators.skew import Transform
from meterworks.schemas import BIGINT, DATE
from meterworks.session import clone_session, generate_unique_name
from meterworks.sinks.tables import PartitionedTable
from meterworks.sinks.warehouse import Warehouse

_COMMIT_PROPERTY = "meterworks.commit"


def read_landing_folder(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files in a landing directory as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamTarget:
    """A job's output warehouse and checkpoint location, which must stay paired for the lifetime of the job.

    With a trigger ``interval`` such as ``"1 hour"``, the job runs until stopped. Without one, it processes the
    available data and terminates. A long-running job expires facts and logs as its ``clock`` advances.
    """

    warehouse: Warehouse
    checkpoint: str
    interval: str | None = None
    retention_months: int = RETENTION_MONTHS
    clock: Callable[[], datetime] | None = None

    def first_retained_day(self) -> date:
        """Return the retention cutoff from ``clock``, or system time if only ``interval`` is set; else ``date.min``."""
        now = self.clock() if self.clock else self.interval and datetime.now(UTC)
        return first_retained_day(now, self.retention_months) if now else date.min

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        read_output: Callable[[], DataFrame],
        output_mode: str = "append",
    ) -> RunningStream:
        """Start a query that calls ``process_batch`` with each micro-batch and its batch ID."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return RunningStream(
            writer.option("checkpointLocation", self.checkpoint).start(), read_output
        )


def with_state_partitions(stream_df: DataFrame, num_partitions: int) -> DataFrame:
    """Rebind the stream to a cloned session in which a new query uses ``num_partitions`` state stores.

    Spark creates one state store per shuffle partition. Other queries in the original session need that setting
    sized for the volume of readings.
    """
    spark = stream_df.sparkSession
    cloned_session = clone_session(stream_df.sparkSession)
    view_name = generate_unique_name("stream")
    cloned_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    stream_df.createGlobalTempView(view_name)
    rebound_df = cloned_session.table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    )
    spark.catalog.dropGlobalTempView(view_name)
    return rebound_df


class VersionedDayStore:
    """A table of streaming state or output, partitioned by day and by the ID of the micro-batch that wrote it.

    Each batch writes new partitions alongside the existing ones, then commits by recording its ID and the replaced
    days in a table property. The next write cleans up partitions left by an interruption before or after the commit.
    Writes are idempotent: replaying a committed batch is a no-op.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table_name: str,
        schema: StructType,
        day: Column,
        most_parts: int = 8,
    ) -> None:
        self._day = day
        self._columns = schema.names
        self._most_parts = most_parts
        table_schema = StructType(
            [*schema, StructField("day", DATE), StructField("batch_id", BIGINT)]
        )
        self._table = PartitionedTable(
            warehouse.spark,
            warehouse.qualified(table_name),
            table_schema,
            ["day", "batch_id"],
        )

    def days_of(self, df: DataFrame) -> set[date]:
        """Return the distinct partition days of the rows in ``df``."""
        return {day for (day,) in df.select(self._day).distinct().collect()}

    def replace(
        self, days: Collection[date], batch_id: int, transform: Transform
    ) -> None:
        """Overwrite ``days`` with ``transform`` applied to their rows. Output rows for other days are appended."""
        if self._settle() < batch_id:
            output_df = transform(self.read(days)).withColumns(
                {"day": self._day, "batch_id": F.lit(batch_id).cast(BIGINT)}
            )
            self._table.replace_partitions(output_df)
            self._table.set_properties(
                {_COMMIT_PROPERTY: " ".join(map(str, [batch_id, *days]))}
            )
            self._settle()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, compacting each day that has reached ``most_parts`` partitions into one partition."""
        self._settle()
        partition_counts = Counter(day for day, _ in self._partitions())
        self.replace(
            [
                day
                for day in partition_counts
                if partition_counts[day] >= self._most_parts
            ],
            batch_id,
            df.unionByName,
        )

    def upsert(
        self,
        days: Collection[date],
        batch_id: int,
        keys_df: DataFrame,
        transform: Transform,
    ) -> None:
        """Like :meth:`replace`, but transform only the rows matching ``keys_df`` and copy the rest unchanged."""

        def transform_matched(existing_df: DataFrame) -> DataFrame:
            matched_df, unmatched_df = (
                null_safe_join(existing_df, keys_df, keys_df.columns, how)
                for how in ("left_semi", "left_anti")
            )
            return unmatched_df.unionByName(transform(matched_df))

        self.replace(days, batch_id, transform_matched)

    def merge(
        self,
        df: DataFrame,
        batch_id: int,
        key_columns: Sequence[str],
        combine: Transform,
    ) -> None:
        """Merge a batch with the existing rows for the same keys and days, using ``combine``."""
        keys_df = broadcast_if_small(df.select(*key_columns).distinct())
        self.upsert(
            self.days_of(df),
            batch_id,
            keys_df,
            lambda existing_df: combine(existing_df.unionByName(df)),
        )

    def expire(self, first_day: date, grace_days: int = 0) -> None:
        """Drop the partitions dated more than ``grace_days`` before ``first_day``."""
        self._table.drop_partitions(
            [
                partition
                for partition in self._partitions()
                if (first_day - partition[0]).days > grace_days
            ]
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the rows for ``days``, or all rows if ``days`` is None."""
        df = self._table.read()
        return (
            df if days is None else df.filter(F.col("day").isin(list(days)))
        ).select(self._columns)

    def days(self) -> set[date]:
        """Return the days that contain data."""
        return {day for day, _ in self._partitions()}

    def _partitions(self) -> set[tuple[date, int]]:
        return {
            (date.fromisoformat(day), int(batch_id))
            for day, batch_id in self._table.partitions()
        }

    def _settle(self) -> int:
        """Drop superseded and uncommitted partitions, and return the last committed batch ID."""
        raw_batch_id, *replaced_days = (
            self._table.properties().get(_COMMIT_PROPERTY, "-1").split()
        )
        committed_id = int(raw_batch_id)
        self._table.drop_partitions(
            [
                (day, batch_id)
                for day, batch_id in self._partitions()
                if batch_id > committed_id
                or batch_id < committed_id
                and str(day) in replaced_days
            ]
        )
        return committed_id


def shift_dates(days: Collection[date], offsets: Iterable[int]) -> set[date]:
    """Return every date in ``days`` shifted by every offset, in days."""
    return {day + timedelta(days=offset) for offset in offsets for day in days}
