"""Persisted seed readings, which let the nightly reload avoid scanning the full reading history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.times import timestamp_ntz_literal
from meterworks.operators.readings import is_read_after
from meterworks.operators.seeds import SEED_COLUMNS
from meterworks.operators.skew import Transform
from meterworks.sinks.tables import PartitionedTable

_STATE_PROPERTY = "meterworks.seeds"


class SeedTable:
    """One feed's readings up to a cutoff time, reduced to seeds by ``reduce_fn``.

    A table property records the current generation, its cutoff time and the latest ingest time processed.
    It is committed after the data is written, so an interrupted update leaves the previous generation active.
    """

    def __init__(self, spark: SparkSession, name: str, reduce_fn: Transform) -> None:
        self._spark = spark
        self._name = name
        self._condense = reduce_fn

    def advance(
        self, readings: DataFrame, cutoff: datetime, run_time: datetime
    ) -> DataFrame:
        """Update the seeds with ``readings`` up to and including ``cutoff``, and return them.

        Only the first call, or one with an earlier cutoff, scans the full history. Other calls are incremental:
        they read rows measured or ingested since the previous call, plus rows with a null ingest time.
        """
        schema = readings.select(*SEED_COLUMNS, F.lit(0).alias("generation")).schema
        table = PartitionedTable(self._spark, self._name, schema, ["generation"])
        generation = 0
        ingest_watermark = datetime(1970, 1, 1)
        ingest_col = F.col("ingest_watermark")
        prev_seeds = table.read().limit(0)
        if state := table.properties().get(_STATE_PROPERTY):
            generation, prev_cutoff, prev_watermark = int(state.split("/")[0]), *map(
                datetime.fromisoformat, state.split("/")[1:]
            )
            if prev_cutoff <= cutoff:
                readings = readings.filter(
                    is_read_after(prev_cutoff)
                    | (ingest_col >= timestamp_ntz_literal(prev_watermark))
                    | ingest_col.isNull()
                )
                prev_seeds = table.read().filter(F.col("generation") == generation)
                ingest_watermark = prev_watermark
        ((max_ingest_time,),) = (
            readings.filter(ingest_col <= timestamp_ntz_literal(run_time))
            .agg(F.max(ingest_col))
            .collect()
        )
        seeds = self._condense(
            prev_seeds.select(*SEED_COLUMNS).unionByName(
                readings.filter(~is_read_after(cutoff)).select(*SEED_COLUMNS)
            )
        )
        table.replace_partitions(
            seeds.withColumn("generation", F.lit(generation + 1)), [(generation + 1,)]
        )
        table.set_properties(
            {
                _STATE_PROPERTY: f"{generation + 1}/{cutoff}/{max(ingest_watermark, max_ingest_time or ingest_watermark)}"
            }
        )
        table.drop_partitions([(generation - 1,), (generation,)])
        return (
            table.read()
            .filter(F.col("generation") == generation + 1)
            .select(*SEED_COLUMNS)
        )
