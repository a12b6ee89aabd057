"""Audit log of delivery attempts, with exactly-once appends even if the writer is interrupted."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.times import timestamp_ntz_literal
from meterworks.schemas import ALERTS_AUDIT_SCHEMA
from meterworks.session import checkpoint_to_shared_dir
from meterworks.sinks.tables import Table

_PENDING_PROPERTY = "meterworks.pending"


class AuditLog(Table):
    """Stages delivery results in one table per alert type. A table property marks them pending until appended."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        super().__init__(spark, name, ALERTS_AUDIT_SCHEMA)

    def record(
        self, attempts: DataFrame, alert_type: str, run_time: datetime
    ) -> DataFrame:
        """Evaluate ``attempts`` once, append them and return the stored rows. ``created_at`` must be ``run_time``."""
        self.recover()
        staging_table = self._side_table(alert_type)
        staging_table.clear()
        self._side_table("before").replace(self._created_at(run_time))
        self.set_properties({_PENDING_PROPERTY: f"{alert_type}/{run_time}"})
        staging_table.replace(attempts)
        self.append(staging_table.read())
        self.unset_properties(_PENDING_PROPERTY)
        return staging_table.read()

    def recover(self) -> None:
        """Append the staged rows of an interrupted run, skipping those appended since they were marked pending."""
        if pending := self.properties().get(_PENDING_PROPERTY):
            alert_type, run_time = pending.split("/")
            appended_df = self._created_at(datetime.fromisoformat(run_time)).exceptAll(
                self._side_table("before").read()
            )
            self.append(
                checkpoint_to_shared_dir(
                    self._side_table(alert_type).read().exceptAll(appended_df)
                )
            )
            self.unset_properties(_PENDING_PROPERTY)

    def _side_table(self, suffix: str) -> Table:
        return Table(self.spark, f"{self.name}_{suffix}", ALERTS_AUDIT_SCHEMA)

    def _created_at(self, timestamp: datetime) -> DataFrame:
        return self.read().filter(
            F.col("created_at") == timestamp_ntz_literal(timestamp)
        )
