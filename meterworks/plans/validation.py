"""Job that validates readings and quarantines the invalid ones."""

from datetime import datetime

from pyspark.sql import DataFrame

from meterworks.operators.feed_health import count_by_status
from meterworks.operators.readings import with_validation_status
from meterworks.plans.facts import read_feed_readings
from meterworks.sinks.warehouse import Warehouse
from meterworks.sources.inputs import Inputs


def validate_feeds(
    inputs: Inputs, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Write the ``valid_readings`` and ``quarantined_readings`` tables and return their row counts by status."""
    readings_with_status = with_validation_status(read_feed_readings(inputs), run_time)
    valid = warehouse.store(
        "valid_readings", readings_with_status.filter("status = 'valid'")
    )
    quarantined = warehouse.store(
        "quarantined_readings", readings_with_status.filter("status != 'valid'")
    )
    return count_by_status(valid.unionByName(quarantined))
