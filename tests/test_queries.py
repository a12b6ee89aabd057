"""Tests for the execution plans of the built-in queries."""

import re

import pytest

from meterworks.plans import loads
from meterworks.queries import (
    facts,
    leaks,
    usage,
)
from meterworks.queries.common import RUN_TIME, Site, get_fact_source
from meterworks.sinks.warehouse import Warehouse
from tests.compare import get_query_plan, stored_plans

_FREE_TEXT_COLUMNS = ("source_hostname", "event_result_info1")
# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and unpartitioned windows.
_UNSCALABLE_PLAN_PATTERN = r"Cartesian|NestedLoop|BatchEvalPython|windowspecdefinition\((specified|\S+ (ASC|DESC))"


@pytest.fixture(scope="module")
def sample_site(spark, sample_dir):
    """Return the sample inputs and a warehouse whose fact tables are loaded once per module."""
    source = get_fact_source(spark, sample_dir, RUN_TIME)
    warehouse = Warehouse.scratch(spark)
    loads.load_hourly(source, warehouse)
    loads.backfill_daily(source, warehouse)
    return Site(source.inputs, warehouse)


def test_unscalable_plan_check_detects_cross_join_in_table_write(spark, warehouse):
    with stored_plans(spark) as plans:
        warehouse.store("pairs", spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert re.search(_UNSCALABLE_PLAN_PATTERN, "".join(plans))


def test_report_on_stored_facts_prunes_partitions_and_skips_raw_feeds(
    spark, sample_site
):
    plan = get_query_plan(leaks.leak_threshold_sweep(spark, sample_site))
    assert re.search(r"PartitionFilters: .*reading_date#\d+ >= 2024-01-28", plan)
    assert "readings_" not in plan
