"""Tests for shuffle file cleanup on executors after materializing intermediate tables."""

import time

from meterworks.llm.frames import stored


def list_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        path
        for path in disk_manager.getAllFiles().mkString("\n").splitlines()
        if "/shuffle_" in path
    }


def test_materializing_removes_shuffle_files_and_preserves_conf(spark):
    original_files = list_shuffle_files(spark)
    original_conf = spark.conf.getAll
    materialized_df = stored(spark.range(1000).repartition(3, "id"), "numbers")
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - original_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - original_files
    assert spark.conf.getAll == original_conf
    assert materialized_df.count() == 1000
