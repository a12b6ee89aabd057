import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterworks.schemas import INPUT_SCHEMAS
from meterworks.sources.inputs import SPLIT_BYTES_CONF, Inputs, SchemaError
from tests.compare import get_query_plan, collect_sorted_rows
from tests.tables import arrow_table, make_inputs, january, reading_b


@pytest.fixture
def feed(spark):
    return make_inputs(spark, readings_b=[reading_b(1, january(1), 5)])["readings_b"]


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, feed, tmp_path):
    invalid_df = feed.drop("account_id").withColumn(
        "reading", F.col("reading").cast("double")
    )
    invalid_df.write.parquet(str(tmp_path / "readings_b.parquet"))
    with pytest.raises(
        SchemaError, match="readings_b: account_id is missing; reading is double"
    ):
        Inputs.from_folder(spark, str(tmp_path))["readings_b"]


def test_rejects_timezone_aware_timestamps(spark, feed):
    tz_aware_df = feed.withColumn(
        "read_date_time", F.col("read_date_time").cast("timestamp")
    )
    with pytest.raises(SchemaError, match="read_date_time"):
        make_inputs(spark).replacing(readings_b=tz_aware_df)["readings_b"]


def test_catalog_tables_allow_extra_and_reordered_columns(spark, feed, warehouse):
    warehouse.store(
        "readings_b", feed.select(F.lit(1).alias("extra"), *reversed(feed.columns))
    )
    loaded_df = Inputs.from_catalog(spark, warehouse.database)["readings_b"]
    assert loaded_df.columns == INPUT_SCHEMAS["readings_b"].names
    assert loaded_df.collect() == feed.collect()


def test_replacing_rejects_unknown_input_tables(spark, feed):
    with pytest.raises(ValueError, match="readings_c"):
        make_inputs(spark).replacing(readings_c=feed)


def write_readings(output_dir, row_count):
    """Write `row_count` feed B readings to Parquet in row groups of 100 and return the directory path."""
    rows = [reading_b(i, january(1), i) for i in range(row_count)]
    output_dir.mkdir()
    pq.write_table(
        arrow_table(INPUT_SCHEMAS["readings_b"], rows),
        output_dir / "readings_b.parquet",
        row_group_size=100,
    )
    return str(output_dir)


def max_partition_row_count(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("own_bound, spark_bound", [("8k", "128m"), ("16m", "8192b")])
def test_scan_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, own_bound, spark_bound
):
    session = spark.newSession()
    session.conf.set(SPLIT_BYTES_CONF, own_bound)
    session.conf.set("spark.sql.files.maxPartitionBytes", spark_bound)
    for row_count in (1000, 10_000):
        readings_df = Inputs.from_folder(
            session, write_readings(tmp_path / str(row_count), row_count)
        )["readings_b"]
        assert max_partition_row_count(readings_df) <= 400
        assert collect_sorted_rows(readings_df, "reading") == [
            (i,) for i in range(row_count)
        ]
        assert readings_df.sparkSession is session and "Union" not in get_query_plan(
            readings_df
        )
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == spark_bound


def test_catalog_scan_respects_split_size(spark, warehouse, tmp_path):
    path = f"{write_readings(tmp_path / 'stored', 1000)}/readings_b.parquet"
    spark.catalog.createTable(f"{warehouse.database}.readings_b", path)
    session = spark.newSession()
    session.conf.set(SPLIT_BYTES_CONF, "8k")
    readings_df = Inputs.from_catalog(session, warehouse.database)["readings_b"]
    assert max_partition_row_count(readings_df) <= 400
    assert readings_df.count() == 1000
