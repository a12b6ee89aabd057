"""Builders for small test input tables. All customers, meters and readings are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from meterworks.schemas import FACT_SCHEMA, INPUT_SCHEMAS
from meterworks.sources.inputs import Inputs

RUN_TIME = datetime(2024, 1, 31)
DISTANT_PAST = date(2020, 1, 1)
OPEN_END_DATE = date(9999, 12, 31)

Tables = dict[str, list[dict]]


def january(day: float, hour: float = 0) -> datetime:
    """Return the timestamp for a day and hour of January 2024. Out-of-range values roll over."""
    return datetime(2024, 1, 1) + timedelta(days=day - 1, hours=hour)


def arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given schema. Columns missing from a row are null."""
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    typed_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def make_inputs(spark: SparkSession, **tables: list[dict]) -> Inputs:
    """Build ``Inputs`` from the given rows. Omitted tables are empty."""
    return Inputs(
        lambda name: make_df(spark, INPUT_SCHEMAS[name], tables.get(name, []))
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def merge_tables(*table_sets: Tables) -> Tables:
    return {
        name: [row for tables in table_sets for row in tables.get(name, [])]
        for name in set().union(*table_sets)
    }


def household(number: int, register: str = "001", account: int | None = None) -> Tables:
    """Build master data for one meter. ``number`` is its meter ID and location, the join keys for both feeds."""
    account = account or number
    device_fields = {
        "equipmentnumber": f"{number:018}",
        "register": register,
        "devicelocation": str(number),
        "devicevaliditystartdate": DISTANT_PAST,
        "devicevalidityenddate": OPEN_END_DATE,
    }
    customer_fields = {
        "business_partner_number": f"P{account}",
        "connection_contract_number": str(account),
    }
    installed_meter_fields = {
        "installation": f"4{number}",
        "logicalregisternumber": f"L{number}{register}",
        "registervaliditystartdate": DISTANT_PAST,
        "registervalidityenddate": OPEN_END_DATE,
    }
    contract_fields = {
        "businesspartnernumber": f"P{account}",
        "contractaccount": f"{account:012}",
        "utilitiescontract": f"3{number}",
        "regionalstructuregrouping": "CA0520",
        "utilitiesmoveindate": DISTANT_PAST,
        "utilitiesmoveoutdate": OPEN_END_DATE,
    }
    meter_fields = {
        "meter_id": str(number),
        "installation": f"4{number}",
        "register": register,
        "isactive": "Yes",
        "region": "WV",
        "district": "CA0520",
        "end_point_type_1": "20",
    }
    tables = {
        "installed_meters": [device_fields | installed_meter_fields],
        "meter_contracts": [device_fields | contract_fields],
        "meters": [customer_fields | meter_fields],
    }
    if register == "001":
        installation_row = {
            "utilitiespremise": str(number),
            "utilitiesinstallation": f"4{number}",
            "division": "WT",
        }
        tables["locations"] = [{"functionallocation": str(number)}]
        tables["installations"] = [installation_row]
        tables["connection_contracts"] = [customer_fields | {"premise_id": str(number)}]
    return tables


def reading_a(
    number: int, time: datetime | None, value: float | None, **others: object
) -> dict:
    return {
        "meter_id": str(number),
        "transponder_id": f"T{number}",
        "customer_id": number,
        "reading_value": value,
        "unit_of_measure": "GAL",
        "reading_datetime": time,
        "timezone": "UTC",
        "ingest_watermark": time,
    } | others


def reading_b(
    number: int, time: datetime | None, value: float | None, **others: object
) -> dict:
    return {
        "meter_id": str(number),
        "miu_serial_number": f"T{number}",
        "account_id": number,
        "reading": value,
        "read_date_time": time,
        "ingest_watermark": time,
    } | others


def bill_row(
    number: int, time: datetime | None, gallons: float | None, **others: object
) -> dict:
    return {
        "meter_id": str(number),
        "installation": f"4{number}",
        "register": "001",
        "meter_reading_unit": "R1",
        "meter_reading_time": time,
        "meter_reading_reason": "01",
        "consumption_gl": gallons,
    } | others


def schedule_rows(route: str | None, *days: date | None) -> list[dict]:
    return [
        {"meterreadingunit": route, "scheduledmeterreadingdate": day} for day in days
    ]


def alert_attempt_row(
    number: int, day: float, reason: str | None, **others: object
) -> dict:
    """Build an audit log row for a leak alert delivery attempt on the given day of January."""
    return {
        "source_hostname": "sender",
        "event_type": "leak",
        "event_extra_info1": reason,
        "event_extra_info2": f'{{"contractAccountNumber":"{number}","alertDateTime":"{january(day):%FT%T}Z"}}',
        "event_extra_info3": "https://alerts.example.invalid/v1/leak",
        "businesspartnernumber": f"P{number}",
        "contractaccount": str(number),
        "created_at": january(day),
    } | others


def fact_row(
    number: int,
    time: datetime,
    consumption: float,
    seconds: int = 3600,
    **others: object,
) -> dict:
    return {
        "feed": "a",
        "headend_meter_id": str(number),
        "reading_datetime": time,
        "reading_value": 0,
        "consumption": consumption,
        "read_interval": seconds,
        "equipmentnumber": f"{number:018}",
        "register": "001",
        "businesspartnernumber": f"P{number}",
        "contractaccount": number,
        "regionalstructuregrouping": "CA0520",
    } | others


def make_facts_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, FACT_SCHEMA, rows)
