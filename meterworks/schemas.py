"""Schemas of the input and output tables. All columns are nullable."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
COUNTER = DecimalType(28, 8)
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INPUT_SCHEMAS = {
    "readings_a": _build_schema(
        meter_id=TEXT,
        transponder_id=TEXT,
        transponder_port=TEXT,
        customer_id=BIGINT,
        reading_value=COUNTER,
        unit_of_measure=TEXT,
        reading_datetime=TIMESTAMP_NTZ,
        timezone=TEXT,
        battery_voltage=TEXT,
        ingest_watermark=TIMESTAMP_NTZ,
    ),
    "readings_b": _build_schema(
        meter_id=TEXT,
        miu_serial_number=TEXT,
        account_id=BIGINT,
        reading=COUNTER,
        read_date_time=TIMESTAMP_NTZ,
        ingest_watermark=TIMESTAMP_NTZ,
    ),
    "locations": _build_schema(functionallocation=TEXT),
    "installations": _build_schema(
        utilitiespremise=TEXT, utilitiesinstallation=TEXT, division=TEXT
    ),
    "installed_meters": _build_schema(
        equipmentnumber=TEXT,
        installation=TEXT,
        register=TEXT,
        logicalregisternumber=TEXT,
        devicelocation=TEXT,
        devicevaliditystartdate=DATE,
        devicevalidityenddate=DATE,
        registervaliditystartdate=DATE,
        registervalidityenddate=DATE,
    ),
    "meter_contracts": _build_schema(
        equipmentnumber=TEXT,
        register=TEXT,
        businesspartnernumber=TEXT,
        contractaccount=TEXT,
        utilitiescontract=TEXT,
        regionalstructuregrouping=TEXT,
        devicelocation=TEXT,
        devicevaliditystartdate=DATE,
        devicevalidityenddate=DATE,
        utilitiesmoveindate=DATE,
        utilitiesmoveoutdate=DATE,
    ),
    "read_schedule": _build_schema(
        meterreadingunit=TEXT, scheduledmeterreadingdate=DATE
    ),
    "billing_reads": _build_schema(
        meter_id=TEXT,
        installation=TEXT,
        register=TEXT,
        meter_reading_unit=TEXT,
        meter_reading_time=TIMESTAMP_NTZ,
        meter_reading_reason=TEXT,
        consumption_gl=AMOUNT,
    ),
    "meters": _build_schema(
        meter_id=TEXT,
        installation=TEXT,
        register=TEXT,
        business_partner_number=TEXT,
        connection_contract_number=TEXT,
        isactive=TEXT,
        region=TEXT,
        district=TEXT,
        end_point_type_1=TEXT,
    ),
    "endpoint_types": _build_schema(id=TEXT, endpoint_group=TEXT),
    "connection_contracts": _build_schema(
        business_partner_number=TEXT, connection_contract_number=TEXT, premise_id=TEXT
    ),
    "alerts_audit": _build_schema(
        source_hostname=TEXT,
        event_type=TEXT,
        event_result=TEXT,
        event_result_info1=TEXT,
        event_extra_info1=TEXT,
        event_extra_info2=TEXT,
        event_extra_info3=TEXT,
        businesspartnernumber=TEXT,
        contractaccount=TEXT,
        equipmentnumber=TEXT,
        last_read_time=TIMESTAMP_NTZ,
        sum_consumption=DOUBLE,
        current_usage=DOUBLE,
        high_usage_limit=DOUBLE,
        created_at=TIMESTAMP_NTZ,
    ),
}

ALERTS_AUDIT_SCHEMA = INPUT_SCHEMAS["alerts_audit"]

FACT_SCHEMA = _build_schema(
    feed=TEXT,
    headend_meter_id=TEXT,
    functionallocation=TEXT,
    reading_datetime=TIMESTAMP_NTZ,
    timezone=TEXT,
    reading_value=COUNTER,
    unit_of_measure=TEXT,
    consumption=AMOUNT,
    read_interval=INT,
    equipmentnumber=TEXT,
    installation=BIGINT,
    register=TEXT,
    logicalregisternumber=TEXT,
    businesspartnernumber=TEXT,
    contractaccount=BIGINT,
    utilitiescontract=BIGINT,
    regionalstructuregrouping=TEXT,
    utilities_premise=TEXT,
)

NEXT_READ_SCHEMA = _build_schema(meter_reading_unit=TEXT, next_read_date=DATE)

PROJECTED_CONSUMPTION_SCHEMA = _build_schema(
    business_partner_number=TEXT,
    premise_id=TEXT,
    connection_contract_number=TEXT,
    meter_id=TEXT,
    service_period_start=DATE,
    service_period_end=DATE,
    curr_read_consumption=AMOUNT,
    curr_read_date=DATE,
    per_day_consumption=AMOUNT,
    days_to_next_read=INT,
    projected_consumption=AMOUNT,
)
