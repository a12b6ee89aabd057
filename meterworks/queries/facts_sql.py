"""DuckDB reference SQL for the hourly and daily facts, written for clarity rather than performance."""

RUN_DATE = "DATE '2024-01-31'"


def to_epoch_seconds(timestamp_expr: str) -> str:
    """Build a SQL expression that converts a timestamp to whole seconds since the Unix epoch."""
    return f"CAST(floor(epoch({timestamp_expr})) AS BIGINT)"


def to_stored_number(key_expr: str) -> str:
    """Build a SQL expression that casts a string key to the BIGINT stored in the fact tables, defaulting to 0."""
    return f"coalesce(CASE WHEN regexp_full_match({key_expr}, '[0-9]+') THEN TRY_CAST({key_expr} AS BIGINT) END, 0)"


def links(feed: str, date_expr: str = RUN_DATE) -> str:
    """Build SQL for all place-to-contract links valid on the given date, including duplicates."""
    validity_filter = f"""
        AND {date_expr} BETWEEN d.devicevaliditystartdate AND d.devicevalidityenddate
        AND {date_expr} BETWEEN c.devicevaliditystartdate AND c.devicevalidityenddate
        AND {date_expr} BETWEEN c.utilitiesmoveindate AND c.utilitiesmoveoutdate"""
    columns_and_from = """equipmentnumber, d.installation, register, d.logicalregisternumber, c.businesspartnernumber,
        c.contractaccount, c.utilitiescontract, c.regionalstructuregrouping
        FROM installed_meters d JOIN meter_contracts c USING (equipmentnumber, register)"""
    if feed == "a":
        return f"""
            SELECT p.functionallocation AS place, p.functionallocation, NULL::VARCHAR AS utilities_premise,
                {columns_and_from}
            JOIN locations p ON p.functionallocation = d.devicelocation
            WHERE true {validity_filter}"""
    return f"""
        SELECT p.utilitiespremise AS place, c.devicelocation AS functionallocation,
            p.utilitiespremise AS utilities_premise, {columns_and_from}
        JOIN installations p ON p.utilitiesinstallation = d.installation
        WHERE p.division != 'SW'
            AND {date_expr} BETWEEN d.registervaliditystartdate AND d.registervalidityenddate {validity_filter}"""


FEED_READINGS = {
    "a": """
        SELECT 'a' AS feed, meter_id, customer_id AS place_id, reading_datetime, reading_value, timezone,
            unit_of_measure, transponder_id, transponder_port, battery_voltage, ingest_watermark
        FROM readings_a""",
    "b": """
        SELECT 'b' AS feed, meter_id, account_id AS place_id, read_date_time AS reading_datetime,
            reading AS reading_value, 'GMT' AS timezone, '' AS unit_of_measure,
            miu_serial_number AS transponder_id, '1' AS transponder_port, '' AS battery_voltage,
            ingest_watermark
        FROM readings_b""",
}
ALL_READINGS = " UNION ALL ".join(FEED_READINGS.values())

_DELTAS = f"""
    round(reading_value - lag(reading_value) OVER meter, 2) AS consumption,
    {to_epoch_seconds("reading_datetime")} - {to_epoch_seconds("lag(reading_datetime) OVER meter")} AS read_interval"""
_TRANSMISSION_COLUMNS = "place_id, place, transponder_id, transponder_port, battery_voltage, ingest_watermark"
_STORED_COLUMNS = f"""
    feed, meter_id AS headend_meter_id, functionallocation, reading_datetime, timezone,
    coalesce(reading_value, 0)::DECIMAL(28, 8) AS reading_value, unit_of_measure,
    coalesce(consumption, 0)::DECIMAL(18, 2) AS consumption, coalesce(read_interval, 0)::INT AS read_interval,
    equipmentnumber, {to_stored_number("installation")} AS installation, register, logicalregisternumber,
    businesspartnernumber, {to_stored_number("contractaccount")} AS contractaccount,
    {to_stored_number("utilitiescontract")} AS utilitiescontract, regionalstructuregrouping, utilities_premise"""


def _build_meter_window(*tiebreakers: str) -> str:
    order_by = ", ".join(
        f"{column} NULLS FIRST"
        for column in ("reading_datetime", "reading_value", *tiebreakers)
    )
    return f"WINDOW meter AS (PARTITION BY meter_id ORDER BY {order_by})"


def unpurged_hourly(feed: str, condition: str = "true") -> str:
    """Build SQL for a feed's unpurged hourly facts from the readings that match ``condition``."""
    time_predicate = "> TIMESTAMP '2018-07-19'" if feed == "a" else "IS NOT NULL"
    return f"""
        SELECT {_STORED_COLUMNS} FROM (
            SELECT DISTINCT * EXCLUDE ({_TRANSMISSION_COLUMNS})
            FROM (
                SELECT *, {_DELTAS} FROM ({FEED_READINGS[feed]})
                WHERE reading_datetime {time_predicate} AND {condition}
                {_build_meter_window("place_id", "timezone", "unit_of_measure")}
            ) JOIN ({links(feed)}) ON place_id::VARCHAR = place
        )"""


def build_unpurged_daily_sql(
    feed: str,
    start_date: str = "2023-11-30",
    end_date: str = "2024-01-31",
    condition: str = "true",
) -> str:
    """Build SQL for a feed's unpurged daily facts from the readings in a date range that match ``condition``."""
    window = _build_meter_window(
        *"equipmentnumber register contractaccount functionallocation timezone unit_of_measure".split(),
        *"installation logicalregisternumber businesspartnernumber utilitiescontract".split(),
        *"regionalstructuregrouping utilities_premise".split(),
    )
    return f"""
        SELECT {_STORED_COLUMNS} FROM (
            SELECT DISTINCT * EXCLUDE ({_TRANSMISSION_COLUMNS}), {_DELTAS}
            FROM (
                SELECT DISTINCT * FROM ({FEED_READINGS[feed]})
                WHERE reading_datetime BETWEEN TIMESTAMP '{start_date}' AND TIMESTAMP '{end_date}'
                    AND meter_id IS NOT NULL AND {condition}
                QUALIFY reading_datetime = max(reading_datetime) OVER (PARTITION BY meter_id, reading_datetime::DATE)
            ) JOIN ({links(feed)}) ON place_id::VARCHAR = place
            {window}
        )"""


def purged(facts_query: str, interval_seconds: int) -> str:
    """Build SQL that keeps only the facts within the retention period that have the expected read interval."""
    return f"""
        SELECT * FROM ({facts_query})
        WHERE reading_datetime >= TIMESTAMP '2022-12-01' AND read_interval = {interval_seconds}"""


def select_feed_columns(facts_query: str, feed: str) -> str:
    """Build SQL that drops the columns only the shared table needs from a single feed's facts."""
    return f"SELECT * EXCLUDE (feed{', utilities_premise' if feed == 'a' else ''}) FROM ({facts_query})"


HOURLY_CONSUMPTION_A = select_feed_columns(purged(unpurged_hourly("a"), 3600), "a")
HOURLY_CONSUMPTION_B = select_feed_columns(unpurged_hourly("b"), "b")
DAILY_CONSUMPTION_A = select_feed_columns(
    purged(build_unpurged_daily_sql("a", "2024-01-29"), 86400), "a"
)
DAILY_CONSUMPTION_B = select_feed_columns(build_unpurged_daily_sql("b"), "b")
HOURLY_FACTS = purged(f"{unpurged_hourly('a')} UNION ALL {unpurged_hourly('b')}", 3600)
DAILY_FACTS = f"{purged(build_unpurged_daily_sql('a'), 86400)} UNION ALL {build_unpurged_daily_sql('b')}"

CLOSING_READINGS = f"""
    SELECT DISTINCT *, reading_datetime::DATE AS reading_date FROM ({ALL_READINGS}) WHERE meter_id IS NOT NULL
    QUALIFY reading_datetime = max(reading_datetime) OVER (PARTITION BY feed, meter_id, reading_date)"""
