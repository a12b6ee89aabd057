"""DuckDB reference SQL for the nightly run summary and the exported audit records."""

from meterworks.queries.alerts_sql import ALERT_PAYLOADS
from meterworks.queries.billing_sql import NEXT_READ_DATES, USAGE_PROJECTION
from meterworks.queries.facts_sql import DAILY_FACTS, HOURLY_FACTS

NIGHTLY_RUN = " UNION ALL ".join(
    f"SELECT '{table}' AS output_table, count(*) AS row_count, {total_expr}::DECIMAL(28, 2) AS total FROM ({query})"
    for table, total_expr, query in (
        ("reads_hourly", "sum(consumption)", HOURLY_FACTS),
        ("reads_daily", "sum(consumption)", DAILY_FACTS),
        ("next_read", "NULL", NEXT_READ_DATES),
        ("projected_consumption", "sum(projected_consumption)", USAGE_PROJECTION),
        ("alerts_audit", "NULL", ALERT_PAYLOADS),
    )
)

OUTPUTS_OF_TWO_NIGHTLY_RUNS = " UNION ALL ".join(
    f"""SELECT {run_number} AS run_number, '{table}' AS output_table, {feed_expr}::VARCHAR AS feed, {date_expr}::DATE AS row_date,
        {run_number if table == "alerts_audit" else 1} * count(*) AS row_count, {total_expr}::DECIMAL(28, 2) AS total
    FROM ({query}) GROUP BY 3, 4"""
    for run_number in (1, 2)
    for table, feed_expr, date_expr, total_expr, query in (
        ("reads_hourly", "feed", "reading_datetime", "sum(consumption)", HOURLY_FACTS),
        ("reads_daily", "feed", "reading_datetime", "sum(consumption)", DAILY_FACTS),
        ("next_read", "NULL", "next_read_date", "NULL", NEXT_READ_DATES),
        (
            "projected_consumption",
            "NULL",
            "service_period_end",
            "sum(projected_consumption)",
            USAGE_PROJECTION,
        ),
        ("alerts_audit", "NULL", "'2024-01-31'", "NULL", ALERT_PAYLOADS),
    )
)

EXPORTED_AUDIT_RECORDS = """
    SELECT coalesce(COLUMNS(*), 'null')
    FROM (
        SELECT event_type, event_result, event_extra_info2, businesspartnernumber, contractaccount, equipmentnumber
        FROM alerts_audit
    )"""
