"""DuckDB reference SQL for alert payloads, dry-run deliveries and audit reports."""

from meterworks.queries.billing_sql import HIGH_USAGE_ALERTS
from meterworks.queries.facts_sql import DAILY_FACTS
from meterworks.queries.leaks_sql import LEAK_ALERTS

_PAYLOAD_EXPR = """'{' || concat_ws(',',
    '"businessPartnerNumber":' || to_json(businesspartnernumber),
    '"contractAccountNumber":' || to_json(contractaccount),
    '"alertDateTime":"2024-01-31T00:00:00Z"') || '}'"""
_IS_DELIVERED = "coalesce(event_extra_info1 IN ('OK', 'Accepted'), false)"

ALERT_PAYLOADS = f"""
    SELECT 'highusage' AS alert_type, businesspartnernumber, contractaccount, {_PAYLOAD_EXPR} AS payload
    FROM ({HIGH_USAGE_ALERTS})
    UNION ALL
    SELECT 'leak', businesspartnernumber, contractaccount, {_PAYLOAD_EXPR} FROM ({LEAK_ALERTS})"""


def _build_dry_run_audit_sql(alerts_sql: str, alert_type: str) -> str:
    """Build the query for a dry run's audit rows, excluding the host name and response summary."""
    return f"""
        SELECT {alert_type} AS event_type,
            CASE digit WHEN '7' THEN NULL WHEN '3' THEN 'error' ELSE 'queued' END AS event_result,
            CASE digit WHEN '7' THEN NULL WHEN '3' THEN 'Bad Gateway' ELSE 'OK' END AS event_extra_info1,
            message AS event_extra_info2, 'https://alerts.example.invalid/v1/' || {alert_type} AS event_extra_info3,
            businesspartnernumber, contractaccount, equipmentnumber, last_read_time,
            current_usage AS sum_consumption, current_usage, high_usage_limit, TIMESTAMP '2024-01-31' AS created_at
        FROM (SELECT *, {_PAYLOAD_EXPR} AS message, right(contractaccount, 1) AS digit FROM ({alerts_sql}))"""


DRY_RUN_HIGH_USAGE_DELIVERIES = _build_dry_run_audit_sql(
    HIGH_USAGE_ALERTS, "'highusage'"
)

DRY_RUN_LEAK_DELIVERIES = _build_dry_run_audit_sql(
    f"""SELECT *, NULL::VARCHAR AS equipmentnumber, NULL::TIMESTAMP AS last_read_time,
        'NaN'::DOUBLE AS current_usage, 'NaN'::DOUBLE AS high_usage_limit FROM ({LEAK_ALERTS})""",
    "'leak'",
)

AUDIT_PAYLOADS_PARSED = r"""
    WITH objects AS (
        SELECT *, CASE WHEN json_valid(event_extra_info2) AND regexp_matches(event_extra_info2, '^\s*\{')
            THEN event_extra_info2 END AS payload
        FROM alerts_audit
    ), parts AS (
        SELECT *, regexp_extract(payload ->> 'alertDateTime', '^([-\d]{10}T[:.\d]+)(?:Z|([-+])(\d\d):(\d\d))$',
            ['wall_time', 'sign', 'hh', 'mm']) AS iso
        FROM objects
    )
    SELECT event_type, created_at, payload ->> 'businessPartnerNumber' AS partner,
        payload ->> 'contractAccountNumber' AS account,
        TRY_CAST(iso.wall_time AS TIMESTAMP) + to_minutes(
            if(iso.sign = '-', 1, -1) * coalesce(TRY_CAST(iso.hh AS INT) * 60 + TRY_CAST(iso.mm AS INT), 0)
        ) AS alert_time_utc,
        CASE WHEN payload IS NULL THEN 'bad_json' WHEN alert_time_utc IS NULL THEN 'bad_time' ELSE 'ok' END AS status
    FROM parts"""

DELIVERY_REPORT = f"""
    SELECT created_at::DATE AS sent_date, event_type, count(*) AS attempts,
        count(*) FILTER ({_IS_DELIVERED}) AS delivered, count(event_extra_info1) - delivered AS refused,
        attempts - count(event_extra_info1) AS unanswered,
        count(DISTINCT [businesspartnernumber, contractaccount]) AS accounts,
        avg(current_usage - high_usage_limit) FILTER (NOT isnan(current_usage) AND NOT isnan(high_usage_limit))
            AS mean_excess
    FROM alerts_audit GROUP BY 1, 2"""

_ALERT_KEYS = "event_type, businesspartnernumber, contractaccount, equipmentnumber"
_UNRESOLVED_ATTEMPTS = f"""
    SELECT *, max(created_at) FILTER ({_IS_DELIVERED}) OVER (PARTITION BY {_ALERT_KEYS}) AS delivered_at
    FROM alerts_audit QUALIFY delivered_at IS NULL OR created_at > delivered_at"""

UNDELIVERED_ALERTS = f"""
    SELECT {_ALERT_KEYS}, count(*) AS failed_attempts,
        min(created_at) AS first_failed_at, max(created_at) AS last_failed_at,
        last(event_extra_info2 ORDER BY created_at, event_extra_info2) AS payload
    FROM ({_UNRESOLVED_ATTEMPTS}) GROUP BY ALL"""

_ALERT_TYPE_EXPR = "coalesce(nullif(event_type, ''), regexp_extract(event_extra_info3, '/([^/]+)/*$', 1))"
_RECIPIENT_KEY = "[alert_type, businesspartnernumber, contractaccount, equipmentnumber]"

DRY_RUN_RESENDS = f"""
    WITH chosen AS (
        SELECT *, {_ALERT_TYPE_EXPR} AS alert_type, {_RECIPIENT_KEY} AS recipient,
            json_valid(event_extra_info2) AND event_extra_info2 LIKE '{{%' AS readable,
            max(created_at) OVER (PARTITION BY {_ALERT_KEYS}) AS failed_at
        FROM ({_UNRESOLVED_ATTEMPTS})
        QUALIFY row_number() OVER (
            PARTITION BY {_ALERT_KEYS} ORDER BY readable DESC, created_at DESC, event_extra_info2 DESC, alert_type DESC
        ) = 1
    ), successes AS (
        SELECT {_ALERT_TYPE_EXPR} AS alert_type, {_RECIPIENT_KEY} AS recipient, created_at FROM alerts_audit WHERE {_IS_DELIVERED}
    ), planned AS (
        SELECT *, CASE
            WHEN EXISTS (FROM successes s WHERE s.recipient = c.recipient AND s.created_at >= failed_at)
                THEN 'already_delivered'
            WHEN NOT readable THEN 'unreadable_payload'
            WHEN alert_type NOT IN ('highusage', 'leak') THEN 'no_address' END AS obstacle
        FROM chosen c
    ), sent AS (
        SELECT *, if(obstacle IS NULL, arg_max(event_extra_info2, (created_at, event_extra_info2)) OVER (
            PARTITION BY recipient, obstacle
        ), NULL) AS payload FROM planned
    )
    SELECT {_ALERT_KEYS}, alert_type, payload, coalesce(obstacle, CASE right(payload ->> 'contractAccountNumber', 1)
        WHEN '7' THEN 'unanswered' WHEN '3' THEN 'refused' ELSE 'delivered' END) AS outcome
    FROM sent"""

REPEATED_ALERT_STREAKS = """
    WITH numbered AS (
        SELECT *, created_at::DATE AS sent_on, sent_on - dense_rank() OVER (
            PARTITION BY event_type, businesspartnernumber, contractaccount ORDER BY created_at::DATE
        )::INT AS streak
        FROM alerts_audit
    )
    SELECT event_type, businesspartnernumber, contractaccount, min(sent_on) AS first_date,
        max(sent_on) AS last_date, (last_date - first_date + 1)::INT AS streak_days, count(*) AS attempts
    FROM numbered GROUP BY 1, 2, 3, streak HAVING streak_days >= 2"""

USAGE_AFTER_LEAK_ALERT = f"""
    WITH notices AS (
        SELECT DISTINCT businesspartnernumber, contractaccount, created_at::DATE AS alert_date FROM alerts_audit
        WHERE event_type = 'leak' AND {_IS_DELIVERED} AND businesspartnernumber || contractaccount IS NOT NULL
    ), facts AS (
        SELECT businesspartnernumber, contractaccount::VARCHAR AS contractaccount,
            reading_datetime::DATE AS used_on, consumption
        FROM ({DAILY_FACTS}) WHERE read_interval = 86400
    )
    SELECT businesspartnernumber, contractaccount, alert_date,
        count(DISTINCT used_on) FILTER (alert_date - used_on BETWEEN 1 AND 7)::INT AS days_before,
        sum(consumption) FILTER (alert_date - used_on BETWEEN 1 AND 7)::DECIMAL(28, 2) AS consumption_before,
        count(DISTINCT used_on) FILTER (used_on - alert_date BETWEEN 1 AND 7)::INT AS days_after,
        sum(consumption) FILTER (used_on - alert_date BETWEEN 1 AND 7)::DECIMAL(28, 2) AS consumption_after
    FROM notices n LEFT JOIN facts USING (businesspartnernumber, contractaccount)
    WHERE NOT EXISTS (
        FROM notices e WHERE e.businesspartnernumber = n.businesspartnernumber
            AND e.contractaccount = n.contractaccount AND n.alert_date - e.alert_date BETWEEN 1 AND 7
    )
    GROUP BY 1, 2, 3"""
