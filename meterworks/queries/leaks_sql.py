"""DuckDB reference SQL for leak alerts and leak rule analysis."""

from meterworks.queries.facts_sql import HOURLY_FACTS, to_epoch_seconds

_LAST_DAY_FACTS = (
    f"SELECT * FROM ({HOURLY_FACTS}) WHERE reading_datetime > TIMESTAMP '2024-01-30'"
)

METERED_HOURS = f"""
    SELECT DISTINCT feed, headend_meter_id, reading_datetime, consumption FROM ({HOURLY_FACTS})
    WHERE headend_meter_id IS NOT NULL"""

LEAK_ALERTS = f"""
    SELECT businesspartnernumber, contractaccount::VARCHAR AS contractaccount FROM ({_LAST_DAY_FACTS})
    GROUP BY ALL HAVING bool_and(consumption > 5)"""

MASKED_LEAKS = f"""
    SELECT businesspartnernumber, contractaccount, feed, headend_meter_id,
        count(DISTINCT reading_datetime) AS readings, min(consumption) AS meter_minimum,
        min(min(consumption)) OVER (PARTITION BY businesspartnernumber, contractaccount) AS account_minimum
    FROM ({_LAST_DAY_FACTS}) GROUP BY 1, 2, 3, 4 QUALIFY meter_minimum > 5 AND account_minimum <= 5"""

LEAK_THRESHOLD_SWEEP = f"""
    WITH windows AS (SELECT unnest([12, 24, 48, 72]) AS window_hours), accounts AS (
        SELECT window_hours, businesspartnernumber, contractaccount, min(consumption) AS lowest,
            count(DISTINCT date_trunc('hour', reading_datetime)) AS hours_seen
        FROM ({HOURLY_FACTS}) JOIN windows ON reading_datetime > TIMESTAMP '2024-01-31' - to_hours(window_hours)
        GROUP BY ALL
    )
    SELECT window_hours, minimum_consumption, count(lowest) AS accounts_checked,
        count(*) FILTER (lowest > minimum_consumption) AS alerts,
        count(*) FILTER (lowest > minimum_consumption AND hours_seen < window_hours / 2) AS thin_alerts
    FROM (SELECT *, unnest([0, 1, 2, 5, 10]) AS minimum_consumption FROM windows)
    LEFT JOIN accounts USING (window_hours) GROUP BY 1, 2"""

LEAK_ALERT_BACKFILL = f"""
    WITH alerts AS (
        SELECT (reading_datetime - INTERVAL 1 MICROSECOND)::DATE + 1 AS run_date, businesspartnernumber,
            contractaccount, count(*) AS fact_rows, min(consumption) AS min_consumption
        FROM ({HOURLY_FACTS}) GROUP BY ALL HAVING min_consumption > 5
    )
    SELECT *, NOT EXISTS (
        FROM alerts b WHERE b.run_date = a.run_date - 1 AND b.contractaccount = a.contractaccount
            AND b.businesspartnernumber IS NOT DISTINCT FROM a.businesspartnernumber
    ) AS is_new
    FROM alerts a WHERE run_date <= DATE '2024-01-31'"""

SLIDING_LEAK_ALERTS = f"""
    SELECT businesspartnernumber, contractaccount, window_end, count(*) AS fact_rows,
        min(consumption) AS min_consumption
    FROM (
        SELECT *, date_trunc('hour', reading_datetime) + to_hours(unnest(range(25))) AS window_end
        FROM ({HOURLY_FACTS})
    )
    WHERE reading_datetime <= window_end AND reading_datetime > window_end - INTERVAL 24 HOURS
        AND window_end <= TIMESTAMP '2024-01-31'
    GROUP BY ALL HAVING min_consumption > 5"""

LEAK_EPISODES = f"""
    WITH numbered AS (
        SELECT *, max(reading_datetime) OVER meter AS latest,
            {to_epoch_seconds("reading_datetime")}
                - 3600 * count(*) FILTER (consumption > 5) OVER (meter ORDER BY reading_datetime) AS run
        FROM ({METERED_HOURS}) WINDOW meter AS (PARTITION BY feed, headend_meter_id)
    )
    SELECT feed, headend_meter_id, min(reading_datetime) AS first_time, max(reading_datetime) AS last_time,
        count(*) AS hours, sum(n.consumption)::DECIMAL(28, 2) AS consumption, min(n.consumption) AS base_flow,
        (min(n.consumption) * count(*))::DECIMAL(28, 2) AS estimated_loss,
        bool_or(reading_datetime = latest) AS ongoing
    FROM numbered n WHERE n.consumption > 5 GROUP BY feed, headend_meter_id, run HAVING count(*) >= 24"""
