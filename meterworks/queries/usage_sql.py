"""Consumption reports in DuckDB SQL. Sketched figures are stated as the exact ones that they estimate."""

from meterworks.queries.facts_sql import DAILY_FACTS, HOURLY_FACTS, to_epoch_seconds
from meterworks.queries.leaks_sql import METERED_HOURS

_LAST_30_DAYS_FACTS = (
    f"SELECT * FROM ({DAILY_FACTS}) WHERE reading_datetime > TIMESTAMP '2024-01-01'"
)
_NON_NEGATIVE_HOURLY_FACTS = f"""
    SELECT *, regionalstructuregrouping AS district, reading_datetime::DATE AS reading_date,
        hour(reading_datetime)::INT AS hour_of_day
    FROM ({HOURLY_FACTS}) WHERE consumption >= 0"""

ACCOUNT_MONTHLY_USAGE = f"""
    WITH day_sums AS (
        SELECT businesspartnernumber, contractaccount, reading_datetime::DATE AS used_on, sum(consumption) AS used
        FROM ({DAILY_FACTS}) GROUP BY ALL
    ), month_sums AS (
        SELECT businesspartnernumber, contractaccount, date_trunc('month', used_on)::DATE AS month_start,
            sum(used)::DECIMAL(28, 2) AS consumption, count(*)::INT AS days_with_data,
            first(used_on ORDER BY used DESC, used_on) AS peak_date, max(used)::DECIMAL(28, 2) AS peak_consumption
        FROM day_sums GROUP BY ALL
    )
    SELECT m.*, (m.consumption - p.consumption)::DECIMAL(28, 2) AS change_from_previous
    FROM month_sums m LEFT JOIN month_sums p ON p.businesspartnernumber IS NOT DISTINCT FROM m.businesspartnernumber
        AND p.contractaccount = m.contractaccount AND p.month_start = m.month_start - INTERVAL 1 MONTH"""

DISTRICT_DAILY_DEMAND = f"""
    WITH hour_sums AS (
        SELECT district, reading_date, hour_of_day, sum(consumption)::DECIMAL(28, 2) AS used,
            list(DISTINCT headend_meter_id) AS meter_ids
        FROM ({_NON_NEGATIVE_HOURLY_FACTS}) GROUP BY ALL
    )
    SELECT district, reading_date, sum(used)::DECIMAL(28, 2) AS consumption,
        len(list_distinct(flatten(list(meter_ids)))) AS meters,
        first(hour_of_day ORDER BY used DESC, hour_of_day) AS peak_hour, max(used) AS peak_consumption,
        min(used) FILTER (hour_of_day BETWEEN 2 AND 4) AS night_minimum
    FROM hour_sums GROUP BY ALL"""

TOP_CONSUMERS = f"""
    WITH partners AS (
        SELECT regionalstructuregrouping AS district, businesspartnernumber,
            sum(consumption)::DECIMAL(28, 2) AS consumption, count(DISTINCT contractaccount) AS accounts
        FROM ({_LAST_30_DAYS_FACTS}) WHERE businesspartnernumber IS NOT NULL GROUP BY ALL
    )
    SELECT *, rank() OVER (PARTITION BY district ORDER BY consumption DESC)::INT AS usage_rank,
        consumption::DOUBLE / sum(consumption) OVER (PARTITION BY district) AS district_share
    FROM partners WHERE consumption > 0 QUALIFY usage_rank <= 10"""

EXACT_PEER_USAGE_RANKS = f"""
    SELECT *, 100 * cume_dist() OVER (PARTITION BY district ORDER BY consumption) AS peer_percentile
    FROM (
        SELECT regionalstructuregrouping AS district, businesspartnernumber, contractaccount,
            sum(consumption)::DECIMAL(28, 2) AS consumption
        FROM ({_LAST_30_DAYS_FACTS}) GROUP BY ALL
    )"""

SORTED_HOURLY_CONSUMPTION = f"""
    SELECT district, hour_of_day, list(consumption ORDER BY consumption) AS amounts FROM ({_NON_NEGATIVE_HOURLY_FACTS})
    GROUP BY ALL"""

LOAD_PROFILES = f"""
    WITH hour_sums AS (
        SELECT businesspartnernumber, contractaccount, reading_date, hour_of_day, sum(consumption)::DOUBLE AS used
        FROM ({_NON_NEGATIVE_HOURLY_FACTS}) GROUP BY ALL
    )
    SELECT businesspartnernumber, contractaccount, isodow(reading_date) >= 6 AS is_weekend, hour_of_day,
        count(*) AS hours, avg(used) AS mean_consumption, median(used) AS median_consumption
    FROM hour_sums GROUP BY ALL"""

STANDARDIZED_USAGE = f"""
    WITH converted AS (
        SELECT *, CASE WHEN feed = 'b' OR upper(trim(unit_of_measure, ' ')) = 'GAL' THEN 1
                WHEN upper(trim(unit_of_measure, ' ')) = 'CF' THEN 7.48052 END::DECIMAL(6, 5) AS factor,
            CASE upper(trim(timezone, ' ')) WHEN 'PST' THEN 8 WHEN 'EST' THEN 5 WHEN 'UTC' THEN 0
                WHEN 'GMT' THEN 0 END AS behind
        FROM ({HOURLY_FACTS})
    )
    SELECT businesspartnernumber, contractaccount, (reading_datetime + to_hours(behind))::DATE AS utc_date,
        sum(consumption::DECIMAL(28, 2) * factor)::DECIMAL(28, 7) AS gallons, count(*) AS fact_rows,
        count(*) - count(factor) AS unknown_unit_rows
    FROM converted GROUP BY ALL"""

HOURLY_DAILY_RECONCILIATION = f"""
    WITH whole_days AS (
        SELECT DISTINCT feed, headend_meter_id, reading_datetime, consumption FROM ({DAILY_FACTS})
        WHERE read_interval = 86400
    )
    SELECT feed, headend_meter_id, d.reading_datetime, d.consumption AS daily_consumption,
        sum(h.consumption)::DECIMAL(28, 2) AS hourly_consumption, count(*) AS hourly_readings,
        (d.consumption - sum(h.consumption))::DECIMAL(28, 2) AS difference
    FROM whole_days d JOIN ({METERED_HOURS}) h USING (feed, headend_meter_id)
    WHERE {to_epoch_seconds("h.reading_datetime")} > {to_epoch_seconds("d.reading_datetime")} - 86400
        AND {to_epoch_seconds("h.reading_datetime")} <= {to_epoch_seconds("d.reading_datetime")}
    GROUP BY 1, 2, 3, 4 HAVING abs(difference) > 0.125"""
