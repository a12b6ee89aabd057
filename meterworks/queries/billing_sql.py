"""DuckDB reference SQL for usage projections, high-usage alerts and billing statistics."""

from meterworks.queries.facts_sql import DAILY_FACTS
from meterworks.queries.readings_sql import (
    METER_ROUTES,
    DEDUPLICATED_READINGS,
    READING_STEPS,
    READINGS_WITH_STATUS,
)


def _round_half_up(value: str) -> str:
    """Round to two decimal places, half away from zero. The first cast removes floating-point error around ties."""
    return f"round(({value})::DECIMAL(28, 8), 2)::DECIMAL(18, 2)"


def _build_threshold_sql(amount: str, z_score: str = "2.5") -> str:
    return _round_half_up(f"avg({amount}) + {z_score} * stddev_pop({amount})")


def _whole_days_between(start: str, end: str) -> str:
    return f"trunc((epoch_us({end}::TIMESTAMP) - epoch_us({start})) / 86400e6)::INT"


def _build_next_read_sql(as_of_date: str) -> str:
    return f"""
        SELECT meterreadingunit AS meter_reading_unit, min(scheduledmeterreadingdate) AS next_read_date
        FROM read_schedule WHERE scheduledmeterreadingdate >= DATE '{as_of_date}' GROUP BY ALL"""


NEXT_READ_DATES = _build_next_read_sql("2024-01-31")

NET_BILLS = """
    SELECT meter_id, register, meter_reading_time, sum(consumption_gl)::DECIMAL(18, 2) AS amount
    FROM (SELECT DISTINCT * FROM billing_reads)
    WHERE meter_reading_reason = '01' AND meter_id IS NOT NULL AND register IS NOT NULL
        AND meter_reading_time IS NOT NULL AND consumption_gl IS NOT NULL
    GROUP BY ALL"""

_ACCOUNT_METER_KEYS = "meter_id, business_partner_number, connection_contract_number"
_SPAN_DAYS = _whole_days_between("min(meter_reading_time)", "max(meter_reading_time)")
_KEYED_FACTS = f"""
    SELECT ltrim(equipmentnumber, '0') AS meter_id, businesspartnernumber AS business_partner_number,
        contractaccount::VARCHAR AS connection_contract_number, equipmentnumber AS device, reading_datetime,
        consumption
    FROM ({DAILY_FACTS})"""
_PROJECTED_METERS = """
    SELECT * FROM meters WHERE isactive = 'Yes' AND end_point_type_1 = '20' AND district IN ('CA0520', 'CA0560')"""
_PROJECTION_BILLS = f"""
    SELECT {_ACCOUNT_METER_KEYS}, m.register, meter_reading_unit, meter_reading_time, consumption_gl
    FROM billing_reads JOIN ({_PROJECTED_METERS}) m USING (meter_id) WHERE meter_reading_reason = '01'"""
_HIGH_USAGE_BILLS = """
    SELECT * FROM billing_reads JOIN meters USING (meter_id, installation, register)
    WHERE meter_reading_reason = '01' AND isactive = 'Yes' AND region = 'WV'
        AND end_point_type_1 IN (SELECT id FROM endpoint_types WHERE endpoint_group = 'AMI')"""


def _build_projection_sql(
    as_of_date: str, history_start: str, known_until: str = "infinity"
) -> str:
    days_to_next_read = _whole_days_between("max(reading_datetime)", "next_read_date")
    return f"""
        WITH bills AS (SELECT * FROM ({_PROJECTION_BILLS}) WHERE meter_reading_time <= TIMESTAMP '{known_until}'),
        latest AS (SELECT {_ACCOUNT_METER_KEYS}, max(meter_reading_time) AS billed_at FROM bills GROUP BY ALL),
        rates AS (
            SELECT {_ACCOUNT_METER_KEYS}, register, next_read_date,
                (sum(consumption_gl) * 100)::DOUBLE / nullif({_SPAN_DAYS}, 0) / 100 AS rate
            FROM bills JOIN ({_build_next_read_sql(as_of_date)}) USING (meter_reading_unit)
            WHERE meter_reading_time > TIMESTAMP '{history_start}' GROUP BY ALL
        )
        SELECT business_partner_number, premise_id, connection_contract_number, meter_id,
            billed_at::DATE AS service_period_start, next_read_date AS service_period_end,
            sum(consumption)::DECIMAL(18, 2) AS curr_read_consumption,
            max(reading_datetime)::DATE AS curr_read_date, {_round_half_up("rate")} AS per_day_consumption,
            {days_to_next_read} AS days_to_next_read,
            (sum(consumption) + {_round_half_up(f"{days_to_next_read} * rate")})::DECIMAL(18, 2) AS projected_consumption
        FROM ({_KEYED_FACTS}) JOIN latest USING ({_ACCOUNT_METER_KEYS}) JOIN rates USING ({_ACCOUNT_METER_KEYS})
        JOIN connection_contracts USING (business_partner_number, connection_contract_number)
        WHERE reading_datetime > billed_at AND reading_datetime <= TIMESTAMP '{known_until}'
        GROUP BY {_ACCOUNT_METER_KEYS}, premise_id, device, billed_at, rate, next_read_date"""


def _build_high_usage_sql(settings_sql: str) -> str:
    return f"""
        WITH bills AS ({_HIGH_USAGE_BILLS}),
        latest AS (SELECT {_ACCOUNT_METER_KEYS}, max(meter_reading_time) AS last_read_time FROM bills GROUP BY ALL),
        limits AS (
            SELECT {_ACCOUNT_METER_KEYS}, history_months, z_score, minimum_usage,
                {_build_threshold_sql("consumption_gl", "z_score")} AS usage_limit
            FROM bills JOIN ({NEXT_READ_DATES}) USING (meter_reading_unit)
            JOIN ({settings_sql}) ON meter_reading_time > TIMESTAMP '2024-01-31' - to_months(history_months)
            GROUP BY {_ACCOUNT_METER_KEYS}, register, next_read_date, history_months, z_score, minimum_usage
        )
        SELECT {_ACCOUNT_METER_KEYS}, device, last_read_time, history_months, z_score, minimum_usage, usage_limit,
            sum(consumption) AS used, max(reading_datetime) AS latest_fact_time
        FROM ({_KEYED_FACTS}) JOIN latest USING ({_ACCOUNT_METER_KEYS}) JOIN limits USING ({_ACCOUNT_METER_KEYS})
        WHERE reading_datetime > last_read_time
        GROUP BY ALL HAVING used > usage_limit AND used > minimum_usage"""


USAGE_PROJECTION = _build_projection_sql("2024-01-31", "2022-10-31")

HIGH_USAGE_ALERTS_WITH_LATEST_FACT = f"""
    SELECT business_partner_number AS businesspartnernumber, connection_contract_number AS contractaccount,
        meter_id AS equipmentnumber, last_read_time, used::DOUBLE AS current_usage,
        usage_limit::DOUBLE AS high_usage_limit, latest_fact_time
    FROM ({_build_high_usage_sql("SELECT 15 AS history_months, 2.5 AS z_score, 3000 AS minimum_usage")})"""

HIGH_USAGE_ALERTS = (
    f"SELECT * EXCLUDE (latest_fact_time) FROM ({HIGH_USAGE_ALERTS_WITH_LATEST_FACT})"
)

_SWEEP_SETTINGS = """
    SELECT *, unnest([1000, 3000, 5000]) AS minimum_usage
    FROM (SELECT *, unnest([1.5, 2.0, 2.5, 3.0]) AS z_score FROM (SELECT unnest([6, 12, 15]) AS history_months))"""

HIGH_USAGE_THRESHOLD_SWEEP = f"""
    SELECT history_months, z_score, minimum_usage, count(used) AS alerts,
        count(DISTINCT (business_partner_number, connection_contract_number)) FILTER (used IS NOT NULL) AS accounts
    FROM ({_SWEEP_SETTINGS})
    LEFT JOIN ({_build_high_usage_sql(_SWEEP_SETTINGS)}) USING (history_months, z_score, minimum_usage)
    GROUP BY ALL"""

LAST_BILLS = f"""
    SELECT {_ACCOUNT_METER_KEYS}, max(meter_reading_time) AS last_read_time, count(*) AS bills
    FROM billing_reads JOIN meters USING (meter_id, installation, register)
    WHERE meter_reading_reason = '01' AND isactive = 'Yes' GROUP BY ALL"""

_PRIMARY_FEEDS = f"""
    SELECT feed, meter_id, if(bool_or(upper(trim(unit_of_measure)) = 'CF'), 7.48052, 1)::DOUBLE AS gallons_per_unit
    FROM ({READINGS_WITH_STATUS}) WHERE status = 'valid' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY count(DISTINCT reading_datetime) DESC, feed) = 1"""

UNBILLED_USAGE = f"""
    WITH fleet AS (
        SELECT meter_id, max(meter_reading_time) FILTER (
            meter_reading_reason = '01' AND meter_reading_time <= TIMESTAMP '2024-01-31'
        ) AS last_read_time
        FROM meters LEFT JOIN billing_reads USING (meter_id) WHERE isactive = 'Yes' AND meter_id IS NOT NULL GROUP BY 1
    ), steps AS (
        SELECT *, lead(reading_value) OVER (PARTITION BY feed, meter_id ORDER BY reading_datetime) AS next_value,
            lag(previous_value) OVER (PARTITION BY feed, meter_id ORDER BY reading_datetime) AS earlier_value
        FROM ({READING_STEPS})
    ), dips AS (
        SELECT d.feed, d.meter_id, d.reading_datetime, d.previous_value, min(later.reading_datetime) AS recovered_at
        FROM steps d JOIN steps later USING (feed, meter_id)
        WHERE d.advance < 0 AND NOT coalesce(d.reading_value >= d.earlier_value, false)
            AND later.reading_datetime BETWEEN d.reading_datetime AND d.reading_datetime + INTERVAL 7 DAYS
            AND later.reading_value >= d.previous_value
        GROUP BY ALL
    ), advances AS (
        SELECT *, if(next_value >= previous_value, least(next_value, reading_value), reading_value) - greatest(
            previous_value,
            (SELECT max(d.previous_value) FROM dips d WHERE d.feed = s.feed AND d.meter_id = s.meter_id
                AND s.reading_datetime > d.reading_datetime AND s.reading_datetime <= recovered_at)
        ) AS rise
        FROM steps s
    ), usage AS (
        SELECT meter_id, min(greatest(coalesce(previous_time, reading_datetime), last_read_time)) AS metered_from,
            max(reading_datetime) AS metered_until,
            list(greatest(rise, 0) * gallons_per_unit * least(1, (epoch_us(reading_datetime) - epoch_us(last_read_time))
                / (epoch_us(reading_datetime) - epoch_us(previous_time)))) AS gallons
        FROM advances JOIN ({_PRIMARY_FEEDS}) USING (feed, meter_id) JOIN fleet USING (meter_id)
        WHERE last_read_time IS NULL OR reading_datetime > last_read_time GROUP BY 1
    )
    SELECT meter_id, last_read_time, feed, metered_from, metered_until,
        list_sum(gallons) AS unbilled_gallons, list_max(gallons) AS largest_step_gallons,
        CASE WHEN unbilled_gallons IS NULL THEN 'no_readings' WHEN last_read_time IS NULL THEN 'never_billed'
            WHEN metered_from > last_read_time THEN 'partial' ELSE 'metered' END AS status
    FROM fleet LEFT JOIN ({_PRIMARY_FEEDS}) USING (meter_id) LEFT JOIN usage USING (meter_id)"""

SMART_BILLING_READS = f"""
    WITH spans AS (
        SELECT *, lead(reading_datetime) OVER meter AS next_time, lead(reading_value) OVER meter AS next_value
        FROM ({DEDUPLICATED_READINGS}) JOIN ({_PRIMARY_FEEDS}) USING (feed, meter_id)
        WINDOW meter AS (PARTITION BY meter_id ORDER BY reading_datetime)
    ), reads AS (
        SELECT DISTINCT meter_id, scheduledmeterreadingdate AS scheduled_date, meter_reading_unit, feed,
            CASE WHEN reading_datetime > scheduled_date - INTERVAL 24 HOURS THEN 'actual'
                WHEN next_time <= reading_datetime + INTERVAL 168 HOURS AND next_value >= reading_value THEN 'estimated'
                ELSE 'manual' END AS quality,
            reading_value::DOUBLE + CASE quality WHEN 'actual' THEN 0 WHEN 'estimated' THEN
                (next_value - reading_value)::DOUBLE * date_diff('microsecond', reading_datetime, scheduled_date)
                / (epoch_us(next_time) - epoch_us(reading_datetime)) END AS counter, gallons_per_unit
        FROM spans JOIN ({METER_ROUTES}) USING (meter_id) JOIN read_schedule ON meterreadingunit = meter_reading_unit
        WHERE scheduled_date BETWEEN reading_datetime AND DATE '2024-01-31'
            AND (next_time IS NULL OR next_time > scheduled_date)
    )
    SELECT * EXCLUDE (gallons_per_unit, used), if(used >= 0, used * gallons_per_unit, NULL) AS gallons
    FROM (SELECT *, counter - lag(counter) OVER (PARTITION BY meter_id ORDER BY scheduled_date) AS used FROM reads)"""


def _build_billed_rate_sql(meter_column: str, comparison: str, suffix: str) -> str:
    return f"""LATERAL (
        SELECT count(*) AS bills_{suffix}, (sum(amount) - arg_min(amount, meter_reading_time))::DOUBLE * 86400e6
            / nullif(epoch_us(max(meter_reading_time)) - epoch_us(min(meter_reading_time)), 0) AS rate_{suffix}
        FROM bills WHERE meter_id = {meter_column} AND meter_reading_time::DATE {comparison} exchange_date)"""


METER_EXCHANGES = f"""
    WITH bills AS (FROM ({NET_BILLS}) WHERE register = '001'), fitted AS (
        SELECT installation, ltrim(equipmentnumber, '0') AS meter, min(devicevaliditystartdate) AS fitted_on
        FROM installed_meters WHERE regexp_full_match(installation, '[0-9]+') AND equipmentnumber IS NOT NULL
            AND devicevaliditystartdate IS NOT NULL GROUP BY ALL
    ), exchanges AS (
        SELECT DISTINCT lag(meter) OVER place AS old_meter_id, meter AS new_meter_id, fitted_on AS exchange_date
        FROM fitted WINDOW place AS (PARTITION BY installation ORDER BY fitted_on, meter)
        QUALIFY lag(fitted_on) OVER place < fitted_on
    )
    SELECT exchanges.*, bills_before, bills_after, rate_before, rate_after,
        if(rate_before > 0, rate_after / rate_before, NULL) AS rate_ratio
    FROM exchanges, {_build_billed_rate_sql("old_meter_id", "<=", "before")}, {_build_billed_rate_sql("new_meter_id", ">=", "after")}"""

BILLING_BASELINES = f"""
    SELECT meter_id, register, business_partner_number, connection_contract_number, next_read_date,
        sum(consumption_gl)::DECIMAL(18, 2) AS total_consumption,
        {_round_half_up("avg(consumption_gl)")} AS avg_consumption,
        {_round_half_up("stddev_pop(consumption_gl)")} AS std_dev_consumption,
        {_build_threshold_sql("consumption_gl")} AS high_usage_limit,
        min(meter_reading_time) AS start_date, max(meter_reading_time) AS end_date, {_SPAN_DAYS} AS total_days,
        {_round_half_up(f"sum(consumption_gl) / nullif({_SPAN_DAYS}, 0)")} AS per_day_consumption
    FROM ({_HIGH_USAGE_BILLS}) JOIN ({NEXT_READ_DATES}) USING (meter_reading_unit)
    WHERE meter_reading_time > TIMESTAMP '2022-10-31' GROUP BY ALL"""

PROJECTED_HIGH_USAGE = f"""
    WITH limits AS (
        SELECT {_ACCOUNT_METER_KEYS}, register, next_read_date, {_build_threshold_sql("consumption_gl")} AS usage_limit
        FROM ({_PROJECTION_BILLS}) JOIN ({NEXT_READ_DATES}) USING (meter_reading_unit)
        WHERE meter_reading_time > TIMESTAMP '2022-10-31' GROUP BY ALL
    ), highest AS (
        SELECT business_partner_number, connection_contract_number, meter_id,
            max(curr_read_consumption) AS curr_read_consumption,
            max(projected_consumption) AS projected_consumption, max(usage_limit) AS high_usage_limit
        FROM ({USAGE_PROJECTION}) JOIN limits USING ({_ACCOUNT_METER_KEYS}) GROUP BY ALL
    )
    SELECT *, curr_read_consumption > high_usage_limit AND curr_read_consumption > 3000 AS already_over
    FROM highest WHERE projected_consumption > high_usage_limit AND projected_consumption > 3000"""

PROJECTION_COVERAGE = f"""
    WITH recent AS (
        SELECT * FROM billing_reads LEFT JOIN ({NEXT_READ_DATES}) USING (meter_reading_unit)
        WHERE meter_reading_reason = '01' AND meter_reading_time > TIMESTAMP '2022-10-31'
    ), counted AS (
        SELECT {_ACCOUNT_METER_KEYS}, count(p.service_period_end) AS projection_rows
        FROM (SELECT DISTINCT {_ACCOUNT_METER_KEYS} FROM ({_PROJECTED_METERS})) LEFT JOIN ({USAGE_PROJECTION}) p USING ({_ACCOUNT_METER_KEYS})
        WHERE meter_id || business_partner_number || connection_contract_number IS NOT NULL GROUP BY ALL
    )
    SELECT {_ACCOUNT_METER_KEYS},
        CASE WHEN projection_rows > 0 THEN 'projected'
            WHEN NOT EXISTS (FROM recent r WHERE r.meter_id = m.meter_id) THEN 'no_recent_bill'
            WHEN NOT EXISTS (FROM recent r WHERE r.meter_id = m.meter_id AND next_read_date IS NOT NULL)
                THEN 'no_next_read'
            WHEN NOT EXISTS (
                FROM connection_contracts c WHERE c.business_partner_number = m.business_partner_number
                    AND c.connection_contract_number = m.connection_contract_number
            ) THEN 'no_premise'
            ELSE 'no_usage' END AS status,
        projection_rows
    FROM counted m"""

PROJECTION_BACKTEST = f"""
    SELECT business_partner_number, premise_id, connection_contract_number, meter_id, service_period_end,
        projected_consumption, meter_reading_time AS billed_at, amount AS billed,
        (projected_consumption - amount)::DECIMAL(18, 2) AS projection_error
    FROM ({_build_projection_sql("2023-12-31", "2022-09-30", known_until="2023-12-31")})
    LEFT JOIN (
        SELECT * FROM ({NET_BILLS}) WHERE register = '001' AND meter_reading_time > TIMESTAMP '2023-12-31'
        QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY meter_reading_time) = 1
    ) USING (meter_id)"""

HIGH_USAGE_HISTORY = f"""
    WITH bills AS ({NET_BILLS}), judged AS (
        SELECT b.meter_id, b.register, b.meter_reading_time, b.amount AS consumption,
            count(h.amount) AS prior_bills, {_build_threshold_sql("h.amount")} AS high_usage_limit
        FROM bills b LEFT JOIN bills h ON h.meter_id = b.meter_id AND h.register = b.register
            AND h.meter_reading_time < b.meter_reading_time
            AND h.meter_reading_time > b.meter_reading_time - INTERVAL 15 MONTHS
        GROUP BY ALL
    )
    SELECT *, coalesce(consumption > high_usage_limit AND consumption > 3000, false) AS is_high FROM judged"""

_LIST_THRESHOLD_EXPR = _round_half_up(
    "list_avg(amounts) + 2.5 * list_stddev_pop(amounts)"
)

CLIPPED_BASELINES = f"""
    WITH RECURSIVE passes AS (
        SELECT meter_id, register, 0 AS pass, list(amount) AS amounts FROM ({NET_BILLS})
        WHERE meter_reading_time > TIMESTAMP '2022-10-31' GROUP BY ALL
        UNION ALL
        SELECT meter_id, register, pass + 1, [amount FOR amount IN amounts IF amount <= usage_limit]
        FROM (SELECT *, {_LIST_THRESHOLD_EXPR} AS usage_limit FROM passes) WHERE list_max(amounts) > usage_limit
    )
    SELECT meter_id, register, max(pass) AS rounds, min(len(amounts)) AS bills_kept,
        max(len(amounts)) - min(len(amounts)) AS bills_removed,
        arg_min({_LIST_THRESHOLD_EXPR}, pass) AS first_limit, arg_max({_LIST_THRESHOLD_EXPR}, pass) AS final_limit
    FROM passes GROUP BY ALL"""

MISSED_BILLING_READS = """
    WITH reads AS (
        SELECT * FROM billing_reads WHERE meter_reading_reason = '01' AND meter_reading_time IS NOT NULL
            AND meter_id IN (SELECT meter_id FROM meters WHERE isactive = 'Yes')
    ), routes AS (
        SELECT meter_id, meter_reading_unit FROM reads WHERE meter_reading_unit IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY meter_id ORDER BY meter_reading_time DESC, meter_reading_unit DESC
        ) = 1
    )
    SELECT meter_id, scheduledmeterreadingdate AS scheduled_date, routes.meter_reading_unit,
        max(meter_reading_time) FILTER (meter_reading_time < scheduledmeterreadingdate) AS previous_read_time
    FROM routes JOIN reads USING (meter_id) JOIN read_schedule ON meterreadingunit = routes.meter_reading_unit
    WHERE scheduledmeterreadingdate < DATE '2024-01-28'
    GROUP BY 1, 2, 3
    HAVING scheduledmeterreadingdate > min(meter_reading_time)::DATE
        AND min(abs(meter_reading_time::DATE - scheduledmeterreadingdate)) > 3"""

BILLED_VERSUS_METERED = f"""
    WITH periods AS (
        SELECT meter_id, meter_reading_time AS period_end, amount AS billed,
            lag(meter_reading_time) OVER (PARTITION BY meter_id ORDER BY meter_reading_time) AS period_start
        FROM ({NET_BILLS}) WHERE register = '001'
    ), counters AS (
        SELECT feed, meter_id, period_end AS moment, arg_max(reading_value, reading_datetime) AS counter
        FROM periods JOIN ({DEDUPLICATED_READINGS}) USING (meter_id)
        WHERE reading_datetime <= period_end AND reading_datetime > period_end - INTERVAL 24 HOURS GROUP BY ALL
    )
    SELECT s.feed, p.meter_id, period_start, period_end, billed,
        (e.counter - s.counter)::DECIMAL(28, 8) AS metered, (billed - metered)::DECIMAL(28, 8) AS difference
    FROM periods p JOIN counters s ON s.meter_id = p.meter_id AND s.moment = period_start
    JOIN counters e ON e.meter_id = p.meter_id AND e.moment = period_end AND e.feed = s.feed"""
