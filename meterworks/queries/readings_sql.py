"""DuckDB reference SQL for the data quality and health queries on the raw feeds."""

from meterworks.queries.facts_sql import ALL_READINGS, to_epoch_seconds

READINGS_WITH_STATUS = f"""
    SELECT *, CASE
        WHEN meter_id IS NULL OR regexp_full_match(meter_id, '[ 0]*') THEN 'bad_meter'
        WHEN reading_datetime IS NULL OR reading_datetime <= TIMESTAMP '2018-07-19'
            OR reading_datetime > TIMESTAMP '2024-01-31' THEN 'bad_time'
        WHEN reading_value IS NULL OR reading_value < 0 OR reading_value >= 99999999 THEN 'bad_value'
        WHEN place_id IS NULL OR place_id = 0 THEN 'bad_place'
        ELSE 'valid' END AS status
    FROM ({ALL_READINGS})"""

READING_VALIDATION = f"""
    SELECT feed, ingest_watermark::DATE AS arrival_date, status, count(*) AS row_count
    FROM ({READINGS_WITH_STATUS}) GROUP BY ALL"""

DEDUPLICATED_READINGS = f"""
    SELECT feed, meter_id, reading_datetime, reading_value, place_id, ingest_watermark,
        count(*) OVER same AS copies, count(DISTINCT reading_value) OVER same > 1 AS conflicting
    FROM ({READINGS_WITH_STATUS}) WHERE status = 'valid'
    WINDOW same AS (PARTITION BY feed, meter_id, reading_datetime)
    QUALIFY row_number() OVER (
        same ORDER BY ingest_watermark DESC NULLS LAST, reading_value DESC, place_id DESC
    ) = 1"""

READING_STEPS = f"""
    SELECT *, lag(reading_datetime) OVER meter AS previous_time, lag(reading_value) OVER meter AS previous_value,
        (reading_value - previous_value)::DECIMAL(28, 8) AS advance,
        {to_epoch_seconds("reading_datetime")} - {to_epoch_seconds("previous_time")} AS elapsed
    FROM ({DEDUPLICATED_READINGS}) WINDOW meter AS (PARTITION BY feed, meter_id ORDER BY reading_datetime)"""

_USUAL_INTERVALS = """
    SELECT feed, meter_id, elapsed AS usual_seconds FROM steps WHERE elapsed > 0 GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY feed, meter_id ORDER BY count(*) DESC, elapsed) = 1"""

READING_GAPS = f"""
    WITH steps AS ({READING_STEPS})
    SELECT feed, meter_id, previous_time AS gap_start, reading_datetime AS gap_end, elapsed AS gap_seconds,
        usual_seconds, advance AS consumption
    FROM steps JOIN ({_USUAL_INTERVALS}) USING (feed, meter_id) WHERE elapsed > 1.5 * usual_seconds"""

METER_ROUTES = """
    SELECT meter_id, arg_max(meter_reading_unit, (meter_reading_time, meter_reading_unit)) AS meter_reading_unit
    FROM billing_reads WHERE meter_reading_reason = '01' AND meter_reading_time IS NOT NULL
        AND meter_reading_unit IS NOT NULL AND meter_id IN (SELECT meter_id FROM meters WHERE isactive = 'Yes')
    GROUP BY 1"""

ROUTE_OUTAGES = f"""
    WITH steps AS ({READING_STEPS}), heard AS (
        SELECT DISTINCT feed, meter_reading_unit, meter_id, date_trunc('hour', reading_datetime) AS clock_hour
        FROM steps JOIN ({_USUAL_INTERVALS}) USING (feed, meter_id) JOIN ({METER_ROUTES}) USING (meter_id)
        WHERE usual_seconds = 3600
    ), silent AS (
        SELECT feed, meter_reading_unit, meter_id,
            unnest(range(clock_hour + INTERVAL 1 HOUR, next_hour, INTERVAL 1 HOUR)) AS clock_hour
        FROM (SELECT *, lead(clock_hour) OVER (PARTITION BY feed, meter_id ORDER BY clock_hour) AS next_hour FROM heard)
        WHERE next_hour <= clock_hour + INTERVAL 168 HOURS
    ), down AS (
        SELECT *,
            clock_hour - to_hours(dense_rank() OVER (PARTITION BY feed, meter_reading_unit ORDER BY clock_hour)) AS run
        FROM (SELECT *, count(*) OVER (PARTITION BY feed, meter_reading_unit, clock_hour) AS absent FROM silent)
        LEFT JOIN (SELECT feed, meter_reading_unit, clock_hour, count(*) AS present FROM heard GROUP BY ALL)
            USING (feed, meter_reading_unit, clock_hour)
        WHERE absent >= 2 AND absent > coalesce(present, 0)
    )
    SELECT feed, meter_reading_unit, min(clock_hour) AS first_hour, max(clock_hour) AS last_hour,
        count(DISTINCT meter_id) AS meters_affected, count(*) AS missed_readings, max(absent) AS peak_missing
    FROM down GROUP BY 1, 2, run HAVING count(DISTINCT clock_hour) >= 3"""

COUNTER_RESETS = f"""
    WITH steps AS ({READING_STEPS}), drops AS (
        SELECT d.feed, d.meter_id, d.reading_datetime, d.reading_value, d.previous_value,
            min(later.reading_datetime) AS recovered_at
        FROM steps d LEFT JOIN steps later ON later.feed = d.feed AND later.meter_id = d.meter_id
            AND later.reading_datetime > d.reading_datetime
            AND later.reading_datetime <= d.reading_datetime + INTERVAL 48 HOURS
            AND later.reading_value >= d.previous_value
        WHERE d.advance < 0 GROUP BY ALL
    )
    SELECT *, CASE WHEN recovered_at IS NOT NULL THEN 'glitch' WHEN 2 * reading_value < previous_value THEN 'reset'
        ELSE 'backstep' END AS kind
    FROM drops"""

STALLED_METERS = f"""
    WITH runs AS (
        SELECT *, count(*) FILTER (advance != 0) OVER (meter ORDER BY reading_datetime) AS run,
            max(reading_datetime) OVER meter AS latest
        FROM ({READING_STEPS}) WINDOW meter AS (PARTITION BY feed, meter_id)
    )
    SELECT feed, meter_id, min(reading_datetime) AS stalled_from, max(reading_datetime) AS stalled_until,
        reading_value, count(*) AS readings, bool_or(reading_datetime = latest) AS ongoing
    FROM runs GROUP BY feed, meter_id, run, reading_value
    HAVING stalled_until >= stalled_from + INTERVAL 168 HOURS"""

HOURLY_INTERPOLATION = f"""
    WITH pairs AS (
        SELECT feed, meter_id, advance, elapsed, date_trunc('second', previous_time) AS since,
            date_trunc('second', reading_datetime) AS till
        FROM ({READING_STEPS}) WHERE advance >= 0 AND elapsed > 0 AND elapsed <= 72 * 3600
    ), shares AS (
        SELECT *, date_diff('second', greatest(since, hour_start), least(till, hour_start + INTERVAL 1 HOUR)) AS part
        FROM (SELECT *, unnest(range(date_trunc('hour', since), till, INTERVAL 1 HOUR)) AS hour_start FROM pairs)
    )
    SELECT feed, meter_id, hour_start, sum(advance::DOUBLE * part / elapsed) AS consumption,
        sum(part)::INT AS covered_seconds, NOT bool_or(since = hour_start AND elapsed = 3600) AS estimated
    FROM shares GROUP BY ALL"""

FEED_DISAGREEMENT = f"""
    WITH settled AS ({DEDUPLICATED_READINGS})
    SELECT meter_id, reading_datetime::DATE AS reading_date, count(a.feed || b.feed) AS shared_times,
        count(*) FILTER (b.feed IS NULL) AS only_a, count(*) FILTER (a.feed IS NULL) AS only_b,
        count(*) FILTER (a.reading_value != b.reading_value) AS differing_values,
        max(abs(a.reading_value - b.reading_value))::DECIMAL(28, 8) AS max_difference
    FROM (FROM settled WHERE feed = 'a') a
    FULL JOIN (FROM settled WHERE feed = 'b') b USING (meter_id, reading_datetime)
    GROUP BY 1, 2 HAVING count(a.feed) > 0 AND count(b.feed) > 0"""

SILENT_METERS = f"""
    WITH expected AS (
        SELECT meter_id, min(district) AS district FROM meters JOIN endpoint_types ON end_point_type_1 = id
        WHERE isactive = 'Yes' AND endpoint_group = 'AMI' AND meter_id IS NOT NULL GROUP BY ALL
    ), heard AS (
        SELECT meter_id, max(reading_datetime) AS last_heard FROM ({ALL_READINGS})
        WHERE reading_datetime <= TIMESTAMP '2024-01-31' AND reading_value IS NOT NULL GROUP BY ALL
    )
    SELECT *, (epoch_us(TIMESTAMP '2024-01-31') - epoch_us(last_heard)) // 3600000000 AS silent_hours
    FROM expected LEFT JOIN heard USING (meter_id) WHERE last_heard IS NULL OR last_heard <= TIMESTAMP '2024-01-29'"""

READ_COMPLETENESS = f"""
    WITH heard AS (
        SELECT feed, meter_id, reading_datetime::DATE AS reading_date,
            count(DISTINCT hour(reading_datetime)) AS hours_heard
        FROM ({DEDUPLICATED_READINGS}) WHERE reading_datetime < TIMESTAMP '2024-01-31' GROUP BY ALL
    ), expected AS (
        SELECT feed, meter_id, unnest(range(since, DATE '2024-01-31', INTERVAL 1 DAY))::DATE AS reading_date
        FROM (SELECT feed, meter_id, min(reading_date) AS since FROM heard GROUP BY ALL)
    )
    SELECT feed, reading_date, count(*) AS expected_meters, count(hours_heard) AS reporting_meters,
        count(*) FILTER (hours_heard = 24) AS complete_meters, count(hours_heard) / count(*) AS success_rate
    FROM expected LEFT JOIN heard USING (feed, meter_id, reading_date) GROUP BY ALL"""

EXACT_REPORTING_METER_COUNTS = f"""
    WITH heard AS (
        SELECT feed, meter_id, reading_datetime::DATE AS heard_on, count(*) AS readings FROM ({ALL_READINGS})
        WHERE meter_id IS NOT NULL AND reading_datetime IS NOT NULL GROUP BY ALL
    )
    SELECT feed, reading_date, sum(readings) FILTER (heard_on = reading_date)::BIGINT AS row_count,
        count(DISTINCT meter_id) FILTER (heard_on = reading_date) AS meters_1d,
        count(DISTINCT meter_id) FILTER (heard_on > reading_date - 7) AS meters_7d,
        count(DISTINCT meter_id) AS meters_30d
    FROM (SELECT DISTINCT feed, heard_on AS reading_date FROM heard) JOIN heard USING (feed)
    WHERE heard_on BETWEEN reading_date - 29 AND reading_date GROUP BY 1, 2"""

DOMINANT_METER_IDS = f"""
    SELECT feed, meter_id, count(*) AS estimated_rows, sum(count(*)) OVER (PARTITION BY feed)::BIGINT AS feed_rows
    FROM ({ALL_READINGS}) GROUP BY feed, meter_id QUALIFY estimated_rows * 100 > feed_rows"""
