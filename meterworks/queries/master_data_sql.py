"""DuckDB reference SQL for master data quality checks and occupancy-based consumption attribution."""

from meterworks.queries.facts_sql import (
    ALL_READINGS,
    HOURLY_FACTS,
    RUN_DATE,
    links,
    to_stored_number,
)
from meterworks.queries.readings_sql import READING_STEPS

_IS_IN_SERVICE = f"{RUN_DATE} BETWEEN devicevaliditystartdate AND devicevalidityenddate"


def _build_distinct_links_sql(date_expr: str) -> str:
    columns = "place, equipmentnumber, register, businesspartnernumber, contractaccount"
    return " UNION ".join(
        f"SELECT '{feed}' AS feed, {columns} FROM ({links(feed, date_expr)}) WHERE place IS NOT NULL"
        for feed in "ab"
    )


SERVICE_LINKS = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, TRY_CAST(place AS BIGINT) AS place_id, * EXCLUDE (place), count(*) > 1 AS link_repeated
    FROM ({links(feed)}) WHERE place_id::VARCHAR = place GROUP BY ALL"""
    for feed in "ab"
)

UNATTRIBUTED_READINGS = f"""
    WITH places AS (
        SELECT feed, place_id, feed || place_id AS tag, count(*) AS readings, min(reading_datetime) AS first_time,
            max(reading_datetime) AS last_time
        FROM ({ALL_READINGS}) GROUP BY ALL
    ), devices AS (SELECT * FROM installed_meters WHERE {_IS_IN_SERVICE})
    SELECT feed, place_id, CASE
            WHEN place_id IS NULL THEN 'no_place'
            WHEN tag IN (
                SELECT 'a' || functionallocation FROM locations UNION SELECT 'b' || utilitiespremise FROM installations
            ) IS NOT TRUE THEN 'unknown_place'
            WHEN feed = 'b' AND tag IN (
                SELECT 'b' || utilitiespremise FROM installations WHERE division != 'SW'
            ) IS NOT TRUE THEN 'excluded_division'
            WHEN tag IN (
                SELECT 'a' || devicelocation FROM devices
                UNION
                SELECT 'b' || utilitiespremise FROM installations JOIN devices ON installation = utilitiesinstallation
                WHERE division != 'SW' AND {RUN_DATE} BETWEEN registervaliditystartdate AND registervalidityenddate
            ) IS NOT TRUE THEN 'no_valid_device'
            ELSE 'no_valid_contract' END AS reason,
        readings, first_time, last_time
    FROM places WHERE tag IN (SELECT l.feed || l.place FROM ({_build_distinct_links_sql(RUN_DATE)}) l) IS NOT TRUE"""

DOUBLE_COUNTED_USAGE = f"""
    WITH readings AS (
        SELECT feed, headend_meter_id, reading_datetime, consumption, count(*) AS carriers,
            list([businesspartnernumber, contractaccount::VARCHAR]) AS holders
        FROM ({HOURLY_FACTS}) GROUP BY ALL HAVING carriers > 1
    )
    SELECT feed, headend_meter_id, count(*) AS readings, sum(carriers)::BIGINT AS fact_rows,
        len(list_distinct(flatten(list(holders)))) AS accounts,
        sum(consumption)::DECIMAL(28, 2) AS metered_consumption,
        sum(consumption * carriers)::DECIMAL(28, 2) AS stored_consumption
    FROM readings GROUP BY ALL"""

ATTRIBUTION_CHANGES = f"""
    WITH earlier AS ({_build_distinct_links_sql("DATE '2023-12-31'")}), later AS ({_build_distinct_links_sql(RUN_DATE)})
    SELECT *, 'removed' AS change FROM (FROM earlier EXCEPT FROM later)
    UNION ALL
    SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier)"""

OCCUPANCY_OVERLAPS = f"""
    WITH stays AS (
        SELECT *, greatest(devicevaliditystartdate, utilitiesmoveindate) AS first_day,
            least(devicevalidityenddate, utilitiesmoveoutdate) AS final_day
        FROM meter_contracts
        WHERE ltrim(equipmentnumber, '0') != '' AND devicevalidityenddate - devicevaliditystartdate IS NOT NULL
            AND utilitiesmoveoutdate - utilitiesmoveindate IS NOT NULL
    )
    SELECT DISTINCT equipmentnumber, register, a.contractaccount AS account_low, b.contractaccount AS account_high,
        greatest(a.first_day, b.first_day) AS overlap_start, least(a.final_day, b.final_day) AS overlap_end,
        {RUN_DATE} BETWEEN overlap_start AND overlap_end AS covers_run_date
    FROM stays a JOIN stays b USING (equipmentnumber, register)
    WHERE a.contractaccount < b.contractaccount AND overlap_start <= overlap_end"""

ACCOUNT_KEY_MISMATCHES = f"""
    WITH contracted AS (
        SELECT ltrim(equipmentnumber, '0') AS meter_id, businesspartnernumber AS partner,
            {to_stored_number("contractaccount")}::VARCHAR AS account
        FROM meter_contracts
        WHERE equipmentnumber IS NOT NULL AND {_IS_IN_SERVICE}
            AND {RUN_DATE} BETWEEN utilitiesmoveindate AND utilitiesmoveoutdate
    ), billed AS (
        SELECT meter_id, business_partner_number, connection_contract_number FROM meters
        WHERE isactive = 'Yes' AND meter_id IS NOT NULL
    )
    SELECT *, 'contracts' AS found_in, meter_id IN (SELECT meter_id FROM billed) AS meter_on_other_side
    FROM (FROM contracted EXCEPT FROM billed)
    UNION ALL
    SELECT *, 'billing', meter_id IN (SELECT meter_id FROM contracted) FROM (FROM billed EXCEPT FROM contracted)"""

OCCUPANT_USAGE = f"""
    WITH assigned AS (
        SELECT * FROM ({READING_STEPS}) LEFT JOIN meter_contracts ON ltrim(equipmentnumber, '0') = meter_id
            AND reading_datetime::DATE BETWEEN devicevaliditystartdate AND devicevalidityenddate
            AND reading_datetime::DATE BETWEEN utilitiesmoveindate AND utilitiesmoveoutdate
        WHERE advance IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY feed, meter_id, reading_datetime
            ORDER BY utilitiesmoveindate DESC, contractaccount DESC NULLS LAST, businesspartnernumber DESC NULLS LAST
        ) = 1
    )
    SELECT feed, meter_id, businesspartnernumber, contractaccount, sum(advance)::DECIMAL(28, 8) AS consumption,
        count(*) AS readings, min(reading_datetime) AS first_time, max(reading_datetime) AS last_time
    FROM assigned GROUP BY ALL"""

VACANT_USAGE = f"""
    WITH vacant AS (
        SELECT feed, meter_id, reading_datetime, advance,
            max(utilitiesmoveoutdate) FILTER (utilitiesmoveoutdate < reading_datetime::DATE) AS vacant_since
        FROM ({READING_STEPS}) JOIN meter_contracts ON ltrim(equipmentnumber, '0') = meter_id
        WHERE advance > 0 AND utilitiesmoveindate IS NOT NULL AND utilitiesmoveoutdate IS NOT NULL
        GROUP BY 1, 2, 3, 4
        HAVING NOT bool_or(reading_datetime::DATE BETWEEN utilitiesmoveindate AND utilitiesmoveoutdate)
    )
    SELECT feed, meter_id, vacant_since, sum(advance)::DECIMAL(28, 8) AS consumption,
        count(DISTINCT reading_datetime::DATE)::INT AS days_with_use, max(reading_datetime) AS last_use
    FROM vacant WHERE vacant_since IS NOT NULL GROUP BY ALL"""

CUSTOMER_PREMISE_GROUPS = """
    WITH RECURSIVE tenancies AS (
        SELECT DISTINCT business_partner_number AS partner, premise_id FROM connection_contracts
        WHERE business_partner_number IS NOT NULL AND premise_id IS NOT NULL
    ), neighbours AS (
        SELECT DISTINCT a.partner, b.partner AS other FROM tenancies a JOIN tenancies b USING (premise_id)
    ), reach AS (
        SELECT partner, other FROM neighbours
        UNION
        SELECT r.partner, n.other FROM reach r JOIN neighbours n ON n.partner = r.other
    ), members AS (
        SELECT * FROM tenancies JOIN (SELECT partner, min(other) AS group_id FROM reach GROUP BY ALL) USING (partner)
    )
    SELECT DISTINCT premise_id, group_id, count(DISTINCT partner) OVER (PARTITION BY group_id) AS partners,
        count(DISTINCT premise_id) OVER (PARTITION BY group_id) AS premises
    FROM members"""
