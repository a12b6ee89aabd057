"""DuckDB reference SQL for the seasonal fit and the model-independent parts of the other model queries."""

from meterworks.queries.billing_sql import NET_BILLS
from meterworks.queries.facts_sql import DAILY_FACTS
from meterworks.queries.leaks_sql import METERED_HOURS

_FITTED_COLUMNS = ", ".join(
    f"if(abs({column}) < 0.001, 0, {column}) AS {column}"
    for column in (
        "level",
        "amplitude",
        "residual_sd",
        "february_expected",
        "february_limit",
    )
)

SEASONAL_BASELINES = f"""
    WITH points AS (
        SELECT meter_id, register, amount::DOUBLE AS y, month(meter_reading_time) AS m,
            sin(2 * pi() * m / 12) AS s, cos(2 * pi() * m / 12) AS c
        FROM ({NET_BILLS})
    ), fits AS (
        SELECT meter_id, register, var_pop(s) * var_pop(c) - covar_pop(s, c) ** 2 AS determinant,
            (covar_pop(s, y) * var_pop(c) - covar_pop(c, y) * covar_pop(s, c)) / determinant AS a,
            (covar_pop(c, y) * var_pop(s) - covar_pop(s, y) * covar_pop(s, c)) / determinant AS b,
            avg(y) - a * avg(s) - b * avg(c) AS level
        FROM points GROUP BY 1, 2 HAVING count(DISTINCT m) >= 6
    ), results AS (
        SELECT meter_id, register, count(*) AS bills, level, sqrt(a * a + b * b) AS amplitude,
            sqrt(avg((y - level - a * s - b * c) ** 2)) AS residual_sd,
            level + a * sin(pi() / 3) + b * cos(pi() / 3) AS february_expected,
            february_expected + 2.5 * residual_sd AS february_limit
        FROM fits JOIN points USING (meter_id, register) GROUP BY meter_id, register, level, a, b
    )
    SELECT meter_id, register, bills, {_FITTED_COLUMNS} FROM results"""

FLAT_BILL_FORECAST = f"""
    SELECT meter_id, register, meter_reading_time, amount AS actual, avg(amount) OVER (
        PARTITION BY meter_id, register ORDER BY meter_reading_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS baseline
    FROM ({NET_BILLS}) QUALIFY baseline IS NOT NULL AND meter_reading_time >= TIMESTAMP '2023-10-01'"""

FLAT_USAGE_FORECAST = f"""
    WITH account_days AS (
        SELECT businesspartnernumber, contractaccount, reading_datetime::DATE AS reading_date,
            sum(consumption)::DECIMAL(28, 2) AS actual
        FROM ({DAILY_FACTS}) WHERE read_interval = 86400 AND consumption >= 0 GROUP BY ALL
    )
    SELECT *, avg(actual) FILTER (reading_date < DATE '2024-01-24') OVER account AS baseline
    FROM account_days WINDOW account AS (PARTITION BY businesspartnernumber, contractaccount)
    QUALIFY count(*) FILTER (reading_date < DATE '2024-01-24') OVER account >= 7
        AND reading_date BETWEEN DATE '2024-01-24' AND DATE '2024-01-30'"""

MEAN_DAILY_PROFILES = f"""
    SELECT feed, headend_meter_id, list(mean ORDER BY hour_of_day) AS means
    FROM (
        SELECT feed, headend_meter_id, hour(reading_datetime) AS hour_of_day,
            (sum(consumption) * 100)::DOUBLE / count(*) AS mean
        FROM ({METERED_HOURS}) WHERE consumption BETWEEN 0 AND 10000 GROUP BY ALL
    )
    GROUP BY ALL HAVING count(*) = 24 AND sum(mean) > 0"""
