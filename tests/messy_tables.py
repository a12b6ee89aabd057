"""Synthetic tables for a small water utility, with many ties, duplicates, nulls and edge-case timestamps."""

import json
import random
from datetime import date, datetime, timedelta

from tests.tables import (
    DISTANT_PAST,
    OPEN_END_DATE,
    RUN_TIME,
    Tables,
    bill_row,
    household,
    january,
    merge_tables,
    reading_a,
    reading_b,
    schedule_rows,
)

_METERS = range(11, 51)
_EDGE_TIMES = (
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1970, 1, 1),
    datetime(2018, 7, 19),
    datetime(2022, 11, 30, 22),
    datetime(2022, 11, 30, 23),
    datetime(2022, 12, 1),
    datetime(2023, 3, 12, 1, 30),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 12, 3, 30),
    datetime(2023, 11, 29, 23),
    datetime(2023, 11, 30),
    datetime(2023, 11, 30, 23),
)
_EDGE_DAYS = (
    DISTANT_PAST,
    date(2023, 12, 31),
    date(2024, 1, 20),
    date(2024, 1, 30),
    date(2024, 1, 31),
    OPEN_END_DATE,
)


def _reading_times(rng: random.Random, step_hours: int) -> list[datetime]:
    """Return daily timestamps from as early as December, then one every ``step_hours`` up to just past the run time."""
    daily = [january(day, 23) for day in range(rng.randint(-28, 10), 26)]
    recent = [
        january(27, hour) for hour in range(0, rng.choice([40, 99, 99, 99]), step_hours)
    ]
    jitters = [timedelta(0)] * 60 + [
        timedelta(microseconds=1),
        timedelta(seconds=0.9),
        timedelta(seconds=-1),
    ]
    sampled_times = [
        time + rng.choice(jitters) for time in daily + recent if rng.random() > 0.015
    ]
    return [*(_EDGE_TIMES if rng.random() < 0.3 else ()), *sampled_times]


def _readings(rng: random.Random) -> Tables:
    feed_a, feed_b = [], []
    for number in _METERS:
        meter_id = rng.choice([str(number)] * 14 + ["00000000"] * 3 + ["11", None, " "])
        feed_a_fields = {
            "timezone": rng.choice(["PST", "EST", "utc ", "CET", None]),
            "unit_of_measure": rng.choice(["GAL", " gal", "CF", "", None]),
        }
        increments = rng.choice(
            [[0, 0, 5, 31.125], [5.01, 7.005, 900], [5.01, 6, 400], [0] * 25 + [1]]
        )
        value = 1000.0
        for time in _reading_times(rng, rng.choice([1, 1, 1, 6, 24])):
            value = (
                round(value + rng.choice(increments), 3)
                if rng.random() > 0.004
                else 3.0
            )
            reported_value = rng.choice(
                [value] * 150 + [value - 2, value // 3, -1, 99999999, None]
            )
            for duplicate_index in range(rng.choice([1] * 25 + [2, 3])):
                delay = timedelta(hours=rng.choice([0] * 12 + [48, 49, 200]))
                common_fields = {"meter_id": meter_id, "ingest_watermark": time + delay}
                reported_value = (
                    value + 1
                    if duplicate_index and rng.random() < 0.4
                    else reported_value
                )
                if number % 2 or number % 10 == 0:
                    feed_a.append(
                        reading_a(
                            number,
                            time,
                            reported_value,
                            **common_fields,
                            **feed_a_fields,
                        )
                    )
                if number % 2 == 0 and rng.random() > 0.01:
                    feed_b.append(
                        reading_b(number, time, reported_value, **common_fields)
                    )
    return {"readings_a": feed_a, "readings_b": feed_b}


def _master_data(rng: random.Random) -> Tables:
    table_sets = [
        household(number, account=number - (number % 6 == 0)) for number in _METERS
    ]
    table_sets += [
        household(number, register="002") for number in rng.sample(_METERS, 8)
    ]
    for number in rng.sample(_METERS, 12):
        extra_household = household(number, account=rng.choice(_METERS))
        move_in, move_out = sorted(rng.choices(_EDGE_DAYS, k=2))
        extra_household["meter_contracts"][0].update(
            utilitiesmoveindate=move_in, utilitiesmoveoutdate=move_out
        )
        table_sets.append(
            {
                name: extra_household[name]
                for name in ("meter_contracts", "meters", "connection_contracts")
            }
        )
    tables = merge_tables(*table_sets)
    edge_case_values = {
        ("locations", "functionallocation"): ["012", "", "X"],
        ("installations", "division"): ["SW", "SW", "sw", "SW "],
        ("installed_meters", "registervalidityenddate"): _EDGE_DAYS[1:5],
        ("installed_meters", "devicevaliditystartdate"): _EDGE_DAYS[2:],
        ("meter_contracts", "utilitiesmoveoutdate"): _EDGE_DAYS[1:5],
        ("meter_contracts", "contractaccount"): ["PENDING", "", " 12"],
        ("meter_contracts", "regionalstructuregrouping"): ["WV01"] * 8,
        ("meter_contracts", "equipmentnumber"): ["000", "000"],
        ("meters", "isactive"): ["No", "yes", "Yes "],
        ("meters", "end_point_type_1"): ["10", "30"],
    }
    for (table, column), values in edge_case_values.items():
        for value in values:
            rng.choice(tables[table])[column] = value
    return tables


def _billing_tables(rng: random.Random) -> Tables:
    months = [
        datetime(2022 + index // 12, index % 12 + 1, 12) for index in range(1, 27)
    ]
    bills = []
    for number in _METERS:
        route = rng.choice(["R1"] * 4 + ["R2", "R2", "R3"])
        for month in months[
            rng.choice([0, 0, 0, 12, 22, 23]) : rng.choice([24] * 9 + [6])
        ]:
            time = month + timedelta(
                hours=rng.choice([0] * 8 + [2.5, 23, 72, 96, 19 * 24])
            )
            gallons = rng.choice(
                [1000, 1000, 1000.01, 1200.5, 1500, 1700, 900, 950, 2500, 30000]
            )
            variants = [{}] + rng.choice(
                [[]] * 12
                + [[{}], [{"consumption_gl": -gallons}], [{"installation": "9"}]]
            )
            variants += [{"register": "002"}] if number % 3 == 0 else []
            reason = rng.choice(["01"] * 25 + ["02", "01 "])
            row = bill_row(
                number,
                time,
                gallons,
                meter_reading_unit=route,
                meter_reading_reason=reason,
            )
            bills += [row | overrides for overrides in variants]
    days = [month.date() for month in months]
    schedule = (
        schedule_rows("R1", *days)
        + schedule_rows("R2", *days, RUN_TIME.date())
        + schedule_rows("R3", *days[:5])
    )
    return {
        "billing_reads": bills,
        "read_schedule": schedule + schedule_rows(None, OPEN_END_DATE),
    }


def _audit_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(200):
        number = rng.choice(_METERS[:8])
        event_type = rng.choice(["leak", "leak", "highusage", ""])
        sent_at = rng.choice(
            [
                "2024-01-05T10:00:00Z",
                "2023-03-12T02:30:00-05:30",
                "2024-01-05T10:00:00",
                "soon",
                None,
            ]
        )
        payload = json.dumps(
            {
                "businessPartnerNumber": f"P{number}",
                "alertDateTime": sent_at,
                "other": [1],
            }
        )
        rows.append(
            {
                "source_hostname": "sender",
                "event_type": event_type,
                "event_result": rng.choice(["queued", "", None, ' a,"b"\\\r\n\\"ü ']),
                "event_extra_info1": rng.choice(
                    ["OK", "OK", "Accepted", "ok", "Bad Gateway", None]
                ),
                "event_extra_info2": rng.choice(
                    [payload] * 6 + [payload[:-5], f"{payload} x", f"[{payload}]", "{}"]
                ),
                "event_extra_info3": f"https://alerts.example.invalid/{event_type}",
                "businesspartnernumber": rng.choice([f"P{number}"] * 9 + [None]),
                "contractaccount": str(number),
                "current_usage": rng.choice([float("nan"), 4000.5, None]),
                "high_usage_limit": rng.choice([float("nan"), 3100.0, 3500.25]),
                "created_at": january(rng.randint(1, 30), rng.choice([0, 5])),
            }
        )
    return rows


def _corrupt_rows(rng: random.Random, rows: list[dict], fraction: float) -> list[dict]:
    """Replace one value in some rows with null or another row's value, then add duplicate rows and shuffle."""
    for row in rng.sample(rows, int(len(rows) * fraction)):
        column = rng.choice(sorted(row))
        row[column] = rng.choice([None, rng.choice(rows)[column]])
    rows = rows + rng.sample(rows, int(len(rows) * fraction))
    rng.shuffle(rows)
    return rows


def _leak_scenarios() -> Tables:
    """Build uncorrupted leak cases: four that alert, one masked by an idle meter, and one at a vacant premise."""
    null_partner = household(62)
    vacated = household(68)
    null_partner["meter_contracts"][0]["businesspartnernumber"] = None
    vacated["meter_contracts"][0]["utilitiesmoveoutdate"] = date(2024, 1, 29)
    flow_rates = {61: 6, 62: 6, 63: 7, 67: 8, 64: 9, 65: 0, 68: 1}
    readings = [
        reading_b(n, january(29, hour), hour * rate)
        for n, rate in flow_rates.items()
        for hour in range(20, 50)
    ]
    households = [household(number) for number in (61, 63, 64, 67)] + [
        household(65, account=64)
    ]
    replacement_meters = [
        {
            "equipmentnumber": f"{number:018}",
            "installation": "77",
            "devicevaliditystartdate": january(day).date(),
        }
        for number, day in ((1, -900), (2, -150), (3, -150), (4, -20))
    ]
    return merge_tables(
        *households,
        null_partner,
        vacated,
        {"readings_b": readings, "installed_meters": replacement_meters},
    )


def generate_messy_tables(seed: int) -> Tables:
    rng = random.Random(seed)
    tables = {
        name: _corrupt_rows(rng, rows, 0.01) for name, rows in _readings(rng).items()
    }
    tables |= {
        name: _corrupt_rows(rng, rows, 0.08)
        for name, rows in sorted((_master_data(rng) | _billing_tables(rng)).items())
    }
    endpoint_types = [
        {"id": "20", "endpoint_group": "AMI"},
        {"id": "10", "endpoint_group": "ami"},
    ]
    return merge_tables(
        tables,
        _leak_scenarios(),
        {"endpoint_types": endpoint_types, "alerts_audit": _audit_rows(rng)},
    )
