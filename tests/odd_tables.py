"""Edge-case input tables. All data, including the malformed files, is synthetic."""

import json
import math
import random
from datetime import date, datetime

from tests.building import epoch_seconds, hour_at

# Hourly ranges spanning the boundaries of the valid period, the fixed training cutoff, and
# the DST transitions of both the local time zone and the test session's time zone.
PERIOD_STARTS = [
    datetime(2018, 12, 31, 20),
    datetime(2024, 3, 9, 20),
    datetime(2024, 3, 30, 20),
    datetime(2024, 10, 26, 20),
    datetime(2024, 12, 31, 12),
    datetime(2025, 6, 1, 0),
    datetime(2025, 12, 31, 6),
]
HOURS = [hour_at(offset, start) for start in PERIOD_STARTS for offset in range(22)]


def _maybe_edge_case(rng: random.Random, value, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.15 else value


def station_hours() -> list[tuple]:
    rng = random.Random(1)
    keys = [
        (station, time)
        for station in (1, 2, -3, 2**40)
        for time in HOURS
        if rng.random() < 0.9
    ]
    keys += rng.choices(keys, k=150) + [(1, HOURS[50])] * 300
    keys += [(None, HOURS[30]), (1, None), (None, None), (5, HOURS[40])]
    keys += [(1, datetime(1970, 1, 1, 1)), (6, datetime(2036, 2, 7, 7))]
    rng.shuffle(keys)
    return [
        (
            row_id * 7 - 100,
            rng.choice([202403, 202404, 202405]),
            *key,
            *[
                _maybe_edge_case(
                    rng, rng.randrange(400) / 12, None, math.nan, -1.0, 0.0, 60.0
                )
                for _ in range(4)
            ],
            _maybe_edge_case(rng, rng.randrange(1, 13), None, 0, -2, 10**6),
        )
        for row_id, key in enumerate(keys)
    ]


def status_reports() -> list[tuple]:
    rng = random.Random(2)
    rows = []
    for _ in range(1500):
        reported_at = epoch_seconds(rng.choice(HOURS).isoformat()) + rng.choice(
            [0, 1, 1800, 3599]
        )
        rows.append(
            (
                rng.choice([1, 1, 1, 2, 7, None]),
                _maybe_edge_case(
                    rng,
                    reported_at,
                    None,
                    0,
                    -5,
                    reported_at * 1000,
                    2**63 - 1,
                    -(2**63),
                ),
                *[
                    _maybe_edge_case(rng, rng.randrange(30), None, -1, 0, 2**31 - 1)
                    for _ in range(4)
                ],
                rng.choice(["IN_SERVICE", None]),
                _maybe_edge_case(
                    rng, reported_at + rng.choice([5, 3600, 3601]), None, -1, 2**63 - 1
                ),
                rng.choice([202403, 202404]),
            )
        )
    return rows + rows[:50]


def weather_hours() -> list[tuple]:
    rng = random.Random(3)
    times = [None, *rng.choices(HOURS, k=300)]
    rain = [
        0.0,
        0.0,
        0.05,
        0.1,
        0.5,
        1.0,
        2.0,
        5.0,
        100.0,
        101.0,
        -0.001,
        -1.0,
        None,
        math.nan,
    ]
    return [
        (
            1000 - index,
            time,
            rng.choice([-99.9, -10.0, 5.0, 17.3, 30.0, 45.0, 58.5, None, math.nan]),
            _maybe_edge_case(rng, float(rng.randrange(100)), None),
            rng.choice(rain),
            rng.choice([0.0, 19.9, 20.0, 25.0, None, math.nan]),
            1013.1,
        )
        for index, time in enumerate(times)
    ]


def forecast_log() -> list[tuple]:
    rng = random.Random(4)
    return [
        (
            forecast_id,
            rng.choice(["ridge", "boosted"]),
            rng.choice([1, 2, 99]),
            rng.choice(HOURS[-70:]),
            _maybe_edge_case(rng, rng.uniform(-2, 30), None, math.nan),
            hour_at(rng.randrange(2)),
        )
        for forecast_id in range(600)
    ]


HOLIDAY_DAYS = [
    (date(2024, 3, 31), "spain", "Día uno", "es"),
    (date(2024, 3, 31), "spain", "Día uno", "es"),
    (date(2024, 3, 31), " City ", "Zeta", "ca"),
    (date(2024, 3, 10), "school", "Escola", "ES"),
    (date(2024, 10, 27), "CATALUNYA|spain", None, None),
    (date(2024, 10, 26), None, None, "es"),
    (date(2025, 1, 1), "", "", "en"),
    (date(2025, 12, 31), "spain", "Última", "es"),
    (None, "spain", "Sin fecha", "es"),
]

SENSOR_SITES = [
    ("X2", "Port", "Quelmira", "Baix Quelmirès", 3),
    ("X2", "Port", "Quelmira", "Baix Quelmirès", 3),
    ("x4", "Hill", "QUELMIRA ", None, None),
    ("X8 ", "Park", "Quèlmira", "Alt", 40),
    ("D5", None, None, None, None),
]

_HEADER = "station_id,last_reported,bikes_available,docks_available,mechanical,ebike"
_DST_FALL_BACK_EPOCH = epoch_seconds("2024-10-27T00:30")

STATUS_FILES = [
    (
        "2024_10_status_1.csv",
        f"{_HEADER}\n1,{_DST_FALL_BACK_EPOCH},4,6,3,1\n1,{_DST_FALL_BACK_EPOCH},4,6,3,1\n\n"
        f"1,{_DST_FALL_BACK_EPOCH + 3600},12.0,NA,7.5,-1\n"
        f"{_HEADER}\n1,{_DST_FALL_BACK_EPOCH},4\n1,{_DST_FALL_BACK_EPOCH},4,6,3,1,9\n,{_DST_FALL_BACK_EPOCH},4,6,3,1\n2,0,1,1,1,0\n"
        f"2,-1,1,1,1,0\n2,2147483647,,,,\n2,2147483648,1,1,1,0\n3,{_DST_FALL_BACK_EPOCH},{10**20},1,1,1",
    ),
    (
        "2024_10_status_2.csv",
        f'\ufeff\r\n"note","last_reported","station_id","bikes_available"\r\n'
        f'"a ""b"", c",{_DST_FALL_BACK_EPOCH},"7",5\r\n\r\n"",{_DST_FALL_BACK_EPOCH}.0,7,"8.0"\r\n'
        f'"cut, off,{_DST_FALL_BACK_EPOCH},7,1\r\n',
    ),
    ("undated.csv", f"last_reported,bikes_available\n{_DST_FALL_BACK_EPOCH},3\n"),
    ("2024_11_list.csv", "station_id,name\n1,One\n2,Two\n"),
    ("2024_11_header_only.csv", _HEADER),
    (
        "2024_11_upper_case.csv",
        f"{_HEADER.upper()}\n1,{_DST_FALL_BACK_EPOCH},4,6,3,1\n",
    ),
    ("2024_11_blank.csv", "\r\n\n"),
    (' empty, "quoted" ', ""),
]


def _feed_json(*stations, last_updated=1700000000) -> str:
    return json.dumps(
        {"last_updated": last_updated, "data": {"stations": list(stations)}}
    )


_STATUS = _feed_json(
    {
        "station_id": 7,
        "num_bikes_available": 25,
        "num_docks_available": 1,
        "last_reported": 0,
    },
    {"station_id": "7", "num_bikes_available": "many", "extra": {"a": [1]}},
    {"num_bikes_available": 2},
    None,
    {"station_id": 8, "num_bikes_available": 3, "num_docks_available": 2**40},
    {"station_id": 9, "num_bikes_available": [1], "num_docks_available": "4"},
)
_INFORMATION = _feed_json(
    {"station_id": "7", "name": " Old ", "lat": 41.0, "lon": 2, "capacity": 30},
    {"station_id": 7, "name": "Newer", "lat": "north", "capacity": 20},
    {"station_id": 8, "capacity": 0},
    {"name": "No id"},
)

FEED_SNAPSHOTS = [
    ("station_status_primary_20240310T023000Z.json", _STATUS),
    ("station_information_primary_20240310T023000Z.json", _INFORMATION),
    (
        "station_information_mirror_20240310T023000Z.json",
        _feed_json({"station_id": 7, "name": "Mirror"}),
    ),
    ("station_information_mirror_20240101T000000Z.json", _INFORMATION),
    (
        "station_status_my_mirror_20240102T000000Z.json",
        _feed_json({"station_id": 7}, last_updated="soon"),
    ),
    ("station_status_primary_20240103T000000Z.json", _STATUS[:-1]),
    ("station_status_primary_20240104T000000Z.json", _STATUS[:150]),
    ("station_status_primary_20240105T000000Z.json", _STATUS + " and more"),
    ("station_status_primary_20240106T000000Z.json", '{"message": "rebuilding"}'),
    ("station_status_primary_20240107T000000Z.json", _feed_json()),
    (
        "station_status_primary_20240108T000000Z.json",
        _feed_json(5, {"station_id": 7}, "x", [1]),
    ),
    ("station_status_primary_20240109T000000Z.json", '{"data": {"stations": "none"}}'),
    ("station_status_primary_20240230T000000Z.json", _STATUS),
    ("_meta_primary_20240310T023000Z.json", '{"errors": {}}'),
    ("_meta_mirror_20240101T000000Z.json", '{"errors": {"primary": "timed out"}}'),
    ("notes.txt", ""),
]

_ARCHIVE = json.dumps(
    {
        "hourly": {
            "time": [
                "2024-03-31T02:30",
                "2024-03-10T02:00",
                None,
                "n/a",
                "2023-02-29T00:00",
                "2024-03-31T02:00",
            ],
            "temperature_2m": [1, 2.5, None, 4, 5, 6, 7, 8],
            "relative_humidity_2m": [50, 60.5],
            "precipitation": None,
            "pressure_msl": [1000, "broken", {}, 1003],
            "cloud_cover": [1],
        }
    }
)

WEATHER_RESPONSES = [
    (1, "north", _ARCHIVE),
    (2, "south", '{"hourly": {"time": ["2024-03-31T02:00"], "temperature_2m": [20]}}'),
    (3, "north", _ARCHIVE[:-20]),
    (4, "north", '{"error": true}'),
    (5, "north", '{"hourly": {"temperature_2m": [1]}}'),
    (6, "north", '{"hourly": {"time": [], "temperature_2m": [1]}}'),
]

_TIME = "2024-03-10T02:30Z"
_READINGS = [
    *[
        {"data": _TIME, "valor": value, "estat": "V"}
        for value in (1.5, 1.5, "2.5", -3, "1e2")
    ],
    *[
        {"data": _TIME, "valor": value, "estat": "V"}
        for value in ("1,5", "NaN", "inf", "1d", "", None)
    ],
    *[
        {"data": time, "valor": 1, "estat": "V"}
        for time in ("2023-02-29T00:00Z", "2024-01-01T00:00", None)
    ],
    *[{"data": _TIME, "valor": 1, "estat": status} for status in ("v", "T", None)],
    {"data": "2024-01-01T00:00Z", "valor": 0, "estat": "V", "baseHoraria": "SH"},
]
_SENSOR_RESPONSE = json.dumps(
    [
        {"codi": 32, "lectures": _READINGS},
        {"codi": 33},
        {"codi": 36, "lectures": _READINGS},
        {"codi": 34, "lectures": _READINGS},
    ]
)

SENSOR_RESPONSES = [
    (1, "X2", 2024, _SENSOR_RESPONSE),
    (2, "X2", 2024, _SENSOR_RESPONSE),
    (3, "D5", 2024, _SENSOR_RESPONSE),
    (4, "X4", 2024, _SENSOR_RESPONSE[:-1]),
    (5, "X4", 2024, json.dumps({"codi": 32, "lectures": _READINGS})),
    (6, "X4", 2024, None),
    (7, "X4", 2024, ""),
    (8, "X8", 2024, json.dumps([7, {"codi": 30, "lectures": ["gap", *_READINGS]}])),
]

_CALENDAR = "\n".join(
    [
        "BEGIN:VCALENDAR",
        "DTSTART:19700101",
        "BEGIN:VEVENT\nDTSTART;VALUE=DATE:20240106",
        "SUMMARY;LANGUAGE=es:  Día: de\n\n  Re\n\tyes \nEND:VEVENT",
        "BEGIN:VEVENT\nDTSTART:20240101\nDTSTART:2024-01-02",
        "SUMMARY:First\nSUMMARY:Last\nEND:VEVENT",
        "BEGIN:VEVENT\nDTSTART:20240301T230000Z\nEND:VEVENT",
        "BEGIN:VEVENT\nDTSTART:20240401\nSUMMARY:Cut off",
        "BEGIN:VEVENT\nSUMMARY:No date\nEND:VEVENT",
        "BEGIN:VEVENT\nDTSTART:20240230\nSUMMARY:No such day\nEND:VEVENT",
        "BEGIN:VEVENT\nDTSTART:2024-05-01T10:00\nSUMMARY:Not exact\nEND:VEVENT",
        "BEGIN:VEVENT\nDTSTART: 20240601 \n"
        + r'SUMMARY:a\, "b"\; c\nd\\n\x'
        + "\nEND:VEVENT",
        "BEGIN:VEVENT\nDTSTART:20240701\nSUMMARY:Never ends",
    ]
)

CALENDAR_FILES = [
    ("feasts_es.ics", _CALENDAR.encode()),
    ("FEASTS_ES.ICS", _CALENDAR.replace("\n", "\r\n").encode("latin-1")),
    ("feasts_es_campus.ics.dat", _CALENDAR.replace("\n", "\r").encode()),
    ("feasts.ics", _CALENDAR.encode()),
    ("civics_en.txt", _CALENDAR.replace("2024", "2025").encode()),
    ("draft_fr.txt", _CALENDAR.replace("2024", "2026").encode()),
    ("blank_fr.ics", b""),
]


def all_tables() -> dict[str, list[tuple]]:
    return {
        "station_hours": station_hours(),
        "status_reports": status_reports(),
        "weather_hours": weather_hours(),
        "forecast_log": forecast_log(),
        "holiday_days": HOLIDAY_DAYS,
        "sensor_sites": SENSOR_SITES,
        "status_files": STATUS_FILES,
        "feed_snapshots": FEED_SNAPSHOTS,
        "weather_responses": WEATHER_RESPONSES,
        "sensor_responses": SENSOR_RESPONSES,
        "calendar_files": CALENDAR_FILES,
    }
