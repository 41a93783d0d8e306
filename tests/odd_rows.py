"""Edge cases for every landing table. All data is synthetic, including the corrupt files and log lines."""

import json

from tests.feeds import (
    LOAD_HEADER,
    make_demand_payload,
    make_forecast,
    make_load_zip,
    make_load_payload,
    make_model_run,
    next_id,
    make_observation,
    make_reading,
    make_series,
    make_weather_payload,
    make_zip,
)
from tests.support import INF, NAN, at_hour

# The current time and last update time used by the queries, in hours since the start of 2026.
NOW = 2160
LAST_UPDATE = 1992

_SAWTOOTH = [900.0 + hour % 31 for hour in range(240)]
_DUPLICATE_READING = make_reading("twice", 5, 70.0)
_READINGS = [
    *(
        row
        for n in (1, 193, 194, 223, 224, 239, 240)
        for row in make_series(f"{n} hours", _SAWTOOTH[:n])
    ),
    *make_series("stuck", [1234.5] * 260, first_hour=1500),
    *make_series("zero", [0.0] * 250),
    *make_series("silent", [None, NAN, INF]),
    *make_series(
        "late start", [None, None, 5.0, None, 9000.0, None, None, -3.0, -INF, None]
    ),
    *make_series("late start ", [1.0, 2.0]),
    *make_series("", [1.0, 2.0]),
    make_reading("before 1970", -500_000.5, 1.0),
    make_reading("before 1970", -499_997, 2.0),
    _DUPLICATE_READING,
    _DUPLICATE_READING,
    # Pulls that arrive out of order and on different days revise, repeat, null out and restore a value.
    *(
        make_reading("revised", 7, value, pull_hour)
        for pull_hour, value in [(80, 2.0), (8, 1.0), (9, 1.0), (10, 3.0), (11, 2.0)]
    ),
    *(
        make_reading("revised", 7, value, pull_hour)
        for pull_hour, value in [(LAST_UPDATE, 1.0), (LAST_UPDATE, 4.0), (NOW, None)]
    ),
    make_reading("only null times", None, 1.0),
    make_reading(None, 3, 1.0),
    *(
        make_reading(f"{age} hours old", NOW - age, 1.0)
        for age in (-1, 2, 2.001, 6, 6.001)
    ),
]

_ALERT = make_forecast("edges", NOW - 1, 100.0, 200.0)
_FORECASTS = [
    # Relative errors of exactly 0.05 and 0.10, and forecasts on either side of the 48-hour boundary.
    make_forecast("edges", NOW - 48, 1000.0, 1050.0, 1050.0),
    make_forecast("edges", NOW - 49, 1000.0, 1100.0, 1100.0, peak=1),
    make_forecast("edges", NOW + 5, 1000.0, 900.0, 900.0, peak=2),
    make_forecast("edges", NOW - 3, 0.0, 10.0, 10.0, peak=None),
    make_forecast("edges", NOW - 2, -50.0, 10.0, 10.0),
    _ALERT,
    _ALERT,
    # The first row for this hour has no prediction. The second row from the same run must not be used as a fallback.
    make_forecast("first is void", 1, 5.0, NAN),
    make_forecast("first is void", 1, 5.0, 6.0),
    *(
        make_forecast("no targets", hour, target, 1.0, 1.0)
        for hour, target in enumerate([None, NAN, INF])
    ),
    *(
        make_forecast("cancels out", hour, target, 0.0, 0.0)
        for hour, target in enumerate([5.0, -5.0, 5.0, -5.0])
    ),
    make_forecast("newest is empty", 1, 5.0, 6.0, run=10),
    *(
        make_forecast("reissued", 1, 2000.0, 2000.0 + run % 7, 2003.0, run=run)
        for run in range(1940, 2010, 3)
    ),
]

_IMPORTANCES = [
    ("b", 1.0),
    ("a", 1.0),
    ("B", 1.0),
    ("a", 1.0),
    (None, 9.0),
    ("n", NAN),
    None,
    ("y", 0.0),
    ("x", -0.0),
]
_RUNS = [
    make_model_run("edges", importances=_IMPORTANCES),
    *(
        make_model_run(region)
        for region in (
            "first is void",
            "no targets",
            "cancels out",
            'a "quoted" Ñame\\',
        )
    ),
    *(
        make_model_run("newest is empty", run=run, importances=[])
        for run in (10, 20.000000001)
    ),
    make_model_run("next hour only", horizon=1),
]

_EDGE_CASE_NAMES = ("date", "date_", "station_id", "hour", "region", "a`b.c", "", "É")
_OBSERVATIONS = [
    ("on the hour", at_hour(5), "Temperature", 40.0),
    ("on the hour", at_hour(5), "TEMPERATURE", 44.0),
    ("on the hour", at_hour(9), "temperature", 50.0),
    ("on the hour", at_hour(-1), "humidity", 10.0),
    ("on the hour", at_hour(7.5), "wind_speed", 3.0),
    ("on the hour", at_hour(6), " temperature", 1.0),
    *(("on the hour", at_hour(6), name, 2.0) for name in _EDGE_CASE_NAMES),
    ("on the hour", None, "temperature", 1.0),
    ("on the hour", at_hour(6), None, 1.0),
    ("never a value", at_hour(6), "fog", NAN),
]

_AREAS = [
    ("240 hours", "on the hour", "Australia/Lord_Howe", [None, 3, 3]),
    ("194 hours", "on the hour", "europe/berlin", []),
    ("stuck", "never a value", "America/New_York", None),
    ("zero", None, "+02:00", [0]),
]

_ARCHIVE = make_load_zip([(1, "damaged", 1.0)])
_LOAD_BODIES = [
    None,
    b"",
    b"PK\x03\x04 and then nothing that a ZIP has",
    _ARCHIVE[:-30],
    _ARCHIVE[:40] + bytes(8) + _ARCHIVE[48:],
    make_zip({}),
    make_zip({"load.csv.txt": LOAD_HEADER}),
    make_zip({"empty.csv": ""}),
    make_zip(
        {"latin.csv": f"{LOAD_HEADER}\n2026-01-01T01:00:00,R\xedo,1".encode("latin-1")}
    ),
    make_zip({"header only.csv": LOAD_HEADER}),
    make_zip({"lower.csv": LOAD_HEADER.lower()}),
    make_zip(
        {
            "no such day.csv": f"{LOAD_HEADER}\n2026-01-01T01:00:00,A,1\n2026-02-30T01:00:00,A,"
        }
    ),
    make_zip(
        {
            "z.CsV": "MW,INTERVALSTARTTIME_GMT\n7,2026-01-02T03:00+05:30",
            "a.csv": "ignored",
        }
    ),
    make_zip(
        {
            "rough.csv": f'\ufeff{LOAD_HEADER}\r\n\r\n2026-01-01T01:00:00Z,"two\r\nlines, ""quoted""", 1e3 \r\n'
            ",A,1\r\n2026-01-01T02:00:00Z,A\r\n2026-01-01T03:00:00Z,,.5,extra\r\n2026-01-01T04:00:00Z,A,1e999"
        }
    ),
    make_load_zip(
        [
            (hour, "window edges", load)
            for load, hour in enumerate([-1, 0, 0, NOW - 1, NOW])
        ]
    ),
]

_DEMAND_BODIES = [
    "",
    "[]",
    '{"response": {"data": []}} and more',
    "{'response': {}}",
    '{"response": "closed"}',
    [
        {"period": "2026-01-01T01", "value": None, "demand": 5},
        {"period": "2026-01-01T02", "demand": 6},
    ],
    [
        {"timestamp": "2026-01-01T01:00:00-02:00", "demand": 1.5e3},
        {"timestamp": "soon", "demand": 1},
        None,
        7,
    ],
    [
        {"period": "2026-01-01T01", "value": " +7. "},
        {"period": "2026-01-01T02", "value": True, "region": "R"},
    ],
    [{"Period": "2026-01-01T01", "value": 1}],
]

_WEATHER_BODIES = [
    "null",
    '{"results": null}',
    [make_observation(1, "T", 1), {"date": "", "datatype": "T", "value": 1}],
    [
        make_observation(1, "Date", "2.5"),
        make_observation(1, "T", 1),
        make_observation(1, "t", 2),
        make_observation(1, None, 1),
        {},
    ],
    [make_observation(1, "T", 6), make_observation(2, "T", "trace")],
]

_SNAPSHOTS = [
    (
        "load",
        '\ufeff"load_mw",region,,region,timestamp_utc\r\n1,"a,\nb",x,c,2026-01-01 01:00:00\r\n\r\n12d\r\n',
    ),
    (
        "load",
        "timestamp_utc,region,load_mw,Region,record_no,hour,date\nnever,r,1,R,x,1.5,2026-02-30",
    ),
    ("load", "\n\n"),
    ("LOAD", "timestamp_utc\n2026-01-01T01:00:00"),
    ("../odd feed", "timestamp_utc,run_ts_utc,lag_,x_mw_y,_error"),
]

_RUN = {
    "job_name": "odd",
    "status": "Success",
    "run_ts_utc": "2026-01-01T23:30:00-01:00",
}
_AUDIT_LINES = [
    json.dumps(_RUN),
    json.dumps(_RUN),
    json.dumps(_RUN) + json.dumps(_RUN),
    json.dumps([_RUN]),
    json.dumps({**_RUN, "status": 0}),
    json.dumps({**_RUN, "status": "success\n"}),
    json.dumps({**_RUN, "run_ts_utc": 2026}),
    json.dumps({**_RUN, "detail": "text"}),
    json.dumps(
        {**_RUN, "detail": {"region": 7, "warnings": "one", "load_schema_hash": "a"}}
    ),
    *(
        json.dumps(
            {
                **_RUN,
                "detail": {
                    "region": "odd",
                    "warnings": [None, {}],
                    "load_schema_hash": value,
                },
            }
        )
        for value in ("a", "b", 5, "b", "a")
    ),
]

EDGE_CASE_ROWS = {
    "load_readings": _READINGS,
    "demand_readings": [
        *make_series("late start", [1.0, 2.0, 3.0]),
        *make_series("5% missing", [None] + [1.0] * 19),
    ],
    "weather_observations": _OBSERVATIONS,
    "grid_areas": _AREAS,
    "forecast_log": _FORECASTS,
    "model_runs": _RUNS,
    "load_payloads": [make_load_payload(body) for body in _LOAD_BODIES],
    "demand_payloads": [make_demand_payload(body) for body in _DEMAND_BODIES],
    "weather_payloads": [make_weather_payload(body) for body in _WEATHER_BODIES],
    "csv_snapshots": [(next_id(), at_hour(0), feed, body) for feed, body in _SNAPSHOTS],
    "backfill_requests": [
        (next_id(), at_hour(hour), region, lookback_hours, chunk_days)
        for hour, region, lookback_hours, chunk_days in [
            (100.99, "240 hours", 49, 1),
            (100, "240 hours", 48, 2**31 - 1),
            (8, "late start", 5, None),
            (-499_990, "before 1970", 30, 1),
        ]
    ],
    "audit_lines": [(next_id(), line) for line in _AUDIT_LINES],
}
