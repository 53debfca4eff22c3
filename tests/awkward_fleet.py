"""Random input tables sampled from small sets of values, so that edge cases often coincide.

All rows are synthetic test data. The malformed payloads and CSV lines are intentional.
"""

import json
from datetime import datetime, timedelta
from random import Random

from sunledger.schemas import (
    IDENTITY_COLUMNS,
    MEASURES,
    POLLED_MEASURES,
    POLLED_TEXT_COLUMNS,
    STATE_COLUMNS,
)
from tests.helpers import at

_SENSOR_IDS = [1, 1, 1, 2, 3, 4, 99]
_PLAN_IDS = [1, 1, 1, 1, 2, 3, 4, 5, 77]
_SUBMITTED_SERIALS = [None, "", "ü" * 50, "ü" * 51, *"ABCDEFGHIJKLMNOPQR"]
_RATINGS = [
    (1, 4e3, 1e3),
    (2, 5, 0),
    (3, 2e3, 1e3),
    (4, 0, 500),
    (6, 1e3, None),
    (99, 1e3, 1e3),
]
_ENERGY_COUNTER_VALUES = [
    None,
    -0.5,
    0.0,
    100.0,
    100.0,
    100.000001,
    101.0,
    102.0,
    102.25,
    110.07,
    1e9,
]

# Boundary timestamps for time-based rules, and offsets from them that hit duration thresholds.
_ANCHOR_TIMESTAMPS = [
    at(text)
    for text in (
        "1970-01-01",
        "2023-01-08",
        "2023-01-10T12:00",
        "2023-01-11",
        "2023-01-17",
        "2023-01-18",
        "2023-01-20",
        "2023-01-20T09:00",
        "2023-01-20T11:45",
        "2023-01-20T12:00",
        "2023-01-20T12:00",
        "2031-03-30T01:00",
    )
]
_OFFSETS_MS = [
    0,
    0,
    1,
    5_000,
    59_999,
    60_000,
    60_001,
    300_000,
    600_000,
    1_800_000,
    3_600_000,
]
_DELAYS_MS = [
    -1,
    0,
    0,
    500,
    60_000,
    600_000,
    900_000,
    2_400_000,
    10_800_000,
    10_800_001,
]
_DELAYS_MS += [259_200_000, 259_200_001]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "sensors": [
            {"id": id, **_generate_identity(rng, nullable=True)} for id in range(1, 8)
        ],
        "sensor_submissions": [
            {
                "submission_id": id,
                "sensor_id": rng.choice([None, 1, *range(10, 22)]),
                **_generate_identity(rng, nullable=True),
                "serial_num": rng.choice(_SUBMITTED_SERIALS),
            }
            for id in _ids(rng, 30)
        ],
        "tariff_plans": [
            {"id": id, "payment": payment}
            for id, payment in enumerate([0.25, 0.125, 0.125, None, 0.0, 0.5], start=1)
        ],
        "tariff_edits": [
            {
                "edit_id": id,
                "edited_at": rng.choice(_ANCHOR_TIMESTAMPS[1:3]),
                "plan_id": rng.choice([None, 1, 2, 4, 5, 77, 78]),
                "payment": rng.choice([None, 0.125, 0.25, 0.375]),
            }
            for id in _ids(rng, 16)
        ],
        "readings": _generate_readings(rng),
        "archive_days": _generate_archive(rng),
        "archive_csv_lines": _generate_csv_lines(rng),
        "polls": [_generate_poll(rng, id) for id in _ids(rng, 600)],
        "messages": [_generate_message(rng, id) for id in _ids(rng, 900)],
        "heartbeats": [
            {
                "sensor_id": rng.choice(_SENSOR_IDS),
                "time": _generate_timestamp(rng, _ANCHOR_TIMESTAMPS[6:10]),
            }
            for _ in range(200)
        ],
        "sensor_ratings": [
            {"sensor_id": id, "dc_rated": dc, "ac_rated": ac} for id, dc, ac in _RATINGS
        ],
        "plant_samples": [_generate_plant_sample(rng) for _ in range(1500)],
    }


def _ids(rng: Random, count: int) -> list[int]:
    return rng.sample(range(1, 10 * count), count)


def _generate_timestamp(
    rng: Random, anchors: list[datetime] = _ANCHOR_TIMESTAMPS
) -> datetime:
    offset_ms = rng.choice([-1, 1]) * rng.choice(_OFFSETS_MS)
    return rng.choice(anchors) + timedelta(milliseconds=offset_ms)


def _generate_identity(rng: Random, nullable: bool = False) -> dict:
    null_choices = [None] if nullable else []
    return {
        **dict.fromkeys(IDENTITY_COLUMNS, "x"),
        "serial_num": rng.choice(["A", "A", "A", "B", *null_choices]),
        "part_num": rng.choice(["p"] * 12 + ['q"\\\t/ü']),
        "inverter_type": rng.choice(["small"] * 5 + ["Small ", *null_choices]),
        "grid_standard": rng.choice(["north"] * 7 + null_choices),
    }


def _generate_readings(rng: Random) -> list[dict]:
    readings = []
    for _ in range(900):
        time = _generate_timestamp(rng)
        sensor_id = rng.choice(_SENSOR_IDS)
        reading = {
            **{
                name: rng.choice([None, 0.0, 1.005, 2.5, 2.5, -0.004])
                for name in MEASURES
            },
            "time": time,
            "sensor_id": sensor_id,
            "plan_id": rng.choice(_PLAN_IDS) if sensor_id < 3 else 1,
            "total_energy": rng.choice(_ENERGY_COUNTER_VALUES),
            "grid_power": rng.choice(
                [None, -5.0, 0.0, 499.5, 500.0, 1999.5, 2000.0, 65535.0]
            ),
            "power_p1": rng.choice([None, -8.0, 0.0, 125.0, 250.0, 1000.0]),
            "power_p2": rng.choice([None, 0.0, 0.0, 125.0, 700.0]),
            "grid_voltage": rng.choice(
                [None, 200.0, 207.0, 230.0, 253.0, 254.0, 255.0, 260.0]
            ),
            "frequency": rng.choice(
                [None, 49.0, 49.25, 49.25, 49.25, 49.5, 50.5, 51.0]
            ),
            "stored_at": time + timedelta(milliseconds=rng.choice(_DELAYS_MS)),
        }
        if sensor_id == 4 and rng.random() < 0.85:
            reading |= {
                "total_energy": 100.0,
                "grid_power": 500.0,
                "grid_voltage": 254.0,
            }
        readings.append(reading)
    for reading in rng.sample(readings, 120):
        delay = timedelta(milliseconds=rng.choice(_DELAYS_MS))
        readings.append(reading | {"stored_at": reading["stored_at"] + delay})
    return readings


def _generate_plant_sample(rng: Random) -> dict:
    stored_at = _generate_timestamp(rng, _ANCHOR_TIMESTAMPS[4:9])
    clock_skew_ms = rng.choice(
        [0, 1000, 5000, 5001, -5001, *range(-70_000, -54_000, 1000)]
    )
    return {
        "sensor_id": rng.choice(_SENSOR_IDS),
        "time": stored_at + timedelta(milliseconds=clock_skew_ms),
        "grid_power": rng.choice(
            [None, 0.0, 500.0, 700.0, 900.0, 989.0, 990.0, 1100.0, 1101.0]
        ),
        "irradiance": rng.choice([None, 0.0, 400.0, 500.0, 1000.0]),
        "stored_at": stored_at,
    }


def _generate_archive(rng: Random) -> list[dict]:
    start_dates = [
        "2021-01-01",
        "2021-12-28",
        "2022-01-17",
        "2022-01-29",
        "2022-12-29",
        "2023-01-07",
    ]
    return [
        {
            "bucket_1d": at(start_date, days=day),
            "sensor_id": sensor_id,
            "plan_id": rng.choice(_PLAN_IDS),
            "energy_1d": rng.choice(
                [None, -3.0, 0.0, 0.0005, 0.1, 1.0, 2.0, 4.0, 4.0, 8.0]
            ),
            "total": rng.choice([None, 100.0, 100.1, 100.101, 101.0, 104.0]),
            "power_avg": rng.choice([None, 100.0, 250.0]),
            "power_max": rng.choice([None, 500.0, 800.0]),
        }
        for sensor_id in (1, 2, 3, 5, 6, 99)
        for start_date in start_dates
        for day in range(6)
        if rng.random() < 0.8
    ]


def _generate_csv_lines(rng: Random) -> list[dict]:
    days = [
        "2021-01-01T00:00:00Z",
        "2020-02-29T00:00:00Z",
        '"2019-06-03T00:00:00Z"',
    ] * 6
    days += ["2021-02-29T00:00:00Z", "2021-06-03T01:00:00Z", "2021-06-03", ""]
    ids = ["1", "2", '"3"'] * 8 + ["99", "-1", "", "1.0", " 1", "9223372036854775808"]
    numbers = ["1", "2.5", '"3.25"', "-1e2", "", '""'] * 12 + [
        '"1,5"',
        "NaN",
        "1e999",
        "2 ",
        "1d",
    ]
    lines = []
    for file_id in (3, 1, 2):
        lines.append(
            {"file_id": file_id, "line_no": 1, "line": "bucket_1d,sensor_id,plan_id"}
        )
        for line_no in range(2, 80):
            fields = [rng.choice(days), *rng.choices(ids, k=2)]
            fields += rng.choices(numbers, k=rng.choice([2, 2, 2, 4, 4, 4, 3, 5]))
            line = rng.choice([",".join(fields)] * 20 + [""]) + rng.choice(["", "\r"])
            lines.append({"file_id": file_id, "line_no": line_no, "line": line})
    return lines


def _generate_poll(rng: Random, poll_id: int) -> dict:
    poll = {
        "poll_id": poll_id,
        "sensor_id": rng.choice(_SENSOR_IDS),
        "time": _generate_timestamp(rng, _ANCHOR_TIMESTAMPS[4:10]),
        "connection_no": rng.choice([None, 1, 1, 1, 1, 1, 2]),
        "payment_kwh": rng.choice(
            ["0.25", "0.250", "2.5e-1", "0", "0.125", "0,25", ".25", "9"]
        ),
        "error_text": rng.choice(
            [None, None, "", "No Reply", " no reply : 7", "Überlast: x"]
        ),
        **dict.fromkeys(POLLED_TEXT_COLUMNS, "x"),
        "alarm_state": rng.choice(["none"] * 5 + ["None", ""]),
        "part_num": rng.choice(["p", 'q"\\\t/ü']),
        "serial_num": "",
        **{
            name: rng.choice([0.125, 2.675, -0.000004, 230.5, 1e7])
            for name in POLLED_MEASURES
        },
        "power_p1": rng.choice([0.0, 5.0, 100.0, 100.0]),
        "power_p2": rng.choice([0.0, -5.0, 100.0, 300.0]),
    }
    if rng.random() < (0.8 if poll["sensor_id"] == 2 else 0.15):
        poll[rng.choice(POLLED_MEASURES)] = rng.choice(
            [None, float("nan"), float("-inf")]
        )
    if rng.random() < 0.05:
        poll[rng.choice(POLLED_TEXT_COLUMNS)] = None
    return poll


def _generate_message(rng: Random, message_id: int) -> dict:
    kind = rng.choice(["live", "state", "status"])
    received_at = _generate_timestamp(rng)
    if kind == "status":
        payload = rng.choice(["online", "offline"] * 6 + ["Online", "offline ", None])
    else:
        values = {
            "time": round(received_at.timestamp() * 1000),
            **dict.fromkeys(MEASURES, rng.choice([1.5, 2.25])),
            "payment": rng.choice([0.25, 0.25, 0.25, 0.0, 0.125, 0.3]),
        }
        state = {
            **dict.fromkeys(STATE_COLUMNS, rng.choice(["run", "run", "run", "Run"])),
            "alarm_state": rng.choice(["none", "none", "hot"]),
        }
        payload = _serialize_with_random_corruption(
            rng, [values, _generate_identity(rng)] if kind == "live" else [state]
        )
    return {
        "message_id": message_id,
        "sensor_id": rng.choice([*_SENSOR_IDS, *_SENSOR_IDS, None]),
        "received_at": received_at,
        "topic": rng.choice(
            [f"pv/{kind}"] * 12 + [f"live/ü/{kind}", kind, f"pv/{kind}/raw"]
        ),
        "payload": payload,
    }


def _serialize_with_random_corruption(rng: Random, records: list[dict]) -> str | None:
    record = rng.choice(records)
    key = rng.choice(list(record))
    if rng.random() < 0.2:
        record[key] = rng.choice([None, 7, 7.5, "7", "x" * 51, True, [1], float("nan")])
    elif rng.random() < 0.1:
        value = record.pop(key)
        record[rng.choice([key, "extra"])] = value
    payload = json.dumps(
        records, separators=rng.choice([(",", ":")] * 5 + [(", ", ": ")])
    )
    malformed = [
        payload[:-9],
        f"{payload}]",
        f"{payload[:-1]},5]",
        payload[1:-1],
        "",
        None,
    ]
    return rng.choice([payload] * 25 + malformed)
