"""Example-based tests for device polls, messages and events."""

import json
from datetime import date, timedelta

from sunledger.defaults import NOW
from sunledger.operators import ingest, messages, polls, presence
from sunledger.operators.quality import validate_columns
from sunledger.operators.ranges import filter_time_range
from sunledger.schemas import (
    IDENTITY_COLUMNS,
    MEASURES,
    POLLED_MEASURES,
    POLLED_TEXT_COLUMNS,
    STATE_COLUMNS,
)
from tests.helpers import at, create_dataframe, rows, table

VALID_POLL = {
    "sensor_id": 1,
    "connection_no": 1,
    "payment_kwh": "0.30",
    **dict.fromkeys(POLLED_TEXT_COLUMNS, "x"),
    **dict.fromkeys(POLLED_MEASURES, 1.0),
}


def create_poll_log(spark, *poll_overrides):
    """Create one poll per dict of VALID_POLL overrides, with IDs from 1 and times 40 minutes apart."""
    return table(
        spark,
        "polls",
        (
            {
                **VALID_POLL,
                "poll_id": poll_id,
                "time": at("2023-01-20", minutes=40 * poll_id),
                **overrides,
            }
            for poll_id, overrides in enumerate(poll_overrides, 1)
        ),
    )


def create_status_log(spark, *statuses):
    records = (
        {
            "message_id": message_id,
            "sensor_id": 7,
            "received_at": time,
            "topic": "/status",
            "payload": status,
        }
        for message_id, (time, status) in enumerate(statuses, 1)
    )
    return messages.status_log(table(spark, "messages", records))


def test_poll_validation_reports_first_failed_column_and_does_not_clamp_efficiency(
    spark,
):
    power_values = [(100, 100, 190), (0, 0, 5), (5, -5, 1), (50, 50, 125), (-4, 0, 1)]
    polls_df = create_poll_log(
        spark,
        *(
            dict(zip(("power_p1", "power_p2", "grid_power"), values))
            for values in power_values
        ),
        {"frequency": float("nan"), "r_iso": None},
        {"firmware": None, "power_p1": -1.0},
    )
    actual = rows(
        polls.validate_polls(polls_df),
        "poll_id",
        "outcome",
        "failed_column",
        "efficiency",
    )
    assert [row[1:] for row in actual] == [
        ("good", None, 95),
        ("zero_dc", None, None),
        ("zero_dc", None, None),
        ("good", None, 125),
        ("good", None, -25),
        ("failed_read", "frequency", None),
        ("failed_read", "firmware", None),
    ]


def test_state_is_published_on_change_and_on_reconnect(spark):
    states = [("A", 1), ("A", 1), ("B", 1), ("B", 2), ("C", None), ("B", 2), ("A", 2)]
    polls_df = create_poll_log(
        spark,
        *({"ch2_state": state, "connection_no": conn_no} for state, conn_no in states),
    )
    actual = rows(
        polls.state_changes(polls.polled_states(polls_df)), "poll_id", "cause"
    )
    assert actual == [(1, "connect"), (3, "change"), (4, "connect"), (7, "change")]


def test_reports_only_first_five_consecutive_failures(spark):
    failed_poll = {"r_iso": None}
    polls_df = create_poll_log(
        spark, *[failed_poll] * 7, {"connection_no": None}, failed_poll, failed_poll
    )
    actual = rows(
        polls.first_failures(polls.poll_outcomes(polls_df)), "poll_id", "failure_no"
    )
    assert actual == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (9, 1), (10, 2)]


def test_first_poll_emits_three_messages_that_round_trip(spark):
    overrides = {
        "voltage_p1": 230.5,
        "current_p1": 1.234565,
        "frequency": 50,
        "part_num": 'a"\\',
    }
    messages_df = polls.build_poll_messages(
        create_poll_log(spark, overrides), prefix="barn/pv"
    )
    payloads = dict(rows(messages_df, "topic", "payload"))

    assert payloads["barn/pv/status"] == "online"
    live_payload = payloads["barn/pv/live"]
    expected_fragments = (
        '"voltage_p1":230.50,',
        '"current_p1":1.23457,',
        '"frequency":50.000,',
        ":0.30}",
    )
    for fragment in expected_fragments:
        assert fragment in live_payload
    assert [[*part] for part in json.loads(live_payload)] == [
        ["time", *MEASURES, "payment"],
        [*IDENTITY_COLUMNS],
    ]

    decoded = rows(
        messages.decode_live(messages_df), "time", "current_p1", "efficiency", "payment"
    )
    assert decoded == [(at("2023-01-20T00:40"), 1.23457, 50, 0.3)]
    assert rows(messages.extract_state_log(messages_df), *STATE_COLUMNS) == [("x",) * 5]
    reports_df = messages.extract_identity_reports(messages_df)
    assert rows(reports_df, "part_num", "mfg_date") == [('a"\\', "Year x Week x")]


def test_payment_must_match_exactly_one_plan(spark):
    polls_df = create_poll_log(
        spark,
        *({"payment_kwh": text} for text in ("3e-1", "0.2", "0.1", "0,3")),
        {"sensor_id": 5},
    )
    plans_df = create_dataframe(
        spark, "id BIGINT, payment DOUBLE", [(1, 0.3), (2, 0.2), (3, 0.2), (4, None)]
    )
    decoded_df = messages.decode_live(polls.build_poll_messages(polls_df))
    classified_df = ingest.classify_live(
        decoded_df, table(spark, "sensors", [{"id": 1}]), plans_df
    )
    assert rows(classified_df, "message_id", "outcome", "plan_id") == [
        (5, "accepted", 1),
        (9, "ambiguous_plan", None),
        (13, "unknown_plan", None),
        (17, "bad_payload", None),
        (21, "unknown_sensor", None),
    ]


def test_alerts_alternate_and_begin_with_offline(spark):
    statuses = ["online", "offline", "other", "offline", "online", "online"]
    status_df = create_status_log(
        spark, *((at("2023-01-09T07:05:00.900"), status) for status in statuses)
    )
    alerts_df = presence.with_alert_text(presence.availability_alerts(status_df))
    assert rows(alerts_df, "message_id", "alarm", "subject", "body", "priority") == [
        (
            2,
            1,
            "Inverter 7 is offline",
            "Offline event at 2023-01-09T07:05:00Z",
            "high",
        ),
        (5, 0, "Inverter 7 is online", "Online event at 2023-01-09T07:05:00Z", "high"),
    ]


def test_outage_reduces_availability_on_every_overlapping_day(spark):
    status_df = create_status_log(
        spark,
        (at("2023-01-01"), "offline"),
        (at("2023-01-08T06:00"), "online"),
        (at("2023-01-10T12:00"), "offline"),
    )
    availability_df = presence.daily_availability(
        status_df, date(2023, 1, 7), date(2023, 1, 11)
    )
    expected = [(0, 0), (0, 0.75), (0, 1), (1, 0.5), (0, 0)]
    assert [
        row[1:]
        for row in rows(availability_df, "utc_date", "n_outages", "availability")
    ] == expected


def test_heartbeat_at_keepalive_boundary_extends_session(spark):
    def time_at_offset(seconds):
        return NOW + timedelta(seconds=seconds)

    heartbeats = (
        {"sensor_id": 1, "time": time_at_offset(offset)}
        for offset in (0, 30, 30, 90, 150.001)
    )
    events_df = presence.presence_events(table(spark, "heartbeats", heartbeats))
    assert rows(
        filter_time_range(events_df, None, time_at_offset(210)), "time", "status"
    ) == [
        (time_at_offset(0), "online"),
        (time_at_offset(150), "offline"),
        (time_at_offset(150.001), "online"),
    ]


def test_lengths_are_counted_in_code_points(spark):
    records = [(1, "😀" * 3), (2, "abc "), (3, None), (None, "too long")]
    validated_df = validate_columns(
        create_dataframe(spark, "id INT, name STRING", records), ["id"], {"name": 3}
    )
    expected = [(None, "missing_id"), (1, None), (2, "name_too_long"), (3, None)]
    assert rows(validated_df, "id", "reason") == expected
