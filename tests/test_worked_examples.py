"""Test query edge cases on small synthetic inputs with hand-calculated expected results."""

import json
from datetime import date

import pytest

from sunledger.catalog import entry_points
from sunledger.defaults import NOW
from sunledger.schemas import IDENTITY_COLUMNS, STATE_COLUMNS
from tests.helpers import assert_same_rows, at, rows, write_inputs

TARIFF_PLANS = [
    {"id": 1, "payment": 0.5},
    {"id": 2, "payment": 0.25},
    {"id": 3, "payment": None},
]
TODAY = date(2023, 1, 20)


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on the given tables and compare the selected columns with the expected rows."""

    def assert_query_result(
        query_name: str, columns: str, expected: list[tuple], **tables
    ) -> None:
        data_dir = write_inputs(tmp_path, tariff_plans=TARIFF_PLANS, **tables)
        assert_same_rows(
            rows(entry_points()[query_name](spark, data_dir), *columns.split()),
            expected,
        )

    return assert_query_result


def minute(number: float):
    return at("2023-01-20", minutes=number)


def create_records(columns: str, *values: tuple, **defaults) -> list[dict]:
    """Build records from value tuples, defaulting to sensor 1 and plan 1."""
    records = (dict(zip(columns.split(), row, strict=True)) for row in values)
    return [
        {"sensor_id": 1, "plan_id": 1, "stored_at": NOW, **defaults, **row}
        for row in records
    ]


def days(*values: tuple, columns: str = "energy_1d") -> list[dict]:
    return create_records(
        f"bucket_1d {columns}", *((at(day), *rest) for day, *rest in values)
    )


def messages(kind: str, *values: tuple) -> list[dict]:
    """Build messages from (sensor ID, minute of TODAY, payload) tuples, with IDs starting at 1."""
    numbered = (
        (i, sensor_id, minute(m), payload)
        for i, (sensor_id, m, payload) in enumerate(values, 1)
    )
    return create_records(
        "message_id sensor_id received_at payload", *numbered, topic=f"pv/{kind}"
    )


def state(global_state: str, alarm_state: str = "none", others: str = "") -> str:
    return json.dumps(
        [
            dict.fromkeys(STATE_COLUMNS, others)
            | {"global_state": global_state, "alarm_state": alarm_state}
        ]
    )


def fleet(*sensor_ids: int, **fields) -> list[dict]:
    return [
        {"id": sensor_id, "inverter_type": "t", "grid_standard": "g", **fields}
        for sensor_id in sensor_ids
    ]


def test_local_days_begin_at_local_midnight(check):
    readings = create_records(
        "time total_energy",
        (at("2022-12-31T22:59:59.999"), 1),
        (at("2022-12-31T23:00"), 3),
        (at("2023-01-01T13:30"), 7),
    )
    berlin = "Europe/Berlin"
    adelaide = "Australia/Adelaide"
    new_year = at("2022-12-31T23:00")
    expected = [
        (berlin, "day", at("2022-12-30T23:00"), 0, 1),
        (berlin, "month", at("2022-11-30T23:00"), 0, 1),
        (berlin, "year", at("2021-12-31T23:00"), 0, 1),
        *((berlin, unit, new_year, 4, 2) for unit in ("day", "month", "year")),
        (adelaide, "day", at("2022-12-31T13:30"), 2, 2),
        (adelaide, "day", at("2023-01-01T13:30"), 0, 1),
        *((adelaide, unit, at("2022-12-31T13:30"), 6, 3) for unit in ("month", "year")),
    ]
    columns = "time_zone unit period_start energy n_readings"
    check("local_calendar_energy", columns, expected, readings=readings)


def test_latest_tariff_edit_reprices_full_years(check):
    edits = create_records(
        "edit_id edited_at plan_id payment",
        *((9, minute(0), 1, 7.0), (1, minute(1), 1, 8.0), (2, minute(1), 1, 1.0)),
        (3, minute(1), 2, 0.25),
    )
    archive = days(
        *(("2021-05-01", 4, 2), ("2022-05-01", 4, 2), ("2022-05-02", 10, 1)),
        ("2022-05-03", None, 1),
        columns="energy_1d plan_id",
    )
    columns = "year_no days_affected old_credit new_credit"
    check(
        "reprice_history",
        columns,
        [(2022, 2, 6, 11)],
        archive_days=archive,
        tariff_edits=edits,
    )


def test_returning_to_a_plan_starts_a_new_period(check):
    archive = days(
        *(
            ("2022-01-01", 2, 1),
            ("2022-01-09", 4, 1),
            ("2022-01-10", 8, 2),
            ("2022-02-01", 1, 1),
        ),
        columns="energy_1d plan_id",
    )
    expected = [(1, 2, 6, 3), (2, 1, 8, 2), (1, 1, 1, 0.5)]
    check(
        "tariff_history", "plan_id n_days energy credit", expected, archive_days=archive
    )


def test_average_monthly_credit_skips_null_months_and_includes_future_months(check):
    archive = days(
        ("2020-01-01", 2), ("2020-01-31", 4), ("2021-06-01", None), ("2024-01-01", 10)
    )
    columns = "time average_credit n_months"
    check("average_monthly_credit", columns, [(NOW, 4, 2)], archive_days=archive)


def test_monthly_series_filters_by_whole_month(check):
    archive = days(
        ("2022-01-31", 1), ("2022-02-01", 2), ("2023-01-31", 4), ("2023-02-01", 8)
    )
    readings = create_records("time total_energy", (minute(0), 10), (minute(800), 26))
    expected = [(at("2022-02-01"), 1, 2, 1), (at("2023-01-01"), 2, 20, 10)]
    columns = "time point_no energy credit"
    check("monthly_series", columns, expected, archive_days=archive, readings=readings)


def test_power_series_ends_at_last_finalized_bucket(check):
    points = [
        (-0.01, 1),
        (0, 2),
        (4.99, 4),
        (4.99, 6),
        (5, None),
        (714.99, 8),
        (715, 9),
    ]
    readings = create_records(
        "time grid_power", *((minute(m), power) for m, power in points)
    )
    expected = [(minute(0), 1, 4), (minute(5), 2, None), (minute(710), 3, 8)]
    check("power_series", "time point_no power", expected, readings=readings)


def test_series_summary_aggregates_points_of_each_series(check):
    archive = days(
        *(("2022-01-31", 99), ("2022-02-01", 20), ("2023-01-08", 2)),
        *(("2023-01-09", 4), ("2023-01-10", None), ("2023-01-20", 8)),
    )
    expected = [
        ("daily_energy", 2, 6, 4, 8, 12),
        ("daily_credit", 2, 3, 2, 4, 6),
        ("monthly_energy", 2, 17, 14, 20, 34),
        ("monthly_credit", 2, 8.5, 7, 10, 17),
    ]
    columns = "series n_values value_mean value_min value_max value_sum"
    check("series_summary", columns, expected, archive_days=archive)


def test_power_band_lower_bound_is_inclusive(check):
    powers = zip([None, -99, 499, 500, 2000])
    expected = [("low", 2, 0.5, 200), ("medium", 1, 0.25, 500), ("high", 1, 0.25, 2000)]
    readings = create_records("grid_power", *powers, time=NOW)
    check(
        "power_band_shares",
        "band n_readings share power_avg",
        expected,
        readings=readings,
    )


def test_poll_errors_are_grouped_by_prefix_and_registered_model(check):
    errors = [
        (1, " No Reply : 7"),
        (2, "no reply"),
        (1, "Überlast"),
        (1, None),
        (9, "no reply"),
    ]
    polls = create_records("sensor_id error_text", *errors, firmware="polled")
    expected = [(None, "no reply", 2, 2, 0.5), (None, "Überlast", 1, 1, 0.25)]
    columns = "firmware error_class n_errors n_sensors error_rate"
    check("poll_error_summary", columns, expected, polls=polls, sensors=fleet(1, 2))


def test_traffic_counts_bytes_and_distinct_payloads(check):
    message_log = messages(
        "live", (1, 0, "ü"), (1, 1, "ü"), (1, 2, ""), (1, 3, None), (None, 0, None)
    )
    message_log += messages("Live", (1, 0, "x"))
    expected = [(1, "live", 4, 2, 4, minute(3)), (None, "live", 1, 0, 0, minute(0))]
    expected.append((1, "other", 1, 1, 1, minute(0)))
    columns = "sensor_id kind n_messages n_payloads payload_bytes last_received"
    check("message_traffic", columns, expected, messages=message_log)


def test_outage_intervals_include_counter_readings_at_boundaries(check):
    statuses = [
        (0, "online"),
        (10, "offline"),
        (11, "offline"),
        (12, "Online"),
        (20, "online"),
    ]
    message_log = messages(
        "status", *((1, m, status) for m, status in [*statuses, (30, "offline")])
    )
    counters = [(10, 1), (10, 2), (15, 50), (20, None), (20, 5), (20, 6)]
    readings = create_records(
        "time total_energy", *((minute(m), value) for m, value in counters)
    )
    expected = [(2, 600_000, 2, 5, 3), (6, None, 6, None, None)]
    columns = "message_id duration_ms counter_before counter_after energy"
    check(
        "outage_intervals", columns, expected, messages=message_log, readings=readings
    )


def test_concurrent_outages_are_counted_per_grid(check):
    statuses = [
        (1, 0, "offline"),
        (2, 4, "offline"),
        (9, 4, "offline"),
        (1, 6, "offline"),
    ]
    message_log = messages("status", *statuses, (2, 10, "online"))
    expected = [(minute(0), 2, 0, 2, 0.5), (minute(10), 0, 1, 1, 0.25)]
    columns = "bucket_5m n_lost n_back n_offline offline_share"
    check(
        "concurrent_outages",
        columns,
        expected,
        messages=message_log,
        sensors=fleet(1, 2, 3, 4),
    )


STATE_LOG = messages(
    "state",
    *((1, 700, state("run")), (1, 702, state("run", others="x"))),
    *((1, 705, state("run", "hot")), (1, 705, state("run"))),
    *((1, 706, "[broken"), (1, 721, state("off"))),
)


def test_state_duration_ends_at_next_state_or_now(check):
    expected = [("run", "none", 2, 1_200_000, 900_000), ("run", "hot", 1, 0, 0)]
    columns = "global_state alarm_state n_episodes total_ms longest_ms"
    check("state_durations", columns, expected, messages=STATE_LOG)


def test_state_transitions_ignore_repeated_states(check):
    expected = [
        ("none", "run", "hot", 1),
        ("hot", "run", "none", 1),
        ("none", "off", "none", 1),
    ]
    columns = "from_alarm to_state to_alarm n_transitions"
    check("state_transitions", columns, expected, messages=STATE_LOG, sensors=fleet(1))


def test_reading_joins_to_latest_state_as_of_its_timestamp(check):
    values = [(699, 1, 10), (705, 2, 30), (720, 4, None), (721, None, 20)]
    readings = create_records(
        "time grid_power inverter_temp", *((minute(m), *v) for m, *v in values)
    )
    expected = [
        (None, None, 1, 1, 10),
        ("run", "none", 2, 3, 30),
        ("off", "none", 1, None, 20),
    ]
    columns = "global_state alarm_state n_readings power_avg temp_max"
    check("power_by_state", columns, expected, messages=STATE_LOG, readings=readings)


def test_reverting_to_previous_identity_creates_new_version(check):
    serials = [(0, "A"), (1, "x" * 51), (2, "A"), (5, "B"), (5, "A")]
    reports = (
        (1, m, json.dumps([None, dict.fromkeys(IDENTITY_COLUMNS, serial)]))
        for m, serial in serials
    )
    expected = [(1, "A", minute(0), minute(5), 2), (2, "B", minute(5), minute(5), 1)]
    expected.append((3, "A", minute(5), None, 1))
    columns = "version_no serial_num valid_from valid_to n_reports"
    check("identity_history", columns, expected, messages=messages("live", *reports))


def test_serial_numbers_link_sensors_across_three_tables(check):
    tables = {
        "sensors": fleet(5, serial_num="A") + fleet(6, 7, serial_num=""),
        "sensor_submissions": create_records(
            "sensor_id serial_num", (3, "A"), (3, "B"), (None, "a")
        ),
        "polls": create_records("sensor_id serial_num", (4, "B"), (8, "a")),
    }
    expected = [(3, 3, 3), (4, 3, 3), (5, 3, 3), (6, 6, 1), (7, 7, 1), (8, 8, 1)]
    check("hardware_swap_groups", "sensor_id group_id group_size", expected, **tables)


def test_top_producers_rank_by_rounded_daily_energy_and_break_ties_by_lowest_id(check):
    values = [("2022-03-01", 0.0014, sensor_id) for sensor_id in range(11)]
    values += [("2022-03-01", 0.0005, 11), ("2022-03-31", 0.0005, 11)]
    archive = days(*values, columns="energy_1d sensor_id")
    expected = [
        (1, 11, 2, 2),
        *((sensor_id + 2, sensor_id, 1, 1) for sensor_id in range(9)),
    ]
    columns = "place sensor_id energy_wh n_days"
    check(
        "top_producers",
        columns,
        expected,
        archive_days=archive,
        sensors=fleet(*range(12)),
    )


def test_year_over_year_compares_daily_averages(check):
    archive = days(
        *(("2021-01-01", 2), ("2021-01-02", 4), ("2021-03-01", 0)),
        *(("2022-01-05", 6), ("2022-01-06", -50), ("2022-03-01", 1)),
    )
    expected = [
        (at("2021-01-01"), 6, 2, 6, None, None),
        (at("2021-03-01"), 0, 1, 6, None, None),
        (at("2022-01-01"), 6, 1, 6, 6, 2),
        (at("2022-03-01"), 1, 1, 7, 0, None),
    ]
    columns = "time energy n_days energy_ytd prior_energy daily_ratio"
    check("year_over_year", columns, expected, archive_days=archive)


def test_archive_continuity_tolerates_100_wh_mismatch(check):
    archive = days(
        *(("2020-02-26", 1, 10), ("2020-02-27", 1, 11.1), ("2020-02-28", None, 11.999)),
        ("2020-03-01", 1, 20),
        columns="energy_1d total",
    )
    expected = [(at("2020-02-28"), 0, -101), (at("2020-03-01"), 1, None)]
    columns = "bucket_1d missing_days mismatch_wh"
    check("archive_continuity", columns, expected, archive_days=archive)


def test_yield_at_half_of_peer_median_is_not_flagged(check):
    yields = {
        "2022-06-01": (8, 16, 32),
        "2022-06-02": (2, 8, 16),
        "2022-06-03": (1, 8, 32),
    }
    yields["2022-06-04"] = (0, 16)
    archive = days(
        *(
            (day, sensor_id, energy)
            for day, energies in yields.items()
            for sensor_id, energy in enumerate(energies)
        ),
        columns="sensor_id energy_1d",
    )
    expected = [(0, at("2022-06-03"), 0.125, 0.5, 3)]
    columns = "sensor_id bucket_1d relative_yield peer_median n_peers"
    check(
        "peer_underperformance",
        columns,
        expected,
        archive_days=archive,
        sensors=fleet(0, 1, 2),
    )


def test_energy_between_dates_is_priced_with_first_plan_of_later_date(check):
    readings = create_records(
        "time total_energy plan_id",
        *((at("2023-01-15T08:00"), 10, 1), (at("2023-01-15T16:00"), 13, 1)),
        *((at("2023-01-17"), None, 1), (minute(0), 21, 2), (minute(9), 20, 1)),
    )
    expected = [(None, 3, None, None), (date(2023, 1, 15), -1, 8, 2)]
    columns = "previous_date energy_within energy_between credit_missed"
    check("uncredited_energy", columns, expected, readings=readings)


def test_late_data_losses_count_readings_stored_after_final_refresh(check):
    cutoff = at("2023-01-12T12:00")
    readings = create_records(
        "time total_energy stored_at",
        *((at("2023-01-10T08:00"), 1, cutoff), (at("2023-01-10T09:00"), 3, cutoff)),
        (at("2023-01-10T10:00"), 9, at("2023-01-12T12:00:00.001")),
        (at("2023-01-11T10:00"), 9, cutoff),
    )
    columns = "bucket_1d n_missed energy_credited energy_complete credit_missed"
    check(
        "late_data_losses", columns, [(at("2023-01-10"), 1, 2, 8, 3)], readings=readings
    )


def test_duplicate_keys_ignore_non_key_columns(check):
    values = [
        (1, minute(0), 1),
        (1, minute(0), 2),
        (1, minute(1), 1),
        (2, minute(0), 1),
    ]
    readings = create_records("sensor_id time plan_id", *values)
    check(
        "duplicate_keys",
        "sensor_id time n_rows",
        [(1, minute(0), 2)],
        readings=readings,
    )


def test_delay_class_upper_bound_is_inclusive(check):
    delays = [-1, 0, 60_000, 60_001, 10_800_000, 10_800_001, 259_200_000, 259_200_001]
    readings = create_records(
        "time", *((at("2023-01-20T12:00", milliseconds=-ms),) for ms in delays)
    )
    expected = [
        ("clock_ahead", 1, -1, -1),
        ("prompt", 2, 0, 60_000),
        ("within_3_hours", 2, 60_001, 10_800_000),
        ("within_3_days", 2, 10_800_001, 259_200_000),
        ("too_late", 1, 259_200_001, 259_200_001),
    ]
    check(
        "arrival_delays",
        "delay_class n_readings median_ms max_ms",
        expected,
        readings=readings,
    )


def test_efficiency_is_weighted_by_power_and_never_clamped(check):
    values = [
        (249, 0, 498, None),
        (150, 100, 200, 80),
        (250, 100, 340, 97),
        (5, -5, 1, 1),
    ]
    readings = create_records(
        "power_p1 power_p2 grid_power efficiency", *values, time=NOW
    )
    expected = [(0, 1, 200, None), (250, 2, 90, 88.5)]
    columns = "dc_from n_readings efficiency_weighted efficiency_median"
    check("efficiency_curve", columns, expected, readings=readings, sensors=fleet(1))


def test_string_imbalance_is_relative_to_per_inverter_median(check):
    powers = [(3, 1), (3, 1), (1, 1), (1, 0), (0, 0), (5, -1)]
    daily_powers = (
        (at("2023-01-10", days=day), *pair) for day, pair in enumerate(powers)
    )
    expected = [
        (0.75, 0.75, None),
        (0.75, 0.75, None),
        (0.5, 0.75, "p1"),
        (1, 0.75, "p2"),
    ]
    readings = create_records("time power_p1 power_p2", *daily_powers)
    check(
        "string_imbalance",
        "share_p1 usual_share weak_string",
        expected,
        readings=readings,
    )


def test_grid_excursion_ends_at_threshold_or_after_gap_over_one_hour(check):
    voltages = [
        (0, 254),
        (0, 254),
        (60, 260),
        (120.01, 255),
        (121, 253),
        (122, 254),
        (123, 200),
    ]
    readings = create_records(
        "time grid_voltage", *((minute(m), value) for m, value in voltages)
    )
    expected = [
        (1, "high", 2, 260),
        (2, "high", 1, 255),
        (3, "high", 1, 254),
        (4, "low", 1, 200),
    ]
    check(
        "grid_excursions",
        "episode_no side n_points extreme",
        expected,
        readings=readings,
    )


def test_insulation_trend_is_median_slope_of_daily_medians(check):
    readings = create_records(
        "time r_iso",
        *(
            (at("2023-01-10T11:59"), 0),
            (at("2023-01-10T12:00"), 30),
            (at("2023-01-15"), 28),
        ),
        *((minute(0), 1), (minute(1), 10), (NOW, 12), (minute(721), 0)),
    )
    columns = "n_days level_last r_iso_min slope"
    check("insulation_trend", columns, [(3, 10, 1, -2)], readings=readings)


def test_stuck_readings_ignore_duplicates_and_span_gaps(check):
    points = [(1, m, 7) for m in (0, 1, 1, 1, 2, 3)] + [
        (2, m, 7) for m in (0, 1, 3, 4, 4, 9000)
    ]
    samples = (
        (sensor_id, minute(m), value)
        for sensor_id, m, value in [*points, (2, 2, None), (1, 4, 8)]
    )
    readings = create_records(
        "sensor_id time total_energy", *samples, grid_power=1, grid_voltage=2
    )
    columns = "sensor_id started_at ended_at n_points"
    check(
        "stuck_readings", columns, [(2, minute(0), minute(9000), 5)], readings=readings
    )


def test_energy_is_prorated_over_15_minute_intervals_excluding_glitches_and_resets(
    check,
):
    counters = [
        (5, 10),
        (10, 0),
        (12, 3),
        (30, 15),
        (30, 99),
        (105, 20),
        (110, 1),
        (115, 2),
    ]
    readings = create_records(
        "time total_energy", *((minute(m), value) for m, value in counters)
    )
    expected = [
        (minute(0), 2, 600_000, "partial"),
        (minute(15), 3, 900_000, "measured"),
        *((minute(m), 1, 900_000, "estimated") for m in range(30, 105, 15)),
        (minute(105), 1, 300_000, "partial"),
    ]
    columns = "interval_start energy covered_ms quality"
    check("meter_interval_energy", columns, expected, readings=readings)


def test_clock_offsets_distinguish_backlog_from_clock_skew(check):
    arrivals = [(1, m - 60, m) for m in (100, 101, 102)] + [
        (1, m, 102) for m in range(5)
    ]
    arrivals += [(1, 40, 500), (2, 0, 0), (2, 1, 1)]
    samples = create_records(
        "sensor_id time stored_at",
        *((sensor_id, *map(minute, m)) for sensor_id, *m in arrivals),
    )
    expected = [
        (1, TODAY, 8, -3_600_000, "behind", 5),
        (2, TODAY, 2, None, "unknown", 0),
    ]
    columns = "sensor_id stored_date n_arrivals offset_ms clock n_backlog"
    check("clock_offsets", columns, expected, plant_samples=samples)


def test_clipped_minutes_are_prorated_within_5_minute_buckets(check):
    values = [
        (0, 500, 250),
        (60, 990, 1095),
        (60, 990, 1095),
        (61, 989, 900),
        (62, 1101, 900),
    ]
    samples = (
        (minute(m), *rest) for m, *rest in [*values, (65, 1000, 100), (120, 1000, None)]
    )
    tables = {
        "plant_samples": create_records("time grid_power irradiance", *samples),
        "sensor_ratings": [{"sensor_id": 1, "ac_rated": 1000}],
    }
    expected = [(minute(60), 7.5, 0.05), (minute(120), 5, None)]
    check(
        "power_clipping", "hour_start clipped_minutes energy_lost", expected, **tables
    )


def test_specific_yield_is_compared_to_grid_median(check):
    ratings = [(1, 2000, 1000), (2, 4000, 0), (3, 0, 1000), (9, 1000, 500)]
    archive = days(
        *(("2022-06-01", sensor_id, 12) for sensor_id, *_ in ratings),
        columns="sensor_id energy_1d",
    )
    tables = {"sensor_ratings": create_records("sensor_id dc_rated ac_rated", *ratings)}
    expected = [(1, 6, 0.5, 6 / 4.5), (2, 3, None, 3 / 4.5), (9, 12, 1, None)]
    columns = "sensor_id specific_yield capacity_factor peer_ratio"
    check(
        "specific_yield",
        columns,
        expected,
        archive_days=archive,
        sensors=fleet(1, 2),
        **tables,
    )
