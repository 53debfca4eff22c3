"""Example-based tests for rollups, the ledger and dashboard panels."""

import math

import pytest

from sunledger.defaults import CUTOVER, NOW
from sunledger.operators import counters, ledger, panels, rollups
from sunledger.operators.ranges import filter_period_to_date
from sunledger.plans import earnings
from sunledger.sources.warehouse import load
from tests.helpers import assert_same_rows, at, create_dataframe, rows, table


def readings(spark, column, *points):
    """Create readings for sensor 1 on plan 1 from (time, value) pairs, storing values in `column`."""
    records = (
        {"sensor_id": 1, "plan_id": 1, "time": at(time), column: value}
        for time, value in points
    )
    return table(spark, "readings", records)


def days(spark, *records):
    """Create daily rows for sensor 1 from (date, plan ID, energy[, mean power]) tuples."""
    columns = ("plan_id", "energy_1d", "power_avg")
    return table(
        spark,
        "archive_days",
        (
            dict(zip(columns, values), sensor_id=1, bucket_1d=at(day))
            for day, *values in records
        ),
    )


@pytest.fixture
def plans(spark):
    return create_dataframe(
        spark, "id BIGINT, payment DOUBLE", [(1, 0.5), (2, 0.25), (3, None)]
    )


def test_daily_energy_is_last_minus_first_counter_value(spark):
    readings_df = readings(
        spark,
        "total_energy",
        *[
            ("2023-01-11T08:00", 100),
            ("2023-01-11T12:00", 104),
            ("2023-01-11T16:00", 110),
        ],
        *[("2023-01-12T08:00", 111), ("2023-01-12T16:00", 115)],
        *[
            ("2023-01-13T08:00", 100),
            ("2023-01-13T12:00", 105),
            ("2023-01-13T16:00", 2),
        ],
        *[("2023-01-14T08:00", 7)],
        *[("2023-01-15T08:00", None), ("2023-01-15T08:00", 8), ("2023-01-15T16:00", 9)],
        *[("2023-01-16T08:00", 12), ("2023-01-16T08:00", 10), ("2023-01-16T08:00", 11)],
    )
    actual = rows(rollups.daily_rollup(readings_df), "bucket_1d", "energy_1d", "total")
    expected = [(10, 100), (4, 111), (-98, 100), (0, 7), (None, None), (2, 10)]
    assert [row[1:] for row in actual] == expected


def test_power_rollup_averages_five_minute_buckets(spark):
    points = [
        ("2023-01-11T10:00", 100),
        ("2023-01-11T10:04:59.999", 300),
        ("2023-01-11T10:05", 500),
    ]
    readings_df = readings(spark, "grid_power", *points, ("2023-01-11T11:00", None))
    assert rows(rollups.power_rollup(readings_df), "bucket_5m", "power_5m") == [
        (at("2023-01-11T10:00"), 200),
        (at("2023-01-11T10:05"), 500),
        (at("2023-01-11T11:00"), None),
    ]


def test_pooled_power_averages_readings_and_total_power_sums_sensor_means(spark):
    records = [(1, 100), (1, 100), (1, 100), (2, 300), (3, None)]
    readings_df = table(
        spark,
        "readings",
        (
            {"sensor_id": sensor_id, "time": NOW, "grid_power": power}
            for sensor_id, power in records
        ),
    )
    assert rows(rollups.power_rollup(readings_df, by=()), "power_5m") == [(150,)]
    fleet_df = rollups.fleet_power(readings_df)
    assert rows(fleet_df, "power_5m", "power_total", "n_sensors") == [(150, 400, 2)]


def test_ledger_applies_cutover_only_to_computed_days_and_deduplicates(spark, plans):
    archive_df = days(
        spark, ("2023-01-10", 1, 1), ("2023-01-11", 1, 2), ("2023-01-12", 1, 3)
    )
    computed_df = days(
        spark,
        *[("2023-01-10", 1, 9), ("2023-01-11", 1, 2), ("2023-01-12", 1, 4)],
        *[("2023-01-13", 3, 5), ("2023-01-13", 2, 6), ("2023-01-14", 77, 7)],
    )
    daily_ledger = ledger.daily_ledger(archive_df, computed_df, plans, CUTOVER)
    expected = [(1, 0.5), (2, 1), (3, 1.5), (4, 2), (5, None), (6, 1.5)]
    assert rows(daily_ledger.rows, "energy", "credit") == expected
    assert rows(ledger.ledger_conflicts(daily_ledger.rows), "time", "kind") == [
        (at("2023-01-12"), "conflict"),
        (at("2023-01-13"), "tariff_split"),
    ]


def test_yearly_rollup_counts_multi_tariff_day_once(spark, plans):
    archive_df = days(spark, ("2023-01-04", 1, 3, 100))
    computed_df = days(spark, ("2023-01-11", 1, 4), ("2023-01-11", 2, 6))
    yearly_df = ledger.yearly_rollup(
        ledger.daily_ledger(archive_df, computed_df, plans, CUTOVER).days
    )
    assert rows(yearly_df, "days", "energy_max", "credit", "power_avg") == [
        (2, 10, 5, 100)
    ]


def test_daily_monthly_and_yearly_totals_reconcile(spark, sample_dir):
    def collect_totals(report_fn, energy_col):
        return rows(
            report_fn(spark, sample_dir).groupBy("sensor_id").sum(energy_col, "credit")
        )

    daily_totals = collect_totals(earnings.daily_ledger, "energy")
    assert_same_rows(
        collect_totals(earnings.monthly_rollup, "energy_sum"), daily_totals
    )
    assert_same_rows(collect_totals(earnings.yearly_rollup, "energy_sum"), daily_totals)


def test_settlement_preserves_precision_when_large_amounts_cancel(spark):
    amounts = [0.001, 1e14, 7.123, 3e12 + 0.5, -1e14, 0.002, -3e12]
    records = [
        (i % 3, at("2023-01-05"), 1.0, amount, amount)
        for i, amount in enumerate(amounts)
    ]
    schema = (
        "sensor_id INT, time TIMESTAMP, payment DOUBLE, energy DOUBLE, credit DOUBLE"
    )
    actual = rows(
        ledger.tariff_settlement(create_dataframe(spark, schema, records)),
        "energy",
        "credit",
    )
    assert actual == [pytest.approx([math.fsum(amounts)] * 2, rel=1e-14)] * 4


def test_daily_rollup_is_independent_of_partitioning_and_other_sensors(
    spark, awkward_dir
):
    readings_df = load(spark, awkward_dir, "readings")
    single_sensor_df = rollups.daily_rollup(
        readings_df.filter("sensor_id = 1").repartition(7)
    )
    assert_same_rows(
        rows(single_sensor_df),
        rows(rollups.daily_rollup(readings_df).filter("sensor_id = 1")),
    )


def test_energy_today_with_and_without_midnight_reading(spark):
    points = [("2023-01-19T23:30", 9), ("2023-01-20", 10), ("2023-01-20T08:00", 12)]
    points += [("2023-01-20T12:00", 17), ("2023-01-20T12:00:00.001", 99)]
    readings_df = readings(spark, "total_energy", *points)
    assert rows(panels.energy_today(readings_df, NOW)) == [(1, at("2023-01-20"), 5, 7)]
    berlin_df = panels.energy_today(readings_df, NOW, "Europe/Berlin", by=())
    assert rows(berlin_df) == [(at("2023-01-19T23:00"), 8, 8)]
    assert rows(filter_period_to_date(readings_df, "day", NOW), "total_energy") == [
        (12,),
        (17,),
    ]


def test_month_to_date_credit_includes_first_day_only_for_positive_utc_offsets(spark):
    credits = [
        (1, at(f"2023-01-0{day}"), credit) for day, credit in ((1, 1), (2, 2), (3, 4))
    ]
    ledger_df = create_dataframe(
        spark, "sensor_id BIGINT, time TIMESTAMP, credit DOUBLE", credits
    )
    for tz, expected in (("UTC", (6, 7)), ("Europe/Berlin", (7, 7))):
        credit_df = panels.month_to_date_credit(ledger_df, NOW, tz)
        assert rows(credit_df, "credit", "credit_inclusive") == [expected]


def test_single_device_panels_handle_empty_input(spark):
    empty_df = table(spark, "readings", [])
    assert rows(panels.energy_today(empty_df, NOW, by=())) == [
        (at("2023-01-20"), None, None)
    ]
    assert rows(panels.latest_reading(empty_df, CUTOVER, NOW, by=())) == []


def test_moving_power_window_resets_at_range_start(spark):
    points = [(f"2023-01-20T11:5{minute}", 10 * (minute + 1)) for minute in range(6)]
    readings_df = readings(spark, "power_p1", *points)
    for start, expected in (
        ("11:50", [10, 15, 20, 25, 30, 40]),
        ("11:52", [30, 35, 40, 45]),
    ):
        moving_avg_df = panels.moving_power(readings_df, at(f"2023-01-20T{start}"), NOW)
        assert rows(moving_avg_df, "point_no", "pin1") == [*enumerate(expected, 1)]


def test_downsampling_is_idempotent(spark, awkward_dir):
    downsampled_df = panels.downsample_power(load(spark, awkward_dir, "readings"))
    assert rows(panels.downsample_power(downsampled_df)) == rows(downsampled_df)


def test_interpolates_only_short_gaps(spark):
    points = [
        ("2023-01-11T23:50", 100),
        ("2023-01-12T00:05", 400),
        ("2023-01-12T00:40", 0),
    ]
    filled_df = panels.fill_power_gaps(
        rollups.power_rollup(readings(spark, "grid_power", *points))
    )
    expected = [(100, False), (200, True), (300, True), (400, False), (0, False)]
    assert [row[2:] for row in rows(filled_df)] == expected


def test_classifies_counter_glitches_and_resets(spark):
    values = [100, 0, 101, 100, 5, 6, 1]
    points = [(f"2023-01-{11 + day}T12:00", value) for day, value in enumerate(values)]
    drops_df = counters.counter_drops(readings(spark, "total_energy", *points))
    assert rows(drops_df, "counter_at", "kind") == [
        (0, "glitch"),
        (1, "unconfirmed"),
        (5, "reset"),
    ]


def test_power_is_integrated_across_hours_but_not_across_long_gaps(spark):
    points = [
        ("10:30", 1000),
        ("11:00", None),
        ("11:30", 3000),
        ("12:31", 500),
        ("12:37", 1500),
    ]
    readings_df = readings(
        spark, "grid_power", *((f"2023-01-11T{time}", power) for time, power in points)
    )
    actual = rows(counters.energy_from_power(readings_df), "covered_ms", "energy_power")
    assert_same_rows(actual, [(66 * 60_000, 2.1)])


@pytest.mark.parametrize("options", [{}, {"crowded_rows": 0}, {"crowded_rows": 2}])
def test_power_integration_handles_duplicates_and_nulls(spark, options):
    start = at("2023-01-11T10:30")
    end = at("2023-01-11T11:30")
    next_day = at("2023-01-12")
    records = [
        # Each duplicate row contributes to the mean power for its timestamp.
        *[(1, start, 500.0, 7.0)] * 2,
        (1, start, 2000.0, 5.0),
        (1, start, None, None),
        (1, end, 3000.0, 8.0),
        (1, end, None, 9.0),
        (1, at("2023-01-11T09:00"), None, None),
        (1, at("2023-01-11T13:00"), None, None),
        (1, next_day, None, None),
        *[(1, None, 100.0, counter) for counter in (1.0, 2.0, 3.0)],
        *[(2, start, math.inf, 1.0)] * 2,
        (None, start, 1000.0, 1.0),
        (None, end, 1000.0, 4.0),
    ]
    schema = "sensor_id BIGINT, time TIMESTAMP, grid_power DOUBLE, total_energy DOUBLE"
    assert rows(
        counters.energy_from_power(create_dataframe(spark, schema, records), **options)
    ) == [
        (None, start.date(), 3_600_000, 1, 1000, 3),
        (1, None, 0, 0, None, None),
        (1, start.date(), 3_600_000, 2, 2000, 4),
        (1, next_day.date(), 0, 0, None, None),
        (2, start.date(), 0, 0, None, 0),
    ]
