"""Test batch job outputs, idempotency and crash recovery."""

import os
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sunledger.catalog import entry_points
from sunledger.defaults import CUTOVER, NOW
from sunledger.jobs import (
    archive,
    cleanup,
    dimensions,
    reports,
    telemetry,
    telemetry_sql,
    upkeep,
)
from sunledger.plans import dashboard, earnings, earnings_sql
from sunledger.schemas import DAY_COLUMNS, INPUT_SCHEMAS, MEASURES
from sunledger.sources.history import get_archive_bounds
from sunledger.sources.warehouse import Warehouse, load
from tests.awkward_fleet import generate_edge_case_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    crash_on_commit,
    rows,
    get_reference_sql,
    untouched,
    write_inputs,
)

# Output tables written by each job.
STORED_TABLES = {
    "publish_polls": ["messages"],
    "backfill_live_messages": ["readings", "rejected_messages"],
    "recover_rejected_messages": ["readings", "rejected_messages", "sensors"],
    "load_sensor_registry": ["sensors", "rejected_submissions"],
    "sync_sensor_identity": ["sensors"],
    "merge_tariff_edits": ["tariff_plans", "rejected_edits"],
    "import_archive_csv": ["archive_days", "rejected_csv_lines"],
    "advance_archive_cutover": ["skipped_days", "archive_days"],
    "refresh_daily_rollup": ["daily_rollup"],
    "refresh_power_rollup": ["power_rollup"],
    "dashboard_snapshot": ["dashboard"],
    "meter_interval_energy": ["meter_intervals", "unmetered_counters"],
    "check_references": ["orphaned_readings", "orphaned_archive_days"],
    "compact_readings": ["compacted_readings", "dropped_readings"],
}


def read_warehouse_table(spark, warehouse_dir, name):
    return Warehouse(spark, warehouse_dir).table(name).read()


def link_inputs(source_dir, target_dir, *names):
    Path(target_dir).mkdir(exist_ok=True)
    for name in names:
        os.symlink(f"{source_dir}/{name}.parquet", f"{target_dir}/{name}.parquet")


def reading(time, stored_at, value=1.0):
    measures = {"total_energy": value, "grid_power": value}
    return {
        "sensor_id": 1,
        "plan_id": 1,
        "time": at(time),
        "stored_at": at(stored_at),
        **measures,
    }


@pytest.mark.parametrize("name", STORED_TABLES)
def test_job_is_idempotent_across_crashes_and_reruns(
    spark, awkward_dir, tmp_path, name
):
    job = entry_points()[name]
    tables = STORED_TABLES[name]
    baseline_dir = str(tmp_path / "once")
    retry_dir = str(tmp_path / "troubled")
    job(spark, awkward_dir, baseline_dir)
    with crash_on_commit(tables[-1]):
        job(spark, awkward_dir, retry_dir)
    for _ in range(2):
        job(spark, awkward_dir, retry_dir)
        for table in tables:
            expected = rows(read_warehouse_table(spark, baseline_dir, table))
            assert expected
            assert_same_rows(
                rows(read_warehouse_table(spark, retry_dir, table)), expected
            )


def test_pipeline_resumes_after_crash_in_each_stage(spark, awkward_dir, out):
    for table in ("readings", "rejected_messages", "daily_credit"):
        with crash_on_commit(table):
            telemetry.polls_to_daily_credit(spark, awkward_dir, out)
    result = telemetry.polls_to_daily_credit(spark, awkward_dir, out)
    assert_matches_sql(result, awkward_dir, telemetry_sql.POLLS_TO_DAILY_CREDIT)
    live_count = (
        read_warehouse_table(spark, out, "messages").filter("topic = 'pv/live'").count()
    )
    output_counts = (
        read_warehouse_table(spark, out, name).count()
        for name in ("readings", "rejected_messages")
    )
    assert sum(output_counts) == live_count


def test_quarantined_messages_are_unchanged(spark, awkward_dir, out):
    telemetry.backfill_live_messages(spark, awkward_dir, out)
    quarantined = rows(
        read_warehouse_table(spark, out, "rejected_messages"),
        *INPUT_SCHEMAS["messages"].names,
    )
    assert set(quarantined) < set(rows(load(spark, awkward_dir, "messages")))


def test_recovered_message_is_written_exactly_once_after_crash(spark, tmp_path, out):
    # This edit adds a plan for one payment rate and resolves an ambiguous match for another.
    edit = {"edit_id": 1, "edited_at": NOW, "plan_id": 2, "payment": 0.3}
    data_dir = write_inputs(
        tmp_path, **generate_edge_case_tables(seed=1) | {"tariff_edits": [edit]}
    )
    live_ids = rows(
        telemetry.backfill_live_messages(spark, data_dir, out), "message_id"
    )
    quarantined = rows(
        read_warehouse_table(spark, out, "rejected_messages"), "message_id", "reason"
    )
    unrepaired = telemetry.recover_rejected_messages(spark, data_dir, out, repair=False)
    assert rows(unrepaired, "message_id", "outcome") == quarantined

    with crash_on_commit("rejected_messages"):
        telemetry.recover_rejected_messages(spark, data_dir, out)
    retried = telemetry.recover_rejected_messages(spark, data_dir, out, repair=False)
    recovered = rows(
        retried.filter("outcome = 'accepted'").select("old_reason").distinct()
    )
    assert recovered == [("ambiguous_plan",), ("unknown_plan",), ("unknown_sensor",)]
    rejected_ids = rows(
        read_warehouse_table(spark, out, "rejected_messages"), "message_id"
    )
    assert (
        sorted(
            rows(read_warehouse_table(spark, out, "readings"), "message_id")
            + rejected_ids
        )
        == live_ids
    )


def test_exported_readings_can_be_ingested_into_another_warehouse(
    spark, sample_dir, tmp_path, out
):
    telemetry.export_live_payloads(spark, sample_dir, out)
    target_dir = str(tmp_path / "elsewhere")
    link_inputs(sample_dir, target_dir, "sensors", "tariff_plans")
    read_warehouse_table(spark, out, "exported_messages").write.parquet(
        f"{target_dir}/messages.parquet"
    )
    outcomes = telemetry.backfill_live_messages(spark, target_dir, target_dir)

    original = load(spark, sample_dir, "readings")
    assert (
        outcomes.count()
        + read_warehouse_table(spark, out, "unexported_readings").count()
        == original.count()
    )
    assert outcomes.filter("outcome = 'bad_payload'").isEmpty()
    columns = ("sensor_id", "time", "plan_id", *MEASURES)
    replayed = set(rows(read_warehouse_table(spark, target_dir, "readings"), *columns))
    assert replayed and replayed <= set(rows(original, *columns))


def test_incremental_backfill_accounts_for_every_message(spark, awkward_dir, tmp_path):
    site_dir = str(tmp_path / "site")
    export_dirs = [str(tmp_path / name) for name in "ab"]
    for directory in export_dirs:
        telemetry.export_live_payloads(spark, awkward_dir, directory)
    exported, reexported = (
        read_warehouse_table(spark, directory, "exported_messages")
        for directory in export_dirs
    )
    assert rows(exported) == rows(reexported)
    assert exported.select("message_id").distinct().count() == exported.count()

    original = load(spark, awkward_dir, "messages").filter("topic LIKE '%/live'")
    id_collisions = original.withColumn("sensor_id", original.sensor_id + 1).filter(
        "sensor_id IS NOT NULL"
    )
    expected = 0
    for index, log in enumerate([original, id_collisions, exported]):
        directory = str(tmp_path / f"log{index}")
        link_inputs(awkward_dir, directory, "sensors", "tariff_plans")
        log.write.parquet(f"{directory}/messages.parquet")
        expected += log.count()
        assert (
            telemetry.backfill_live_messages(spark, directory, site_dir).count()
            == expected
        )
    assert (
        telemetry.backfill_live_messages(spark, directory, site_dir).count() == expected
    )


def test_incremental_poll_load_preserves_earlier_partitions(
    spark, awkward_dir, tmp_path, out
):
    tables = generate_edge_case_tables(seed=1)
    earlier_polls, today_polls = (
        [
            poll
            for poll in tables["polls"]
            if (poll["time"] >= at("2023-01-20")) == is_today
        ]
        for is_today in (False, True)
    )
    job = telemetry.polls_to_daily_credit
    job(
        spark,
        write_inputs(tmp_path / "earlier", **tables | {"polls": earlier_polls}),
        out,
    )
    with untouched(out, but="utc_date=2023-01-20"):
        result = job(
            spark,
            write_inputs(tmp_path / "today", **tables | {"polls": today_polls}),
            out,
        )
    assert_matches_sql(result, awkward_dir, get_reference_sql(job))
    assert (
        max(
            Counter(
                rows(read_warehouse_table(spark, out, "messages"), "message_id")
            ).values()
        )
        == 1
    )


def test_malformed_reupload_with_same_filename_is_quarantined(spark, tmp_path, out):
    data_dir = write_inputs(tmp_path, sensors=[{"id": 1}], tariff_plans=[{"id": 1}])
    upload = tmp_path / "upload.csv"
    for line in ("2021-06-03T00:00:00Z,1,1,2.5,100", "broken", "broken"):
        upload.write_text(f"header\n{line}\n")
        archive.import_archive_csv(spark, data_dir, out, csv_path=str(upload))
    quarantined = rows(
        read_warehouse_table(spark, out, "rejected_csv_lines"), "line", "reason"
    )
    assert quarantined == [("broken", "malformed")]


@pytest.mark.parametrize("refreshed", ["2023-01-14T12:00", "2023-01-20T12:00"])
def test_materialized_rollup_does_not_change_ledger_or_cutover(
    spark, sample_dir, out, refreshed
):
    link_inputs(sample_dir, out, "readings", "archive_days", "tariff_plans")
    ledger_keys = set(rows(earnings.daily_ledger(spark, out), "sensor_id", "time"))
    upkeep.refresh_daily_rollup(spark, out, out, [at(refreshed)])
    for query in (
        earnings.daily_ledger,
        dashboard.daily_series,
        dashboard.month_to_date_credit,
    ):
        assert_matches_sql(query(spark, out), sample_dir, get_reference_sql(query))
    job = archive.advance_archive_cutover
    assert_matches_sql(job(spark, out, out), sample_dir, get_reference_sql(job))
    assert (
        set(rows(earnings.daily_ledger(spark, out), "sensor_id", "time")) == ledger_keys
    )


def test_every_submission_is_registered_or_rejected(spark, awkward_dir, out):
    registry = dimensions.load_sensor_registry(spark, awkward_dir, out)
    accepted = rows(registry.filter("submission_id IS NOT NULL"), "submission_id")
    rejected = rows(
        read_warehouse_table(spark, out, "rejected_submissions"), "submission_id"
    )
    submitted = rows(load(spark, awkward_dir, "sensor_submissions"), "submission_id")
    assert sorted(accepted + rejected) == submitted


@pytest.mark.parametrize("ids", [[1, 1], [1, None]])
def test_dimension_with_duplicate_or_null_ids_is_not_written(spark, tmp_path, out, ids):
    data_dir = write_inputs(tmp_path, tariff_plans=[{"id": id} for id in ids])
    with pytest.raises(ValueError, match="missing or repeated"):
        dimensions.merge_tariff_edits(spark, data_dir, out)
    assert not Warehouse(spark, out).table("tariff_plans").exists


def test_archive_csv_round_trip(spark, awkward_dir, tmp_path, out):
    archive.export_archive_csv(spark, awkward_dir, out)
    export_dir = Warehouse(spark, out).snapshots("archive_export").current()
    csv_file = next(Path(export_dir).glob("export_year=2021/*.csv"))
    header, first_row, *_ = csv_file.read_text().split("\n")
    assert header == ",".join(DAY_COLUMNS)
    assert first_row[10:21] == "T00:00:00Z,"

    dimension_rows = [{"id": id} for id in range(100)]
    import_dir = write_inputs(
        tmp_path / "fresh", sensors=dimension_rows, tariff_plans=dimension_rows
    )
    outcomes = archive.import_archive_csv(
        spark, import_dir, import_dir, csv_path=export_dir
    )
    assert set(rows(outcomes, "outcome")) == {("loaded",)}
    imported = rows(load(spark, import_dir, "archive_days"), *DAY_COLUMNS)
    assert imported == rows(load(spark, awkward_dir, "archive_days"))


def test_new_export_replaces_previous_snapshot(spark, awkward_dir, empty_dir, out):
    archive.export_archive_csv(spark, awkward_dir, out)
    previous_snapshot = Warehouse(spark, out).snapshots("archive_export").current()
    assert archive.export_archive_csv(spark, empty_dir, out).isEmpty()

    Path(out, "archive_export", "notes.txt").touch()
    assert rows(upkeep.consolidate_tables(spark, out)) == [
        ("archive_export", previous_snapshot)
    ]


def test_advancing_cutover_does_not_change_reports(spark, tmp_path):
    split_tariff_readings = [
        {
            **reading(f"2023-01-12T{hour:02}:00", "2023-01-13", hour),
            "plan_id": 1 + (hour > 11),
        }
        for hour in (8, 10, 12, 16)
    ]
    data_dir = write_inputs(
        tmp_path,
        readings=[*split_tariff_readings, reading("2023-01-18T08:00", "2023-01-19")],
        archive_days=[
            {"bucket_1d": CUTOVER, "sensor_id": 1, "plan_id": 1, "energy_1d": 1.0}
        ],
        tariff_plans=[{"id": 1, "payment": 0.5}, {"id": 2, "payment": 0.25}],
    )
    with crash_on_commit("archive_days"):
        archive.advance_archive_cutover(spark, data_dir, data_dir)
    assert get_archive_bounds(Warehouse(spark, data_dir)).cutover == CUTOVER

    archive.advance_archive_cutover(spark, data_dir, data_dir)
    assert get_archive_bounds(Warehouse(spark, data_dir)).cutover == at("2023-01-17")
    yearly_rollup = earnings.yearly_rollup(spark, data_dir)
    assert_matches_sql(yearly_rollup, data_dir, earnings_sql.YEARLY_ROLLUP)
    conflicts = earnings.ledger_conflicts(spark, data_dir)
    assert rows(conflicts, "time", "kind") == [(at("2023-01-12"), "tariff_split")]


def test_daily_refresh_recomputes_only_full_days_in_lookback_window(
    spark, tmp_path, out
):
    days = [f"2023-01-{day:02}" for day in (7, 8, 9, 10)]
    on_time = [reading(f"{day}T08:00", f"{day}T08:00") for day in days]
    late = [reading(f"{day}T09:00", "2023-01-10T11:00", 5) for day in days]
    data_dir = write_inputs(tmp_path, readings=on_time + late)
    upkeep.refresh_daily_rollup(spark, data_dir, out, [at("2023-01-09T12:00")])
    result = upkeep.refresh_daily_rollup(spark, data_dir, out, [at("2023-01-10T12:00")])
    expected = [(at("2023-01-07"), 0), (at("2023-01-08"), 4), (at("2023-01-09"), 4)]
    assert rows(result, "bucket_1d", "energy_1d") == expected

    stale_run = upkeep.refresh_daily_rollup(
        spark, data_dir, out, [at("2023-01-09T12:00")]
    )
    assert rows(stale_run, "bucket_1d", "energy_1d") == expected


def test_power_refresh_across_midnight_preserves_other_buckets(spark, tmp_path, out):
    times = [
        "2023-01-09T21:55",
        "2023-01-09T22:00",
        "2023-01-10T00:30",
        "2023-01-10T00:55",
    ]
    records = [reading(time, time) for time in times]
    records += [reading(time, "2023-01-10T00:58", 3) for time in times]
    runs = [at("2023-01-10T00:55"), at("2023-01-10T01:00")]
    result = upkeep.refresh_power_rollup(
        spark, write_inputs(tmp_path, readings=records), out, runs
    )
    assert rows(result, "bucket_5m", "power_5m") == [*zip(map(at, times), (1, 2, 2))]


def test_retention_deletes_only_expired_partitions(spark, awkward_dir, out):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in Path(out).rglob("*.parquet")}

    upkeep.apply_retention(spark, awkward_dir, out)
    mtimes = get_file_mtimes()
    for name, earliest_date in (
        ("readings", "2023-01-10"),
        ("power_rollup", "2023-01-17"),
    ):
        on_disk = [path.name for path in Path(out, name).glob("*/utc_date=*")]
        assert min(on_disk) == f"utc_date={earliest_date}"
    rerun_report = upkeep.apply_retention(spark, awkward_dir, out)
    assert rerun_report.filter("rows_before <> rows_after").isEmpty()
    assert get_file_mtimes() == mtimes


def test_subsequent_retention_runs_report_on_disk_row_counts(spark, sample_dir, out):
    upkeep.apply_retention(spark, sample_dir, out)
    for days in (3, 4):
        report = upkeep.apply_retention(
            spark, sample_dir, out, now=NOW + timedelta(days=days)
        )
        on_disk = Counter()
        for path in Path(out).rglob("*.parquet"):
            name, _, date, *_ = path.relative_to(out).parts
            on_disk[name.removesuffix("_rollup"), date] += pq.read_metadata(
                path
            ).num_rows
        reported = rows(
            report.filter("rows_after > 0"), "table_name", "utc_date", "rows_after"
        )
        assert {
            (name, f"utc_date={date}"): count for name, date, count in reported
        } == on_disk
    assert min(Warehouse(spark, out).table("readings").partitions) == "2023-01-14"


def test_retention_backfills_missing_rollup_days_before_expiry(spark, tmp_path, out):
    times = [f"2023-01-{day}T{hour}:00" for day in range(11, 21) for hour in (10, 14)]
    records = [reading(time, time, value) for value, time in enumerate(times)]
    records.append(reading("2023-01-13T16:00", "2023-01-15", 99))
    data_dir = write_inputs(
        tmp_path, readings=records, tariff_plans=[{"id": 1, "payment": 0.5}]
    )
    link_inputs(data_dir, out, "archive_days", "tariff_plans")
    Warehouse(spark, out).table("readings").append(load(spark, data_dir, "readings"))
    upkeep.refresh_daily_rollup(spark, out, out, [at("2023-01-14T12:00"), NOW])
    upkeep.apply_retention(spark, out, out, now=NOW + timedelta(days=9))
    assert Warehouse(spark, out).table("readings").partitions == {
        "2023-01-19",
        "2023-01-20",
    }
    assert_matches_sql(
        earnings.daily_ledger(spark, out), data_dir, earnings_sql.DAILY_LEDGER
    )


def test_power_refresh_preserves_partitions_before_lookback_window(
    spark, tmp_path, out
):
    times = ["2023-01-20T08:59", "2023-01-20T09:30"]
    data_dir = write_inputs(tmp_path, readings=[reading(time, time) for time in times])
    upkeep.refresh_power_rollup(spark, data_dir, out, [at("2023-01-20T11:55")])
    with untouched(out, but="utc_hour=9"):
        upkeep.refresh_power_rollup(spark, data_dir, out, [NOW])


def test_panel_rerun_needs_only_stored_tables_and_todays_readings(
    spark, awkward_dir, tmp_path
):
    job = reports.serve_stored_panels
    out = str(tmp_path / "out")
    job(spark, awkward_dir, out)
    files = sorted(Path(out).rglob("*"))
    today_readings = [
        row
        for row in generate_edge_case_tables(1)["readings"]
        if row["time"] > at("2023-01-19T23:00")
    ]
    result = job(spark, write_inputs(tmp_path / "today", readings=today_readings), out)
    assert_matches_sql(result, awkward_dir, get_reference_sql(job))
    assert sorted(Path(out).rglob("*")) == files


def test_dashboard_uses_local_day_boundaries(spark, tmp_path):
    counters = {"2023-01-19T23:00": 1, "2023-01-19T23:30": 2, "2023-01-20T08:00": 7}
    records = [reading(time, time, value) for time, value in counters.items()]
    data_dir = write_inputs(tmp_path, readings=records, sensors=[{"id": 1}])
    for zone, energy in (("UTC", 0), ("Europe/Berlin", 5)):
        for job in (reports.dashboard_snapshot, entry_points()["live_panels_stream"]):
            assert rows(job(spark, data_dir, tz=zone), "energy_today") == [(energy,)]


def test_ledger_is_unchanged_after_readings_expire(spark, awkward_dir, out):
    link_inputs(awkward_dir, out, "archive_days", "tariff_plans")
    upkeep.apply_retention(spark, awkward_dir, out, now=NOW + timedelta(days=30))
    assert_matches_sql(
        earnings.daily_ledger(spark, out), awkward_dir, earnings_sql.DAILY_LEDGER
    )


def test_readings_retention_must_exceed_lookback_window(spark, awkward_dir, out):
    with pytest.raises(ValueError, match="horizon"):
        upkeep.apply_retention(
            spark, awkward_dir, out, readings_retention=timedelta(days=3)
        )


def test_reports_are_published_atomically(spark, sample_dir, empty_dir, out):
    def read_published_reports():
        return {name: reports.read_report(spark, out, name) for name in queries}

    queries = {
        "daily": earnings.daily_ledger,
        "monthly": earnings.monthly_rollup,
        "yearly": earnings.yearly_rollup,
    }
    reports.refresh_reports(spark, sample_dir, out)
    with crash_on_commit("reports"):
        reports.refresh_reports(spark, empty_dir, out)

    conflicts = reports.read_report(spark, out, "conflicts")
    assert not conflicts.isEmpty()
    for name, report in read_published_reports().items():
        expected = queries[name](spark, sample_dir).join(
            conflicts, "sensor_id", "left_anti"
        )
        assert report.columns == expected.columns
        assert_same_rows(rows(report), rows(expected))

    reports.refresh_reports(spark, empty_dir, out)
    assert all(report.isEmpty() for report in read_published_reports().values())


def test_compacted_and_dropped_readings_reconcile_with_input(spark, awkward_dir, out):
    columns = INPUT_SCHEMAS["readings"].names
    compacted = rows(cleanup.compact_readings(spark, awkward_dir, out), *columns)
    dropped = rows(
        read_warehouse_table(spark, out, "dropped_readings"), *columns, "copies"
    )
    restored = compacted + [row[:-1] for row in dropped for _ in range(row[-1])]
    assert_same_rows(restored, rows(load(spark, awkward_dir, "readings")))
