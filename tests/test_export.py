"""Test that the export's combined duplicate and orphan detection matches separate queries."""

import pytest
from pyspark.sql.functions import udf

from sunledger.jobs.telemetry import export_live_payloads
from sunledger.operators.ingest import build_live_payloads
from sunledger.operators.quality import (
    with_copy_number,
    find_orphans,
    find_duplicates_and_orphans,
)
from sunledger.sources.warehouse import Warehouse, load
from tests.helpers import at, rows, write_inputs

NOON = at("2023-01-20T12:00")
LATER = at("2023-01-20T12:05")

EDGE_CASE_READINGS = [
    # Duplicates on (sensor_id, time, stored_at); the first-ranked copy has an unknown plan_id.
    (1, 1, NOON, NOON, 30.0),
    (1, 1, NOON, NOON, 20.0),
    (1, 1, NOON, NOON, 20.0),
    (1, 0, NOON, NOON, 10.0),
    (1, 1, NOON, LATER, 40.0),
    (2, 2, NOON, NOON, None),
    (2, 2, NOON, NOON, 50.0),
    (9, 1, NOON, NOON, 60.0),
    (9, None, LATER, LATER, 70.0),
    # Null keys never match, so these rows do not count as duplicates.
    *[(None, 1, NOON, NOON, 80.0), (1, 1, None, NOON, 90.0), (1, 1, NOON, None, 100.0)]
    * 2,
]


def fleet(data_dir, readings, ids=(1, 2)):
    columns = ("sensor_id", "plan_id", "time", "stored_at", "grid_power")
    lookup_rows = [{"id": id} for id in ids]
    records = [dict(zip(columns, reading)) for reading in readings]
    return write_inputs(
        data_dir, readings=records, sensors=lookup_rows, tariff_plans=lookup_rows
    )


def load_inputs(spark, data_dir):
    return [
        load(spark, data_dir, name) for name in ("readings", "sensors", "tariff_plans")
    ]


@pytest.fixture
def scanned(spark, monkeypatch):
    """Return an accumulator that counts rows read across all scans of the readings table."""
    row_count = spark.sparkContext.accumulator(0)
    original_read = Warehouse.read
    count_row = udf(lambda: row_count.add(1) or True, "boolean").asNondeterministic()

    def read_and_count(warehouse, name):
        df = original_read(warehouse, name)
        return df.filter(count_row()) if name == "readings" else df

    monkeypatch.setattr(Warehouse, "read", read_and_count)
    return row_count


def test_export_scans_readings_three_times(spark, tmp_path, out, scanned):
    export_live_payloads(spark, fleet(tmp_path, EDGE_CASE_READINGS), out).collect()
    assert scanned.value == 3 * len(EDGE_CASE_READINGS)


@pytest.mark.parametrize("ids", [(1, 2), (1, 1, 2, None), ()])
@pytest.mark.parametrize("readings", [EDGE_CASE_READINGS, EDGE_CASE_READINGS[6:12], []])
def test_export_output_matches_separate_queries(spark, tmp_path, out, readings, ids):
    data_dir = fleet(tmp_path, readings, ids)
    export_live_payloads(spark, data_dir, out)
    inputs = load_inputs(spark, data_dir)
    target = Warehouse(spark, out)
    exported = target.table("exported_messages").read().drop("topic")
    assert rows(exported) == rows(build_live_payloads(*inputs))
    unexported = target.table("unexported_readings").read()
    expected = find_orphans(*inputs)
    assert unexported.dtypes == expected.dtypes and rows(unexported) == rows(expected)


@pytest.mark.parametrize(("max_ids", "passes"), [(4, 2), (3, 3)])
def test_large_lookup_table_falls_back_to_distinct_key_join(
    spark, tmp_path, scanned, max_ids, passes
):
    readings, sensors, plans = load_inputs(spark, fleet(tmp_path, EDGE_CASE_READINGS))
    duplicates, orphans = find_duplicates_and_orphans(readings, sensors, plans, max_ids)
    assert rows(orphans, "grid_power", "reason") == [
        (10, "unknown_plan"),
        (60, "unknown_sensor"),
        (70, "both"),
        *[(80, "unknown_sensor")] * 2,
    ]
    assert scanned.value == passes * len(EDGE_CASE_READINGS)
    numbered = rows(with_copy_number(readings, duplicates), "grid_power", "copy_no")
    assert len(numbered) == len(EDGE_CASE_READINGS)
    assert [row for row in numbered if row[1] > 1] == [
        (20, 2),
        (20, 3),
        (30, 4),
        (50, 2),
    ]
