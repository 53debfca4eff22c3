from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from sunledger.sources.archive_csv import read_csv_lines
from sunledger.sources.scratch import (
    materialize,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
)
from sunledger.sources.tables import (
    ConcurrentModificationError,
    Snapshots,
    Table,
    partition_by_date,
)
from sunledger.sources.warehouse import Warehouse
from tests.helpers import at, create_dataframe, rows, setting, table, write_inputs


@pytest.fixture
def open_table(spark, out):
    return lambda: Table(spark, out, partition_by_date("time"))


@pytest.fixture
def on_days(spark):
    """Return a factory that builds a DataFrame from (day of January 2023, id) pairs."""
    return lambda *pairs: create_dataframe(
        spark,
        "time TIMESTAMP, id INT",
        [(at(f"2023-01-{day:02}"), id) for day, id in pairs],
    )


def ids(source_table):
    return [id for (id,) in rows(source_table.read(), "id")]


def test_replace_clears_target_partitions_without_new_rows(open_table, on_days):
    target_table = open_table()
    target_table.append(on_days((1, 1), (2, 2), (3, 3)))
    target_table.replace(on_days((2, 20)), ["2023-01-02", "2023-01-03"])
    assert ids(open_table()) == [1, 20]
    assert open_table().partitions == {"2023-01-01", "2023-01-02"}


def test_failed_write_leaves_table_unchanged(open_table, on_days):
    target_table = open_table()
    target_table.append(on_days((1, 1)))
    with pytest.raises(PySparkException, match="broken"):
        target_table.replace(
            target_table.read().selectExpr("time", "int(raise_error('broken')) AS id")
        )
    assert ids(open_table()) == [1]


def test_reader_has_snapshot_isolation_during_replace(open_table, on_days):
    open_table().append(on_days((1, 1)))
    reader = open_table()
    open_table().replace(on_days((1, 2)))
    assert (ids(reader), ids(open_table())) == ([1], [2])


def test_replace_preserves_concurrently_appended_rows(open_table, on_days):
    open_table().append(on_days((1, 1)))
    stale_writer = open_table()
    open_table().append(on_days((1, 2)))
    stale_writer.replace(stale_writer.read().selectExpr("time", "id * 10 AS id"))
    assert ids(open_table()) == [2, 10]


def test_conflicting_replace_raises_concurrent_modification_error(open_table, on_days):
    open_table().append(on_days((1, 1)))
    stale_writer = open_table()
    open_table().replace(on_days((1, 2)))
    with pytest.raises(ConcurrentModificationError):
        stale_writer.replace(on_days((1, 3)))
    assert ids(open_table()) == [2]


def test_delete_retired_removes_only_directories_from_same_run(
    open_table, on_days, out
):
    open_table().append(on_days((1, 1)))
    target_table = open_table()
    target_table.append(on_days((2, 2), (3, 3)))
    target_table.drop(["2023-01-01", "2023-01-02"])
    target_table.delete_retired()

    on_disk = {path.name: str(path) for path in Path(out).glob("*/utc_date=*")}
    assert sorted(on_disk) == ["utc_date=2023-01-01", "utc_date=2023-01-03"]
    assert target_table.unused_paths() == [on_disk["utc_date=2023-01-01"]]
    assert ids(target_table) == [3]


def test_empty_table_has_schema_and_missing_table_raises(open_table, on_days):
    with pytest.raises(FileNotFoundError):
        open_table().read()
    open_table().append(on_days())
    assert open_table().read().columns == ["time", "id", "utc_date"]


def test_uncommitted_snapshot_is_never_current(spark, out):
    with Snapshots(spark, out).publish() as committed_path:
        pass
    with pytest.raises(InterruptedError), Snapshots(spark, out).publish():
        assert Snapshots(spark, out).current() == committed_path
        raise InterruptedError
    assert Snapshots(spark, out).current() == committed_path


def test_dimension_table_overrides_input_but_ambiguous_log_source_raises(
    spark, tmp_path
):
    warehouse = Warehouse(spark, write_inputs(tmp_path, sensors=[{"id": 1}]))
    assert rows(warehouse.read("sensors"), "id") == [(1,)]
    warehouse.table("sensors").replace(table(spark, "sensors", [{"id": 2}]))
    assert rows(warehouse.read("sensors"), "id") == [(2,)]

    warehouse.table("readings").append(table(spark, "readings", []))
    with pytest.raises(ValueError, match="both"):
        warehouse.read("readings")


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": [f"line {i}\r" for i in range(300)],
        "b.csv": ["head", "", "tail"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", "200"):
        result = rows(read_csv_lines(spark, str(tmp_path)))
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert [
        (Path(path).name, line_no, line) for path, line_no, line in result
    ] == expected


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.sparkContext.getCheckpointDir())


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_input_paths(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    outer_df = materialize(spark.range(3))
    scoped_files = []
    with scratch_scope(spark):
        run_concurrently(
            spark, lambda: scoped_files.extend(get_input_paths(materialize(outer_df)))
        )
        assert scoped_files and all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))
