"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunledger.schemas import INPUT_SCHEMAS
from sunledger.sources.folders import Location


def at(text: str, **later: float) -> datetime:
    """Parse an ISO timestamp as UTC and add an optional offset: `at("2023-01-20", hours=8)`."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC) + timedelta(**later)


def create_dataframe(
    spark: SparkSession, schema: str, values: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the named input schema. Missing fields default to null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(INPUT_SCHEMAS[name]))


def table(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, records), INPUT_SCHEMAS[name])


def write_inputs(folder: Path, **records: Iterable[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, records.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [
        _to_python(arrow_table.column(name))
        for name in columns or arrow_table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating float error from summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert is_equal, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def get_reference_sql(entry_point: Callable) -> str | None:
    """Return an entry point's reference SQL from its sibling `_sql` module, if any."""
    module = f"{entry_point.__module__}_sql"
    if find_spec(module) is None:
        return None
    return getattr(import_module(module), entry_point.__name__.upper(), None)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.is_file() or any(path.glob("*.parquet")):
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result` has the same columns, types and rows as the SQL query's output."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(rows(actual), rows(expected))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)


@contextmanager
def crash_on_commit(table_name: str) -> Iterator[None]:
    """Inject a failure just before a commit to `table_name` and assert that the block raises."""
    original_add_file = Location.add_file

    def failing_add_file(folder: Location, name: str, text: str) -> bool:
        if Path(folder.path).parent.name == table_name:
            raise InterruptedError("staged crash")
        return original_add_file(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(Location, "add_file", failing_add_file)
        yield


@contextmanager
def untouched(folder: str, but: str) -> Iterator[None]:
    """Assert that the block only reads and writes partitions whose path contains `but`."""

    def list_other_partition_files() -> set[Path]:
        files = Path(folder).glob("**/utc_date=*/**/*.parquet")
        return {path for path in files if f"{but}/" not in str(path)}

    original_contents = {
        path: path.read_bytes() for path in list_other_partition_files()
    }
    for path in original_contents:
        # Temporarily corrupt the file so that any attempt to read it fails the test.
        path.write_bytes(b"?" * len(original_contents[path]))
    yield
    assert original_contents and list_other_partition_files() == set(original_contents)
    for path, content in original_contents.items():
        path.write_bytes(content)


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0]) for field in arrow_table.schema
    ]


def _to_python(column: pa.ChunkedArray) -> list:
    if not pa.types.is_timestamp(column.type):
        return column.to_pylist()
    naive_timestamps = column.cast(pa.timestamp("us")).to_pylist()
    return [value and value.replace(tzinfo=UTC) for value in naive_timestamps]


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )
        for value in row
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
