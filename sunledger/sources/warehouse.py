"""Access tables by name in a warehouse directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.schemas import INPUT_SCHEMAS
from sunledger.sources.folders import Location
from sunledger.sources.scratch import new_scratch_path
from sunledger.sources.tables import (
    COMMITS_DIR,
    Snapshots,
    Table,
    partition_by_date,
    by_hour,
    partition_by_year,
)

# Partitioning of stored tables. Hourly partitions are used where each small update rereads or
# rewrites the affected partitions. Unlisted tables are auxiliary or have one row per device.
PARTITIONING = {
    "messages": partition_by_date("received_at"),
    "rejected_messages": partition_by_date("received_at"),
    "readings": partition_by_date("time"),
    "compacted_readings": partition_by_date("time"),
    "distinct_readings": by_hour("time", gather=True),
    "power_rollup": by_hour("bucket_5m", gather=True),
    "live_power_rollup": by_hour("bucket_5m", gather=True),
    "daily_rollup": partition_by_date("bucket_1d", gather=True),
    "live_daily_rollup": partition_by_date("bucket_1d", gather=True),
    "alarm_buffer": by_hour("time"),
    "alarm_context": by_hour("time", gather=True),
    "meter_intervals": partition_by_date("interval_start", gather=True),
    "archive_days": partition_by_year("bucket_1d"),
    "daily_credit": partition_by_date("time", gather=True),
}

# Jobs initialize these tables as empty. Other inputs are copied in full before being modified.
_LOG_TABLES = ("messages", "readings")


class Warehouse:
    """The directory that a job reads its inputs from or writes its tables to.

    Input `name` is either plain Parquet (one or more files) at `<folder>/<name>.parquet`, or a
    table stored by a job at `<folder>/<name>`. This lets one job's output be the next job's input,
    and lets a job write to the directory it reads from.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @classmethod
    def for_output(cls, spark: SparkSession, folder: str | None) -> Warehouse:
        """Return the warehouse at `folder`, or a new one in shared scratch space if it is None."""
        return cls(spark, new_scratch_path(spark) if folder is None else folder)

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", PARTITIONING.get(name))

    def stored_names(self) -> list[str]:
        """Return the names of the stored tables and snapshot directories."""
        root = Location(self.spark, self.folder)
        folders = (name for name in root.names() if not (root / name).is_file())
        return [name for name in folders if (root / name / COMMITS_DIR).exists()]

    def snapshots(self, name: str) -> Snapshots:
        return Snapshots(self.spark, f"{self.folder}/{name}")

    def plain_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def is_stored(self, name: str) -> bool:
        """Return whether input `name` is a stored table rather than plain Parquet."""
        if not Location(self.spark, f"{self.folder}/{name}/{COMMITS_DIR}").exists():
            return False
        if name in _LOG_TABLES and Location(self.spark, self.plain_path(name)).exists():
            raise ValueError(
                f"{self.folder} holds both {name} and {name}.parquet; keep one there"
            )
        return self.table(name).exists

    def read(self, name: str) -> DataFrame:
        """Read an input with its declared schema. Stored tables keep their partition columns."""
        schema = INPUT_SCHEMAS[name]
        if not self.is_stored(name):
            return self.spark.read.schema(schema).parquet(self.plain_path(name))
        partition_cols = PARTITIONING[name].levels if name in PARTITIONING else []
        return self.table(name).read().select(*schema.names, *partition_cols)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the warehouse at `data_dir`."""
    return Warehouse(spark, data_dir).read(name)
