"""Parquet tables with atomic commits.

Overwriting Parquet in place loses data if a job fails between deleting and writing. Instead, each
write goes to a new directory, and a small versioned commit file then lists the active directories.
Until that file exists, readers see the previous version, so a failed job leaves the table unchanged.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when, year
from pyspark.sql.types import StructType

from sunledger.functions.timestamps import DAY, floor_to, utc_date, utc_hours
from sunledger.operators.joins import intersect_keys
from sunledger.sources.folders import Location, OwnedFolder

COMMITS_DIR = "_commits"
_WRITE_PREFIX = "write=w"
_SNAPSHOT_PREFIX = "snapshot-"

# Small metadata values committed together with the data, such as the archive's last day.
CommitMetadata = Mapping[str, str | int | list[str]]


@dataclass(frozen=True)
class Partitioning:
    """Partition columns, coarsest first, and how each is derived from the `time` column.

    A partition's name is its values joined with slashes, such as '2023-01-20' or '2023-01-20/7'.
    In any partition filter, a date matches all of its hourly partitions.

    With `gather`, rows are shuffled by partition before writing to reduce the number of files.
    This is worthwhile for aggregated output, but not for a log that is already in time order.
    """

    time: str
    levels: Mapping[str, Callable[[str], Column]]
    gather: bool = False

    def columns(self) -> dict[str, Column]:
        return {name: transform(self.time) for name, transform in self.levels.items()}


def by_hour(time_col: str, gather: bool = False) -> Partitioning:
    levels = {
        "utc_date": utc_date,
        "utc_hour": lambda column: utc_hours(column).cast("int"),
    }
    return Partitioning(time_col, levels, gather)


def partition_by_date(time_col: str, gather: bool = False) -> Partitioning:
    return Partitioning(time_col, {"utc_date": utc_date}, gather)


def partition_by_year(time_col: str) -> Partitioning:
    return Partitioning(time_col, {"utc_year": lambda column: year(utc_date(column))})


class ConcurrentModificationError(RuntimeError):
    """Another job has already replaced rows that this job tried to replace. Retry this job."""


class Table:
    """A stored table, pinned to the version that this instance last loaded or committed."""

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self._partitioning = partitioning
        self._log = _CommitLog(self.root)
        self._written: dict[str, OwnedFolder] = {}
        self.reload()

    def reload(self) -> None:
        """Load the latest commit to pick up changes from other jobs."""
        self._commit = self._log.latest()

    @property
    def exists(self) -> bool:
        return bool(self._commit)

    @property
    def version(self) -> int:
        """The commit version that this instance is pinned to."""
        return self._commit.get("version", 0)

    @property
    def notes(self) -> CommitMetadata:
        return self._commit.get("notes", {})

    @property
    def partitions(self) -> set[str]:
        """The names of the non-empty partitions."""
        return {_parse_partition(folder) for folder in self._folders()}

    @property
    def kept_from(self) -> datetime | None:
        """The retention cutoff (a midnight) before which rows have expired, or None if unset."""
        return self.noted_time("kept_from")

    def noted_time(self, name: str, default: datetime | None = None) -> datetime | None:
        """Return a timestamp from the commit metadata, or `default` if it is missing."""
        return (
            datetime.fromisoformat(self.notes[name]) if name in self.notes else default
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that rows of `df` belong to.

        Partitions are time-based, which bounds the number of values collected to the driver.
        """
        if not self._folders():
            return []
        values = df.select(*self._partitioning.columns().values()).distinct()
        affected = {row[0] for row in values.selectExpr("concat_ws('/', *)").collect()}
        return sorted(affected & self.partitions)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Later commits do not affect the result."""
        return self.read_folders(self._folders(partitions))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given data directories, as listed in a commit file."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written to {self.root.path}")
        schema = StructType.fromJson(self._commit["schema"])
        if not folders:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.root.path)
        return reader.parquet(*(f"{self.root.path}/{name}" for name in folders)).drop(
            "write"
        )

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        added, schema = self._write(df)
        self._publish(added, [], schema, notes, appended=added)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append only rows whose key is not yet in their partition, making reruns idempotent."""
        partitions = self.partitions_of(df) if self._partitioning else None
        self.append(self.without_stored(df, key, partitions))

    def append_or_divert(
        self,
        df: DataFrame,
        columns: Sequence[str],
        route_to_other: Column,
        other: Table,
        other_columns: Sequence[str],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Append rows matching `route_to_other` to `other` and the rest here, in a single pass.

        Both tables must have the same partition columns. This table commits first.
        """
        own_exprs = self._partitioning.columns()
        other_exprs = other._partitioning.columns()
        partition_cols = {
            name: when(route_to_other, other_exprs[name]).otherwise(own_exprs[name])
            for name in own_exprs
        }
        routed = df.withColumns({"diverted": route_to_other, **partition_cols})
        routed = routed.select(
            *dict.fromkeys([*columns, *other_columns]), "diverted", *partition_cols
        )
        staging_dir = self.root.new_folder(_WRITE_PREFIX)
        routed.write.partitionBy("diverted", *partition_cols).parquet(staging_dir.path)
        for table, names, flag in (
            (self, columns, "false"),
            (other, other_columns, "true"),
        ):
            target = table.root.new_folder(_WRITE_PREFIX)
            staging_dir.hand_over(f"diverted={flag}", target)
            added = table._claim(target)
            table._publish(
                added, [], routed.select(*names, *partition_cols).schema, notes, added
            )
        staging_dir.delete()

    def without_stored(
        self,
        df: DataFrame,
        key: Sequence[str],
        partitions: Iterable[object] | None = None,
    ) -> DataFrame:
        """Anti-join `df` with this table or the given partitions on `key`, which must be non-null."""
        if not (folders := self._folders(partitions)):
            return df
        return df.join(
            intersect_keys(df, self.read_folders(folders), key), list(key), "left_anti"
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[object] | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the table or the given partitions with `df`, which may read from this table."""
        added, schema = self._write(df)
        self._publish(added, self._folders(partitions), schema, notes)

    def consolidate(self) -> None:
        """Compact partitions that span multiple writes into fewer, larger files."""
        write_counts = Counter(_parse_partition(folder) for folder in self._folders())
        if fragmented := [
            partition for partition, count in write_counts.items() if count > 1
        ]:
            partition_cols = self._partitioning.levels if self._partitioning else []
            self.replace(
                self.read(fragmented).hint("rebalance", *partition_cols), fragmented
            )

    def drop(self, partitions: Collection[object]) -> None:
        """Drop the given partitions, leaving the others unchanged."""
        if removed := self._folders(partitions):
            self._publish([], removed)

    def expire(self, now: datetime, retention: timedelta) -> None:
        """Drop partitions for UTC dates that ended at least `retention` before `now`.

        Their files are deleted only if this instance wrote them. See `read_expired` for the rest.
        """
        cutoff = floor_to(now - retention, DAY)
        cutoff = max(cutoff, self.kept_from or cutoff)
        removed = self._folders(self.partitions_before(cutoff))
        if removed or cutoff != self.kept_from:
            metadata = {
                "kept_from": cutoff.isoformat(),
                "expired": self._expired() + removed,
            }
            self._publish([], removed, notes=metadata)
        self.delete_retired(removed)

    def partitions_before(self, cutoff: datetime) -> list[str]:
        """Return the date or hour partitions that end at or before `cutoff`."""

        def has_ended(partition: str) -> bool:
            date, _, hour = partition.partition("/")
            # ISO dates sort lexicographically, except that years beyond 9999 start with a plus sign.
            return date[0] != "+" and (date, int(hour or 23)) < (
                str(cutoff.date()),
                cutoff.hour,
            )

        return sorted(filter(has_ended, self.partitions))

    def read_expired(self) -> DataFrame:
        """Read expired rows whose files still exist because another run wrote them."""
        return self.read_folders(self._expired())

    def delete_retired(self, candidates: Collection[str] | None = None) -> None:
        """Delete files that this instance wrote and the table no longer references."""
        for name in self._written.keys() - self._folders():
            if candidates is None or name in candidates:
                self._written.pop(name).delete(name.partition("/")[2])

    def unused_paths(self) -> list[str]:
        """Return unreferenced data directories for the storage owner to clean up.

        These were removed from the table by a later run than the one that wrote them, were left by
        a failed job, or are still being written.
        """
        referenced = set(self._folders())
        write_dirs = (
            name for name in self.root.names() if name.startswith(_WRITE_PREFIX)
        )
        existing = (
            name for write_dir in write_dirs for name in self._folders_in(write_dir)
        )
        return [
            f"{self.root.path}/{name}" for name in existing if name not in referenced
        ]

    def _folders(self, partitions: Iterable[object] | None = None) -> list[str]:
        folders = self._commit.get("folders", [])
        if partitions is None:
            return folders
        requested = {str(value) for value in partitions}
        folder_partitions = ((folder, _parse_partition(folder)) for folder in folders)
        return [
            folder
            for folder, name in folder_partitions
            if requested & {name, name.partition("/")[0]}
        ]

    def _expired(self) -> list[str]:
        return [
            name
            for name in self.notes.get("expired", [])
            if (self.root / name).exists()
        ]

    def _folders_in(self, write_dir: str) -> list[str]:
        folders = [write_dir]
        for _ in self._partitioning.levels if self._partitioning else ():
            folders = [
                f"{path}/{name}"
                for path in folders
                for name in (self.root / path).names()
            ]
        return folders

    def _write(self, df: DataFrame) -> tuple[list[str], StructType]:
        target = self.root.new_folder(_WRITE_PREFIX)
        partition_cols = self._partitioning.columns() if self._partitioning else {}
        df = df.withColumns(partition_cols)
        if partition_cols and self._partitioning.gather:
            # Unlike `repartition`, this splits a skewed partition across multiple tasks.
            df = df.hint("rebalance", *partition_cols)
        df.write.partitionBy(*partition_cols).parquet(target.path)
        return self._claim(target), df.schema

    def _claim(self, target: OwnedFolder) -> list[str]:
        folders = self._folders_in(target.name)
        self._written.update(dict.fromkeys(folders, target))
        return folders

    def _publish(
        self,
        added: Sequence[str],
        removed: Sequence[str],
        schema: StructType | None = None,
        notes: CommitMetadata | None = None,
        appended: Sequence[str] = (),
    ) -> None:
        while True:
            self.reload()
            current = set(self._folders())
            if not current.issuperset(removed):
                raise ConcurrentModificationError(self.root.path)
            commit = {
                "version": self.version + 1,
                "schema": self._commit.get("schema") or schema.jsonValue(),
                "folders": sorted(current.difference(removed).union(added)),
                "appended": list(appended),
                "notes": {**self.notes, **(notes or {})},
            }
            if self._log.add(commit):
                self._commit = commit
                return


class Snapshots:
    """A directory of files that is replaced atomically, such as a set of reports."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)
        self._log = _CommitLog(self._root)

    @property
    def exists(self) -> bool:
        return bool(self._log.latest())

    def current(self) -> str:
        """Return the path of the latest committed snapshot."""
        if commit := self._log.latest():
            return f"{self._root.path}/{commit['folder']}"
        raise FileNotFoundError(f"no snapshot has been published in {self._root.path}")

    def unused_paths(self) -> list[str]:
        """Return superseded and uncommitted snapshot paths for the storage owner to clean up."""
        current = self._log.latest().get("folder")
        snapshots = (
            name for name in self._root.names() if name.startswith(_SNAPSHOT_PREFIX)
        )
        return [f"{self._root.path}/{name}" for name in snapshots if name != current]

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new snapshot path and commit it if the block exits without an error."""
        folder = self._root.new_folder(_SNAPSHOT_PREFIX)
        yield folder.path
        while not self._log.add({"folder": folder.name}):
            self._log.latest()


class _CommitLog:
    """A log of versioned JSON commit files. The highest version is current."""

    def __init__(self, root: Location):
        self._folder = root / COMMITS_DIR
        self._version = 0

    def latest(self) -> dict:
        # Use exponential search to avoid listing every commit of a long-running stream.
        step = 1
        while step:
            if (self._folder / _commit_filename(self._version + step)).exists():
                self._version, step = self._version + step, step * 2
            else:
                step //= 2
        if not self._version:
            return {}
        return json.loads((self._folder / _commit_filename(self._version)).read_text())

    def add(self, commit: dict) -> bool:
        """Write the version after the last one read. Return False if another job wrote it first."""
        return self._folder.add_file(
            _commit_filename(self._version + 1), json.dumps(commit)
        )


def _commit_filename(version: int) -> str:
    return f"{version:010}.json"


def _parse_partition(folder: str) -> str:
    """Extract the partition name from `write=<id>/<column>=<value>/...`; empty if unpartitioned."""
    return "/".join(level.partition("=")[2] for level in folder.split("/")[1:])
