"""Streaming job runner with exactly-once micro-batch writes to multiple tables."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamReader

from sunledger.functions.timestamps import MILLISECOND
from sunledger.schemas import INPUT_SCHEMAS
from sunledger.sources.folders import Location
from sunledger.sources.scratch import scratch_scope
from sunledger.sources.tables import COMMITS_DIR, CommitMetadata, Table
from sunledger.sources.warehouse import Warehouse

# Initial row-wise transform of an input. It is part of the streaming plan, so it prunes the scan.
PrepareFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Pace:
    """Trigger interval and maximum number of new files per micro-batch, read oldest first.

    Without an `interval` the stream stops once it has caught up. With one it runs until stopped.
    """

    interval: timedelta | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes. Tables record their last batch ID and skip replays."""

    stream_id: str
    number: int

    def is_in(self, table: Table) -> bool:
        table.reload()
        return table.notes.get(self.stream_id, self.number - 1) >= self.number

    @property
    def note(self) -> CommitMetadata:
        return {self.stream_id: self.number}

    def append(
        self, table: Table, df: DataFrame, notes: CommitMetadata | None = None
    ) -> None:
        if not self.is_in(table):
            table.append(df, {**(notes or {}), **self.note})

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[object] | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        if not self.is_in(table):
            # Files replaced by the previous batch were retained until now for in-flight readers.
            table.delete_retired()
            table.replace(df, partitions, {**(notes or {}), **self.note})


class StreamingJob:
    """A streaming job with its source, target and checkpoint locations and its trigger settings."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        restart_dir: str | None,
        pace: Pace,
    ):
        self.spark = spark
        self.source = Warehouse(spark, data_dir)
        self.target = Warehouse.for_output(spark, output_dir)
        self.restart = Warehouse(
            spark, restart_dir or f"{self.target.folder}/restart/{name}"
        )
        self._pace = pace

    def run(
        self, inputs: Mapping[str, PrepareFn], handler: Callable[..., None]
    ) -> None:
        """Call `handler(batch, *dfs)` for each micro-batch, with one prepared DataFrame per input."""
        sources = {name: self._feed(name, prepare) for name, prepare in inputs.items()}
        tagged_streams = (
            df.select(struct("*").alias(name)) for name, (df, _) in sources.items()
        )

        def dispatch_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
            handler(
                batch,
                *(
                    resolve(batch_df.filter(f"{name} IS NOT NULL").select(f"{name}.*"))
                    for name, (_, resolve) in sources.items()
                ),
            )

        combined_stream = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
        )
        self._consume(combined_stream, dispatch_batch)

    def _consume(
        self, stream_df: DataFrame, handler: Callable[[MicroBatch, DataFrame], None]
    ) -> None:
        """Call `handler(batch, batch_df)` for each micro-batch of a streaming DataFrame."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = self.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope(self.spark):
                handler(MicroBatch(stream_id, batch_id), batch_df)

        writer = stream_df.writeStream.foreachBatch(process_batch)
        if self._pace.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            interval_ms = self._pace.interval // MILLISECOND
            writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
        query = writer.start(checkpointLocation=f"{self.restart.folder}/progress")
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not Location(self.spark, f"{self.restart.folder}/progress/commits").names():
            # No batch has ever been committed. Run an empty one to initialize the table schemas.
            handler(
                MicroBatch(query.id, -1),
                self.spark.createDataFrame([], stream_df.schema),
            )

    def _files(self, name: str) -> DataFrame:
        """Read an input's plain Parquet files as a stream."""
        reader = (
            self._reader()
            .schema(INPUT_SCHEMAS[name])
            .option("recursiveFileLookup", "true")
        )
        path = self.source.plain_path(name)
        if Location(self.spark, path).is_file():
            # The streaming file source accepts a directory or a glob, but not a single file path.
            parent_dir, _, file_name = path.rpartition("/")
            path = f"{parent_dir}/{{{file_name}}}"
        return reader.parquet(path)

    def _feed(self, name: str, prepare: PrepareFn) -> tuple[DataFrame, PrepareFn]:
        """Return an input's stream and a function that resolves its batches to prepared rows."""
        if not self.source.is_stored(name):
            return prepare(self._files(name)), lambda df: df

        # Stream a stored table from its commit log. The version that was current on the first run
        # provides the initial snapshot, and each later commit lists the folders it appended.
        table = self.source.table(name)
        checkpoint_root = Location(self.spark, self.restart.folder)
        checkpoint_root.add_file(f"{name}.version", str(table.version))
        start_version = int((checkpoint_root / f"{name}.version").read_text())

        def read_new_rows(commits: DataFrame) -> DataFrame:
            folders = [folder for commit in commits.collect() for folder in commit.new]
            return prepare(
                table.read_folders(folders).select(*INPUT_SCHEMAS[name].names)
            )

        commits = (
            self._reader()
            .schema("version BIGINT, folders ARRAY<STRING>, appended ARRAY<STRING>")
            .json(f"{table.root.path}/{COMMITS_DIR}")
            .filter(f"version >= {start_version}")
            .selectExpr(f"if(version = {start_version}, folders, appended) AS new")
        )
        return commits, read_new_rows

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream
        if self._pace.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        return reader
