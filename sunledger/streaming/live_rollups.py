"""Rollup tables that are updated incrementally from each micro-batch of readings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sunledger.functions.timestamps import shift_timestamp
from sunledger.operators import rollups
from sunledger.sources.scratch import materialize
from sunledger.sources.tables import Table
from sunledger.streaming.runner import MicroBatch


@dataclass(frozen=True)
class LiveRollup:
    """A rollup that stores final metrics and their partial aggregates (`parts`) after each batch."""

    name: str
    measures: Sequence[str]
    parts: Sequence[str]
    summarise: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    finish: Callable[..., DataFrame]

    def take_in(self, batch: MicroBatch, table: Table, readings: DataFrame) -> None:
        """Merge readings into the rollup, reading and rewriting only the affected partitions."""
        if batch.is_in(table):
            return
        partials = self.summarise(readings)
        affected_partitions = []
        if table.exists:
            partials = materialize(partials)
            affected_partitions = table.partitions_of(partials)
            partials = self.merge(
                table.read(affected_partitions)
                .select(*partials.columns)
                .union(partials)
            )
        batch.replace(
            table, self.finish(partials, extra=self.parts), affected_partitions
        )

    def figures(self, table: Table) -> DataFrame:
        return table.read().drop(*self.parts, "utc_date", "utc_hour")


LIVE_DAILY_ROLLUP = LiveRollup(
    "live_daily_rollup",
    ("total_energy", "grid_power"),
    rollups.DAY_PARTIAL_COLUMNS,
    rollups.day_partials,
    rollups.merge_day_partials,
    rollups.finish_days,
)
LIVE_POWER_ROLLUP = LiveRollup(
    "live_power_rollup",
    tuple(rollups.POWER_MEANS.values()),
    rollups.POWER_PARTIAL_COLUMNS,
    rollups.power_partials,
    rollups.merge_power_partials,
    rollups.finish_power,
)


def is_late(horizon: timedelta) -> Column:
    return col("stored_at") > shift_timestamp("time", horizon)
