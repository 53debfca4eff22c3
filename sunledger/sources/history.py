"""Build a warehouse's ledger from its archive, readings and tariffs."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sunledger import defaults
from sunledger.functions.timestamps import DAY, as_utc, ceil_to, floor_to
from sunledger.operators.ledger import Ledger, daily_ledger
from sunledger.operators.ranges import filter_time_range
from sunledger.operators.rollups import daily_rollup
from sunledger.schemas import DAY_COLUMNS
from sunledger.sources.tables import CommitMetadata
from sunledger.sources.warehouse import Warehouse


class ArchiveBounds(NamedTuple):
    """The last archived day, and the day through which rows are unique per sensor and day.

    The two diverge once computed days are merged in, since those may be split across plans.
    """

    cutover: datetime
    settled_through: datetime

    def as_notes(self) -> CommitMetadata:
        return {
            name: timestamp.isoformat() for name, timestamp in self._asdict().items()
        }


def get_archive_bounds(
    warehouse: Warehouse, cutover: datetime | None = None
) -> ArchiveBounds:
    """Return the bounds for `cutover`, falling back to the archive's metadata, then the default."""
    archive = warehouse.table("archive_days")
    cutover = as_utc(cutover or archive.noted_time("cutover", defaults.CUTOVER))
    return ArchiveBounds(
        cutover, min(cutover, archive.noted_time("settled_through", cutover))
    )


def load_computed_days(
    warehouse: Warehouse, after: datetime, through: datetime | None = None
) -> DataFrame:
    """Return the daily rollup from `after` (exclusive) to `through` (inclusive).

    Days are computed from their readings while those are retained, so the result never depends on
    when the stored rollup was last refreshed. The stored rollup is used only for days whose
    readings have expired, and `reconcile_daily_rollup` ensures that it contains them.
    """
    start = floor_to(after, DAY) + DAY
    end = None if through is None else floor_to(through, DAY) + DAY
    retained_from = max(start, warehouse.table("readings").kept_from or start)
    computed = daily_rollup(
        filter_time_range(
            warehouse.read("readings"), retained_from, end, include_end=False
        )
    )
    if retained_from == start:
        return computed
    stored = warehouse.table("daily_rollup").read()
    historical = filter_time_range(
        stored, start, min(retained_from, end or retained_from), "bucket_1d", False
    )
    return computed.unionByName(historical.select(*DAY_COLUMNS))


def load_ledger(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    computed_through: datetime | None = None,
) -> Ledger:
    """Load the ledger for days beginning between `start` and `end`, reading only their inputs.

    `computed_through` excludes readings from later days, such as the current incomplete day.
    """
    warehouse = Warehouse(spark, data_dir)
    bounds = get_archive_bounds(warehouse, cutover)
    after = (
        bounds.cutover
        if start is None
        else max(bounds.cutover, ceil_to(start, DAY) - DAY)
    )
    through = min(
        (as_utc(limit) for limit in (end, computed_through) if limit), default=None
    )
    return daily_ledger(
        filter_time_range(warehouse.read("archive_days"), start, end, "bucket_1d"),
        load_computed_days(warehouse, after, through),
        warehouse.read("tariff_plans"),
        *bounds,
    )
