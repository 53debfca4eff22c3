"""Jobs that populate and export the daily history archive.

The archive in the output directory is initialized from the input archive and is append-only.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sunledger import defaults
from sunledger.functions.timestamps import DAY, floor_to
from sunledger.operators.archive import classify_csv_lines
from sunledger.operators.ranges import filter_time_range
from sunledger.schemas import DAY_COLUMNS
from sunledger.sources.archive_csv import (
    read_archive_export,
    read_csv_lines,
    write_archive_csv,
)
from sunledger.sources.history import (
    ArchiveBounds,
    get_archive_bounds,
    load_computed_days,
)
from sunledger.sources.scratch import materialize
from sunledger.sources.warehouse import Warehouse, load

_SENSOR_DAY_KEY = ["sensor_id", "bucket_1d"]


def import_archive_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Import daily CSV rows into `archive_days` and quarantine rejects in `rejected_csv_lines`.

    Reads the five- or seven-column files (with headers) at `csv_path` in filename order, or the
    `archive_csv_lines` table by default. Returns the outcome of every data line.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    archive = _Archive(source, target)
    lines = (
        read_csv_lines(spark, csv_path)
        if csv_path
        else source.read("archive_csv_lines")
    )
    classified = materialize(
        classify_csv_lines(
            lines, archive.days, source.read("sensors"), source.read("tariff_plans")
        )
    )
    # Include a content hash in the key, as a file may be re-uploaded with different lines.
    keyed = classified.selectExpr(
        "*", "concat_ws(':', file_id, line_no, md5(line)) source_line"
    )
    loaded = keyed.filter("outcome = 'loaded'").withColumn("origin", lit("archive"))
    # Lines loaded by an earlier import now count as already archived; do not quarantine them.
    rejected = archive.table.without_stored(
        keyed.filter("outcome <> 'loaded'"), ["source_line"]
    )
    # Rejection reasons depend on the current archive state, so write them before updating it.
    target.table("rejected_csv_lines").append_new(
        rejected.selectExpr("source_line", "line", "outcome AS reason"), ["source_line"]
    )
    archive.add(loaded, archive.bounds())
    return classified.drop("line")


def advance_archive_cutover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_cutover: datetime = defaults.NOW - defaults.DAILY_HORIZON,
    cutover: datetime | None = None,
) -> DataFrame:
    """Append daily rollups through `new_cutover` to `archive_days` and advance the cutover.

    Choose a day that the daily refresh no longer recomputes. The rows and the new cutover are
    committed atomically. Archived rows take precedence; conflicting computed rows are recorded in
    `skipped_days`. Returns the full archive with each row's `origin`.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    archive = _Archive(source, target)
    bounds = archive.bounds(cutover)
    new_cutover = max(floor_to(new_cutover, DAY), bounds.cutover)
    archived = filter_time_range(archive.days, bounds.cutover, new_cutover, "bucket_1d")
    computed = materialize(
        load_computed_days(source, after=bounds.cutover, through=new_cutover)
    )
    skipped = computed.join(archived, _SENSOR_DAY_KEY, "left_semi")
    inserted = computed.join(archived, _SENSOR_DAY_KEY, "left_anti")
    # Write the skipped days first: once the cutover advances, a rerun no longer finds them.
    target.table("skipped_days").append_new(skipped, [*_SENSOR_DAY_KEY, "plan_id"])
    archive.add(
        _with_origin(inserted, "computed"), bounds._replace(cutover=new_cutover)
    )
    return archive.table.read().select(*DAY_COLUMNS, "origin")


def export_archive_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the archive as CSV files in `archive_export`, replacing the previous export.

    Returns the rows read back from the exported files.
    """
    exports = Warehouse.for_output(spark, output_dir).snapshots("archive_export")
    with exports.publish() as export_dir:
        write_archive_csv(load(spark, data_dir, "archive_days"), export_dir)
    return read_archive_export(spark, export_dir)


class _Archive:
    """The archive table in `target`. Reads fall back to `source` if it does not exist yet."""

    def __init__(self, source: Warehouse, target: Warehouse):
        self.table = target.table("archive_days")
        self._home = target if self.table.exists else source
        self.days = self._home.read("archive_days")

    def bounds(self, cutover: datetime | None = None) -> ArchiveBounds:
        return get_archive_bounds(self._home, cutover)

    def add(self, df: DataFrame, bounds: ArchiveBounds) -> None:
        df = df.select(*DAY_COLUMNS, "origin", "source_line")
        if not self.table.exists:
            df = _with_origin(self.days, "archive").unionByName(df)
        self.table.append(df, bounds.as_notes())


def _with_origin(df: DataFrame, origin: str) -> DataFrame:
    return df.selectExpr(
        *DAY_COLUMNS, f"'{origin}' AS origin", "string(NULL) AS source_line"
    )
