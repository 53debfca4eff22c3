"""Upload validation and historical reports for the daily archive.

The archive has one row per sensor and day, so per-sensor windows are bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    desc,
    expr,
    greatest,
    inline,
    lit,
    regexp_replace,
    row_number,
    split,
    struct,
    trunc,
    try_add,
    try_subtract,
    when,
    year,
)

from sunledger.functions.aggregates import min_struct
from sunledger.functions.numbers import to_watt_hours
from sunledger.functions.timestamps import calendar_bucket, utc_date, utc_midnight
from sunledger.operators.joins import join_summary, broadcast_keys_if_small
from sunledger.operators.medians import middle_values
from sunledger.operators.quality import check_references
from sunledger.schemas import DAY_COLUMNS, DAY_METRICS, DAY_KEY
from sunledger.sources.scratch import materialize

# Regex patterns for valid fields in an uploaded CSV line.
_DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT00:00:00Z"
_ID_PATTERN = r"[+-]?\d++"
_NUMBER_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a `well_formed` flag and the archive columns (null if malformed).

    Spark's CSV reader accepts whitespace, 'NaN' and short lines, and cannot mix five-field and
    seven-field lines. Each line is therefore validated against a regex first, which guarantees
    that no field contains a comma or a quote.
    """
    patterns = (_DAY_PATTERN, _ID_PATTERN, _NUMBER_PATTERN)
    day, key, number = (f'(?:{pattern}|"(?:{pattern})?")?' for pattern in patterns)
    line_pattern = rf"\A{day},{key},{key},{number},{number}(?:,{number},{number})?\r?\z"
    raw_fields = {
        name: f"nullif(get(fields, {index}), '')"
        for index, name in enumerate(DAY_COLUMNS)
    }
    typed_columns = {
        "bucket_1d": utc_midnight(
            expr(f"try_cast(left({raw_fields['bucket_1d']}, 10) AS DATE)")
        ),
        **{
            name: expr(f"try_cast({raw_fields[name]} AS BIGINT)")
            for name in DAY_KEY[1:]
        },
        **{
            name: expr(f"try_cast({raw_fields[name]} AS DOUBLE)")
            for name in DAY_METRICS
        },
    }
    in_range = {
        **{name: f"{name} IS NOT NULL" for name in DAY_KEY},
        **{name: f"abs({name}) < double('infinity')" for name in DAY_METRICS},
    }
    checks = [
        f"({raw_fields[name]} IS NULL OR {in_range[name]})" for name in DAY_COLUMNS
    ]
    unquoted_line = regexp_replace("line", '["\r]', "")
    fields = when(col("line").rlike(line_pattern), split(unquoted_line, ","))
    return (
        lines.filter("line_no > 1")
        # A generator stops the optimizer from inlining the split into every downstream filter.
        .select("*", inline(array(struct(fields.alias("fields")))))
        .withColumns(typed_columns)
        .withColumn("well_formed", expr(" AND ".join(["fields IS NOT NULL", *checks])))
        .selectExpr(
            *lines.columns,
            "well_formed",
            *(f"if(well_formed, {name}, NULL) AS {name}" for name in DAY_COLUMNS),
        )
    )


def classify_csv_lines(
    lines: DataFrame, archive: DataFrame, sensors: DataFrame, plans: DataFrame
) -> DataFrame:
    """Parse each uploaded data line and assign it an `outcome`.

    A valid line is 'loaded' if it is the first, by `file_id` and `line_no`, for a sensor and day
    not yet in the archive.
    """
    join_keys = ["sensor_id", "bucket_1d"]
    reason_sql = """CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN bucket_1d IS NULL OR sensor_id IS NULL OR plan_id IS NULL THEN 'missing_key'
        WHEN reason = 'both' THEN 'unknown_sensor'
        ELSE reason END"""
    parsed = check_references(parse_csv_lines(lines), sensors, plans)
    validated = materialize(parsed.withColumn("reason", expr(reason_sql)))
    uploaded_days = materialize(
        validated.filter("reason IS NULL")
        .groupBy(*join_keys)
        .agg(min_struct("file_id", "line_no").alias("first_line"))
    )
    # Semi-join on the uploaded days first to avoid shuffling the archive when the upload is small.
    existing_days = archive.join(uploaded_days, join_keys, "left_semi")
    new_days = uploaded_days.join(existing_days, join_keys, "left_anti")
    outcome_sql = """CASE WHEN reason IS NOT NULL THEN reason
                      WHEN first_line IS NULL THEN 'already_archived'
                      WHEN first_line = struct(file_id, line_no) THEN 'loaded'
                      ELSE 'duplicate' END"""
    return join_summary(validated, new_days, join_keys, "left").selectExpr(
        "file_id", "line_no", f"{outcome_sql} AS outcome", *DAY_COLUMNS, "line"
    )


def filter_usable_days(archive: DataFrame) -> DataFrame:
    """Keep days with a non-negative yield. A negative yield indicates a counter reset."""
    return archive.filter("energy_1d >= 0")


def with_grid_standard(days: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add `grid_standard`, a proxy for region, and drop rows of sensors that have none."""
    regions = sensors.filter("grid_standard IS NOT NULL")
    return days.join(
        regions.selectExpr("id AS sensor_id", "grid_standard"), "sensor_id"
    )


def archive_continuity(archive: DataFrame, tolerance_wh: int = 100) -> DataFrame:
    """Return days that follow a gap or whose opening counter differs from the previous close."""
    sensor_window = Window.partitionBy("sensor_id").orderBy(
        "bucket_1d", "total", "plan_id"
    )

    def lag(name: str) -> Column:
        return F.lag(name).over(sensor_window)

    days = archive.withColumns(
        {
            "date": utc_date("bucket_1d"),
            "total_wh": to_watt_hours(col("total")),
            "energy_wh": to_watt_hours(col("energy_1d")),
        }
    )
    expected_wh = try_add(lag("total_wh"), lag("energy_wh"))
    return days.select(
        "sensor_id",
        "bucket_1d",
        lag("bucket_1d").alias("previous_day"),
        greatest(datediff("date", lag("date")) - 1, lit(0)).alias("missing_days"),
        try_subtract("total_wh", expected_wh).alias("mismatch_wh"),
    ).filter(f"missing_days > 0 OR abs(mismatch_wh) > {tolerance_wh}")


def top_producers(archive: DataFrame, sensors: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` sensors per inverter type and month, ranked by energy in whole Wh."""
    sensors_with_type = sensors.filter("inverter_type IS NOT NULL")
    rank_window = Window.partitionBy("inverter_type", "time").orderBy(
        desc("energy_wh"), "sensor_id"
    )
    return (
        archive.filter("energy_1d IS NOT NULL")
        .groupBy("sensor_id", calendar_bucket("bucket_1d", "month").alias("time"))
        .agg(
            F.sum(to_watt_hours(col("energy_1d"))).alias("energy_wh"),
            count("*").alias("n_days"),
        )
        .join(
            sensors_with_type.selectExpr("id AS sensor_id", "inverter_type"),
            "sensor_id",
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .select("inverter_type", "time", "place", "sensor_id", "energy_wh", "n_days")
    )


def year_over_year(archive: DataFrame) -> DataFrame:
    """Return monthly yield with a year-over-year comparison and the year-to-date total."""
    month = trunc(utc_date("bucket_1d"), "month").alias("month")
    month_index = expr("year(month) * 12 + month(month)")
    prior_year_window = (
        Window.partitionBy("sensor_id").orderBy(month_index).rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("sensor_id", year("month")).orderBy("month")
    return (
        filter_usable_days(archive)
        .groupBy("sensor_id", month)
        .agg(F.sum("energy_1d").alias("energy"), count("*").alias("n_days"))
        .withColumns(
            {
                "time": utc_midnight("month"),
                "prior_energy": F.max("energy").over(prior_year_window),
                "prior_days": F.max("n_days").over(prior_year_window),
            }
        )
        .withColumn("energy_ytd", F.sum("energy").over(ytd_window))
        .selectExpr(
            "sensor_id",
            "time",
            "energy",
            "n_days",
            "energy_ytd",
            "prior_energy",
            "prior_days",
            "try_divide(energy / n_days, prior_energy / prior_days) AS daily_ratio",
        )
    )


def peer_underperformance(
    archive: DataFrame, sensors: DataFrame, min_ratio: float = 0.5, min_peers: int = 3
) -> DataFrame:
    """Return days when a sensor's yield is below `min_ratio` times its grid standard's median.

    Yields are normalised by each sensor's daily maximum to make installation sizes comparable.
    """
    peer_keys = ["grid_standard", "bucket_1d"]
    days = filter_usable_days(archive)
    max_yields = (
        days.groupBy("sensor_id")
        .agg(F.max("energy_1d").alias("best"))
        .filter("best > 0")
    )
    yields = materialize(
        days.join(
            broadcast_keys_if_small(with_grid_standard(max_yields, sensors)),
            "sensor_id",
        ).selectExpr("sensor_id", *peer_keys, "energy_1d / best AS relative_yield")
    )
    medians = middle_values(yields, peer_keys, "relative_yield").selectExpr(
        *peer_keys,
        "(middle_low + middle_high) / 2 AS peer_median",
        "n_values AS n_peers",
    )
    return (
        join_summary(
            yields,
            broadcast_keys_if_small(medians.filter(f"n_peers >= {min_peers}")),
            peer_keys,
        )
        .filter(col("relative_yield") < col("peer_median") * min_ratio)
        .select(
            "sensor_id",
            "bucket_1d",
            "grid_standard",
            "relative_yield",
            "peer_median",
            "n_peers",
        )
    )
