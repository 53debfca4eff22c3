"""Estimation of logger clock offsets from event and ingestion times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, least, row_number, when

from sunledger.functions.timestamps import utc_date
from sunledger.operators.joins import broadcast_keys_if_small
from sunledger.sources.scratch import materialize

# An offset is accepted if at least AGREEING_MINUTES per-minute estimates are within AGREEMENT_MS.
AGREEING_MINUTES, AGREEMENT_MS = 3, 1_000
TOLERANCE_MS = 5_000
# A backlog is at least BACKLOG_ROWS rows arriving in one minute, each delayed by more than HELD_MS.
BACKLOG_ROWS, HELD_MS = 5, 60_000


def clock_offsets(df: DataFrame) -> DataFrame:
    """Estimate the clock's `offset_ms` and count backlog rows per sensor and UTC ingestion date.

    A row's `lead` is its `time` minus its earliest `stored_at`. Latency can only reduce the lead,
    so each minute's maximum estimates the offset, even while a backlog is being ingested. The daily
    offset is the upper median of these maxima. `clock` is 'ahead', 'behind', 'ok' or, if too few
    minutes agree, 'unknown'.
    """
    day_keys = ["sensor_id", "stored_date"]
    minute_keys = ["sensor_id", "stored_date", "minute"]
    arrivals = (
        df.groupBy("sensor_id", "time")
        .agg(F.min("stored_at").alias("stored_at"))
        .select(
            "sensor_id",
            utc_date("stored_at").alias("stored_date"),
            expr("floor(unix_seconds(stored_at) / 60) AS minute"),
            expr("unix_millis(time) - unix_millis(stored_at) AS lead"),
        )
    )
    day_window = Window.partitionBy(*day_keys)
    in_upper_half = 2 * row_number().over(day_window.orderBy("best")) > count("*").over(
        day_window
    )
    n_agreeing = count_if(expr(f"abs(best - median) <= {AGREEMENT_MS}")).over(
        day_window
    )
    minute_stats = materialize(
        arrivals.groupBy(*minute_keys)
        .agg(
            count("*").alias("n"),
            F.max("lead").alias("best"),
            F.min("lead").alias("worst"),
        )
        .withColumn("upper", when(in_upper_half, col("best")))
        .withColumn("median", F.min("upper").over(day_window))
        .withColumn("offset_ms", when(n_agreeing >= AGREEING_MINUTES, col("median")))
        .withColumn("held_below", least("best", "offset_ms") - HELD_MS)
    )
    # Few minutes can contain a backlog, so only the rows in those minutes are rechecked.
    candidate_minutes = minute_stats.filter(
        f"n >= {BACKLOG_ROWS} AND worst < held_below"
    )
    backlogs = (
        arrivals.join(
            broadcast_keys_if_small(
                candidate_minutes.select(*minute_keys, "held_below")
            ),
            minute_keys,
        )
        .groupBy(*minute_keys)
        .agg(expr("count_if(lead < held_below) AS held"))
        .filter(f"held >= {BACKLOG_ROWS}")
    )
    status_sql = f"""CASE WHEN offset_ms IS NULL THEN 'unknown'
                     WHEN offset_ms > {TOLERANCE_MS} THEN 'ahead'
                     WHEN offset_ms < -{TOLERANCE_MS} THEN 'behind' ELSE 'ok' END"""
    return (
        minute_stats.join(backlogs, minute_keys, "left")
        .groupBy(*day_keys, "offset_ms")
        .agg(
            F.sum("n").alias("n_arrivals"), expr("coalesce(sum(held), 0) AS n_backlog")
        )
        .selectExpr(
            *day_keys, "n_arrivals", "offset_ms", f"{status_sql} AS clock", "n_backlog"
        )
    )
