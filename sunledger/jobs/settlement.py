"""Job that prepares metered energy for settlement with a grid operator."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators.metering import (
    counter_segments,
    interval_energy,
    validated_counters,
)
from sunledger.sources.scratch import materialize, run_concurrently
from sunledger.sources.warehouse import Warehouse, load


def meter_interval_energy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `meter_intervals` with each inverter's 15-minute energy and quality flag.

    Counter glitches, resets and long gaps are written to `unmetered_counters` with a reason code.
    """
    target = Warehouse.for_output(spark, output_dir)
    counters = materialize(validated_counters(load(spark, data_dir, "readings")))
    segments = materialize(counter_segments(counters))
    glitches = counters.filter("glitch").selectExpr(
        "* EXCEPT (glitch)", "'glitch' AS reason"
    )
    unmetered = segments.filter("reason IS NOT NULL").unionByName(
        glitches, allowMissingColumns=True
    )
    intervals_table = target.table("meter_intervals")
    run_concurrently(
        spark,
        lambda: intervals_table.replace(interval_energy(segments)),
        lambda: target.table("unmetered_counters").replace(unmetered),
    )
    return intervals_table.read().drop("utc_date")
