"""Inverter geolocation from production times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, count, degrees, expr, radians, sin

from sunledger.functions.solar import (
    with_sun_altitude,
    with_sun_position,
    wrap_degrees_sql,
)
from sunledger.functions.timestamps import (
    FIVE_MINUTES,
    calendar_bucket,
    shift_timestamp,
)

# Near an equinox, day length is the same everywhere and does not determine latitude. This
# regularisation term, tan(1 degree) squared, shrinks the estimate toward the equator so that it
# does not diverge to a pole.
_EQUINOX_DAMPING = 0.0003


def locate_sites(power: DataFrame) -> DataFrame:
    """Estimate each producing sensor's `latitude` and `longitude` from its full power history.

    An inverter produces while the subsolar longitude lies within an arc around its site. The arc's
    midpoint is the site's longitude. Its width is the day length, from which the sunrise equation
    gives the latitude. Unlike the time of peak power, neither depends on panel orientation. Sparse
    samples rarely cover both endpoints, so the arc is widened by the expected sample spacing.

    Day length varies by season, so arcs are computed per month and weighted by their precision.
    """
    sensor_window = Window.partitionBy("sensor_id")
    sin_sum, cos_sum = (
        F.sum(trig_fn(radians("sun_longitude"))).over(sensor_window)
        for trig_fn in (sin, cos)
    )
    cos_sunset_angle = (
        "cos(radians(least(half_width * (n + 1) / greatest(n - 1, 1), 180)))"
    )
    tan_latitude = f"""sum(-{cos_sunset_angle} * tilt * n * (n - 1))
                / sum((tilt * tilt + {_EQUINOX_DAMPING}d) * n * n)"""
    return (
        with_sun_position(_with_midpoint(power.filter("power_5m > 0")), "midpoint")
        .withColumn("centre", degrees(atan2(sin_sum, cos_sum)))
        .selectExpr("*", f"{wrap_degrees_sql('sun_longitude - centre')} AS offset")
        .groupBy("sensor_id", calendar_bucket("midpoint", "month"))
        .agg(
            count("*").alias("n"),
            expr("max(centre) + (min(offset) + max(offset)) / 2 AS middle"),
            expr("(max(offset) - min(offset)) / 2 AS half_width"),
            expr("tan(radians(avg(sun_latitude))) AS tilt"),
        )
        .groupBy("sensor_id")
        .agg(
            expr(f"degrees(atan({tan_latitude})) AS latitude"),
            expr(
                f"{wrap_degrees_sql('sum(middle * n * n) / sum(n * n)')} AS longitude"
            ),
        )
    )


def sun_altitude_overlay(power: DataFrame, sites: DataFrame) -> DataFrame:
    """Return five-minute power with sun altitude at each bucket midpoint (null without a site)."""
    power_with_sites = _with_midpoint(power).join(sites, "sensor_id", "left")
    return with_sun_altitude(power_with_sites, "midpoint").select(
        "sensor_id", "bucket_5m", "power_5m", "latitude", "longitude", "sun_altitude"
    )


def _with_midpoint(power: DataFrame) -> DataFrame:
    return power.withColumn("midpoint", shift_timestamp("bucket_5m", FIVE_MINUTES / 2))
