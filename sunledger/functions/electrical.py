"""Electrical metrics derived from inverter measurements."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide, when

# Lower bounds of the dashboard gauge's medium and high bands, as grid power in W.
POWER_BAND_THRESHOLDS = (500.0, 2000.0)


def dc_power() -> Column:
    """Return the combined power of both DC strings, in W."""
    return expr("power_p1 + power_p2")


def efficiency() -> Column:
    """Return AC output as an unclamped percentage of DC input, or null if there is no DC input."""
    return try_divide("grid_power", dc_power()) * 100


def power_band(
    power: Column, thresholds: tuple[float, float] = POWER_BAND_THRESHOLDS
) -> Column:
    """Classify power as 'low', 'medium' or 'high'. Lower bounds are inclusive; nulls propagate."""
    medium_threshold, high_threshold = thresholds
    return (
        when(power >= high_threshold, "high")
        .when(power >= medium_threshold, "medium")
        .when(power.isNotNull(), "low")
    )
