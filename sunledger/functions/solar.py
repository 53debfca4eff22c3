"""Solar position, accurate to about 0.01 degrees.

The constants come from the Astronomical Almanac's low-precision formulas, in degrees and in
days since the J2000 epoch (noon UTC on 1 January 2000).
"""

from pyspark.sql import DataFrame

_J2000_SECONDS = 946_728_000


def with_sun_position(df: DataFrame, time_col: str) -> DataFrame:
    """Add `sun_latitude` and `sun_longitude`, the subsolar point at `time_col`."""
    days = f"((unix_seconds(`{time_col}`) - {_J2000_SECONDS}) / 86400)"
    anomaly = f"radians(357.528d + 0.9856003d * {days})"
    mean_longitude = f"280.460d + 0.9856474d * {days}"
    ecliptic = (
        f"{mean_longitude} + 1.915d * sin({anomaly}) + 0.020d * sin(2 * {anomaly})"
    )
    return df.selectExpr(
        "*",
        f"radians({ecliptic}) AS _ecliptic",
        f"radians(23.439d - 0.0000004d * {days}) AS _tilt",
        f"280.46061837d + 360.98564736629d * {days} AS _sidereal",
    ).selectExpr(
        *df.columns,
        "degrees(asin(sin(_tilt) * sin(_ecliptic))) AS sun_latitude",
        wrap_degrees_sql(
            "degrees(atan2(cos(_tilt) * sin(_ecliptic), cos(_ecliptic))) - _sidereal"
        )
        + " AS sun_longitude",
    )


def with_sun_altitude(df: DataFrame, time_col: str) -> DataFrame:
    """Add `sun_altitude`, in degrees above the horizon at each row's `latitude` and `longitude`."""
    sin_altitude = """sin(radians(latitude)) * sin(radians(sun_latitude))
        + cos(radians(latitude)) * cos(radians(sun_latitude))
        * cos(radians(longitude - sun_longitude))"""
    return (
        with_sun_position(df, time_col)
        .selectExpr("*", f"{sin_altitude} AS _sine")
        .selectExpr(
            *df.columns,
            "degrees(asin(_sine / greatest(1, abs(_sine)))) AS sun_altitude",
        )
    )


def wrap_degrees_sql(degrees: str) -> str:
    """Build SQL that normalizes an angle to [-180, 180) degrees."""
    return f"(pmod({degrees} + 180, 360) - 180)"
