"""Identification of inverters with similar weather, without location data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from sunledger.functions.timestamps import DAY
from sunledger.models.neighbours import nearest_neighbours
from sunledger.operators.archive import filter_usable_days
from sunledger.operators.ranges import filter_time_range


def weather_peers(
    archive: DataFrame, last_day: datetime, n_days: int = 28, n_peers: int = 3
) -> DataFrame:
    """Find the `n_peers` sensors whose daily energy correlates best with each sensor's own.

    Only sensors with a non-constant series and a usable value on all `n_days` are included. Series
    are centred and L2-normalised, so their dot product equals their Pearson correlation.
    """
    days = filter_time_range(
        filter_usable_days(archive),
        last_day - (n_days - 1) * DAY,
        last_day,
        "bucket_1d",
    )
    vectors = (
        days.groupBy("sensor_id")
        .agg(
            expr("sort_array(collect_list(struct(bucket_1d, energy_1d))) AS series"),
            avg("energy_1d").alias("mean"),
            expr("sqrt(var_pop(energy_1d) * count(*)) AS length"),
            expr("min(energy_1d) < max(energy_1d) AS varies"),
        )
        .filter(f"varies AND size(series) = {n_days}")
        .filter(f"size(array_distinct(series.bucket_1d)) = {n_days}")
        .selectExpr(
            "sensor_id AS id",
            "transform(series.energy_1d, e -> (e - mean) / length) AS vector",
        )
    )
    return nearest_neighbours(vectors, n_peers).selectExpr(
        "id AS sensor_id", "place", "neighbour AS peer_id", "similarity AS correlation"
    )
