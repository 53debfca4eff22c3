"""Clusters of inverters by the shape of their day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from sunledger.functions.timestamps import utc_hours
from sunledger.operators.medians import WIDE_BINS, exact_median
from sunledger.sources.scratch import materialize

_HOURS = range(24)
_PROFILES_PER_PARTITION = 200_000


def production_profiles(readings: DataFrame) -> DataFrame:
    """Each producing sensor's `profile`: its median power per UTC hour, scaled to add up to 1."""
    producing = readings.filter("grid_power > 0").withColumn(
        "hour", utc_hours("time").cast("int")
    )
    return (
        exact_median(producing, ["sensor_id", "hour"], "grid_power", "power", WIDE_BINS)
        .groupBy("sensor_id")
        .agg(expr("map_from_entries(collect_list(struct(hour, power))) AS by_hour"))
        .selectExpr(
            "*", "transform(sequence(0, 23), h -> coalesce(by_hour[h], 0)) AS power"
        )
        .selectExpr(
            "*", "aggregate(power, 0d, (total, value) -> total + value) AS total"
        )
        .selectExpr("sensor_id", "transform(power, value -> value / total) AS profile")
    )


def cluster_profiles(
    profiles: DataFrame, k: int = 4, max_unexplained: float = 0.5, attempts: int = 12
) -> DataFrame:
    """Each sensor's `cluster_no` by k-means, and its profile's `distance` from the cluster's mean.

    k-means can settle on a poor division or leave a cluster empty. It is started again with the
    next seed until all clusters are in use and leave at most `max_unexplained` of the profiles'
    variance, and fails if `attempts` do not get there. The same profiles give the same clusters.
    """
    profiles = materialize(profiles)
    n_profiles, variance = profiles.selectExpr(
        "count(*)", " + ".join(f"var_pop(profile[{hour}])" for hour in _HOURS)
    ).first()
    centres = [row.profile for row in profiles.select("profile").distinct().take(k + 1)]
    if len(centres) > k:
        # Seeding draws per partition, so the layout must not depend on the cluster or the input.
        vectors = (
            profiles.repartition(n_profiles // _PROFILES_PER_PARTITION + 2, "sensor_id")
            .sortWithinPartitions("sensor_id")
            .select(array_to_vector("profile").alias("features"))
        )
        centres = _fit_centroids(
            vectors, k, max_unexplained * variance * n_profiles, attempts
        )
    distances = array(*map(_distance_to, sorted(centres))).cast("array<double>")
    return profiles.withColumn("distances", distances).selectExpr(
        "sensor_id",
        "int(array_position(distances, array_min(distances)) - 1) AS cluster_no",
        "array_min(distances) AS distance",
    )


def _fit_centroids(
    vectors: DataFrame, k: int, good_cost: float, attempts: int
) -> list[list[float]]:
    for seed in range(attempts):
        model = KMeans(k=k, seed=seed, tol=1e-9, maxIter=500).fit(vectors)
        used = sum(size > 0 for size in model.summary.clusterSizes)
        if used == k and model.summary.trainingCost <= good_cost:
            return [centre.tolist() for centre in model.clusterCenters()]
    raise ValueError(
        f"{attempts} attempts found no {k} clusters that are tight enough; raise k"
    )


def _distance_to(centre: list[float]) -> Column:
    squares = (f"pow(profile[{hour}] - {centre[hour]!r}d, 2)" for hour in _HOURS)
    return expr(f"sqrt({' + '.join(squares)})")
