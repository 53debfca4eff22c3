"""Validate approximations and models against exact results, holdout sets and synthetic data."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, when

from sunledger.functions.solar import with_sun_altitude
from sunledger.functions.timestamps import timestamp_literal, utc_date
from sunledger.jobs import learning
from sunledger.models import early_warning, forecast, imputation, profiles, sites
from sunledger.models.anomalies import reading_anomaly_scores
from sunledger.models.degradation import degradation_rates
from sunledger.models.expected_yield import expected_daily_yield
from sunledger.models.losses import inverter_loss_model
from sunledger.models.neighbours import nearest_neighbours, iter_search_passes
from sunledger.plans import estimates, health
from sunledger.plans.shared_sql import POLL
from sunledger.schemas import MEASURES, STATE_COLUMNS
from sunledger.sources.warehouse import Warehouse, load
from tests.helpers import (
    assert_same_rows,
    at,
    create_dataframe,
    rows,
    run_sql,
    table,
    write_inputs,
)


def local(data_dir, sql):
    return run_sql(data_dir, sql).to_pandas()


def to_pandas(df):
    return df.toArrow().to_pandas()


def quality(spark, out, name):
    return Warehouse(spark, out).table(f"{name}_quality").read().first()


def create_archive(spark, daily_energy):
    """Create an `archive_days` DataFrame from (sensor ID, day offset, energy) tuples."""
    records = (
        dict(
            sensor_id=id,
            plan_id=1,
            bucket_1d=at("2020-01-01", days=day),
            energy_1d=energy,
        )
        for id, day, energy in daily_energy
    )
    return table(spark, "archive_days", records)


def create_single_region_sensors(spark, count):
    return table(
        spark, "sensors", ({"id": id, "grid_standard": "g"} for id in range(count))
    )


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    readings = local(data_dir, "SELECT *, time::DATE AS day FROM readings")
    groups = (
        readings.melt("day", list(MEASURES)).dropna().groupby(["day", "variable"]).value
    )
    actual = rows(health.measure_quantiles_approx(spark, data_dir))
    assert len(actual) == len(groups)
    for day, measure, count, min_value, max_value, *quantiles in actual:
        values = groups.get_group((day, measure))
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert [min_value, *quantiles, max_value] == sorted(
            [min_value, *quantiles, max_value]
        )
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles):
            assert (values < estimate).mean() <= probability + 0.002 + 1 / count
            assert (values <= estimate).mean() >= probability - 0.002 - 1 / count


def test_approx_active_sensor_counts_are_within_five_percent(spark, tmp_path):
    ids = np.arange(300_000)
    sensors, hours = ids % 90_001, ids**2 // 10**9
    spark.range(len(ids)).selectExpr(
        "id % 90001 AS sensor_id",
        "timestamp_seconds(id * id div 1000000000 * 3600 + id % 3600) AS time",
        "double(if(id * id div 1000000000 % 7 = 3, 0, 1)) AS grid_power",
    ).write.parquet(f"{tmp_path}/readings.parquet")
    is_producing = hours % 7 != 3
    actual = rows(health.active_sensors_approx(spark, str(tmp_path)))
    assert len(actual) == len(set(hours[is_producing]))
    for start, count, active_1h, active_24h in actual:
        age = start.timestamp() // 3600 - hours
        assert count == (age == 0).sum()
        for estimate, window_hours in ((active_1h, 1), (active_24h, 24)):
            exact = len(
                np.unique(sensors[is_producing & (age >= 0) & (age < window_hours)])
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def assert_neighbour_recall(actual, ids, similarity):
    position = {id: index for index, id in enumerate(ids)}
    k = min(3, len(ids) - 1)
    np.fill_diagonal(similarity, -2)
    kth_similarity = np.sort(similarity, axis=1)[:, -k]
    expected_ranks = [(id, rank + 1) for id in sorted(ids) for rank in range(k)]
    assert [row[:2] for row in actual] == expected_ranks
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(id, neighbour_id) for id, _, neighbour_id, _ in actual}) == len(actual)
    for id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            similarity[position[id], position[neighbour_id]], abs=1e-9
        )
    assert (
        np.mean(
            [score >= kth_similarity[position[id]] - 1e-6 for id, _, _, score in actual]
        )
        >= 0.9
    )


def test_weather_peers_are_most_correlated_sensors(spark, large_sample_dir):
    series = local(
        large_sample_dir,
        """SELECT sensor_id, list(energy_1d ORDER BY bucket_1d) AS energy FROM archive_days
           WHERE energy_1d >= 0 AND bucket_1d BETWEEN '2022-12-14' AND '2023-01-10'
           GROUP BY 1 HAVING count(*) = 28 AND min(energy_1d) < max(energy_1d)""",
    )
    actual = rows(estimates.weather_peers_approx(spark, large_sample_dir))
    assert_neighbour_recall(
        actual, list(series.sensor_id), np.corrcoef(np.stack(series.energy))
    )


@pytest.mark.parametrize("count", [2, 4, 9, 2400])
def test_neighbour_recall_on_random_vectors_with_duplicates(spark, count):
    vectors = np.random.default_rng(count).normal(size=(count, 28))
    vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = create_dataframe(
        spark, "id BIGINT, vector ARRAY<DOUBLE>", enumerate(vectors.tolist())
    )
    neighbours = nearest_neighbours(df, 3, tile_rows=60)
    actual = rows(neighbours, "id", "place", "neighbour", "similarity")
    assert_neighbour_recall(actual, range(count), vectors @ vectors.T)


def test_quadrupling_vector_count_adds_at_most_two_search_passes(spark):
    def count_passes(count):
        vectors = np.random.default_rng(count).normal(size=(count, 28))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        df = create_dataframe(
            spark, "id BIGINT, vector ARRAY<DOUBLE>", enumerate(vectors.tolist())
        )
        recalls = (recall for _, recall in iter_search_passes(df, 3, tile_rows=128))
        return next(
            pass_no for pass_no, recall in enumerate(recalls, 1) if recall >= 0.95
        )

    assert count_passes(8000) <= count_passes(2000) + 2


def assert_balanced(result):
    days = to_pandas(result)
    assert (days[["sensor_factor", "day_factor"]] > 0).all(axis=None)
    assert np.allclose(days.sensor_factor * days.day_factor, days.energy_expected)
    for keys, factor in (
        (["sensor_id"], "sensor"),
        (["grid_standard", "bucket_1d"], "day"),
    ):
        groups = days.groupby(keys)
        assert (groups[f"{factor}_factor"].nunique() == 1).all()
        assert np.allclose(
            groups.energy_expected.sum(), groups.energy_1d.sum(), rtol=1e-3, atol=0
        )
    return days


def test_expected_yield_matches_marginal_totals(spark, data_dir):
    days = assert_balanced(estimates.expected_daily_yield(spark, data_dir))
    sql = """FROM archive_days JOIN sensors ON sensor_id = id
             WHERE energy_1d > 0 AND grid_standard IS NOT NULL"""
    assert len(days) == len(run_sql(data_dir, sql))


def test_expected_yield_converges_with_minimal_history_overlap(spark):
    rng = np.random.default_rng(0)
    days = [
        (id, 8 * id + day, 2**id * rng.uniform(1, 3))
        for id in range(5)
        for day in range(10)
    ]
    assert_balanced(
        expected_daily_yield(
            create_archive(spark, days), create_single_region_sensors(spark, 5)
        )
    )


def test_profile_clusters_are_compact_converged_and_deterministic(
    spark, large_sample_dir
):
    medians = local(
        large_sample_dir,
        """SELECT sensor_id, hour(time) AS hour, median(grid_power) AS power
           FROM readings WHERE grid_power > 0 GROUP BY 1, 2""",
    ).pivot(index="sensor_id", columns="hour", values="power")
    vectors = medians.div(medians.sum(axis=1), axis=0).fillna(0).to_numpy()
    actual = rows(estimates.production_profile_clusters(spark, large_sample_dir))
    ids, clusters, distances = map(np.array, zip(*actual))

    assert list(ids) == list(medians.index) and set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [vectors[clusters == cluster_no].mean(axis=0) for cluster_no in range(4)]
    )
    centroid_dists = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert np.allclose(
        distances, centroid_dists[np.arange(len(ids)), clusters], rtol=0, atol=1e-9
    )
    assert (distances <= centroid_dists.min(axis=1) + 1e-3).all()
    assert (distances**2).sum() <= 0.5 * ((vectors - vectors.mean(axis=0)) ** 2).sum()

    repartitioned = load(spark, large_sample_dir, "readings").repartition(5)
    reclustered = profiles.cluster_profiles(profiles.production_profiles(repartitioned))
    assert_same_rows(rows(reclustered), actual)


def test_few_distinct_profiles_form_separate_clusters(spark):
    records = (
        {
            "sensor_id": id,
            "time": at("2023-01-20", hours=id % 2),
            "grid_power": id + 1.0,
        }
        for id in range(6)
    )
    sensor_profiles = profiles.production_profiles(table(spark, "readings", records))
    actual = profiles.cluster_profiles(sensor_profiles)
    assert rows(actual, "cluster_no", "distance") == [(0, 0)] * 3 + [(1, 0)] * 3


def test_clustering_raises_without_compact_clusters(spark):
    records = (
        {"sensor_id": id, "time": at("2023-01-20", hours=id)} for id in range(24)
    )
    readings = table(
        spark, "readings", (record | {"grid_power": 1.0} for record in records)
    )
    with pytest.raises(ValueError, match="tight"):
        profiles.cluster_profiles(profiles.production_profiles(readings), attempts=2)


def fit_quadratic_loss(inverter_type, dc, ac):
    x, loss = dc / 1000, dc - ac
    fit = np.polynomial.Polynomial.fit(x, loss, 2)
    return (
        inverter_type,
        len(x),
        *fit.convert().coef,
        math.sqrt(np.mean((fit(x) - loss) ** 2)),
    )


def test_loss_model_matches_least_squares_fit(spark, sample_dir):
    points = local(
        sample_dir,
        """SELECT inverter_type, power_p1 + power_p2 AS dc, grid_power AS ac
           FROM readings JOIN sensors ON sensor_id = id WHERE ac > 0 AND ac <= 2 * dc""",
    )
    expected = [
        pytest.approx(fit_quadratic_loss(inverter_type, group.dc, group.ac), abs=1e-6)
        for inverter_type, group in points.groupby("inverter_type")
        if group.dc.nunique() >= 10
    ]
    assert rows(estimates.inverter_loss_model(spark, sample_dir)) == expected


def test_loss_model_requires_ten_distinct_loads_and_handles_narrow_range(spark):
    dc = 5000 + np.arange(10.0)
    ac = dc - 100 - np.random.default_rng(0).normal(size=10) / 100
    loads = [(1, *pair) for pair in zip(dc, ac)] + [
        (2, *pair) for pair in zip(dc[1:], ac[1:])
    ] * 2
    readings = (
        dict(sensor_id=id, power_p1=p, power_p2=0, grid_power=q) for id, p, q in loads
    )
    sensors = table(
        spark, "sensors", ({"id": id, "inverter_type": str(id)} for id in (1, 2))
    )
    actual = rows(inverter_loss_model(table(spark, "readings", readings), sensors))
    assert actual == [pytest.approx(fit_quadratic_loss("1", dc, ac), abs=1e-4)]


def test_forecast_outperforms_persistence_baseline(spark, sample_dir, out):
    days = to_pandas(learning.forecast_daily_energy(spark, sample_dir, out))
    expected_sql = """
        SELECT a.sensor_id, a.bucket_1d, a.energy_1d, b.energy_1d AS energy_previous
        FROM archive_days AS a JOIN archive_days AS b
          ON a.sensor_id = b.sensor_id AND a.bucket_1d = b.bucket_1d + INTERVAL 1 DAY
        WHERE a.energy_1d >= 0 AND b.energy_1d >= 0 AND a.bucket_1d >= '2022-11-01'"""
    assert_same_rows(
        map(tuple, days.iloc[:, :4].values), rows(run_sql(sample_dir, expected_sql))
    )
    assert (days.energy_forecast >= 0).all()
    mse = [((days[column] - days.energy_1d) ** 2).mean() for column in days.columns[3:]]
    assert mse[1] <= 0.92 * mse[0]
    metrics = quality(spark, out, "energy_forecasts")
    assert [metrics.baseline_rmse**2, metrics.rmse**2] == pytest.approx(mse)


def test_forecast_has_no_leakage_from_target_day_or_later(spark, sample_dir):
    day = col("bucket_1d")
    cutoff = timestamp_literal(at("2022-11-20"))
    archive = load(spark, sample_dir, "archive_days")
    factor = when(day >= cutoff, 7).otherwise(1)
    perturbed = archive.withColumn("energy_1d", col("energy_1d") * factor)
    before, after = (
        rows(
            forecast.forecast_daily_energy(df, at("2022-11-01")).where(day <= cutoff),
            *("sensor_id", "bucket_1d", "energy_forecast"),
        )
        for df in (archive, perturbed.repartition(3))
    )
    assert before == after


def test_imputation_halves_mae_of_sensor_mean_baseline(spark, sample_dir, out):
    days = to_pandas(learning.impute_archive_power(spark, sample_dir, out))
    valid = local(sample_dir, "FROM archive_days WHERE energy_1d >= 0")
    complete = valid.dropna(subset=["power_avg", "power_max"])
    training = complete[complete.bucket_1d.dt.day % 5 != 0]
    holdout = days[days.role == "holdout"]
    assert (len(days), len(holdout)) == (
        len(valid) - len(training),
        len(complete) - len(training),
    )
    assert ((days.avg_estimate >= 0) & (days.avg_estimate <= days.max_estimate)).all()

    metrics = quality(spark, out, "power_estimates")
    for target, estimate in (
        ("power_avg", "avg_estimate"),
        ("power_max", "max_estimate"),
    ):
        means = holdout.sensor_id.map(training.groupby("sensor_id")[target].mean())
        baseline_mae = (
            (means.fillna(training[target].mean()) - holdout[target]).abs().mean()
        )
        mae = (holdout[estimate] - holdout[target]).abs().mean()
        assert mae <= baseline_mae / 2
        reported = metrics[f"{target}_mae"], metrics[f"{target}_baseline_mae"]
        assert reported == pytest.approx((mae, baseline_mae))


def test_imputation_has_no_leakage_from_holdout_power(spark, sample_dir):
    archive = load(spark, sample_dir, "archive_days")
    factor = when(F.day(utc_date("bucket_1d")) % 5 == 0, 9).otherwise(1)
    perturbed = archive.withColumns(
        {name: col(name) * factor for name in ("power_avg", "power_max")}
    )
    before, after = (
        rows(imputation.impute_archive_power(df).drop("power_avg", "power_max"))
        for df in (archive, perturbed.repartition(3))
    )
    assert before == after


def test_early_warning_meets_auc_threshold(spark, large_sample_dir, out):
    scored = to_pandas(learning.alarm_early_warning(spark, large_sample_dir, out))
    assert scored.risk.between(0, 1).all()
    n_pos = scored.label.sum()
    n_neg = (1 - scored.label).sum()
    auc = (
        (scored.risk.rank()[scored.label == 1].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / n_neg
    )
    assert auc >= 0.85
    assert quality(spark, out, "alarm_risks") == pytest.approx(
        (n_pos, n_neg, auc), abs=1e-3
    )


def test_early_warning_labels(spark, awkward_dir):
    expected_sql = f"""
        WITH {POLL}
        SELECT poll_id, EXISTS (
            FROM poll AS later
            WHERE later.sensor_id = poll.sensor_id AND later.alarm_state <> 'none'
            AND later.time > poll.time AND later.time <= poll.time + INTERVAL 1 HOUR)::INT AS label
        FROM poll WHERE outcome = 'good' AND alarm_state = 'none' AND time >= '2023-01-19'"""
    actual = learning.alarm_early_warning(spark, awkward_dir)
    assert rows(actual, "poll_id", "label") == rows(run_sql(awkward_dir, expected_sql))


@pytest.mark.parametrize("cut", ["2023-01-19T00:20", "2023-01-19T11:20"])
def test_risk_score_has_no_leakage_from_future_polls(spark, large_sample_dir, cut):
    polls = load(spark, large_sample_dir, "polls")
    within_cutoff = col("time") <= timestamp_literal(at(cut))
    full_scores, truncated_scores = (
        early_warning.alarm_early_warning(df, at("2023-01-19")).where(within_cutoff)
        for df in (polls, polls.where(within_cutoff).repartition(3))
    )
    assert (
        rows(full_scores, "poll_id", "risk")
        == rows(truncated_scores, "poll_id", "risk")
        != []
    )


def test_recovers_degradation_rates_despite_seasonality_weather_and_soiling(spark):
    rng = np.random.default_rng(1)
    day = np.arange(4 * 365)
    seasonality = 1.2 - np.cos(2 * np.pi * day / 365.25)
    weather = np.minimum(1, rng.uniform(0.2, 1.6, len(day)))
    losses = [0.5] * 10 + [3.0]
    days = [(len(losses), 0, 5.0), (len(losses), 1, None)]
    for id, loss in enumerate(losses):
        soiling = 1 - 0.001 * ((day + 11 * id) % (23 + 2 * id)) * rng.uniform(
            0, 1, len(day)
        )
        energy = (
            (id + 3) * seasonality * weather * soiling * (1 - loss / 100) ** (day / 365)
        )
        energy *= rng.normal(1, 0.02, len(day)) * (rng.uniform(size=len(day)) > 0.03)
        days += zip([id] * len(day), day.tolist(), energy)

    result = degradation_rates(
        create_archive(spark, days), create_single_region_sensors(spark, len(losses))
    )
    *estimated, short_history = rows(
        result, "sensor_id", "loss_per_year", "ages_faster"
    )
    assert [loss for _, loss, _ in estimated] == pytest.approx(losses, abs=0.5)
    assert [id for id, _, ages_faster in estimated if ages_faster] == [10]
    assert short_history == (len(losses), None, None)


@pytest.mark.parametrize("cloudiness", ["with clear days", "always changing"])
def test_long_soiling_cycles_do_not_bias_degradation_rates(spark, cloudiness):
    rng = np.random.default_rng(3)
    day = np.arange(3 * 365)
    seasonality = 1.2 - np.cos(2 * np.pi * day / 365.25)
    weather = rng.uniform(0.2, 1.6, len(day)).clip(
        0, 1 if "clear" in cloudiness else None
    )
    days = [(12, 0, 5.0), (12, 300, 5.0), (13, 0, 0.0)]
    for id, cycle_days in enumerate(np.linspace(60, 260, 12).round()):
        soiling = 1 - 0.0005 * ((day + 37 * id) % cycle_days)
        energy = (id + 3) * seasonality * weather * soiling * 0.995 ** (day / 365)
        days += zip(
            [id] * len(day), day.tolist(), energy * rng.normal(1, 0.02, len(day))
        )

    result = degradation_rates(
        create_archive(spark, days), create_single_region_sensors(spark, 12)
    )
    *estimated, short_history, no_yield = rows(
        result, "sensor_id", "loss_per_year", "ages_faster", "reason"
    )
    assert [row[1:] for row in estimated] == [
        (pytest.approx(0.5, abs=0.5), False, None)
    ] * 12
    assert (short_history, no_yield) == (
        (12, None, None, "under_a_year"),
        (13, None, None, "no_yield"),
    )


def test_locates_site_of_long_inactive_sensor(spark, tmp_path):
    times = [at("2022-06-01", hours=hour) for hour in (6, 12, 18)]
    records = [
        dict(sensor_id=1, time=time, stored_at=time, grid_power=9.0) for time in times
    ]
    records.append(
        dict(sensor_id=1, time=at("1970-01-01"), stored_at=times[0], grid_power=9.0)
    )
    overlay = estimates.sun_altitude_overlay(
        spark, write_inputs(tmp_path, readings=records)
    )
    assert rows(overlay, "longitude") == [(pytest.approx(0, abs=2),)] * 4


def test_locates_sites_regardless_of_panel_orientation(spark):
    locations = [
        (1, 52.5, 13.4),
        (2, -34.9, 138.6),
        (3, 37.8, -122.4),
        (4, -17.8, 179.0),
    ]
    buckets = create_dataframe(
        spark, "sensor_id INT, latitude DOUBLE, longitude DOUBLE", locations
    ).selectExpr("*", "explode(sequence(0, 10 * 288)) AS step")
    start = at("2023-01-08").timestamp()
    timestamped = buckets.withColumn(
        "bucket_5m", timestamp_seconds(start + col("step") * 300)
    )
    skewed_power_expr = "greatest(sun_altitude, 0) * (1 + step % 288 / 100) AS power_5m"
    power = with_sun_altitude(timestamped, "bucket_5m").selectExpr(
        "sensor_id", "bucket_5m", skewed_power_expr
    )

    estimated_sites = sites.locate_sites(power)
    assert rows(estimated_sites) == [
        pytest.approx(location, abs=2.5) for location in locations
    ]
    overlay = sites.sun_altitude_overlay(power, estimated_sites.where("sensor_id < 4"))
    assert overlay.where(
        "abs(sun_altitude) > 3 AND (power_5m > 0) <> (sun_altitude > 0)"
    ).isEmpty()
    assert rows(overlay.where("sun_altitude IS NULL").groupBy("sensor_id").count()) == [
        (4, 2881)
    ]


def test_flags_anomalies_against_per_inverter_baseline(spark):
    rng = np.random.default_rng(2)
    records = []
    for id, string_ratio in ((1, 1.0), (2, 0.0)):
        for minute in range(300):
            p1 = rng.uniform(100, 2000)
            p2 = p1 * (0.1 if (id, minute) == (1, 7) else string_ratio)
            ac = (p1 + p2) * (0.6 if (id, minute) == (2, 8) else 0.96)
            temp = -99 if (id, minute) == (2, 9) else 20 + ac / 200 + rng.normal()
            measures = {
                "power_p1": p1,
                "power_p2": p2,
                "grid_power": ac,
                "inverter_temp": temp,
            }
            records.append(
                {"sensor_id": id, "time": at("2023-01-20", minutes=minute), **measures}
            )
    records.append({"sensor_id": 3, "time": at("2023-01-20")})

    scores = reading_anomaly_scores(table(spark, "readings", records))
    flagged = rows(scores.where("anomalous"), "time", "sensor_id", "signal")
    assert [row[1:] for row in flagged] == [
        (1, "string_power"),
        (2, "conversion"),
        (2, "heat"),
    ]
    assert scores.count() == len(records)
    assert rows(scores.where("score IS NULL"), "sensor_id") == [(3,)]


def test_high_temperature_at_low_load_has_highest_anomaly_score(spark):
    rng, records = np.random.default_rng(4), []
    for id, step in np.ndindex(5, 2000):
        dc = 150 if (id, step) == (3, 77) else rng.uniform(50, 4000)
        temp = 45 if (id, step) == (3, 77) else 20 + id + dc / 125 + rng.normal(0, 1.5)
        measures = {
            "power_p1": dc * rng.normal(0.5, 0.01),
            "power_p2": dc * 0.5,
            "grid_power": dc * 0.96,
            "grid_voltage": 228 + dc / 500 + rng.standard_t(6) * 2,
            "inverter_temp": temp,
        }
        time = at("2023-01-10", minutes=5 * step)
        records.append({"sensor_id": id, "time": time, "stored_at": time, **measures})

    scores = to_pandas(
        reading_anomaly_scores(table(spark, "readings", records + records[:3]))
    )
    top = scores.loc[scores.score.idxmax()]
    assert (top.sensor_id, top.inverter_temp, top.signal, top.anomalous) == (
        3,
        45,
        "heat",
        True,
    )
    assert scores.anomalous.mean() < 0.01 and len(scores) == len(records) + 3
    assert not scores.duplicated(["sensor_id", "time", "stored_at", "copy_no"]).any()


def test_alarm_losses_match_expected_production_shortfall(spark, tmp_path):
    def make_time(day, hour):
        return at("2023-01-10", days=day, hours=hour)

    readings = []
    for id, day, hour in np.ndindex(30, 9, 8):
        output_ratio = 0.25 if (id, day) == (0, 3) and hour in (2, 3) else 1
        time_fields = {
            "time": make_time(day, hour + 8.5),
            "stored_at": make_time(day, hour + 8.5),
        }
        power = output_ratio * (500 if day == 3 else 1000)
        readings.append(
            {"sensor_id": id, "plan_id": 1, "grid_power": power, **time_fields}
        )
    events = [
        (3, 10, "hot"),
        (3, 11, "hot"),
        (3, 12, "none"),
        (4, 20, "hot"),
        (4, 23, "none"),
    ]
    events += [(5, 9, "hot"), (5, 9.2, "leak"), (5, 9.4, "none")]
    messages = [
        dict(
            message_id=id,
            sensor_id=0,
            received_at=make_time(day, hour),
            topic="pv/state",
        )
        | {"payload": json.dumps([dict.fromkeys(STATE_COLUMNS, alarm)])}
        for id, (day, hour, alarm) in enumerate(events)
    ]
    tables = dict(
        readings=readings, messages=messages, tariff_plans=[{"id": 1, "payment": 0.5}]
    )
    sensors = [{"id": id, "grid_standard": "g"} for id in range(30)]
    losses = estimates.alarm_energy_losses(
        spark, write_inputs(tmp_path, sensors=sensors, **tables)
    )
    expected = [
        (0, "readings", 0.75),
        (3, "kind", 0),
        (5, "kind", 0.15),
        (6, "assumed", 0.2),
    ]
    actual = rows(losses, "message_id", "basis", "energy_lost", "credit_lost")
    assert actual == [pytest.approx((*row, row[-1] / 2), abs=0.01) for row in expected]
