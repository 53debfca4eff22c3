"""Estimate the energy and credit lost to device alarms."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, median, struct, unix_millis

from sunledger.functions.timestamps import HOUR, MILLISECOND, timestamp_literal
from sunledger.operators.joins import join_summary, broadcast_keys_if_small
from sunledger.operators.ledger import join_tariff
from sunledger.operators.states import alarm_periods, readings_by_state
from sunledger.schemas import NO_ALARM
from sunledger.sources.scratch import materialize

_HOUR_MS = HOUR // MILLISECOND
_EPOCH_HOUR_SQL = f"floor(unix_millis(time) / {_HOUR_MS}) AS hour"
# Sentinel value, in watts, that a meter reports on overflow.
_OVERFLOW = 65_535


def alarm_energy_losses(
    states: DataFrame,
    readings: DataFrame,
    sensors: DataFrame,
    plans: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return one row per alarm with its estimated energy and credit losses.

    An alarm lasts from its first message until the next state change, or until `now` if ongoing.

    `energy_expected` is based on the inverter's typical power by hour of day, scaled by its grid's
    performance on that date, so night-time alarms incur no loss. `output_share` is the ratio of
    observed to expected output. Readings arrive in bursts, so an alarm may have none; it then falls
    back to the ratio for alarms of the same type, or else to zero output. `basis` records the
    source as 'readings', 'kind' or 'assumed'. Credit is priced at the inverter's latest tariff.
    """
    readings = readings.filter(f"grid_power >= 0 AND grid_power < {_OVERFLOW}")
    periods_df = materialize(alarm_periods(states, now))
    power_model = _ExpectedPowerModel(readings, sensors)

    power_sums_df = readings_by_state(readings, periods_df, ["alarm_state"]).selectExpr(
        "sensor_id", "state.message_id", "power_sum", "power_count", _EPOCH_HOUR_SQL
    )
    agg_exprs = F.sum("power_sum").alias("given"), expr(
        "sum(expected * power_count) AS due"
    )
    observed_df = (
        power_model.add_to(power_sums_df).groupBy("message_id").agg(*agg_exprs)
    )
    alarms_df = periods_df.filter(col("alarm_state") != NO_ALARM)
    observed_df = materialize(alarms_df.join(observed_df, "message_id", "left"))
    share_by_type_df = observed_df.groupBy("alarm_state").agg(
        expr("try_divide(sum(given), sum(due)) AS usual")
    )

    output_share = "least(1, coalesce(try_divide(given, due), usual, 0))"
    basis = "CASE WHEN due > 0 THEN 'readings' WHEN usual >= 0 THEN 'kind' ELSE 'assumed' END"
    enriched_df = (
        join_summary(observed_df, share_by_type_df, ["alarm_state"])
        .join(_expected_energy(alarms_df, power_model, now), "message_id")
        .join(power_model.latest_plans(), "sensor_id", "left")
    )
    return join_tariff(enriched_df, plans, "left").selectExpr(
        *("message_id", "sensor_id", "alarm_state", "time AS started_at", "ended_at"),
        "energy_expected",
        f"{output_share} AS output_share",
        f"{basis} AS basis",
        f"energy_expected * (1 - {output_share}) AS energy_lost",
        f"energy_expected * (1 - {output_share}) * payment AS credit_lost",
    )


class _ExpectedPowerModel:
    """Model of expected power by sensor and epoch hour."""

    def __init__(self, readings: DataFrame, sensors: DataFrame):
        self._hours = materialize(
            readings.groupBy("sensor_id", "plan_id", expr(_EPOCH_HOUR_SQL)).agg(
                avg("grid_power").alias("power"), F.max("stored_at").alias("stored_at")
            )
        )
        hourly_df = self._dated(self._hours)
        self._profiles = materialize(
            hourly_df.groupBy("sensor_id", "hour_of_day")
            .agg(median("power").alias("typical"))
            .join(
                sensors.selectExpr("id AS sensor_id", "grid_standard"),
                "sensor_id",
                "left",
            )
        )
        self._weather = broadcast_keys_if_small(
            hourly_df.join(self._profiles, ["sensor_id", "hour_of_day"])
            .groupBy("grid_standard", "day")
            .agg(expr("try_divide(sum(power), sum(typical)) AS weather"))
        )

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add `expected` power in watts, using 0 for hours of day with no production history."""
        return (
            self._dated(df)
            .join(self._profiles, ["sensor_id", "hour_of_day"], "left")
            .join(self._weather, ["grid_standard", "day"], "left")
            .selectExpr(
                *df.columns, "coalesce(typical * coalesce(weather, 1), 0) AS expected"
            )
        )

    def latest_plans(self) -> DataFrame:
        latest_plan_id = F.max(struct("stored_at", "plan_id"))["plan_id"]
        return self._hours.groupBy("sensor_id").agg(latest_plan_id.alias("plan_id"))

    @staticmethod
    def _dated(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", "floor(hour / 24) AS day", "pmod(hour, 24) AS hour_of_day"
        )


def _expected_energy(
    alarms: DataFrame, power_model: _ExpectedPowerModel, now: datetime
) -> DataFrame:
    bounds = {
        "since": col("time"),
        "until": coalesce("ended_at", timestamp_literal(now)),
    }
    alarm_hours_df = alarms.select(
        "message_id",
        "sensor_id",
        *(unix_millis(ts).alias(name) for name, ts in bounds.items()),
    ).selectExpr(
        "*",
        f"explode(sequence(floor(since / {_HOUR_MS}), floor(until / {_HOUR_MS}))) AS hour",
    )
    overlap_ms = (
        f"(least(until, (hour + 1) * {_HOUR_MS}) - greatest(since, hour * {_HOUR_MS}))"
    )
    energy_kwh = expr(
        f"sum(expected * {overlap_ms}) / {_HOUR_MS} / 1000 AS energy_expected"
    )
    return power_model.add_to(alarm_hours_df).groupBy("message_id").agg(energy_kwh)
