"""Predict the probability that an inverter raises an alarm within the next hour."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, expr, floor, lit, unix_millis, when

from sunledger.functions.timestamps import (
    HOUR,
    MILLISECOND,
    fixed_bucket,
    timestamp_literal,
    shift_timestamp,
)
from sunledger.models.linear import weighted_sum
from sunledger.operators.joins import join_summary
from sunledger.operators.polls import filter_valid_polls
from sunledger.schemas import NO_ALARM
from sunledger.sources.scratch import materialize

# Alarms tend to follow high temperature, high grid voltage or low insulation resistance. Each is
# compared with the inverter's own baseline, and with a fixed one for inverters with no history.
# The features are brought to a similar scale, and only drift in the harmful direction counts.
_DRIFT_FEATURES = {
    "heating": "(inverter_temp - usual_inverter_temp - 3) / 10",
    "hot": "(inverter_temp - 40) / 10",
    "swelling": "(grid_voltage - usual_grid_voltage - 3) / 10",
    "high_voltage": "(grid_voltage - 243) / 10",
    "leaking": "(0.9 - try_divide(r_iso, usual_r_iso)) * 3",
    "poorly_insulated": "(7 - r_iso) / 3",
    "working_harder": "(grid_power - usual_grid_power) / 1000",
}
_MAX_DRIFT = 3
_MONITORED_COLUMNS = ("inverter_temp", "grid_voltage", "r_iso", "grid_power")
_BASELINE_WINDOW = timedelta(days=3)


def alarm_early_warning(
    polls: DataFrame, train_until: datetime, horizon: timedelta = HOUR
) -> DataFrame:
    """Score each valid, alarm-free poll at or after `train_until` using logistic regression.

    `label` indicates whether an alarm followed within `horizon`. Risk scores never use later polls.
    Training data ends `horizon` before `train_until`, as later labels would leak information from
    the scoring period.
    """
    examples_df = materialize(_build_labelled_examples(polls, horizon))
    risk = _fit_risk_model(
        examples_df.filter(col("time") < timestamp_literal(train_until - horizon))
    )
    return examples_df.filter(col("time") >= timestamp_literal(train_until)).select(
        "poll_id", "sensor_id", "time", "label", risk.alias("risk")
    )


def warning_quality(scored: DataFrame, steps: int = 10_000) -> DataFrame:
    """Return the counts of positive and negative examples and the ROC AUC.

    Risk scores are aggregated into `steps` bins, so only that many rows need to be sorted.
    """
    bins_df = scored.groupBy(floor(col("risk") * steps).alias("step")).agg(
        F.sum("label").alias("alarms"), expr("sum(1 - label) AS calm")
    )
    mann_whitney_u = """aggregate(bins, named_struct('calm', 0d, 'wins', 0d),
        (below, bin) -> named_struct('calm', below.calm + bin.calm,
                                     'wins', below.wins + bin.alarms * (below.calm + bin.calm / 2))
        ).wins"""
    return bins_df.agg(
        expr("sort_array(collect_list(struct(step, alarms, calm))) AS bins"),
        expr("coalesce(sum(alarms), 0) AS n_alarms"),
        expr("coalesce(sum(calm), 0) AS n_calm"),
    ).selectExpr(
        "n_alarms",
        "n_calm",
        f"try_divide({mann_whitney_u}, double(n_alarms) * n_calm) AS roc_auc",
    )


def _build_labelled_examples(polls: DataFrame, horizon: timedelta) -> DataFrame:
    """Return valid, alarm-free polls with their labels and drift features.

    Both are derived from one aggregate per sensor and period of length `horizon`. A poll is
    positive if it precedes the last alarm in its period, or if the first alarm in the next period
    is within `horizon` of it.
    """
    polls = polls.withColumn("period", unix_millis(fixed_bucket("time", horizon)))
    alarm_free_df = filter_valid_polls(polls).filter(col("alarm_state") == NO_ALARM)
    alarms_df = polls.filter(col("alarm_state") != NO_ALARM)
    key_cols = ["sensor_id", "period"]
    sensor_window = Window.partitionBy("sensor_id").orderBy("period")
    lookback_window = sensor_window.rangeBetween(-(_BASELINE_WINDOW // MILLISECOND), -1)
    next_period_window = sensor_window.rangeBetween(
        horizon // MILLISECOND, horizon // MILLISECOND
    )
    period_stats_df = (
        alarm_free_df.select(*key_cols, *_MONITORED_COLUMNS)
        .unionByName(alarms_df.select(*key_cols, "time"), allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            *(avg(name).alias(name) for name in _MONITORED_COLUMNS),
            F.min("time").alias("first_alarm"),
            F.max("time").alias("last_alarm"),
        )
        .select(
            *key_cols,
            "last_alarm",
            F.min("first_alarm").over(next_period_window).alias("next_alarm"),
            *(
                F.round(avg(name).over(lookback_window), 6).alias(f"usual_{name}")
                for name in _MONITORED_COLUMNS
            ),
        )
    )
    has_upcoming_alarm = (col("last_alarm") > col("time")) | (
        col("next_alarm") <= shift_timestamp("time", horizon)
    )
    return join_summary(alarm_free_df, period_stats_df, key_cols).select(
        "poll_id",
        "sensor_id",
        "time",
        when(has_upcoming_alarm, 1).otherwise(0).alias("label"),
        *(
            expr(f"least(greatest({drift}, 0d), {_MAX_DRIFT}) AS {name}")
            for name, drift in _DRIFT_FEATURES.items()
        ),
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit the model and return a risk column, or the smoothed base rate if a class is missing."""
    n_examples, n_alarms = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if n_alarms in (0, n_examples):
        return lit((n_alarms + 1) / (n_examples + 2))
    features_df = VectorAssembler(
        inputCols=list(_DRIFT_FEATURES), outputCol="features"
    ).transform(examples)
    model = LogisticRegression(regParam=1e-4, standardization=False, tol=1e-4).fit(
        features_df
    )
    log_odds = weighted_sum(
        {"1": model.intercept, **dict(zip(_DRIFT_FEATURES, model.coefficients))}
    )
    return 1 / (1 + exp(-log_odds))
