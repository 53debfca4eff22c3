"""Jobs that train a model, write its predictions and evaluate them.

Evaluation metrics are written to a single-row table, `<name>_quality`, alongside the predictions.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sunledger.models import early_warning, forecast, imputation
from sunledger.sources.warehouse import Warehouse, load


def forecast_daily_energy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: datetime = datetime(2022, 11, 1, tzinfo=UTC),
) -> DataFrame:
    """Backtest a day-ahead forecast from `train_until` onward and write `energy_forecasts`."""
    forecasts = forecast.forecast_daily_energy(
        load(spark, data_dir, "archive_days"), train_until
    )
    return _write_predictions(
        forecasts, forecast.forecast_errors, output_dir, "energy_forecasts"
    )


def impute_archive_power(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing power values for older archived days and write `power_estimates`."""
    archive = load(spark, data_dir, "archive_days")
    return _write_predictions(
        imputation.impute_archive_power(archive),
        lambda estimates: imputation.imputation_errors(estimates, archive),
        output_dir,
        "power_estimates",
    )


def alarm_early_warning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: datetime = datetime(2023, 1, 19, tzinfo=UTC),
) -> DataFrame:
    """Score polls from `train_until` onward for near-term alarm risk and write `alarm_risks`."""
    risks = early_warning.alarm_early_warning(
        load(spark, data_dir, "polls"), train_until
    )
    return _write_predictions(
        risks, early_warning.warning_quality, output_dir, "alarm_risks"
    )


def _write_predictions(
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output_dir: str | None,
    table_name: str,
) -> DataFrame:
    target = Warehouse.for_output(predictions.sparkSession, output_dir)
    table = target.table(table_name)
    table.replace(predictions)
    target.table(f"{table_name}_quality").replace(evaluate(table.read()))
    return table.read()
