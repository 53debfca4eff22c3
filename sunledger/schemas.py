"""Column groups and explicit schemas for all input tables. Schemas are never inferred."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Inverter measurements, in live message order. `total_energy` is a lifetime counter in kWh. The
# rest are instantaneous: two DC strings and the AC side in V, A and W, frequency in Hz, efficiency
# in percent, two temperatures in degrees Celsius and insulation resistance in megaohms.
MEASURES = (
    "total_energy",
    "voltage_p1",
    "current_p1",
    "power_p1",
    "voltage_p2",
    "current_p2",
    "power_p2",
    "grid_voltage",
    "grid_current",
    "grid_power",
    "frequency",
    "efficiency",
    "inverter_temp",
    "booster_temp",
    "r_iso",
)

# Device identity and state fields, in message order.
IDENTITY_COLUMNS = (
    "serial_num",
    "part_num",
    "mfg_date",
    "firmware",
    "inverter_type",
    "grid_standard",
)
STATE_COLUMNS = (
    "global_state",
    "inverter_state",
    "ch1_state",
    "ch2_state",
    "alarm_state",
)
MAX_IDENTITY_LENGTH = 50
NO_ALARM = "none"

# Fields a logger reads from the device in each poll, in read order: text first, then numeric.
POLLED_TEXT_COLUMNS = (
    *STATE_COLUMNS,
    "part_num",
    "serial_num",
    "firmware",
    "mfg_year",
    "mfg_week",
    "inverter_type",
    "grid_standard",
)
POLLED_MEASURES = tuple(name for name in MEASURES if name != "efficiency")

DAY_KEY = ("bucket_1d", "sensor_id", "plan_id")
DAY_METRICS = ("energy_1d", "total", "power_avg", "power_max")
DAY_COLUMNS = (*DAY_KEY, *DAY_METRICS)

# Default key for keyed operators. An empty key treats the whole input as one device.
SENSOR_KEY = ("sensor_id",)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INPUT_SCHEMAS = {
    "polls": _build_schema(
        poll_id=LongType(),
        sensor_id=LongType(),
        time=TimestampType(),
        connection_no=IntegerType(),
        payment_kwh=StringType(),
        error_text=StringType(),
        **dict.fromkeys(POLLED_TEXT_COLUMNS, StringType()),
        **dict.fromkeys(POLLED_MEASURES, DoubleType()),
    ),
    "messages": _build_schema(
        message_id=LongType(),
        sensor_id=LongType(),
        received_at=TimestampType(),
        topic=StringType(),
        payload=StringType(),
    ),
    "heartbeats": _build_schema(sensor_id=LongType(), time=TimestampType()),
    "readings": _build_schema(
        time=TimestampType(),
        sensor_id=LongType(),
        plan_id=LongType(),
        **dict.fromkeys(MEASURES, DoubleType()),
        stored_at=TimestampType(),
    ),
    "archive_days": _build_schema(
        bucket_1d=TimestampType(),
        sensor_id=LongType(),
        plan_id=LongType(),
        **dict.fromkeys(DAY_METRICS, DoubleType()),
    ),
    "archive_csv_lines": _build_schema(
        file_id=LongType(), line_no=IntegerType(), line=StringType()
    ),
    "sensors": _build_schema(
        id=LongType(), **dict.fromkeys(IDENTITY_COLUMNS, StringType())
    ),
    "sensor_submissions": _build_schema(
        submission_id=LongType(),
        sensor_id=LongType(),
        **dict.fromkeys(IDENTITY_COLUMNS, StringType()),
    ),
    "sensor_ratings": _build_schema(
        sensor_id=LongType(), dc_rated=DoubleType(), ac_rated=DoubleType()
    ),
    "plant_samples": _build_schema(
        sensor_id=LongType(),
        time=TimestampType(),
        grid_power=DoubleType(),
        irradiance=DoubleType(),
        stored_at=TimestampType(),
    ),
    "tariff_plans": _build_schema(id=LongType(), payment=DoubleType()),
    "tariff_edits": _build_schema(
        edit_id=LongType(),
        edited_at=TimestampType(),
        plan_id=LongType(),
        payment=DoubleType(),
    ),
}
