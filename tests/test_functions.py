import json
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from sunledger.functions import timestamps
from sunledger.functions.electrical import power_band
from sunledger.functions.json_text import parse_array_element, string_object
from sunledger.functions.numbers import (
    format_fixed_decimals,
    format_plain_decimal,
    to_watt_hours,
)
from sunledger.functions.solar import with_sun_altitude
from tests.helpers import at, create_dataframe, rows


def evaluate(spark, data_type, values, expression):
    """Load `values` into column `x` and return the result of `expression` for each one."""
    inputs = create_dataframe(spark, f"position INT, x {data_type}", enumerate(values))
    results = inputs.select("position", expression.alias("y")).toArrow()
    return [value for _, value in rows(results)]


def test_fixed_bucket_includes_start_and_excludes_end(spark):
    times = [
        at("2023-01-20T10:04:59.999"),
        at("2023-01-20T10:05"),
        at("1969-12-31T23:59:59.999"),
    ]
    bucket = timestamps.fixed_bucket("x", timedelta(minutes=5))
    buckets = evaluate(spark, "TIMESTAMP", times, bucket)
    assert buckets == [
        at("2023-01-20T10:00"),
        at("2023-01-20T10:05"),
        at("1969-12-31T23:55"),
    ]


def test_utc_date_handles_boundary_timestamps(spark):
    times = [
        at("1969-12-31T23:59:59.999"),
        at("1970-01-01"),
        at("9999-12-31T23:59:59.999"),
        None,
    ]
    dates = evaluate(spark, "TIMESTAMP", times, timestamps.utc_date("x"))
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(9999, 12, 31), None]


@pytest.mark.parametrize(
    ("time", "unit", "zone", "start"),
    [
        ("2023-03-26T12:00", "day", "Europe/Berlin", "2023-03-25T23:00"),
        ("2023-03-26T22:00", "day", "Europe/Berlin", "2023-03-26T22:00"),
        ("2023-03-31T22:00", "month", "Europe/Berlin", "2023-03-31T22:00"),
        ("2023-07-01T00:00", "year", "Australia/Adelaide", "2022-12-31T13:30"),
        ("2018-11-04T12:00", "day", "America/Sao_Paulo", "2018-11-04T03:00"),
        ("2020-02-29T23:59", "month", "UTC", "2020-02-01T00:00"),
    ],
)
def test_calendar_periods_follow_daylight_saving(spark, time, unit, zone, start):
    bucket = timestamps.calendar_bucket("x", unit, zone)
    assert evaluate(spark, "TIMESTAMP", [at(time)], bucket) == [at(start)]
    assert timestamps.period_start(at(time), unit, zone) == at(start)


def test_period_start_rejects_unknown_calendar_unit():
    with pytest.raises(ValueError, match="week"):
        timestamps.period_start(at("2023-01-20"), "week")


def test_format_iso_seconds_truncates_and_ignores_daylight_saving(spark):
    times = [
        at("2023-01-09T07:05:00.999"),
        at("2023-03-12T02:30"),
        at("2022-11-06T04:45"),
    ]
    assert evaluate(spark, "TIMESTAMP", times, timestamps.format_iso_seconds("x")) == [
        "2023-01-09T07:05:00Z",
        "2023-03-12T02:30:00Z",
        "2022-11-06T04:45:00Z",
    ]


def generate_edge_case_doubles():
    rng = Random(3)
    values = [
        0.0,
        -0.0,
        0.125,
        2.675,
        -2.675,
        1.005,
        -0.004,
        0.995,
        230.5,
        1e-300,
        99999.999995,
    ]
    values += [1e15, 1e15 + 0.125, 2e23, -2.82879384806159e17, 1.7976931348623157e308]
    values += [round(rng.uniform(-9e4, 9e4), rng.randrange(8)) for _ in range(3000)]
    return values + [
        rng.uniform(-1, 1) * 10 ** rng.randrange(-9, 25) for _ in range(3000)
    ]


@pytest.mark.parametrize("places", [2, 3, 5])
def test_fixed_decimals_round_shortest_repr_half_away_from_zero(spark, places):
    def format_expected(value):
        step = Decimal(1).scaleb(-places)
        rounded = Decimal(repr(value)).quantize(step, ROUND_HALF_UP, Context(prec=400))
        return f"{rounded or abs(rounded):f}"

    values = generate_edge_case_doubles()
    actual = evaluate(spark, "DOUBLE", values, format_fixed_decimals("x", places))
    assert actual == [*map(format_expected, values)]


def test_plain_decimal_uses_shortest_repr_without_exponent(spark):
    def format_expected(value):
        text = f"{Decimal(repr(value + 0.0)):f}"
        return text if "." in text else f"{text}.0"

    values = generate_edge_case_doubles()
    assert evaluate(spark, "DOUBLE", values, format_plain_decimal("x")) == [
        *map(format_expected, values)
    ]


def test_null_and_non_finite_values_format_as_null(spark):
    values = [None, float("nan"), float("inf"), float("-inf")]
    assert (
        evaluate(spark, "DOUBLE", values, format_fixed_decimals("x", 2)) == [None] * 4
    )


def test_watt_hours_round_half_away_from_zero(spark):
    values = [0.0005, -0.0005, 0.0025, 0.00049, 12.3456, 1e300, None]
    actual = evaluate(spark, "DOUBLE", values, to_watt_hours(col("x")))
    assert actual == [1, -1, 3, 0, 12346, None, None]


def test_power_band_lower_bounds_are_inclusive(spark):
    bands = evaluate(
        spark, "DOUBLE", [-1.0, 499.0, 500.0, 2000.0, None], power_band(col("x"))
    )
    assert bands == ["low", "low", "medium", "high", None]


# Synthetic payloads, many of them intentionally malformed.
VALID_PAYLOADS = {
    '[{"t":5,"n":1.5},{"s":"a"}]': (5, 1.5),
    ' [ {"n" : -2e1, "more": [{}], "t": 0} , 7 ]\n': (0, -20.0),
    '[{"t":5,"n":null}]': (5, None),
    '[{"t":5,"\\u006e":3},{"t":"x"}]': (5, 3.0),
    '[{"k":1,"t":5,"k":"\\":","n":1.5},{"k":1,"k":2,"t":{"t":1,"t":2}}]': (5, 1.5),
}
INVALID_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    '{"t":5,"n":1.5}',
    '[{"t":5,"n":1.5},{"s":"a"}',
    '[{"t":5,"n":1.5},{"s":"a"}]x',
    '[{"t":5,"n":1.5},{"s":"a"}]]',
    '[{"t":5,"n":1.5}],[1]',
    '[{"t":5,"n":1.5},]',
    '[{"t":5,"n":1.5},{"s":"a"b"}]',
    '[{"t":5,"n":1.5},{"s":"a\tb"}]',
    "[{'t':5,'n':1.5}]",
    '[{"t":5}]',
    '[{"t":5,"t":6,"n":1.5}]',
    '[{"x:t":5,"n":1.5}]',
    '[{"t":5,"n":"1.5"}]',
    '[{"t":5,"n":true}]',
    '[{"t":5,"n":nan}]',
    '[{"t":5,"n":NaN}]',
    '[{"t":5,"n":1e999}]',
    '[{"t":5,"n":01.5}]',
    '[{"t":5,"n":0,15}]',
    '[{"t":5.0,"n":1.5}]',
    '[{"t":null,"n":1.5}]',
    '[[{"t":5,"n":1.5}]]',
    '["{\\"t\\":5,\\"n\\":1.5}"]',
]
PAYLOAD_SCHEMA = ({"t": "BIGINT", "n": "DOUBLE"}, {"s": "STRING"})


def test_parses_valid_elements_regardless_of_formatting(spark):
    actual = evaluate(
        spark, "STRING", VALID_PAYLOADS, parse_array_element("x", PAYLOAD_SCHEMA, 0)
    )
    assert [tuple(element.values()) for element in actual] == [*VALID_PAYLOADS.values()]


def test_malformed_json_or_schema_mismatch_returns_null(spark):
    actual = evaluate(
        spark, "STRING", INVALID_PAYLOADS, parse_array_element("x", PAYLOAD_SCHEMA, 0)
    )
    assert [
        text for text, element in zip(INVALID_PAYLOADS, actual) if element is not None
    ] == []


def test_unescapes_strings_and_rejects_non_string_values(spark):
    payloads = ['[0,{"s":" a\\"\\u00fc\\n"}]', '[{"t":5,"n":1.5},{"s":":,}{"}]']
    payloads += ['[{"t":5,"n":1.5},{"s":""}]']
    payloads += ['[{"t":5,"n":1.5},{"s":17}]', '[0,{"s":null}]', '[{"s":"a"}]']
    actual = evaluate(
        spark, "STRING", payloads, parse_array_element("x", PAYLOAD_SCHEMA, 1)["s"]
    )
    assert actual == [' a"ü\n', ":,}{", "", None, None, None]


def test_strings_are_escaped_minimally(spark):
    texts = ['quote " slash / back \\ tab \t ü 😀', None]
    expected = [
        json.dumps({"x": text}, ensure_ascii=False, separators=(",", ":"))
        for text in texts
    ]
    assert evaluate(spark, "STRING", texts, string_object(["x"])) == expected


@pytest.mark.parametrize(
    ("time", "latitude", "longitude", "altitude"),
    [
        ("2023-06-21T12:02", 51.48, 0.0, 90 - 51.48 + 23.44),
        ("2023-12-22T11:58", 51.48, 0.0, 90 - 51.48 - 23.44),
        ("2023-12-22T03:00", -90.0, 45.0, 23.44),
        ("2023-03-20T21:24", 0.0, -139.1, 90.0),
    ],
)
def test_sun_altitude_at_solstices_and_equinox(
    spark, time, latitude, longitude, altitude
):
    schema = "time TIMESTAMP, latitude DOUBLE, longitude DOUBLE"
    site = create_dataframe(spark, schema, [(at(time), latitude, longitude)])
    assert with_sun_altitude(site, "time").first().sun_altitude == pytest.approx(
        altitude, abs=0.1
    )
