"""Rounding and formatting of doubles.

The formatters take a column name and build a SQL string, because a live message needs sixteen of
them and one parsed expression is much cheaper to build than a tree of Column objects.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def format_plain_decimal(col_name: str) -> Column:
    """Format a double as its shortest round-trip string, with a decimal point and no exponent.

    Returns null for null, NaN and infinity.
    """
    return expr(_plain_decimal_sql(f"`{col_name}`"))


def format_fixed_decimals(col_name: str, places: int) -> Column:
    """Format a double with exactly `places` decimal places, from one to six.

    The value's shortest decimal representation is rounded half away from zero, and zero is
    unsigned. Returns null for null, NaN and infinity.
    """
    if not 1 <= places <= 6:
        raise ValueError(f"places must be from 1 to 6, not {places}")
    value = f"`{col_name}`"
    quantum = f"{10**-places:.{places}f}BD"
    scaled = f"({value} * 1e{places})"
    # Only values near a rounding tie need the slow decimal conversion. From 1e15 up, a double
    # has at most one decimal place and may overflow a DECIMAL.
    return expr(
        f"""CASE WHEN abs({value}) < 1e6 AND abs({scaled} - rint({scaled})) < 0.49d
                 THEN string(CAST(bigint(rint({scaled})) AS DECIMAL(13)) * {quantum})
                 WHEN abs({value}) < 1e15 THEN string(CAST({value} AS DECIMAL(22, {places})))
                 ELSE concat({_plain_decimal_sql(value)}, '{"0" * (places - 1)}') END"""
    )


def to_watt_hours(kilowatt_hours: Column) -> Column:
    """Convert kWh to integer Wh, rounding half away from zero. Returns null on overflow."""
    watt_hours = kilowatt_hours * 1000
    truncated = watt_hours.try_cast("bigint")
    # Doubling the remainder gives the same result as `round` without its decimal string conversion.
    return truncated + ((watt_hours - truncated) * 2).cast("bigint")


def pair_sort_key_sql(integer: str, value: str) -> str:
    """Build SQL for an exact DECIMAL sort key over an integer below 2^50, then a finite double.

    The logarithm may be off by one near a power of two; the mantissa has headroom for this.
    """
    exponent = (
        f"greatest(least(floor(log2(greatest(abs({value}), 4.9e-324d))), 1023), -1074)"
    )
    mantissa = f"try_cast({value} / pow(2, {exponent}) * {2**53}d AS BIGINT)"
    high_bits = f"{integer} * 8192 + bigint(signum({value})) * ({exponent} + 1075)"
    return f"CAST({high_bits} AS DECIMAL(19)) * {2**56}BD + {mantissa}"


def _plain_decimal_sql(value: str) -> str:
    scientific = f"""filter(
        array(format_string('%.14e', abs({value})),
              format_string('%.15e', abs({value})),
              format_string('%.16e', abs({value}))),
        form -> CAST(form AS DOUBLE) = abs({value}))"""
    parts = f"""transform({scientific}, form -> named_struct(
        'digits', trim(TRAILING '0' FROM replace(substring_index(form, 'e', 1), '.', '')),
        'point', CAST(substring_index(form, 'e', -1) AS INT) + 1))"""
    unsigned = f"""transform({parts}, part -> CASE
        WHEN part.point <= 0 THEN concat('0.', repeat('0', -part.point), part.digits)
        WHEN part.point >= length(part.digits) THEN concat(rpad(part.digits, part.point, '0'), '.0')
        ELSE concat(left(part.digits, part.point), '.', substring(part.digits, part.point + 1))
        END)[0]"""
    # Java before 19 prints extra digits for large integers, and trimming them would cause double
    # rounding. Round these numbers from their exact value instead.
    candidates = ", ".join(
        f"bround(bigint({value}) + 0BD, {-zeros})" for zeros in (4, 3, 2, 1, 0)
    )
    integer = f"filter(array({candidates}), form -> CAST(form AS DOUBLE) = {value})[0]"
    return f"""CASE WHEN abs({value}) >= 1e16 AND abs({value}) < {2**63}d THEN concat({integer}, '.0')
                    WHEN abs({value}) < double('infinity')
                    THEN concat(if({value} < 0, '-', ''), {unsigned}) END"""
