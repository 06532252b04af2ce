"""Strict parsing of strings to numbers and dates. Invalid input returns null instead of raising.

A valid number is ASCII digits with an optional sign, decimal point, exponent and surrounding
spaces. Spark's built-in casts also accept `NaN`, `inf` and `5f`, which are invalid in an export.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Maximum digits before the decimal point in prices and measures. Larger values parse to null.
AMOUNT_DIGITS = 14

_NUMBER = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER = r"^ *+[+-]?[0-9]++ *+\z"
_PAST_19_SIGNIFICANT_DIGITS = r"((?:^[^1-9eE]*+(?:\.?[0-9]){19}|\G(?!^))\.?)[0-9]"
_MONTH_DAY_YEAR = r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"


def is_number(text: Column) -> Column:
    """Return whether the text is a valid number."""
    return text.rlike(_NUMBER)


def is_bigint(text: Column) -> Column:
    """Return whether the text is a 64-bit integer with no decimal point or exponent."""
    return text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull()


def parse_double(text: Column, default: float | None = None) -> Column:
    """Parse the text as a double, returning `default` if it is not a valid number."""
    # Adding zero normalises -0.0 to 0.0, so that both print and hash identically.
    parsed = F.when(is_number(text), text.try_cast("double") + 0.0)
    return parsed if default is None else parsed.otherwise(float(default))


def parse_amount(text: Column, scale: int) -> Column:
    """Parse the text as a decimal with `scale` places, rounding half away from zero."""
    return _parse_decimal(text, AMOUNT_DIGITS, scale)


def parse_bigint(text: Column) -> Column:
    """Parse the text as a bigint, truncating toward zero. Return null on 64-bit overflow."""
    # Zero out digits after the 19th significant one. For any value in range they are fractional,
    # regardless of the exponent, and the cast could round them up.
    truncated = F.regexp_replace(text, _PAST_19_SIGNIFICANT_DIGITS, r"$1\0")
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint")).otherwise(
        _parse_decimal(truncated, digits=19, scale=19).try_cast("bigint")
    )


def parse_quantity(text: Column) -> Column:
    """Parse a quantity, truncating toward zero. Return null beyond `AMOUNT_DIGITS` digits."""
    return parse_bigint(text).try_cast(DecimalType(AMOUNT_DIGITS, 0)).cast("bigint")


def parse_month_day_year(text: Column) -> Column:
    """Parse a valid month/day/year date with a four-digit year and optional zero padding."""
    # Any other text matches the second alternative and becomes "--", which casts to null.
    return F.regexp_replace(text, f"{_MONTH_DAY_YEAR}|(?s:.+)", "$3-$1-$2").try_cast(
        "date"
    )


def _parse_decimal(text: Column, digits: int, scale: int) -> Column:
    # Check the magnitude as a double because the decimal cast fails the task on extreme exponents.
    decimal_type = DecimalType(digits + scale, scale)
    magnitude = F.abs(text.try_cast("double"))
    parsed = F.when(magnitude < 10.0 ** -(scale + 1), F.lit(0).cast(decimal_type)).when(
        magnitude <= 10.0**digits, text.try_cast(decimal_type)
    )
    return F.when(is_number(text), parsed)
