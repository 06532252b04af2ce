"""Helpers for operators implemented as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import column


def as_column(value: Column | str) -> Column:
    """Resolve a string as an exact column name, or return a Column unchanged."""
    return column(value) if isinstance(value, str) else value


def whole_text(text: Column | str) -> Column:
    """Cast to a valid UTF-8 string, replacing null with the empty string."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` or its lambdas reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def uniform(*keys: Column) -> Column:
    """Hash the keys to a pseudo-random double in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers using exact arithmetic, rounding down."""
    return F.call_function(
        "div", dividend.cast("bigint"), F.lit(divisor).cast("bigint")
    )


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers using exact arithmetic, rounding up."""
    return floor_div(dividend.cast("bigint") + divisor - 1, divisor)
