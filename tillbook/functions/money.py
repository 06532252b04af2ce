"""Column expressions for monetary arithmetic.

Amounts stay decimals until output: a sum of doubles depends on the order in which partitions
finish, which would make rounded totals and tie-breaking nondeterministic.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_HUNDREDTH = Decimal("0.01")


def round_to_cents(amount: Column | str) -> Column:
    """Round the amount to cents using HALF_UP (ties away from zero)."""
    return F.round(amount, 2)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(amount: Column | str) -> Column:
    """Aggregate to the unrounded mean as a double; `avg` rounds decimals to a limited scale."""
    return safe_divide(F.sum(amount), F.count(amount))


def mean_to_cents(amount: Column | str) -> Column:
    """Aggregate to the exact mean, rounded once to cents using HALF_UP (ties away from zero)."""
    total, count = F.sum(amount), F.count(amount)
    cents = F.call_function("div", F.abs(total) * 200 + count, count * 2)
    return F.when(total >= 0, cents).when(total < 0, -cents) * _HUNDREDTH


def line_amount(unit_price: Column, quantity: Column) -> Column:
    """Return unit price times quantity, or null if either is null."""
    return unit_price * quantity


def net_amount(unit_price: Column, quantity: Column, discount_pct: Column) -> Column:
    """Return the line amount after a percentage discount, treating a null discount as zero."""
    net_factor = (100 - F.coalesce(discount_pct, F.lit(0))) * _HUNDREDTH
    return line_amount(unit_price, quantity) * net_factor


def price_tier(price: Column, low: int = 1000, high: int = 3000) -> Column:
    """Classify a price as Budget (below `low`), Mid-Range (up to `high` inclusive), else Premium."""
    return (
        F.when(price < low, "Budget")
        .when(price <= high, "Mid-Range")
        .otherwise("Premium")
    )
