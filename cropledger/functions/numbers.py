"""Unit conversions and null-safe arithmetic.

Published values depend on the order of floating-point operations: ``x * 1000 * 60`` and
``x * 60000`` differ in the last digit for about a quarter of all doubles.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, lit, rint, when

KG_PER_BAG = 60
LB_PER_KG = 2.20462262185
MASS_UNITS = ("1k_bags", "kg", "lb")


def to_kg(thousand_bags: Column) -> Column:
    return thousand_bags * 1000 * KG_PER_BAG


def to_lb(thousand_bags: Column) -> Column:
    return to_kg(thousand_bags) * LB_PER_KG


def mass_columns(
    measure: str, thousand_bags: Column, units: Sequence[str] = MASS_UNITS
) -> list[Column]:
    """Return a ``<measure>_<unit>`` column for each unit in ``units``."""
    converters = {"1k_bags": lambda amount: amount, "kg": to_kg, "lb": to_lb}
    return [
        converters[unit](thousand_bags).alias(f"{measure}_{unit}") for unit in units
    ]


def price_columns(measure: str, cents: Column, suffix: str = "") -> list[Column]:
    """Return price-per-pound columns in cents and dollars."""
    return [
        cents.alias(f"{measure}_cents_per_lb{suffix}"),
        (cents / 100).alias(f"{measure}_dollars_per_lb{suffix}"),
    ]


def to_persons(thousands: Column) -> Column:
    return thousands * 1000


def round_balance(value: Column) -> Column:
    """Round to two decimals, half to even after scaling. Neither ``round`` nor ``bround`` is equivalent."""
    return rint(value * 100) / 100


def surplus(balance: Column) -> Column:
    """Return the balance if it is positive, otherwise 0 (including for null)."""
    return when(balance > 0, balance).otherwise(0.0)


def shortfall(balance: Column) -> Column:
    """Return the absolute value of a negative balance, otherwise 0 (including for null)."""
    return when(balance < 0, -balance).otherwise(0.0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return numerator / when(denominator > 0, denominator)


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0.0))


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point noise."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def from_log(log_value: Column) -> Column:
    """Exponentiate a fitted log value, returning a positive, finite number, or null if out of range.

    Rounding first removes the trailing digits that depend on summation order.
    """
    return when(F.abs(log_value) < 700, exp(F.round(log_value, 6)))
