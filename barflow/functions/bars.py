"""Derived columns that a load adds to every bar: the midpoint and the key."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat

from barflow.schemas import MIDPOINT_TYPE


def midpoint(open_price: Column, close_price: Column) -> Column:
    """Return the mean of two doubles, rounded to four decimal places with ties away from zero.

    The result is null if it is non-finite or its magnitude is at least 1e14. The sum deliberately uses
    doubles to match the stored midpoints; exact decimal arithmetic would round some ties differently.
    """
    return ((open_price + close_price) / 2).try_cast(MIDPOINT_TYPE)


def has_midpoint(open_price: Column, close_price: Column) -> Column:
    """Check whether `midpoint` would be non-null, without casting to decimal. Never returns null.

    The largest double below the limit is too far from it to round up and overflow.
    """
    return (
        F.abs((open_price + close_price) / 2)
        < 10.0 ** (MIDPOINT_TYPE.precision - MIDPOINT_TYPE.scale)
    ).eqNullSafe(True)


def bar_key(
    symbol: Column | str = "symbol", label: Column | str = "week_from"
) -> Column:
    """Concatenate the symbol and period label with no separator. Returns null if either is null."""
    return concat(symbol, label)
