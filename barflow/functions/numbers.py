"""Column expressions for parsing and validating numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# A plain cast also accepts formats such as `1d`, `0x1p3` and `inf`. Each contains one of these letters,
# and searching for them costs a third as much as matching a full decimal pattern.
_NON_DECIMAL_PATTERN = "[dDfFnNxX]"
_NON_FINITE_PATTERN = r"^\s*(NaN|[+-]?Infinity)\s*\z"
_VOLUME_PATTERN = r"^\d{1,15}\z"


def to_double(text: Column) -> Column:
    """Parse a decimal string, `NaN` or `Infinity`, or return null. Allows a sign, exponent and outer whitespace."""
    return when(
        ~text.rlike(_NON_DECIMAL_PATTERN) | text.rlike(_NON_FINITE_PATTERN),
        text.try_cast("double"),
    )


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def is_valid_price(number: Column) -> Column:
    """Check that a number is finite and positive."""
    return (number > 0) & (number < float("inf"))


def to_finite(text: Column) -> Column:
    """Like `to_double`, but return null for NaN and infinite values."""
    number = text.try_cast("double")
    return when(is_finite(number) & ~text.rlike(_NON_DECIMAL_PATTERN), number)


def to_volume(text: Column) -> Column:
    """Parse a share volume of 1 to 15 digits, returning null for any other string."""
    return when(text.rlike(_VOLUME_PATTERN), text.try_cast("bigint"))
