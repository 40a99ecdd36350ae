"""Column expressions for period labels and calendar months.

Months are indexed consecutively, so month offsets are integer arithmetic. Labels have a four-digit
year, so any dataset with one row per month has at most 120,000 rows regardless of input size.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_date, month, when, year

_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def label_date(label: Column) -> Column:
    """Parse a label strictly as a `yyyy-MM-dd` date, returning null if it is invalid."""
    return when(label.rlike(_DATE_PATTERN), label.try_cast("date"))


def month_number(date_col: Column) -> Column:
    """Return the month index of `date_col`: the number of months since January of year 0."""
    return year(date_col) * 12 + month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Convert a month index to the first day of that month."""
    return make_date((month_index / 12).cast("int"), month_index % 12 + 1, lit(1))
