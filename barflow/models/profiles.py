"""Feature vectors of each symbol's returns over the last year, for comparing symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
)

from barflow.analytics.market import varies
from barflow.analytics.series import log_returns, filter_valid_rows
from barflow.cluster import checkpoint
from barflow.functions.labels import month_number

PROFILE_MONTHS = 12


def build_return_profiles(history: DataFrame) -> DataFrame:
    """Return each `symbol` and its `profile`: standardised log returns for the twelve months before the latest.

    Symbols with a missing return or with constant returns are excluded. The dot product of two
    profiles, divided by twelve, is the correlation of their returns.
    """
    latest_month = (
        filter_valid_rows(history).agg(F.max(month_number(col("day")))).first()[0] or 0
    )
    start_month = latest_month - PROFILE_MONTHS
    # ISO date strings sort chronologically, so this filter can be pushed down to skip older rows in the scan.
    recent_df = history.filter(
        col("week_from")
        >= f"{(start_month - 1) // 12:04d}-{(start_month - 1) % 12 + 1:02d}"
    )
    series_df = (
        log_returns(recent_df)
        .filter(col("month").between(start_month, latest_month - 1))
        .groupBy("symbol")
        .agg(
            sort_array(collect_list(struct("month", "value"))).alias("series"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("deviation"),
            varies("value").alias("varies"),
        )
        .filter(
            (size("series") == PROFILE_MONTHS) & col("varies") & (col("deviation") > 0)
        )
    )
    profile = transform(
        "series.value", lambda value: (value - col("mean")) / col("deviation")
    )
    return checkpoint(series_df.select("symbol", profile.alias("profile")))
