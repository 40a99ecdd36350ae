"""Flat bars on their way into a stage."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from barflow.functions.bars import bar_key, midpoint
from barflow.functions.numbers import to_double
from barflow.operators.responses import extract_bars
from barflow.schemas import BARS_SCHEMA, KEY_COLUMN

PREVIEW_ROWS = 20


def with_midpoint(bars: DataFrame) -> DataFrame:
    """Add `avg`, the midpoint of `open` and `close`. It is null unless both texts are numbers."""
    return bars.withColumn(
        "avg", midpoint(to_double(col("open")), to_double(col("close")))
    )


def with_key(bars: DataFrame) -> DataFrame:
    """Add `pk`, the symbol followed by the label."""
    return bars.withColumn(KEY_COLUMN, bar_key())


def with_derived_columns(bars: DataFrame) -> DataFrame:
    """Add both columns that make a bar a staged row."""
    return with_key(with_midpoint(bars))


def union_bars(feeds: Iterable[DataFrame]) -> DataFrame:
    """Stack feeds of bars, matching their columns by name and keeping repeats."""
    return reduce(DataFrame.unionByName, feeds)


def combine_feeds(archive: DataFrame, flat_bars: DataFrame) -> DataFrame:
    """Stack the bars of archived JSON responses and those that landed flat, naming each row's `feed`."""
    feeds = {"json": extract_bars(archive, keep=["snapshot_id"]), "flat": flat_bars}
    return union_bars(
        bars.select(lit(name).alias("feed"), "snapshot_id", *BARS_SCHEMA.names)
        for name, bars in feeds.items()
    )


def preview_rows(stage: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the rows with the least keys, null keys last. Each task keeps its best; nothing is sorted whole."""
    return stage.orderBy(col(KEY_COLUMN).asc_nulls_last()).limit(n_rows)
