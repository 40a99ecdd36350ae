"""Reports on the data delivered by each run, based on the flat bar feed.

Deliveries are aggregated to one row per bar and run before any window function is applied, so window
partitions are bounded by the number of runs, however often a popular symbol was requested.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    length,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    when,
    xxhash64,
)

from barflow.cluster import checkpoint
from barflow.functions.bars import bar_key
from barflow.functions.labels import label_date
from barflow.functions.numbers import to_finite
from barflow.operators.ordering import with_row_index
from barflow.schemas import BAR_VALUE_COLUMNS

# 2**14 registers give a standard error under 1%, in at most 16 KB per sketch.
HLL_PRECISION_BITS = 14


def _compare_with_previous_run(flat_bars: DataFrame) -> DataFrame:
    """Take each bar's values from the last request of each run and compare them with the bar's previous run."""
    bars_per_run = flat_bars.groupBy("symbol", "week_from", "snapshot_id").agg(
        max_by(struct(*BAR_VALUE_COLUMNS), "request_id").alias("values")
    )
    bar_window = _bar_window()
    return bars_per_run.withColumns(
        {
            "previous_snapshot": lag("snapshot_id").over(bar_window),
            "changed": ~col("values").eqNullSafe(lag("values").over(bar_window)),
        }
    )


def _bar_window(order_by: str = "snapshot_id") -> WindowSpec:
    return Window.partitionBy("symbol", "week_from").orderBy(order_by)


def bar_versions(flat_bars: DataFrame) -> DataFrame:
    """Return every version of every bar with the range of runs for which it was valid (SCD Type 2).

    A new version starts whenever a bar's raw values differ from its previous delivery, even if they revert
    to earlier values. It is valid until `to_snapshot`, which is null for the current version.
    """
    versioned_bars = _compare_with_previous_run(flat_bars).withColumn(
        "version", count_if("changed").over(_bar_window()).cast("int")
    )
    versions = versioned_bars.groupBy("symbol", "week_from", "version", "values").agg(
        F.min("snapshot_id").alias("from_snapshot"), count("*").alias("n_runs")
    )
    to_snapshot = (
        lead("from_snapshot").over(_bar_window("version")).alias("to_snapshot")
    )
    return versions.select(
        "symbol",
        "week_from",
        "version",
        "values.*",
        "from_snapshot",
        to_snapshot,
        "n_runs",
    )


def count_changes_per_run(flat_bars: DataFrame) -> DataFrame:
    """Count the new, changed, unchanged and dropped bars in each run.

    A bar counts as dropped if the run contains its symbol but not the bar, and the symbol's previous run contained it.
    """
    snapshot_id = col("snapshot_id")
    previous_snapshot = col("previous_snapshot")
    n_bars = col("count")
    change_counts = (
        _compare_with_previous_run(flat_bars)
        .groupBy("symbol", snapshot_id, previous_snapshot, "changed")
        .count()
    )

    prior_runs_window = (
        Window.partitionBy("symbol")
        .orderBy(snapshot_id)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    symbol_counts = (
        change_counts.withColumn(
            "symbol_previous", F.max(snapshot_id).over(prior_runs_window)
        )
        .groupBy("symbol", snapshot_id)
        .agg(
            F.sum(n_bars).alias("n_bars"),
            F.sum(when(previous_snapshot.isNull(), n_bars).otherwise(0)).alias("n_new"),
            F.sum(when(~col("changed"), n_bars).otherwise(0)).alias("n_same"),
            F.sum(
                when(previous_snapshot == col("symbol_previous"), n_bars).otherwise(0)
            ).alias("n_carried"),
        )
    )
    previous_n_bars = lag("n_bars", default=0).over(
        Window.partitionBy("symbol").orderBy(snapshot_id)
    )
    return (
        symbol_counts.withColumn("n_dropped", previous_n_bars - col("n_carried"))
        .groupBy(snapshot_id)
        .agg(
            F.sum("n_new").alias("n_new"),
            F.sum(col("n_bars") - col("n_new") - col("n_same")).alias("n_changed"),
            F.sum("n_same").alias("n_same"),
            F.sum("n_dropped").alias("n_dropped"),
        )
    )


def get_point_in_time_quotes(load_runs: DataFrame, flat_bars: DataFrame) -> DataFrame:
    """Return each symbol's latest close as of the start of each run, excluding data that landed later.

    To avoid a cross join of bars and runs, each bar is joined on its landing date to the first run for which
    it was available. The latest bar per symbol and first run is then forward-filled over the later runs.
    """
    runs = with_row_index(
        load_runs.select("started_at", "snapshot_id"), ["started_at", "snapshot_id"]
    )
    first_run_date, n_runs = runs.agg(to_date(F.min("started_at")), count("*")).first()

    def to_clamped_date(timestamp_column: str) -> Column:
        """Convert a timestamp to a date, clamping earlier dates to the date of the first run."""
        return greatest(to_date(timestamp_column), lit(first_run_date).cast("date"))

    # Data first becomes available to a run if it landed between the previous run's start and its own.
    previous_runs = runs.select(
        (col("position") + 1).alias("position"), col("started_at").alias("since")
    )
    days = explode(
        sequence(to_clamped_date("since"), to_clamped_date("started_at"))
    ).alias("day")
    run_calendar = checkpoint(
        runs.join(previous_runs, "position", "left").select(
            days, "since", "started_at", "position"
        )
    )

    close = to_finite(col("close"))
    landed_at = col("landed_at")
    latest_quotes = (
        flat_bars.filter(label_date(col("week_from")).isNotNull() & close.isNotNull())
        .withColumn("day", to_clamped_date("landed_at"))
        .join(run_calendar, "day")
        .filter(
            (landed_at < col("started_at"))
            & (col("since").isNull() | (landed_at >= col("since")))
        )
        .groupBy("symbol", "position")
        .agg(
            F.max(
                struct("week_from", "snapshot_id", "request_id", close.alias("close"))
            ).alias("quote")
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("position")
    next_position = lead("position", default=n_runs).over(symbol_window)
    quote_ranges = latest_quotes.withColumns(
        {"quote": F.max("quote").over(symbol_window), "until": next_position}
    )
    filled_quotes = quote_ranges.withColumn(
        "position", explode(sequence("position", col("until") - 1))
    )
    return filled_quotes.join(runs, "position").select(
        "snapshot_id",
        "symbol",
        "quote.week_from",
        "quote.close",
        col("quote.snapshot_id").alias("source_snapshot"),
    )


def profile_bar_fields(flat_bars: DataFrame) -> DataFrame:
    """Profile the five raw fields per run to detect a bad delivery before loading it. All counts are exact."""
    raw_value = col("text")
    numeric_value = col("number")
    n_rows = col("count")
    return (
        flat_bars.unpivot("snapshot_id", list(BAR_VALUE_COLUMNS), "field", "text")
        .groupBy("snapshot_id", "field", raw_value)
        .count()
        .withColumn("number", to_finite(raw_value))
        .groupBy("snapshot_id", "field")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(when(raw_value.isNull(), n_rows).otherwise(0)).alias("n_null"),
            F.sum(
                when(raw_value.isNotNull() & numeric_value.isNull(), n_rows).otherwise(
                    0
                )
            ).alias("n_not_numeric"),
            count(raw_value).alias("n_distinct"),
            F.max(length(raw_value)).alias("max_length"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )


def estimate_key_counts(flat_bars: DataFrame) -> DataFrame:
    """Estimate the distinct keys and symbols per run, and the cumulative distinct keys across runs.

    Only HyperLogLog sketches are shuffled, and the running total is the union of the per-run sketches.
    """
    sketches = flat_bars.groupBy("snapshot_id").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64(bar_key()), HLL_PRECISION_BITS).alias("keys"),
        hll_sketch_agg(xxhash64("symbol"), HLL_PRECISION_BITS).alias("symbols"),
    )
    # An unpartitioned window is safe here because there is only one row per run.
    cumulative_sketch = hll_union_agg("keys").over(Window.orderBy("snapshot_id"))
    return sketches.select(
        "snapshot_id",
        "n_rows",
        hll_sketch_estimate("keys").alias("run_keys"),
        hll_sketch_estimate("symbols").alias("run_symbols"),
        hll_sketch_estimate(cumulative_sketch).alias("total_keys"),
    )
