"""Health reports for the daily fetch runs.

Each response is reduced to a few metrics before any shuffle, so response bodies are never shuffled.
DataFrames with one row per run stay small, because the run count grows with time, not with data volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    inline,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from barflow.cluster import checkpoint
from barflow.functions.nested import let
from barflow.operators.responses import (
    DYNAMIC_FIELDS_SCHEMA,
    is_accepted,
    parse_responses,
)


def summarise_run_health(load_runs: DataFrame, archive: DataFrame) -> DataFrame:
    """Summarise request and symbol success counts per run, exposing failures that the key audit cannot detect.

    `outcome` is `no_data` if there are no responses, `all_failed` if none was accepted, `partial` if any
    symbol has no accepted response, and otherwise `complete`. Redelivered responses are deduplicated.
    """
    symbol_stats = (
        parse_responses(archive)
        .select(
            "snapshot_id", "symbol", "request_id", array_size("bars").alias("n_bars")
        )
        .distinct()
        .groupBy("snapshot_id", "symbol")
        .agg(
            count("*").alias("n_requests"),
            count("n_bars").alias("n_accepted"),
            F.sum("n_bars").alias("n_bars"),
        )
    )
    metrics = {
        "n_requests": F.sum("n_requests"),
        "n_accepted": F.sum("n_accepted"),
        "n_symbols": count("*"),
        "n_failed_symbols": count_if(col("n_accepted") == 0),
        "n_bars": F.sum("n_bars"),
    }
    run_stats = symbol_stats.groupBy("snapshot_id").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    outcome = (
        when(col("n_requests") == 0, "no_data")
        .when(col("n_accepted") == 0, "all_failed")
        .when(col("n_failed_symbols") > 0, "partial")
        .otherwise("complete")
    )
    known_runs = load_runs.select("snapshot_id", "process_date")
    return (
        known_runs.join(run_stats, "snapshot_id", "left")
        .fillna(0, list(metrics))
        .withColumn("outcome", outcome)
    )


def summarise_landing_delays(archive: DataFrame) -> DataFrame:
    """Summarise response landing delays per run, to help decide how long to wait before loading a run.

    `n_after_hour` and `n_after_day` count the requests whose fetch-to-landing delay exceeded one hour
    and one day respectively. `completed_at` is the latest landing time.
    """
    delay = col("landed_at") - col("fetched_at")
    delivery_counts = archive.groupBy(
        "snapshot_id", "request_id", "fetched_at", "landed_at"
    ).count()
    return delivery_counts.groupBy("snapshot_id").agg(
        count("*").alias("n_requests"),
        F.sum(col("count") - 1).alias("n_redelivered"),
        count_if(delay > timedelta(hours=1)).alias("n_after_hour"),
        count_if(delay > timedelta(days=1)).alias("n_after_day"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
        F.max("landed_at").alias("completed_at"),
    )


def find_symbol_outages(archive: DataFrame) -> DataFrame:
    """Return one row per outage: consecutive runs in which a symbol was requested but no response was accepted.

    Runs that did not request the symbol neither end nor extend an outage. `recovered_snapshot` is
    the run that ended the outage, or null if it is ongoing.
    """
    symbol_runs = (
        parse_responses(archive)
        .groupBy("symbol", "snapshot_id")
        .agg(bool_or(is_accepted()).alias("fetched"))
    )
    later_runs_window = Window.partitionBy("symbol").orderBy(desc("snapshot_id"))
    next_success = F.min(when(col("fetched"), col("snapshot_id"))).over(
        later_runs_window
    )
    return (
        symbol_runs.withColumn("recovered_snapshot", next_success)
        .filter(~col("fetched"))
        .groupBy("symbol", "recovered_snapshot")
        .agg(
            F.min("snapshot_id").alias("first_snapshot"),
            F.max("snapshot_id").alias("last_snapshot"),
            count("*").alias("n_runs"),
        )
        .select(
            "symbol", "first_snapshot", "last_snapshot", "n_runs", "recovered_snapshot"
        )
    )


def detect_field_drift(archive: DataFrame) -> DataFrame:
    """Detect schema drift by counting, for each run with bars and each field ever seen, the bars with that field.

    `state` is `absent` if no bar has the field, `new` in the first run that has it (unless that is the
    earliest run overall), `partial` if only some bars have it, and otherwise `full`.
    """
    bar_counts = checkpoint(_count_bars_per_run_and_field(archive))
    bars_per_run = collect_list(struct("snapshot_id", "n_bars"))
    run_sizes = bar_counts.filter(col("field").isNull()).agg(sort_array(bars_per_run))
    field_stats = (
        bar_counts.filter(col("field").isNotNull())
        .groupBy("field")
        .agg(
            map_from_entries(bars_per_run).alias("present"),
            F.min("snapshot_id").alias("first_seen"),
        )
    )
    field_runs = field_stats.withColumn("runs", run_sizes.scalar()).select(
        "*", posexplode("runs").alias("run_number", "run")
    )
    snapshot_id = col("run.snapshot_id")
    n_present = coalesce(try_element_at("present", snapshot_id), lit(0))
    n_absent = col("run.n_bars") - n_present
    state = (
        when(n_present == 0, "absent")
        .when((snapshot_id == col("first_seen")) & (col("run_number") > 0), "new")
        .when(n_absent > 0, "partial")
        .otherwise("full")
    )
    return field_runs.select(
        snapshot_id,
        "field",
        n_present.alias("n_present"),
        n_absent.alias("n_absent"),
        state.alias("state"),
    )


def _count_bars_per_run_and_field(archive: DataFrame) -> DataFrame:
    """Count each run's bars by `field`. The row with a null `field` holds the run's total bar count."""

    def count_fields(names: Column) -> Column:
        def count_occurrences(name: Column) -> Column:
            return struct(
                name.alias("field"),
                (size(names) - size(array_remove(names, name))).alias("n_bars"),
            )

        return transform(array_distinct(names), count_occurrences)

    field_names = flatten(
        transform("bars", lambda bar: array_distinct(map_keys(bar["value"])))
    )
    total_entry = struct(
        lit(None).cast("string").alias("field"), size("bars").alias("n_bars")
    )
    return (
        parse_responses(archive, fields=DYNAMIC_FIELDS_SCHEMA)
        .filter(is_accepted())
        .select(
            "snapshot_id",
            "request_id",
            inline(array_append(let(field_names, count_fields), total_entry)),
        )
        .distinct()
        .groupBy("snapshot_id", "field")
        .agg(F.sum("n_bars").alias("n_bars"))
    )
