"""Streaming jobs over flattened bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    least,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from barflow.cluster import materialize, observe_metrics
from barflow.functions.bars import bar_key
from barflow.functions.labels import label_date
from barflow.functions.numbers import to_finite
from barflow.operators.arrivals import store_new_rows
from barflow.operators.audit import key_ratio, key_status
from barflow.operators.skew import choose_bucket_count
from barflow.schemas import BAR_VALUE_COLUMNS, KEY_COLUMN
from barflow.sources.tables import (
    AppendOnlyTable,
    VersionedTable,
    Warehouse,
    get_bucket_count,
)
from barflow.streaming.batches import Progress, UpsertTable, update_totals_once

_BAR_KEY_COLUMNS = ["symbol", "week_from"]
_CLOSE_LOG_COLUMNS = [*_BAR_KEY_COLUMNS, KEY_COLUMN, "year", "close"]


def upsert_latest_bars(
    bars: DataFrame, table: VersionedTable, stream_config: Progress
) -> StreamingQuery:
    """Upsert the latest complete record for each bar, by run and request ID. Late rows never overwrite newer ones."""
    order_by = ["snapshot_id", "request_id"]
    complete_bars = bars.dropna(subset=list(BAR_VALUE_COLUMNS)).select(
        *_BAR_KEY_COLUMNS, *BAR_VALUE_COLUMNS, bar_key().alias(KEY_COLUMN), *order_by
    )
    sink = UpsertTable(table, complete_bars.schema, _BAR_KEY_COLUMNS, order_by)
    return stream_config.start(complete_bars, lambda batch_df, _: sink.upsert(batch_df))


def create_close_log(
    warehouse: Warehouse, name: str, n_bars: int = 0
) -> AppendOnlyTable:
    """Define a closing price log sized for about `n_bars` bars, partitioned by label year and bucketed by bar key."""
    n_buckets = get_bucket_count(
        warehouse.spark, warehouse.append_only(name).name
    ) or choose_bucket_count(n_bars)
    return warehouse.append_only(name, run_key="year", buckets=(n_buckets, KEY_COLUMN))


def lookup_logged_closes(
    close_log: AppendOnlyTable, bars: DataFrame, years: list[int]
) -> DataFrame:
    """Return the logged closes for `bars` in `years`. A log from `create_close_log` is pruned by year and not shuffled."""
    return (
        close_log.read()
        .filter(col("year").isin(years))
        .join(bars.select(KEY_COLUMN).distinct(), KEY_COLUMN, "left_semi")
    )


def alert_on_restatements(
    bars: DataFrame,
    close_log: AppendOnlyTable,
    alerts: VersionedTable,
    stream_config: Progress,
) -> StreamingQuery:
    """Maintain an alert for every bar received with more than one distinct closing price.

    A close is appended to `close_log` only if it is new for its bar, or if a late row dates it to an earlier
    run, so the log grows with the number of bars rather than runs. Each micro-batch queries the log once.
    """
    year = coalesce(F.year(label_date(col("week_from"))), lit(0))
    finite_closes = bars.withColumns(
        {KEY_COLUMN: bar_key(), "year": year, "close": to_finite(col("close"))}
    )
    finite_closes = finite_closes.select(*_CLOSE_LOG_COLUMNS, "snapshot_id").dropna(
        subset="close"
    )
    close_log.create_if_absent(finite_closes.schema)
    # New rows can only add closes or move them to earlier runs, so an updated alert always ranks higher in this order.
    order_by = ["n_closes", "-first_snapshot", "-alert_snapshot"]
    sink = UpsertTable(
        alerts, _find_restatements(close_log.read()).schema, _BAR_KEY_COLUMNS, order_by
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch_closes = batch_df.groupBy(*_CLOSE_LOG_COLUMNS).agg(
            F.min("snapshot_id").alias("snapshot_id")
        )
        batch_closes, observation = observe_metrics(
            batch_closes, years=collect_set("year")
        )
        batch_closes = materialize(batch_closes)
        logged_closes = lookup_logged_closes(
            close_log, batch_closes, observation.get["years"]
        ).filter(col("part") != batch_name)
        known_closes = logged_closes.select(
            *_CLOSE_LOG_COLUMNS, col("snapshot_id").alias("known")
        )
        grouped_closes = batch_closes.unionByName(
            known_closes, allowMissingColumns=True
        ).groupBy(*_CLOSE_LOG_COLUMNS)
        first_seen = materialize(
            grouped_closes.agg(
                F.min(least("snapshot_id", "known")).alias("snapshot_id"),
                F.min("known").alias("known"),
            )
        )
        close_log.add(
            batch_name,
            first_seen.filter(~col("snapshot_id").eqNullSafe(col("known"))).drop(
                "known"
            ),
        )
        sink.upsert(_find_restatements(first_seen))

    return stream_config.start(finite_closes, process_batch)


def _find_restatements(first_seen: DataFrame) -> DataFrame:
    per_run = first_seen.groupBy(*_BAR_KEY_COLUMNS, "snapshot_id").agg(
        count("*").alias("n"),
        F.min("close").alias("least"),
        F.max("close").alias("greatest"),
    )
    per_bar = per_run.groupBy(*_BAR_KEY_COLUMNS).agg(
        F.sum("n").alias("n_closes"),
        F.min("least").alias("min_close"),
        F.max("greatest").alias("max_close"),
        sort_array(collect_list(struct("snapshot_id", "n"))).alias("runs"),
    )
    first_run = get("runs", 0)
    second_run = get("runs", 1)
    return per_bar.filter(col("n_closes") > 1).select(
        *_BAR_KEY_COLUMNS,
        "n_closes",
        "min_close",
        "max_close",
        first_run["snapshot_id"].alias("first_snapshot"),
        when(first_run["n"] > 1, first_run)
        .otherwise(second_run)["snapshot_id"]
        .alias("alert_snapshot"),
    )


def audit_streaming_keys(
    bars: DataFrame, warehouse: Warehouse, name: str, stream_config: Progress
) -> StreamingQuery:
    """Maintain a per-run key audit in the table `name` as bars arrive, to detect duplicate keys before the load.

    A redelivered row does not count as a duplicate, but a symbol requested twice does. To distinguish them,
    each run's distinct rows and distinct keys are stored in `<name>_rows` and `<name>_keys`.
    """
    audit_table = warehouse.table(name)
    count_columns = ("n_rows", "n_keys", "n_distinct")
    seen_rows, seen_keys = (
        warehouse.append_only(f"{name}_{suffix}", run_key="snapshot_id")
        for suffix in ("rows", "keys")
    )

    def with_audit_status(totals: DataFrame) -> DataFrame:
        n_redelivered = (col("n_rows") - col("n_keys")).alias("n_redelivered")
        status_columns = key_ratio().alias("unq"), key_status().alias("status")
        return totals.select(
            "snapshot_id",
            "n_rows",
            n_redelivered,
            "n_keys",
            "n_distinct",
            *status_columns,
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        new_rows = store_new_rows(
            batch_df, seen_rows, batch_name, ["request_id", "week_from"]
        )
        new_keys = store_new_rows(
            new_rows.select("snapshot_id", KEY_COLUMN),
            seen_keys,
            batch_name,
            [KEY_COLUMN],
        )

        def add_batch_counts(totals: DataFrame) -> DataFrame:
            for column, df in zip(count_columns, (batch_df, new_rows, new_keys)):
                totals = totals.unionByName(
                    df.select("snapshot_id", lit(1).alias(column)),
                    allowMissingColumns=True,
                )
            return with_audit_status(
                totals.groupBy("snapshot_id").agg(
                    *(F.sum(column).alias(column) for column in count_columns)
                )
            )

        update_totals_once(audit_table, batch_name, add_batch_counts)

    zero_totals = bars.select(
        "snapshot_id", *(lit(0).cast("long").alias(column) for column in count_columns)
    )
    audit_table.create_if_absent(with_audit_status(zero_totals).schema)
    return stream_config.start(
        bars.select(
            "snapshot_id", "request_id", "week_from", bar_key().alias(KEY_COLUMN)
        ),
        process_batch,
    )
