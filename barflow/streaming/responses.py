"""Streaming jobs over landed API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from barflow.operators.arrivals import (
    store_new_rows,
    collect_run_ids,
    filter_unseen_rows,
)
from barflow.operators.bars import with_derived_columns
from barflow.operators.responses import (
    ACCEPTED,
    deduplicate_responses,
    explode_bars,
    is_accepted,
    parse_responses,
    with_failure_details,
)
from barflow.plans.backlog import RunLoader
from barflow.plans.tables import LoadTables
from barflow.schemas import RESPONSE_ARCHIVE_SCHEMA, STAGE_SCHEMA
from barflow.sources.tables import Warehouse, rebalance_for_write
from barflow.streaming.batches import Progress, update_totals_once

HEALTH_WINDOW = "1 hour"
HEALTH_SLIDE = "15 minutes"

_RESPONSE = ("snapshot_id", "request_id", "status", "reason", "body", "error")


class Inbox:
    """Stages each streamed request exactly once, either as keyed bars or as a failure with its reason.

    Bars and failures share one table, so each body is parsed once and each batch is committed
    atomically. `name` is a view over the bars, and failures are also copied to `<name>_quarantine`.
    The shared table is partitioned by run, so queries on recent runs skip older files.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.outcomes = warehouse.append_only(f"{name}_outcomes", run_key="snapshot_id")
        self.quarantine = warehouse.append_only(f"{name}_quarantine")
        self.outcomes.create_if_absent(
            _outcomes(
                warehouse.spark.createDataFrame([], RESPONSE_ARCHIVE_SCHEMA)
            ).schema
        )
        columns = ", ".join(["request_id", "snapshot_id", *STAGE_SCHEMA.names])
        self._bars = warehouse.view(
            name,
            f"SELECT {columns} FROM {self.outcomes.name} WHERE reason = '{ACCEPTED}'",
        )

    def bars(self) -> DataFrame:
        return self.outcomes.spark.table(self._bars)

    def add(self, responses: DataFrame, batch_name: str) -> None:
        """Stage a micro-batch, skipping requests already seen in earlier batches."""
        if not self.outcomes.has(batch_name):
            new_responses = filter_unseen_rows(
                deduplicate_responses(responses),
                self.outcomes,
                ["request_id"],
                collect_run_ids(responses),
            )
            self.outcomes.add(batch_name, _outcomes(new_responses))
        failures = self.outcomes.read_part(batch_name).filter(~is_accepted())
        self.quarantine.add(
            batch_name, rebalance_for_write(failures.select("symbol", *_RESPONSE))
        )


def _outcomes(responses: DataFrame) -> DataFrame:
    parsed = with_failure_details(parse_responses(responses))
    return with_derived_columns(
        explode_bars(parsed, keep=_RESPONSE, with_failures=True)
    )


def stage_landed_responses(
    responses: DataFrame, staging_store: Inbox, stream_config: Progress
) -> StreamingQuery:
    """Parse responses into keyed bars as they arrive. Redelivered requests are deduplicated, however late."""
    return stream_config.start(responses, staging_store.add)


def refresh_history(
    responses: DataFrame,
    staging_store: Inbox,
    tables: LoadTables,
    stream_config: Progress,
) -> StreamingQuery:
    """Incrementally load landed runs into the history table, in order. Each run is loaded or rejected in full.

    The result depends only on the landed data, not on micro-batch boundaries. When late responses arrive
    for a run, that run and all later runs are corrected in one commit, even if the late data causes the
    run to be rejected. `RunLoader.finished_runs` reports each run's status.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        staging_store.add(batch_df, batch_name)
        if run_ids := collect_run_ids(staging_store.outcomes.read_part(batch_name)):
            outcomes = staging_store.outcomes.read().filter(
                col("snapshot_id") >= run_ids[0]
            )
            RunLoader(tables, whole_runs=True).load(
                outcomes.filter(is_accepted()), expected_runs=run_ids
            )

    return stream_config.start(responses, process_batch)


def monitor_fetch_health(
    responses: DataFrame, warehouse: Warehouse, name: str, stream_config: Progress
) -> StreamingQuery:
    """Count requests and failures by type in one-hour windows of `fetched_at` that slide every 15 minutes.

    Window totals are stored in the table `name`. Requests already counted are tracked in `<name>_requests`.
    """
    health_table = warehouse.table(name)
    seen_requests = warehouse.append_only(f"{name}_requests", run_key="snapshot_id")
    reason = col("reason")
    failure_conditions = {
        "n_transport": reason == "transport_error",
        "n_http": reason == "http_status",
        "n_bad_body": ~reason.isin("transport_error", "http_status", ACCEPTED),
    }
    count_columns = ["n_requests", *failure_conditions]

    def count_by_window(requests: DataFrame) -> DataFrame:
        return (
            requests.groupBy(window("fetched_at", HEALTH_WINDOW, HEALTH_SLIDE))
            .agg(
                count("*").alias("n_requests"),
                *(
                    count_if(condition).alias(column)
                    for column, condition in failure_conditions.items()
                ),
            )
            .select(col("window.start").alias("window_start"), *count_columns)
        )

    def with_failure_share(totals: DataFrame) -> DataFrame:
        return totals.withColumn(
            "failure_share", sum(map(col, failure_conditions)) / col("n_requests")
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        new_requests = store_new_rows(
            batch_df, seen_requests, batch_name, ["request_id"]
        )

        def add_batch_counts(totals: DataFrame) -> DataFrame:
            combined = totals.drop("failure_share").unionByName(
                count_by_window(new_requests)
            )
            return with_failure_share(
                combined.groupBy("window_start").agg(
                    *(F.sum(column).alias(column) for column in count_columns)
                )
            )

        update_totals_once(health_table, batch_name, add_batch_counts)

    def parse_outcomes(df: DataFrame) -> DataFrame:
        return parse_responses(df).select(
            "snapshot_id", "request_id", "fetched_at", reason
        )

    health_table.create_if_absent(
        with_failure_share(count_by_window(parse_outcomes(responses))).schema
    )
    return stream_config.start(
        responses,
        lambda batch_df, batch_name: process_batch(
            parse_outcomes(batch_df), batch_name
        ),
    )
