"""Micro-batch execution with `foreachBatch`, and idempotent sinks that tolerate batch replays.

Rows must be processed however late they arrive, so streaming state can never expire. It is
therefore stored in tables, and no stream keeps state on the executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barflow.sources.tables import VersionedTable


@dataclass(frozen=True)
class Progress:
    """Checkpoint location (`folder`) and trigger interval (`every`) for a streaming query.

    With an interval such as `5 minutes`, the query keeps running. Otherwise it processes the available data and stops.
    """

    folder: str
    every: str | None = None

    def start(
        self, stream_df: DataFrame, batch_handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start a query that calls `batch_handler` with each micro-batch and its name, which is stable across replays."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_handler(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.option("checkpointLocation", self.folder)
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def update_totals_once(
    table: VersionedTable, batch_name: str, update_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Replace a small aggregate table with `update_fn(totals)`, unless `batch_name` was the last batch applied."""
    if table.marks().get("last_batch") != batch_name:
        table.replace(update_fn(table.read()), last_batch=batch_name)


class UpsertTable:
    """A merge-on-read table that exposes the highest-ranked row for each `key`, according to `order_by`.

    Rewriting a large table for every micro-batch would not scale. Batches are appended instead, and the
    table's view deduplicates by key, which makes replays idempotent. Compaction removes superseded rows
    whenever the stored row count has doubled, which keeps the amortized cost per row constant.
    """

    def __init__(
        self,
        table: VersionedTable,
        schema: StructType,
        key: Sequence[str],
        order_by: Sequence[str],
    ):
        self.table, self.key = table, list(key)
        value_columns = [name for name in schema.names if name not in key]
        self._winner = f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order_by)})) AS winner"
        self._columns = [
            name if name in key else f"winner.{name}" for name in schema.names
        ]
        table.create_if_absent(schema)

    def upsert(self, rows: DataFrame) -> None:
        deduplicated_df = (
            rows.groupBy(*self.key).agg(expr(self._winner)).select(*self._columns)
        )
        n_compacted = self.table.marks().get("n_compacted")
        if not n_compacted:
            self._start_over(deduplicated_df)
            return
        self.table.append(deduplicated_df)
        if self.table.spark.table(self.table.version()).count() > 2 * n_compacted:
            self._start_over(self.table.read())

    def _start_over(self, deduplicated_df: DataFrame) -> None:
        key_sql = ", ".join(self.key)
        view_query = f"SELECT {', '.join(self._columns)} FROM (SELECT {key_sql}, {self._winner} FROM {{version}} GROUP BY {key_sql})"
        draft = self.table.draft(deduplicated_df)
        self.table.publish(draft, view_query, n_compacted=draft.rows.count())
