"""Merge-on-read storage for the history: a base table plus the keys that loads have since rewritten.

Two tables accompany the base table, and each load appends one partition to both:

- `<version>_writes` holds the rows written by loads, plus a tombstone for each key whose earlier rows were replaced.
  It is bucketed like the base table, so the history view scans the base table once and never shuffles it.
- The journal, `<history>_changes`, holds each load's record, the keys it wrote, the files it ingested and,
  for a run, its deltas: the change in the count of each distinct row.

A partition is committed once it is in the journal. A single catalog statement therefore publishes a load's rows
together with all its metadata, and write volume scales with the size of the load rather than of the history.
"""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit, max_by
from pyspark.sql.types import StructType

from barflow.errors import TableError
from barflow.operators.audit import (
    DUPLICATES,
    ERROR,
    OK,
    key_count_aggregates,
    count_rows_per_key,
)
from barflow.operators.bars import union_bars
from barflow.operators.skew import (
    KeyCensus,
    balanced_join,
    choose_bucket_count,
    hot_keys,
    can_broadcast,
    repartition_for_bucketed_write,
    replicate_rows,
)
from barflow.plans.tables import LoadTables
from barflow.schemas import HISTORY_SCHEMA, JOURNAL_SCHEMA, KEY_COLUMN, WRITES_SCHEMA
from barflow.sources.tables import AppendOnlyTable, get_bucket_count

_HISTORY_COLUMNS_SQL = ", ".join(HISTORY_SCHEMA.names)
_LAYERS_CTE = """WITH written AS (
        SELECT * FROM {{version}}_writes
        WHERE array_contains((SELECT collect_set(part) FROM {journal} WHERE section = 'records' AND {parts}), part)),
    layers AS (
        SELECT {columns}, '' AS part FROM {{version}}
        UNION ALL SELECT {columns}, part FROM written WHERE NOT tombstone),
    cuts AS (SELECT pk AS cut_key, max(part) AS cut FROM written WHERE tombstone GROUP BY pk)
    {branches}"""
_LIVE_ROWS_SQL = """SELECT {hint} {columns} FROM (SELECT * FROM layers WHERE {rows})
    ANTI JOIN (SELECT * FROM cuts WHERE {cuts}) AS later ON pk = cut_key AND part < cut"""


@dataclass(frozen=True)
class Totals:
    """Running counts and hot keys for the history, carried forward in each record so that loads avoid a full audit."""

    n_rows: int
    n_keys: int
    n_distinct: int
    hot_keys: list[str | None]

    def after(
        self,
        n_added_rows: int,
        n_new_keys: int,
        n_null_keys: int = 0,
        hot: Iterable = (),
    ) -> "Totals":
        return Totals(
            self.n_rows + n_added_rows,
            self.n_keys + n_added_rows - n_null_keys,
            self.n_distinct + n_new_keys,
            sorted({*self.hot_keys, *(key for (key,) in hot)}, key=repr),
        )

    @property
    def verdict(self) -> str:
        return (
            ERROR
            if not self.n_keys
            else DUPLICATES if self.n_keys > self.n_distinct else OK
        )


@dataclass
class Change:
    """Uncommitted files for one or more partitions, not yet visible to readers. Input rows must have a `part` column."""

    journal: AppendOnlyTable
    writes: AppendOnlyTable
    basis: str
    first_number: int
    n_tasks: int
    records: dict[str, list[dict]] = field(default_factory=dict)

    def __post_init__(self):
        self._attempt = uuid4().hex[:8]
        self.journal_folder, self.writes_folder = (
            self.journal.new_folder(),
            self.writes.new_folder(),
        )

    def part(self, offset: int = 0) -> str:
        """Return a partition name that sorts in commit order and never collides with one from a failed attempt."""
        return f"{self.first_number + offset:09d}-{self._attempt}"

    def write(
        self, rows: DataFrame, replaced_keys: DataFrame, census: KeyCensus
    ) -> None:
        """Write `rows` for the history, with tombstones that supersede the rows of `replaced_keys` in earlier partitions."""
        tombstones = replaced_keys.select(
            KEY_COLUMN, "part", lit(True).alias("tombstone")
        )
        combined = union_bars(
            _align_to_schema(df, WRITES_SCHEMA)
            for df in (rows.withColumn("tombstone", lit(False)), tombstones)
        )
        self.writes.write_parts(
            repartition_for_bucketed_write(combined, self.n_tasks, census),
            self.writes_folder,
        )

    def note(self, **sections: DataFrame) -> None:
        """Write rows to the given journal sections in a single write."""
        aligned = (
            _align_to_schema(rows, JOURNAL_SCHEMA).withColumn("section", lit(name))
            for name, rows in sections.items()
        )
        self.journal.write_parts(union_bars(aligned), self.journal_folder)

    def noted(self, section: str) -> DataFrame:
        uncommitted = self.journal.spark.read.schema(
            self.journal.read().schema
        ).parquet(self.journal_folder)
        return uncommitted.filter(col("section") == section)

    def record(self, part: str, totals: Totals, **fields) -> dict:
        """Add a load record to a partition, including the history's `totals` after that load."""
        record = fields | asdict(totals) | {"part": part, "basis": self.basis}
        self.records.setdefault(part, []).append(record)
        return record

    def finish(self, **sections: DataFrame) -> "Change":
        """Write the load records, along with any remaining `sections` for the first partition."""
        sections = {
            name: rows.withColumn("part", lit(self.part()))
            for name, rows in sections.items()
        }
        records = [
            {"part": part, "record": json.dumps(record)}
            for part, part_records in self.records.items()
            for record in part_records
        ]
        self.note(
            records=self.journal.spark.createDataFrame(
                pa.Table.from_pylist(records)
            ).coalesce(1),
            **sections,
        )
        return self


class ChangeLog:
    """A single job's handle on a history's journal. Load records are read once, cached, and updated on each commit.

    Any job may still replace the history. The new version then includes everything written so far, as it
    does after compaction by `fold`, and the journal continues.
    """

    def __init__(self, tables: LoadTables):
        self.history = tables.history
        self.journal = tables.changes
        self.spark = tables.history.spark
        self.history.create_if_absent(HISTORY_SCHEMA)
        self.journal.create_if_absent(JOURNAL_SCHEMA)
        self.head = self.journal.last_part()
        self._audits: dict[str, Totals] = {}

    @cached_property
    def loads(self) -> list[dict]:
        """All load records, oldest first."""
        rows = self.section("records").select("record").collect() if self.head else []
        return sorted(
            (json.loads(record_json) for (record_json,) in rows),
            key=lambda record: (record["part"], record["rank"]),
        )

    def record_of(self, load_id: str) -> dict | None:
        return next(
            (record for record in self.loads if record["load_id"] == load_id), None
        )

    def records(self, schema: StructType) -> DataFrame:
        """Parse the records with `schema` and return the latest one for each value of its first field."""
        parsed = self.section("records").select(
            from_json("record", schema).alias("record"), "part"
        )
        record_key = col("record")[schema.names[0]]
        latest = (
            parsed.filter(record_key.isNotNull())
            .groupBy(record_key)
            .agg(max_by("record", "part").alias("latest"))
        )
        return latest.select("latest.*")

    def section(self, name: str) -> DataFrame:
        """Return a snapshot of a journal section that is unaffected by later commits."""
        return self.journal.read().filter(
            (col("section") == name) & (col("part") <= self.head)
        )

    def totals(self) -> Totals:
        """Return the totals from the latest record, or audit the current version if no load has written to it yet."""
        version = self.history.version()
        if self.loads and self.loads[-1]["basis"] == version:
            return Totals(
                *(
                    self.loads[-1][name]
                    for name in ("n_rows", "n_keys", "n_distinct", "hot_keys")
                )
            )
        if version not in self._audits:
            key_counts = count_rows_per_key(
                self.history.read(),
                even_buckets=self.history.marks().get("even") == version,
            )
            *counts, hot = key_counts.agg(
                *key_count_aggregates(),
                hot_keys(col("key").cast("string"), col("count")),
            ).first()
            self._audits[version] = Totals(*counts, []).after(0, 0, hot=hot)
        return self._audits[version]

    def census(self) -> KeyCensus:
        """Return the history's key distribution by slot. It is measured only if there are known hot keys."""
        return (
            KeyCensus.of(self.history.read(), on=[KEY_COLUMN])
            if self.totals().hot_keys
            else KeyCensus.even([KEY_COLUMN])
        )

    def draft(self, n_incoming: int) -> Change:
        """Begin a change of about `n_incoming` rows, first compacting the history if it has far too few buckets."""
        totals = self.totals()
        n_rows = max(totals.n_rows, n_incoming)
        version = self.history.version()
        n_buckets = get_bucket_count(
            self.spark, f"{version}_writes"
        ) or get_bucket_count(self.spark, version)
        if n_buckets and choose_bucket_count(n_rows) > 2 * n_buckets:
            self._rewrite(n_rows)
            return self.draft(n_incoming)
        n_buckets = n_buckets or choose_bucket_count(n_rows)
        writes = AppendOnlyTable(
            self.spark, f"{version}_writes", buckets=(n_buckets, KEY_COLUMN)
        )
        writes.create_if_absent(WRITES_SCHEMA)
        if totals.hot_keys:
            self._show(version, totals.hot_keys)
        first_number = int(self.head.partition("-")[0] or 0) + 1
        return Change(
            self.journal,
            writes,
            version,
            first_number,
            min(n_buckets, choose_bucket_count(n_incoming)),
        )

    def commit(self, change: Change, part: str) -> None:
        """Commit a partition idempotently. The check for concurrent writers is best-effort and takes no lock."""
        loads = self.loads
        last_part = self.journal.last_part()
        records = change.records[part]
        if last_part != part:
            if (last_part, self.history.version()) != (self.head, change.basis):
                raise TableError(
                    f"another job changed {self.history.name} in the meantime; run this one again"
                )
            self._show(change.basis, records[-1]["hot_keys"], records)
            if not change.writes.has(part):
                change.writes.publish(part, f"{change.writes_folder}/part={part}")
            self.journal.publish(part, f"{change.journal_folder}/part={part}")
        if self.head != part:
            self.head = part
            loads.extend(records)

    def before(self, load_id: str) -> DataFrame:
        """Return the history as of just before a load. The base version from that time must still exist."""
        if not (record := self.record_of(load_id)):
            raise TableError(f"{self.history.name} has had no load {load_id}")
        if record.get("was_rewrite"):
            raise TableError(
                f"the load {load_id} rewrote {self.history.name}; restore the version before it instead"
            )
        query = self._view(f"part < '{record['part']}'", record["hot_keys"])
        return self.spark.sql(query.format(version=record["basis"]))

    def undo(self, load_id: str) -> None:
        """Roll the history back to just before a load. That load and later ones keep their records and key claims."""
        self.history.replace(self.before(load_id))

    def deltas(self) -> DataFrame:
        """Return the deltas of each run (`step`), net of any later corrections."""
        return compute_net_deltas(
            self.section("deltas").select("step", *HISTORY_SCHEMA.names, "delta")
        )

    def undoing(self, step: int) -> DataFrame:
        """Return the inverse deltas that roll back run `step` and all later runs."""
        later_deltas = self.section("deltas").filter(col("step") >= step)
        return later_deltas.select(
            "step", *HISTORY_SCHEMA.names, (-col("delta")).alias("delta")
        )

    def after(self, step: int) -> DataFrame:
        """Return the history as of run `step`, even after compaction, provided only runs have changed it since."""
        undo_deltas = self.undoing(step + 1).drop("step")
        changed_keys = undo_deltas.select(KEY_COLUMN).distinct()
        unchanged = balanced_join(
            self.history.read(), changed_keys, [KEY_COLUMN], "left_anti", self.census()
        )
        restored = replicate_rows(
            compute_net_deltas(self.rows_of(changed_keys).unionByName(undo_deltas)),
            "delta",
            spread=True,
        )
        return unchanged.unionByName(restored).select(*HISTORY_SCHEMA.names)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the distinct history rows for `keys`, with their counts as `delta`. `keys` must be deduplicated."""
        rows = balanced_join(
            self.history.read(), keys, [KEY_COLUMN], "left_semi", self.census()
        )
        return rows.groupBy(*HISTORY_SCHEMA.names).agg(count("*").alias("delta"))

    def fold(self) -> None:
        """Compact the base table and later writes into a new version bucketed by key, if needed. Nothing is deleted."""
        version = self.history.version()
        if get_bucket_count(self.spark, f"{version}_writes") or not get_bucket_count(
            self.spark, version
        ):
            self._rewrite(self.totals().n_rows)

    def _rewrite(self, n_rows: int) -> None:
        census = self.census().sized(n_rows)
        draft = self.history.draft(self.history.read(), census)
        self.history.publish(draft, even=census.fits_buckets and draft.name)

    def _show(
        self, version: str, hot: list[str | None], pending_records: Iterable[dict] = ()
    ) -> None:
        first_index = next(
            (
                index
                for index, record in enumerate(self.loads)
                if record["basis"] == version
            ),
            len(self.loads),
        )
        query = self._view(
            f"part > '{self.loads[first_index - 1]['part'] if first_index else ''}'",
            hot,
            pending_records,
        )
        if self.history.query() != query:
            self.history.show_through(query)

    def _view(
        self,
        part_filter: str,
        hot: list[str | None],
        pending_records: Iterable[dict] = (),
    ) -> str:
        """Build the view SQL. To avoid skewed bucket tasks, hot keys are joined separately to a broadcast of one row each.

        Other tombstones may be broadcast only while their maximum count over all loads, including `pending_records`, is small.
        """
        is_broadcastable = can_broadcast(
            sum(map(_max_tombstone_count, [*self.loads, *pending_records]))
        )
        hint = "" if is_broadcastable else "/*+ MERGE(later) */"
        live_rows_sql = partial(
            _LIVE_ROWS_SQL.format,
            columns=_HISTORY_COLUMNS_SQL,
            hint=hint,
            rows="true",
            cuts="true",
        )
        branches = live_rows_sql()
        if hot:
            key_literals = ", ".join(
                f"string(X'{(key or '').encode().hex()}')" for key in hot
            )
            hot_key_filters = {
                "rows": f"pk IS NULL OR pk IN ({key_literals})",
                "cuts": f"cut_key IN ({key_literals})",
            }
            branches = " UNION ALL ".join(
                [
                    live_rows_sql(rows=f"pk NOT IN ({key_literals})"),
                    live_rows_sql(hint="/*+ BROADCAST(later) */", **hot_key_filters),
                ]
            )
        return _LAYERS_CTE.format(
            journal=self.journal.name,
            parts=part_filter,
            columns=_HISTORY_COLUMNS_SQL,
            branches=branches,
        )


def compute_net_deltas(deltas: DataFrame) -> DataFrame:
    """Sum `delta` over otherwise identical rows and drop those that net to zero."""
    net_deltas = deltas.groupBy(*deltas.drop("delta").columns).agg(
        F.sum("delta").alias("delta")
    )
    return net_deltas.filter(col("delta") != 0)


def _max_tombstone_count(record: dict) -> int:
    return record.get("n_changed_keys", record.get("n_inserted", 0))


def _align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast `rows` to `schema`, filling missing columns with nulls and keeping `part` as the last column."""
    existing_columns = set(rows.columns)
    column_types = {column.name: column.dataType.simpleString() for column in schema}
    casts = (
        f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    )
    return rows.selectExpr(*casts, "part")
