"""Load a backlog of stored runs, either incrementally with a record per run or as a single backfill."""

import logging
from collections.abc import Callable, Iterable
from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    when,
)

from barflow.cluster import materialize, observe_metrics
from barflow.errors import BarflowError
from barflow.functions.nested import map_lookup
from barflow.operators.arrivals import store_new_rows
from barflow.operators.audit import ERROR
from barflow.operators.bars import with_derived_columns, with_key, with_midpoint
from barflow.operators.constraints import (
    conform_to_history_schema,
    get_invalid_rows,
    is_invalid,
    is_invalid_bar,
)
from barflow.operators.skew import (
    KeyCensus,
    balanced_join,
    hot_keys,
    can_broadcast,
    replicate_rows,
    selective_join,
)
from barflow.plans.changes import Change, ChangeLog, Totals, compute_net_deltas
from barflow.plans.lineage import FROM_RUN, NO_RUN, read_claims, holders, is_outranked
from barflow.plans.loading import LOADED, REFUSED, LoadResult, load_stage
from barflow.plans.merging import row_hash_aggregate
from barflow.plans.tables import LoadTables
from barflow.schemas import (
    BARS_SCHEMA,
    HISTORY_SCHEMA,
    KEY_COLUMN,
    LOADED_RUNS_SCHEMA,
    STAGE_SCHEMA,
)
from barflow.sources.tables import rebalance_for_write

log = logging.getLogger(__name__)

EMPTY = "empty"


class RunReplay:
    """Computes the per-key changes from loading runs in order. `step` is a row's run ID, `delta` its multiplicity."""

    def __init__(self, bars: DataFrame, before: DataFrame, first_run: int):
        self._is_run = col("step") >= first_run
        run_id = col("step")
        self._versions = bars.unionByName(
            materialize(before).withColumn("step", lit(first_run - 1))
        )

        # Each window partition has one row per run that contains the key.
        key_window = Window.partitionBy(KEY_COLUMN).orderBy(run_id)
        n_before = lag("n", 1, 0).over(key_window)
        is_same = (col("n") == n_before) & (
            col("digest") == lag("digest").over(key_window)
        )
        key_stats = self._versions.groupBy(KEY_COLUMN, run_id).agg(
            F.sum("delta").alias("n"), row_hash_aggregate()
        )
        key_stats = key_stats.select(
            KEY_COLUMN,
            run_id,
            "n",
            n_before.alias("n_before"),
            is_same.eqNullSafe(True).alias("is_same"),
        )
        is_change = self._is_run & ~col("is_same")
        key_stats, metrics = observe_metrics(
            key_stats,
            hot=hot_keys(col(KEY_COLUMN), col("n")),
            n_changes=count_if(is_change),
        )
        self._turns = materialize(key_stats)
        self.hot = metrics.get["hot"]
        self.n_changes = metrics.get["n_changes"]
        self.census = (
            KeyCensus.of_counts(self._turns, [KEY_COLUMN], "n")
            if self.hot
            else KeyCensus.even([KEY_COLUMN])
        )
        # Most runs leave a key's rows unchanged, so each version is valid from one change until the next.
        self._spans = self._turns.filter("NOT is_same").select(
            KEY_COLUMN, run_id, lead(run_id).over(key_window).alias("until")
        )

    def join(
        self, rows: DataFrame, lookup: DataFrame, on: list[str], how: str = "left_semi"
    ) -> DataFrame:
        return balanced_join(rows, lookup, on, how, self.census)

    def deltas(self) -> DataFrame:
        """Return each row with a positive delta at the run that inserts it and a negative one at the run that deletes it."""
        unpivot_expr = "stack(2, step, delta, until, -delta) AS (step, delta)"
        return self._changing.selectExpr(*HISTORY_SCHEMA.names, unpivot_expr).filter(
            self._is_run
        )

    def new_rows(self) -> DataFrame:
        """Return each run's rows for the keys that it may have changed."""
        return self._changing.filter(self._is_run).drop("until")

    def last_rows(self) -> DataFrame:
        return self.join(
            self._versions,
            self._spans.filter("until IS NULL").drop("until"),
            [KEY_COLUMN, "step"],
            "inner",
        )

    def claims(self) -> DataFrame:
        """Return the row count per key and run as `delta`."""
        return self._turns.filter(self._is_run).select(
            KEY_COLUMN, "step", col("n").alias("delta")
        )

    def effects(self) -> dict[int, tuple[int, int, int]]:
        """Return the number of inserted rows, deleted rows and new keys for each run."""
        by_run = self._turns.filter(self._is_run).groupBy("step")
        run_counts = by_run.agg(
            F.sum("n"), F.sum("n_before"), count_if(col("n_before") == 0)
        )
        return {row[0]: row[1:] for row in run_counts.collect()}

    @cached_property
    def _changing(self) -> DataFrame:
        """Materialize the inserted and deleted rows of all runs in one pass. A change opens a span and may close one."""
        spans = self._spans.filter(self._is_run | col("until").isNotNull())
        rows = selective_join(
            self._versions,
            spans,
            2 * self.n_changes,
            [KEY_COLUMN, "step"],
            "inner",
            self.census,
        )
        return materialize(rows)


class RunLoader:
    """Upserts each run exactly once and as if in run order, regardless of arrival order or job restarts.

    All pending runs are computed and written in one pass, then committed one at a time, each with its load
    record. A run is finished as long as its bar count matches its record. If a finished run gains rows or an
    earlier run arrives late, that run and all later finished runs are corrected in a single change, which
    rewrites only the keys whose bars differ. Keys owned by a newer load of another type are never overwritten.

    With `whole_runs`, a single invalid bar rejects its entire run, even if it arrives late. Otherwise only that
    bar is skipped. Without `claims_keys`, nothing is stored for keys that a run leaves unchanged, so the runs
    have no lineage and a correction covers all their keys.
    """

    def __init__(
        self, tables: LoadTables, whole_runs: bool = False, claims_keys: bool = True
    ):
        self.changes = ChangeLog(tables)
        self.whole_runs = whole_runs
        self.claims_keys = claims_keys

    def finished_runs(self) -> DataFrame:
        return self.changes.records(LOADED_RUNS_SCHEMA)

    def finished_sizes(self) -> dict[int, int]:
        """Return the recorded bar count of each finished run."""
        return {
            record["snapshot_id"]: record["n_bars"]
            for record in self._records(own=True)
        }

    def load(
        self, staged: DataFrame, expected_runs: Iterable[int] = (), **metadata
    ) -> None:
        """Load staged rows by `snapshot_id`, retrying a failed run once. `metadata` is added to each record.

        `staged` must contain all known rows of its runs, and of every finished run that follows a
        changed one. Runs in `expected_runs` that have no rows are recorded as empty.
        """
        conformed = conform_to_history_schema(
            staged, keep=["snapshot_id"]
        ).withColumnRenamed("snapshot_id", "step")
        bars = conformed.groupBy(*conformed.columns).agg(count("*").alias("delta"))
        self.load_checked(
            materialize(bars.withColumn("invalid", is_invalid(bars))),
            expected_runs,
            **metadata,
        )

    def load_checked(
        self, bars: DataFrame, expected_runs: Iterable[int] = (), **metadata
    ) -> None:
        """Like `load`, for materialized rows with the history columns, `step` (run ID), `delta` (count) and `invalid`."""
        invalid, n_bars = col("invalid"), col("delta")
        count_rows = (
            bars.groupBy("step")
            .agg(F.sum(n_bars), F.sum(invalid.cast("int") * n_bars))
            .collect()
        )
        counts = dict.fromkeys(expected_runs, (0, 0)) | {
            row[0]: row[1:] for row in count_rows
        }
        finished = self.finished_sizes()
        first_run = min(
            (run_id for run_id in counts if finished.get(run_id) != counts[run_id][0]),
            default=None,
        )
        if first_run is None:
            return
        for run_id, size in finished.items():
            if run_id >= first_run and counts.get(run_id, (0,))[0] < size:
                raise BarflowError(
                    f"run {first_run} has changed, so all bars of run {run_id} are needed again"
                )

        pending_runs = [
            run_id for run_id in sorted({*counts, *finished}) if run_id >= first_run
        ]
        last_finished = max(finished, default=first_run - 1)
        for is_correction in (True, False):
            runs = {
                run_id: counts.get(run_id, (0, 0))
                for run_id in pending_runs
                if (run_id <= last_finished) == is_correction
            }
            if runs:
                change = _retry_once(
                    partial(
                        self._write,
                        bars.filter(~invalid).drop("invalid"),
                        runs,
                        is_correction,
                        metadata,
                    )
                )
                for part, records in change.records.items():
                    _retry_once(partial(self.changes.commit, change, part))
                    log.info("finished %s", records)

    def _write(
        self,
        bars: DataFrame,
        runs: dict[int, tuple[int, int]],
        is_correction: bool,
        metadata: dict,
    ) -> Change:
        """Write the partitions and records for `runs`, which maps each run ID to its total and invalid bar counts."""
        change = self.changes.draft(max(n_bars for n_bars, _ in runs.values()))
        run_col = col("step")
        refused_runs = [
            run_id
            for run_id, (_, n_rejected) in runs.items()
            if self.whole_runs and n_rejected
        ]
        bars = bars.filter(
            run_col.between(min(runs), max(runs)) & ~run_col.isin(refused_runs)
        )
        parts = {
            run_id: change.part(0 if is_correction else offset)
            for offset, run_id in enumerate(runs)
        }
        totals, run_stats = (
            self._correct(change, bars, min(runs))
            if is_correction
            else self._extend(change, bars, parts)
        )
        for run_id, (n_bars, n_rejected) in runs.items():
            n_inserted, n_deleted, n_new_keys = run_stats.get(run_id, (0, 0, 0))
            totals = totals.after(n_inserted - n_deleted, n_new_keys)
            change.record(
                parts[run_id],
                totals,
                load_id=f"run-{run_id}",
                source=FROM_RUN,
                rank=run_id,
                snapshot_id=run_id,
                status=(
                    REFUSED
                    if run_id in refused_runs
                    else LOADED if n_inserted else EMPTY
                ),
                verdict=totals.verdict if n_inserted else ERROR,
                n_bars=n_bars,
                n_rejected=n_rejected,
                n_deleted=n_deleted,
                n_inserted=n_inserted,
                **metadata,
            )
        return change.finish()

    def _extend(
        self, change: Change, bars: DataFrame, parts: dict[int, str]
    ) -> tuple[Totals, dict]:
        """Append runs after all finished ones, one partition each. Return the prior totals and per-run statistics."""
        first_run = min(parts)
        part = map_lookup(col("step").cast("string"), parts)
        (eligible_bars,) = self._not_outranked(first_run, bars)
        replay = RunReplay(
            eligible_bars,
            self.changes.rows_of(eligible_bars.select(KEY_COLUMN).distinct()),
            first_run,
        )
        change.note(
            deltas=compute_net_deltas(replay.deltas()).withColumn("part", part),
            **self._claims(replay.claims(), part),
        )
        changed_keys = change.noted("deltas").select(KEY_COLUMN, "part").distinct()
        lookup = (
            changed_keys
            if can_broadcast(replay.n_changes)
            else changed_keys.hint("merge")
        )
        rows = replay.join(
            replay.new_rows().withColumn("part", part), lookup, [KEY_COLUMN, "part"]
        )
        change.write(
            replicate_rows(rows, "delta", bool(replay.hot)), changed_keys, replay.census
        )
        return self.changes.totals().after(0, 0, hot=replay.hot), replay.effects()

    def _correct(
        self, change: Change, bars: DataFrame, first_run: int
    ) -> tuple[Totals, dict]:
        """Like `_extend`, but roll back the runs from `first_run` onward and reload them as a single partition."""
        part = lit(change.part())
        claims = read_claims(self.changes, self._records(own=True), first_run).select(
            KEY_COLUMN, "step", "delta"
        )
        eligible_bars, undo_deltas, claims = self._not_outranked(
            first_run, bars, self.changes.undoing(first_run), claims
        )
        current_rows = materialize(
            self.changes.rows_of(
                eligible_bars.select(KEY_COLUMN)
                .union(undo_deltas.select(KEY_COLUMN))
                .distinct()
            )
        )
        replay = RunReplay(
            eligible_bars,
            compute_net_deltas(
                current_rows.unionByName(undo_deltas.drop("step"))
            ).filter(col("delta") > 0),
            first_run,
        )

        claim_deltas = materialize(
            compute_net_deltas(
                replay.claims().unionByName(claims.withColumn("delta", -col("delta")))
            )
        )
        deltas = compute_net_deltas(replay.deltas().unionByName(undo_deltas))
        if self.claims_keys:
            deltas = replay.join(
                deltas, claim_deltas.select(KEY_COLUMN).distinct(), [KEY_COLUMN]
            )
        change.note(
            deltas=deltas.withColumn("part", part), **self._claims(claim_deltas, part)
        )

        changed_keys = change.noted("deltas").select(KEY_COLUMN, "part").distinct()
        old_rows, new_rows = (
            replay.join(rows, changed_keys, [KEY_COLUMN], "inner")
            for rows in (current_rows, replay.last_rows())
        )
        change.write(
            replicate_rows(new_rows, "delta", bool(replay.hot)),
            changed_keys,
            replay.census,
        )

        # Derive the corrected totals from the changed keys, then subtract each run's net change to get the prior totals.
        sizes = (
            rows.agg(
                coalesce(F.sum("delta"), lit(0)), count_distinct(KEY_COLUMN)
            ).first()
            for rows in (old_rows, new_rows)
        )
        totals = self.changes.totals().after(
            *(after - before for before, after in zip(*sizes)), hot=replay.hot
        )
        run_stats = replay.effects()
        for n_inserted, n_deleted, n_new_keys in run_stats.values():
            totals = totals.after(n_deleted - n_inserted, -n_new_keys)
        return totals, run_stats

    def _not_outranked(self, first_run: int, *dfs: DataFrame) -> list[DataFrame]:
        """Filter out rows whose key is owned by a load of another type that takes precedence over their run."""
        other_loads = [
            record for record in self._records(own=False) if record["rank"] >= first_run
        ]
        if not other_loads:
            return list(dfs)
        key_owners = materialize(
            holders(read_claims(self.changes, other_loads, first_run))
        )
        census = KeyCensus.of(*dfs, on=[KEY_COLUMN])
        return [
            balanced_join(df, key_owners, [KEY_COLUMN], "left", census)
            .filter(~is_outranked(col("step")))
            .select(*df.columns)
            for df in dfs
        ]

    def _claims(self, key_counts: DataFrame, part: Column) -> dict[str, DataFrame]:
        lineage_columns = {
            "part": part,
            "source": lit(FROM_RUN),
            "load_id": concat(lit("run-"), "step"),
        }
        return (
            {"keys": key_counts.withColumns(lineage_columns)}
            if self.claims_keys
            else {}
        )

    def _records(self, own: bool) -> list[dict]:
        return [
            record for record in self.changes.loads if ("snapshot_id" in record) == own
        ]


def _retry_once(func: Callable):
    try:
        return func()
    except Exception:
        log.warning("a run failed; trying once more", exc_info=True)
        return func()


def _select_bar_columns(flat_bars: DataFrame) -> DataFrame:
    return flat_bars.select("snapshot_id", "request_id", *BARS_SCHEMA.names)


def ingest_bars(flat_bars: DataFrame, tables: LoadTables) -> None:
    """Append previously unseen bars to `tables.received_bars` and quarantine the invalid ones."""

    def quarantine_invalid_bars(part: str) -> None:
        if tables.received_bars.has(part) and not tables.quarantine.has(
            f"received-{part}"
        ):
            staged = with_derived_columns(
                tables.received_bars.read_part(part).filter("invalid")
            ).select(*STAGE_SCHEMA.names)
            tables.quarantine.add(
                f"received-{part}", rebalance_for_write(get_invalid_rows(staged))
            )

    if last_part := tables.received_bars.last_part():
        # The previous job may have stopped between storing the bars and writing to the quarantine.
        quarantine_invalid_bars(last_part)
    part = f"{int(last_part or 0) + 1:09d}"
    staged = with_derived_columns(_select_bar_columns(flat_bars))
    validated = staged.select(
        *_select_bar_columns(flat_bars).columns, is_invalid_bar(staged).alias("invalid")
    )
    store_new_rows(validated, tables.received_bars, part, ["request_id", "week_from"])
    quarantine_invalid_bars(part)


def load_backlog(flat_bars: DataFrame, tables: LoadTables) -> DataFrame:
    """Load the new rows in `flat_bars` and return the records of all finished runs.

    Redelivered rows are deduplicated and invalid bars are skipped. Because previously received bars are retained,
    late-arriving runs and rows give the same result as on-time ones. Call it again to resume after an interruption.
    """
    loader = RunLoader(tables)
    ingest_bars(flat_bars, tables)
    received = tables.received_bars.read()
    finished = loader.finished_sizes()
    run_sizes = received.groupBy("snapshot_id").count().collect()
    if changed_runs := [
        run_id for run_id, n_bars in run_sizes if finished.get(run_id) != n_bars
    ]:
        pending_bars = with_derived_columns(
            received.filter(col("snapshot_id") >= min(changed_runs))
        )
        bars = conform_to_history_schema(
            pending_bars.withColumnRenamed("snapshot_id", "step"),
            keep=["step", "invalid"],
        )
        loader.load_checked(
            bars.withColumn("delta", lit(1).cast("bigint")),
            through=tables.received_bars.last_part(),
        )
    return loader.finished_runs()


def store_run_deltas(flat_bars: DataFrame, tables: LoadTables) -> DataFrame:
    """Like `load_backlog`, but retain only each run's deltas and invalid bars. Return all deltas.

    Because the input is not retained, `flat_bars` must contain every run from the first changed one onward.
    """
    loader = RunLoader(tables, claims_keys=False)
    rejected = get_invalid_rows(
        with_derived_columns(_select_bar_columns(flat_bars))
    ).distinct()
    rejected = rejected.select(*STAGE_SCHEMA.names, "violations")
    tables.quarantine.create_if_absent(rejected.schema)
    newly_rejected = materialize(
        rebalance_for_write(rejected.exceptAll(tables.quarantine.read().drop("part")))
    )
    if not newly_rejected.isEmpty():
        tables.quarantine.add(f"runs-{uuid4().hex}", newly_rejected)
    loader.load(with_derived_columns(_select_bar_columns(flat_bars).distinct()))
    return loader.changes.deltas().withColumnRenamed("step", "snapshot_id")


def backfill(flat_bars: DataFrame, tables: LoadTables) -> LoadResult:
    """Produce the same history as `load_backlog` in one direct load, which takes precedence over all of its runs.

    For each key, only the latest run with a valid bar matters. Only that run's bars are staged, along
    with the invalid bars of all runs, which the load then quarantines.
    """
    bars = with_key(_select_bar_columns(flat_bars))
    run_id = col("snapshot_id")
    bars_with_midpoint = with_midpoint(bars)
    invalid = is_invalid(bars_with_midpoint)
    key_stats, metrics = observe_metrics(
        bars_with_midpoint.select(KEY_COLUMN, run_id, invalid.alias("invalid"))
        .groupBy(KEY_COLUMN)
        .agg(
            F.max(when(~col("invalid"), run_id)).alias("last_run"),
            bool_or("invalid").alias("some_invalid"),
            count("*").alias("n_bars"),
        ),
        outranks=coalesce(F.max("last_run"), lit(NO_RUN)),
    )
    key_stats = materialize(key_stats)
    census = KeyCensus.of_counts(key_stats, [KEY_COLUMN], "n_bars")
    # Few keys have an invalid bar, so few rows are validated twice.
    should_stage = (run_id == col("last_run")) | (col("some_invalid") & invalid)
    bars_to_stage = with_midpoint(
        balanced_join(bars, key_stats.drop("n_bars"), [KEY_COLUMN], census=census)
    ).filter(should_stage)
    tables.stage.replace(
        with_derived_columns(_select_bar_columns(bars_to_stage).distinct()).select(
            *STAGE_SCHEMA.names
        )
    )
    return load_stage(tables, skip_invalid=True, **metrics.get)
