"""Deduplication of redelivered rows against a table of previously seen rows.

Duplicates of a row belong to the same run, and the table is partitioned by run. A batch therefore reads
only the files for its own runs, regardless of how late it arrives or how large the table has grown.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from barflow.operators.skew import apply_bloom_filter
from barflow.sources.tables import AppendOnlyTable


def filter_unseen_rows(
    rows: DataFrame,
    seen_table: AppendOnlyTable,
    key_columns: Sequence[str],
    run_ids: Sequence[int],
) -> DataFrame:
    """Return the `rows` whose key is not yet in `seen_table`. All rows must belong to `run_ids`."""
    if not seen_table.exists():
        return rows
    join_keys = [seen_table.run_key, *key_columns]
    seen_keys_df = (
        seen_table.read()
        .filter(col(seen_table.run_key).isin(run_ids))
        .select(*join_keys)
        .distinct()
    )
    return rows.join(seen_keys_df, join_keys, "left_anti").select(*rows.columns)


def collect_run_ids(rows: DataFrame) -> list[int]:
    return sorted(
        run_id for (run_id,) in rows.select("snapshot_id").distinct().collect()
    )


def store_new_rows(
    rows: DataFrame, seen_table: AppendOnlyTable, part: str, key_columns: Sequence[str]
) -> DataFrame:
    """Append the distinct rows whose key is new in their run as `part`, unless it already exists. Return that part."""
    if not seen_table.has(part):
        run_col = col(seen_table.run_key)
        overlapping_runs = _find_runs_with_seen_keys(rows, seen_table, key_columns)
        new_df = rows.filter(~run_col.isin(list(overlapping_runs))).distinct()
        if mixed_run_ids := [
            run_id for run_id, has_new in overlapping_runs.items() if has_new
        ]:
            new_df = new_df.unionByName(
                filter_unseen_rows(
                    rows.filter(run_col.isin(mixed_run_ids)).distinct(),
                    seen_table,
                    key_columns,
                    mixed_run_ids,
                )
            )
        seen_table.add(part, new_df)
    return seen_table.read_part(part)


def _find_runs_with_seen_keys(
    rows: DataFrame, seen_table: AppendOnlyTable, key_columns: Sequence[str]
) -> dict[int, bool]:
    """Map each run in which `rows` has a previously seen key to whether it also has a new key.

    Only keys are shuffled. Full rows then need a join only for runs with both seen and new keys.
    """
    if not (run_ids := sorted(seen_table.runs().intersection(collect_run_ids(rows)))):
        return {}
    join_keys = [seen_table.run_key, *key_columns]
    is_seen = col("known")
    incoming_df, seen_df = (
        df.filter(col(seen_table.run_key).isin(run_ids)).select(*join_keys)
        for df in (rows, seen_table.read())
    )
    seen_df = apply_bloom_filter(seen_df.dropna(), incoming_df, join_keys)
    combined_df = incoming_df.withColumn("known", lit(False)).unionByName(
        seen_df.withColumn("known", lit(True))
    )
    key_flags_df = combined_df.groupBy(*join_keys).agg(
        bool_or(is_seen).alias("known"), bool_or(~is_seen).alias("offered")
    )
    run_flags_df = (
        key_flags_df.filter("offered")
        .groupBy(seen_table.run_key)
        .agg(bool_or(is_seen), bool_or(~is_seen))
    )
    return {
        run_id: has_new
        for run_id, has_seen, has_new in run_flags_df.collect()
        if has_seen
    }
