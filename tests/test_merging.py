"""Tests for the data a load reads and writes, and for the query plans used to read the merged history."""

import re
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.classic.dataframe import DataFrame

from barflow.errors import TableError
from barflow.operators import skew
from barflow.operators.audit import count_keys
from barflow.plans.changes import Change, ChangeLog
from barflow.plans.daily import run_daily_load
from barflow.plans.loading import (
    LoadResult,
    append_stage,
    delete_staged_keys,
    load_stage,
)
from barflow.plans.merging import MergeBatch, read_candidate_rows
from barflow.plans.tables import LoadTables
from barflow.schemas import HISTORY_SCHEMA, STAGE_SCHEMA
from barflow.sources.datasets import read_dataset
from barflow.sources.tables import AppendOnlyTable, get_bucket_count
from tests.support import (
    SimulatedKill,
    fail_on_call,
    get_executed_plan,
    make_df,
    make_staged_bar,
    make_stored_bar,
    values,
)


def make_incompressible_bars(spark, n_symbols: int):
    """Generate 100 bars per symbol, with hashed prices that do not compress."""
    return spark.range(100 * n_symbols).selectExpr(
        "string(id % 100 + 100) AS week_from",
        *(
            f"{dtype}(hash(id, '{name}')) AS {name}"
            for name, dtype in [("open", "double"), ("high", "string")]
        ),
        "high AS low",
        "open + 1 AS close",
        "string(id) AS volume",
        "format_string('S%05d-', id div 100) AS symbol",
        "open + 0.5 AS avg",
        "symbol || week_from AS pk",
    )


def get_stored_bytes(tables: LoadTables) -> int:
    table_dir = Path(urlsplit(tables.warehouse.folder("price_history")).path)
    return sum(
        file.stat().st_size
        for file in table_dir.parent.glob(f"{table_dir.name}*/**/*.parquet")
    )


def test_load_writes_only_changed_rows_regardless_of_history_size(spark, tables):
    history_df = tables.history.replace(make_incompressible_bars(spark, 1000))
    version = tables.history.version()
    sizes = [get_stored_bytes(tables)]
    symbol_df = history_df.filter("symbol = 'S00007-'").withColumn("volume", lit("1"))
    for job, staged_df in [
        (load_stage, symbol_df),
        (append_stage, symbol_df),
        (delete_staged_keys, symbol_df),
    ]:
        tables.stage.replace(staged_df)
        job(tables)
        sizes.append(get_stored_bytes(tables))
        assert sizes[-1] - sizes[-2] < sizes[0] / 30

    tables.stage.replace(history_df)
    assert load_stage(tables) == LoadResult(
        "loaded", 100_000, 0, n_deleted=99_900, n_inserted=100_000
    )
    assert [record["n_written"] for record in ChangeLog(tables).loads] == [
        100,
        100,
        0,
        100,
    ]
    assert (
        get_stored_bytes(tables) - sizes[-1] < sizes[0] / 5
    ), "a whole refetch adds little more than its keys"
    assert (
        tables.history.version() == version
        and tables.history.read().exceptAll(history_df).isEmpty()
    )


def test_small_batch_is_compared_only_with_matching_key_ranges(spark, tables):
    history_df = tables.history.replace(make_incompressible_bars(spark, 100))
    change_log = ChangeLog(tables)
    two_symbols_df, scattered_df = (
        read_candidate_rows(
            change_log, MergeBatch("retry", history_df.filter(condition), 200, "S", "T")
        )
        for condition in ("symbol IN ('S00001-', 'S00098-')", "week_from < '102'")
    )
    assert two_symbols_df.count() == scattered_df.count() == 200
    assert "Join" not in get_executed_plan(
        two_symbols_df
    ), "a few symbols need nothing but a filter on the scan"


def test_history_read_scans_base_table_once_without_shuffle(spark, tables, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    history_df = tables.history.replace(make_incompressible_bars(spark, 5))
    for volume in "12":
        tables.stage.replace(
            history_df.filter("week_from < '150'").withColumn("volume", lit(volume))
        )
        load_stage(tables)
    version = tables.history.version()
    plan = get_executed_plan(tables.history.read())
    assert get_bucket_count(spark, f"{version}_writes") == get_bucket_count(
        spark, version
    )
    assert len(re.findall(rf"FileScan parquet \S*{version}\[", plan)) == 1
    assert "SortMergeJoin" in plan and not re.search(
        "Exchange (hash|range)|Broadcast", plan
    )
    assert tables.history.read().filter("volume = '2'").count() == 250

    pushdown_plan = get_executed_plan(
        tables.history.read()
        .filter("pk BETWEEN 'S00001-' AND 'S00002-'")
        .select("close")
    )
    assert re.search(
        rf"{version}\[close#\d+,pk#\d+\].*PushedFilters: [^\]]*GreaterThanOrEqual\(pk,S00001-",
        pushdown_plan,
    )


def test_deleted_keys_are_broadcast_only_below_threshold(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 150)
    make_incompressible_bars(spark, 5).write.parquet(f"{tmp_path}/history")
    history_df = tables.history.adopt(f"{tmp_path}/history", HISTORY_SCHEMA).read()
    for symbol, n_remaining, is_broadcast in [
        ("S00001-", 400, True),
        ("S00002-", 300, False),
    ]:
        tables.stage.replace(history_df.filter(col("symbol") == symbol))
        remaining_df = delete_staged_keys(tables)
        assert (
            remaining_df.count(),
            "Broadcast" in get_executed_plan(remaining_df),
        ) == (n_remaining, is_broadcast)


def test_append_after_large_delete_does_not_broadcast_keys(spark, tables, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 150)
    tables.stage.replace(
        tables.history.replace(make_incompressible_bars(spark, 5)).filter(
            "symbol < 'S00003-'"
        )
    )
    original_note, plans = Change.note, []

    def capture_plans(change: Change, **sections: DataFrame) -> None:
        plans.extend(
            get_executed_plan(df.select("*"))
            for name, df in sections.items()
            if name == "keys"
        )
        original_note(change, **sections)

    monkeypatch.setattr(Change, "note", capture_plans)
    for _ in range(2):
        delete_staged_keys(tables, "delete")
        append_stage(tables, "append")
    assert [
        (record["load_id"], record["n_rows"]) for record in ChangeLog(tables).loads
    ] == [
        ("delete", 200),
        ("append", 500),
    ]
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)


def test_large_batch_drops_unchanged_rows_before_shuffle(spark, tables, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 10)
    history_df = tables.history.replace(make_incompressible_bars(spark, 5))
    tables.stage.replace(
        history_df.withColumn(
            "volume", expr("if(week_from < '110', 'restated', volume)")
        )
    )
    original_join, row_counts = skew.balanced_join, []
    monkeypatch.setattr(
        skew,
        "balanced_join",
        lambda df, *args: row_counts.append(df.count()) or original_join(df, *args),
    )
    load_stage(tables)
    restated_counts_df = (
        tables.history.read().groupBy(col("volume") == "restated").count()
    )
    assert row_counts == [50] and dict(restated_counts_df.collect()) == {
        True: 50,
        False: 450,
    }


def test_hot_keys_bypass_bucketed_join(spark, tables, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    hot_symbol = "it's {hot} é"
    stored = [
        *[make_stored_bar(hot_symbol, "1")] * 30,
        *[make_stored_bar("NO KEY", "1", pk=None)] * 30,
        make_stored_bar("", ""),
    ]
    tables.history.replace(make_df(spark, stored, HISTORY_SCHEMA))
    for staged in (
        [make_staged_bar("NEW", "1")] * 25,
        [make_staged_bar(hot_symbol, "1"), make_staged_bar("A", "1")],
    ):
        tables.stage.replace(make_df(spark, staged, STAGE_SCHEMA))
        load_stage(tables)
    assert set(ChangeLog(tables).totals().hot_keys) == {None, f"{hot_symbol}1", "NEW1"}
    counts_df = tables.history.read().groupBy("symbol").count()
    assert dict(counts_df.collect()) == {
        hot_symbol: 1,
        "NO KEY": 30,
        "": 1,
        "NEW": 25,
        "A": 1,
    }
    assert "BroadcastHashJoin" in get_executed_plan(tables.history.read())


def test_bucket_count_grows_with_history_size(spark, tables, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_BUCKET", 10)
    for n_symbols, n_buckets in [(1, 8), (3, 32)]:
        tables.stage.replace(make_incompressible_bars(spark, n_symbols))
        load_stage(tables)
        version = tables.history.version()
        assert (
            get_bucket_count(spark, version)
            == get_bucket_count(spark, f"{version}_writes")
            == n_buckets
        )
    assert count_keys(tables.history.read()).first() == (300, 300, 300)


@pytest.mark.parametrize(
    ("call", "after"), [(1, True), (2, True)], ids=["half published", "published"]
)
def test_append_is_idempotent_per_load_id_after_crash(
    spark, tables, monkeypatch, call, after
):
    tables.stage.replace(
        make_df(
            spark,
            [make_staged_bar("A", "1"), make_staged_bar("B", "1", pk=None)],
            STAGE_SCHEMA,
        )
    )
    fail_on_call(monkeypatch, AppendOnlyTable, "publish", call, after=after)
    with pytest.raises(SimulatedKill):
        append_stage(tables, "monday")
    assert tables.history.read().count() == 2 * (call - 1)
    reopened_tables = LoadTables.named(tables.warehouse)
    assert [
        append_stage(reopened_tables, load_id).count()
        for load_id in ("monday", "monday", "tuesday")
    ] == [2, 2, 4]


def test_stage_is_loaded_once_per_load_id(spark, tables, monkeypatch):
    staged_df = make_df(
        spark,
        [make_staged_bar("A", "1"), make_staged_bar("B", "1", pk=None)],
        STAGE_SCHEMA,
    )
    tables.stage.replace(staged_df)
    fail_on_call(monkeypatch, ChangeLog, "commit", 1, after=True)
    with pytest.raises(SimulatedKill):
        load_stage(tables)
    assert load_stage(tables) == LoadResult("loaded") and not tables.stage.exists()
    row_counts = []
    for load_id in ("again", "again"):
        tables.stage.replace(staged_df)
        load_stage(tables, load_id=load_id)
        row_counts.append(tables.history.read().count())
    assert row_counts == [3, 3]


def test_load_fails_on_concurrent_commit(spark, tables):
    stale_change_log = ChangeLog(tables)
    tables.stage.replace(make_df(spark, [make_staged_bar("A", "1")], STAGE_SCHEMA))
    append_stage(tables)
    with pytest.raises(TableError, match="another job"):
        load_stage(tables, changes=stale_change_log)
    delete_staged_keys(tables)
    tables.history.append(
        make_df(spark, [make_stored_bar("A", "1", 5.0)], HISTORY_SCHEMA)
    )
    assert values(tables.history.read(), "close") == [
        (5.0,)
    ], "no earlier removal hides a row added later"


def test_strict_load_quarantines_rows_with_underivable_midpoint(spark, tables):
    prices = {"fine": " 1e1 ", "nan": "NaN", "endless": "-Infinity", "huge": "2e14"}
    tables.stage.replace(
        make_df(
            spark,
            [
                make_staged_bar(symbol, "", open=price)
                for symbol, price in prices.items()
            ],
            STAGE_SCHEMA,
        )
    )
    assert load_stage(tables, skip_invalid=True, strict=True).n_inserted == 1
    assert values(tables.quarantine.read(), "violations.rule") == [(["derivable"],)] * 3


def test_daily_load_computes_counts_without_extra_scans(spark, sample_dir, monkeypatch):
    tables = LoadTables.trial(spark, sample_dir, history=True)
    responses_df = read_dataset(spark, sample_dir, "responses")
    first_report = run_daily_load(responses_df, tables).first()
    original_collect = DataFrame.collect
    collected_dfs = []
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrame,
            "collect",
            lambda df: collected_dfs.append(df) or original_collect(df),
        )
        for action in ("count", "isEmpty", "toArrow"):
            patch.setattr(
                DataFrame, action, lambda df: pytest.fail("a pass of its own")
            )
        report_df = run_daily_load(responses_df, tables)
    assert [df.columns for df in collected_dfs if df.inputFiles()] == [["record"]]

    second_report, (_, n_keys, n_distinct) = (
        report_df.first(),
        count_keys(tables.history.read()).first(),
    )
    assert (
        second_report.n_requests,
        second_report.n_keys,
        second_report.n_distinct,
    ) == (responses_df.count(), n_keys, n_distinct)
    assert (
        second_report.n_deleted == second_report.n_staged == first_report.n_staged > 0
    )
    assert second_report.n_failed == tables.failed_requests.read().count() / 2
