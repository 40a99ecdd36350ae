import os
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, explode, lit, raise_error, when

from barflow.cluster import get_shared_dir
from barflow.errors import BarflowError, TableError
from barflow.operators.constraints import valid_rows
from barflow.operators.skew import KeyCensus, repartition_for_bucketed_write
from barflow.operators.upsert import upsert
from barflow.schemas import HISTORY_SCHEMA
from barflow.sources.datasets import dataset_path, read_dataset
from barflow.sources.tables import Warehouse
from tests.support import assert_same_rows, get_executed_plan, values


def numbers(spark, *ids):
    return spark.range(1).select(explode(lit(list(ids))).alias("id"))


def make_failing_df(spark):
    return spark.range(0, 4, 1, 4).select(
        when(col("id") == 3, raise_error("made to fail"))
        .otherwise(col("id"))
        .cast("int")
        .alias("id")
    )


def get_input_paths(rows) -> list[Path]:
    return [Path(urlsplit(uri).path) for uri in rows.inputFiles()]


def test_replace_swaps_schema_and_rows_atomically(spark, warehouse):
    table = warehouse.table("t")
    previous_df = table.replace(numbers(spark, 1, 2))
    draft = table.draft(spark.sql("SELECT 'x' AS name"))
    assert values(table.read()) == [(1,), (2,)]
    table.publish(draft)
    assert (table.read().columns, values(table.read())) == (["name"], [("x",)])
    assert values(previous_df) == [
        (1,),
        (2,),
    ], "a reader of the previous version can finish"


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t")
    log = warehouse.append_only("log")
    table.replace(numbers(spark, 1), note="first")
    log.add("first", numbers(spark, 1))
    for write in (
        lambda df: table.replace(df, note="second"),
        lambda df: log.add("second", df),
    ):
        with pytest.raises(Exception, match="made to fail"):
            write(make_failing_df(spark))
    assert (values(table.read()), table.marks()) == ([(1,)], {"note": "first"})
    assert values(log.read()) == [(1, "first")]


def test_publish_rejects_draft_after_concurrent_write(spark, warehouse):
    table = warehouse.table("t")
    draft = table.draft(numbers(spark, 1))
    warehouse.table("t").replace(numbers(spark, 2))
    with pytest.raises(TableError, match="another job"):
        table.publish(draft)
    assert values(table.read()) == [(2,)]


def test_database_location_supports_special_characters(spark, tmp_path):
    location = tmp_path / "it's 100% odd"
    warehouse = Warehouse(spark, "oddly_placed", str(location))
    warehouse.append_only("log").add("a", numbers(spark, 1))
    numbers(spark, 2).write.parquet(warehouse.folder("files"))
    external_table = warehouse.table("t").adopt(
        warehouse.folder("files"), numbers(spark, 2).schema
    )
    assert values(
        warehouse.append_only("log").read_part("a").union(external_table.read())
    ) == [(1,), (2,)]
    assert [path.name for path in tmp_path.iterdir()] == [location.name]


def test_metadata_is_inherited_across_versions_and_visible_to_other_instances(
    spark, warehouse
):
    warehouse.table("t").replace(
        numbers(spark, 1), run={"it's": "a \\ {version}"}, batch=1
    )
    warehouse.table("t").replace(numbers(spark, 2), batch=2)
    assert warehouse.table("t").marks() == {
        "run": {"it's": "a \\ {version}"},
        "batch": 2,
    }


def test_only_versions_from_current_run_are_deleted(spark, warehouse):
    previous_run_files = get_input_paths(
        warehouse.table("t").replace(numbers(spark, 0))
    )
    table = warehouse.table("t")
    current_run_files = [
        file
        for row_id in (1, 2, 3)
        for file in get_input_paths(table.replace(numbers(spark, row_id)))
    ]
    assert len(table.retired_versions()) == 2
    table.drop()
    table.drop()
    assert not table.exists()
    assert all(file.exists() for file in previous_run_files)
    assert not any(file.exists() for file in current_run_files)
    assert len(table.retired_versions()) == 1


def test_adopted_external_files_are_never_modified(spark, warehouse, awkward_dir):
    path = Path(dataset_path(awkward_dir, "price_history"))
    original_bytes = path.read_bytes()
    table = warehouse.table("t", bucket_key="pk").adopt(str(path), HISTORY_SCHEMA)
    n_rows = table.read().count()
    table.append(table.read())
    assert table.read().count() == 2 * n_rows
    with pytest.raises(TableError, match="exists"):
        table.adopt(str(path), HISTORY_SCHEMA)
    table.replace(table.read().limit(1))
    table.drop()
    assert path.read_bytes() == original_bytes


def test_adopt_resolves_relative_path_and_fails_on_missing_path(
    spark, warehouse, awkward_dir
):
    relative_path = os.path.relpath(dataset_path(awkward_dir, "price_history"))
    assert (
        not warehouse.table("t").adopt(relative_path, HISTORY_SCHEMA).read().isEmpty()
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        warehouse.table("u").adopt(f"{awkward_dir}/absent", HISTORY_SCHEMA)


def test_non_barflow_tables_and_invalid_names_are_rejected(spark, warehouse):
    numbers(spark, 1).write.saveAsTable(f"{warehouse.database}.foreign")
    with pytest.raises(TableError, match="something else"):
        warehouse.table("foreign").drop()
    assert values(warehouse.table("foreign").read()) == [(1,)]
    with pytest.raises(TableError, match="no valid name"):
        warehouse.table("t; DROP TABLE u")


def test_create_if_absent_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("t", bucket_key="id")
    assert table.create_if_absent(numbers(spark, 1).schema)
    assert values(table.read()) == []
    table.append(numbers(spark, 1, 1))
    assert not warehouse.table("t").create_if_absent(HISTORY_SCHEMA)
    assert values(table.read()) == [(1,), (1,)]


def test_keyed_table_is_bucketed_sorted_and_not_shuffled_by_upsert(
    spark, warehouse, sample_dir
):
    source_df = read_dataset(spark, sample_dir, "price_history")
    history_df = warehouse.table("history", bucket_key="pk").replace(source_df)
    assert_same_rows(history_df, source_df)
    buckets_by_key = {}
    for file in get_input_paths(history_df):
        keys = pq.read_table(file, columns=["pk"])["pk"].drop_null().to_pylist()
        assert keys == sorted(keys)
        for key in keys:
            buckets_by_key.setdefault(key, set()).add(
                re.search(r"_(\d{5})\.", file.name).group(1)
            )
    assert {len(buckets) for buckets in buckets_by_key.values()} == {1}

    staged_df = valid_rows(read_dataset(spark, sample_dir, "staged_bars"))
    key_stats = KeyCensus.of(history_df, staged_df, on=["pk"])
    plan = get_executed_plan(
        repartition_for_bucketed_write(
            upsert(history_df, staged_df, key_stats), key_stats.n_buckets, key_stats
        )
    )
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 2, "only the staged keys and rows move"


def test_adding_a_partition_is_idempotent(spark, warehouse):
    log = warehouse.append_only("log")
    assert not log.has("a")
    for partition, row_id in [("a", 1), ("a", 2), ("a b/'c'", 3)]:
        log.add(partition, numbers(spark, row_id))
    assert values(log.read()) == [(1, "a"), (3, "a b/'c'")]
    assert values(log.read_part("a")) == [(1,)]


def session(master, configured_dir=None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context,
        conf=SimpleNamespace(get=lambda name, default: configured_dir),
    )


def test_shared_dir_uses_cluster_checkpoint_dir():
    assert get_shared_dir(session("yarn", "hdfs:///scratch/")) == "hdfs:///scratch"
    with pytest.raises(BarflowError, match="spark.checkpoint.dir"):
        get_shared_dir(session("yarn"))
    local_session = session("local[2]")
    assert get_shared_dir(local_session) == get_shared_dir(local_session)


def test_restored_view_keeps_its_filter_and_shows_appended_rows(spark, warehouse):
    table = warehouse.table("t")
    table.publish(
        table.draft(spark.sql("SELECT id, id > 0 AS good FROM range(2)")),
        "SELECT id FROM {version} WHERE good",
    )
    filtered_version = table.version()
    warehouse.table("t").replace(numbers(spark, 7))
    table.restore(filtered_version)
    assert values(table.read()) == [(1,)]
    table.append(numbers(spark, 5))
    assert values(table.read()) == [(1,), (5,)]


def test_table_partitioned_by_run_supports_partition_pruning(spark, warehouse):
    table = warehouse.append_only("t", run_key="run")
    for partition, run_ids in [("a", [-1, 2]), ("b", [2, 3]), ("b", [4]), ("c", [9])]:
        table.add(
            partition,
            numbers(spark, *run_ids)
            .select("id", col("id").alias("run"))
            .filter("run < 9"),
        )
    assert values(table.read(), "part", "run") == [
        ("a", -1),
        ("a", 2),
        ("b", 2),
        ("b", 3),
    ]
    assert table.last_part() == "b"
    assert "PartitionFilters: [isnotnull(run" in get_executed_plan(
        table.read().filter("run = 3")
    )
