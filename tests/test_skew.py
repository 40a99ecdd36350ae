"""Tests for the skew-handling operators that keep a hot key, month or high-degree node from overloading one task."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    when,
)

from barflow.operators import skew
from barflow.operators.components import connected_components
from barflow.operators.ordering import with_row_index
from barflow.operators.skew import (
    N_SLOTS,
    ROWS_PER_BUCKET,
    KeyCensus,
    balanced_join,
    choose_bucket_count,
    repartition_for_bucketed_write,
)
from barflow.operators.upsert import upsert
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    get_max_partition_fraction,
    values,
)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable automatic broadcast joins and AQE partition coalescing, which would apply to tables this small."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )


@pytest.fixture
def hot_rows(spark):
    """Return skewed data: a third of the rows are identical, a sixth have a null key, and the rest are unique."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(row_id % 6 != 1, row_id.cast("string"))
    return spark.range(0, 6000, 1, 24).select(
        key.alias("key"), when(key != "hot", row_id).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_plain_join(spark, as_on_a_cluster, hot_rows, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("2", 3), (None, 4), ("absent", 5)],
        "key string, found int",
    )
    key_stats = KeyCensus.of(hot_rows, on=["key"], min_rows_per_piece=50)
    assert len(key_stats.pieces()) == 2
    assert_same_rows(
        balanced_join(hot_rows, lookup_df, ["key"], how, key_stats),
        hot_rows.join(lookup_df, "key", how),
    )


def test_balanced_join_spreads_duplicate_rows_and_null_keys(as_on_a_cluster, hot_rows):
    lookup_df = hot_rows.select("key", lit(1).alias("found")).distinct()
    key_stats = KeyCensus.of(hot_rows, on=["key"], min_rows_per_piece=50)
    assert get_max_partition_fraction(hot_rows.join(lookup_df, "key", "left")) > 0.33
    assert (
        get_max_partition_fraction(
            balanced_join(hot_rows, lookup_df, ["key"], "left", key_stats)
        )
        < 0.15
    )


def test_bucketed_write_spreads_hot_key_across_partitions(as_on_a_cluster, hot_rows):
    repartitioned_df = repartition_for_bucketed_write(
        hot_rows, 16, KeyCensus.of(hot_rows, on=["key"], min_rows_per_piece=50)
    )
    assert get_max_partition_fraction(repartitioned_df) < 0.12
    assert_same_rows(repartitioned_df, hot_rows)
    bucket_counts_df = repartitioned_df.groupBy(spark_partition_id()).agg(
        count_distinct(pmod(F.hash("key"), lit(16))).alias("n")
    )
    assert values(bucket_counts_df.select("n").distinct()) == [(1,)]


def test_upsert_with_hot_keys_on_both_sides_writes_all_rows(
    as_on_a_cluster, hot_rows, warehouse
):
    history_df = hot_rows.withColumnRenamed("key", "pk")
    updates_df = history_df.filter("pk = 'hot' OR value < 100").withColumn(
        "value", lit(-1).cast("bigint")
    )
    key_stats = KeyCensus.of(history_df, updates_df, on=["pk"], min_rows_per_piece=50)
    assert not key_stats.fits_buckets
    stored_df = warehouse.table("t", bucket_key="pk").replace(
        upsert(history_df, updates_df, key_stats), key_stats
    )
    assert_same_rows(
        stored_df, history_df.join(updates_df, "pk", "left_anti").union(updates_df)
    )
    assert (
        stored_df.filter("pk = 'hot'").count() == 2000
    ), "the bucket that a lookup reads holds all of the key's files"


def test_bucket_count_grows_with_table_size():
    row_counts = [
        0,
        1,
        ROWS_PER_BUCKET * 8,
        ROWS_PER_BUCKET * 8 + 1,
        ROWS_PER_BUCKET * 1000,
        10**13,
    ]
    assert [choose_bucket_count(n_rows) for n_rows in row_counts] == [
        8,
        8,
        8,
        16,
        1024,
        65_536,
    ]


def test_uniform_keys_are_not_salted_at_any_scale():
    rows_per_slot = 20_000_000
    key_stats = KeyCensus(
        ("pk",),
        rows_per_slot * N_SLOTS,
        dict.fromkeys(range(N_SLOTS), rows_per_slot),
        100_000,
    )
    assert key_stats.pieces() == key_stats.pieces(2 * N_SLOTS) == {}


def test_row_index_is_exact_across_range_partitions(as_on_a_cluster, spark):
    df = spark.range(3000).select(
        (col("id") % 3 == 0).alias("group"),
        nullif(col("id") % 2, lit(0)).alias("tie"),
        "id",
    )
    indexed_df = with_row_index(df, ["group", "tie", "id"])
    expected = sorted(
        range(3000), key=lambda row_id: (row_id % 3 == 0, row_id % 2, row_id)
    )
    assert dict(indexed_df.select("position", "id").collect()) == dict(
        enumerate(expected)
    )
    assert get_max_partition_fraction(indexed_df) < 0.15
    assert with_row_index(df.filter("id < 0"), ["id"]).isEmpty()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(400), 400)
    chain_nodes = nodes[:100]
    star_nodes = nodes[100:200]
    random_nodes = nodes[200:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((max(star_nodes), node) for node in star_nodes),
        *(tuple(rng.choices(random_nodes, k=2)) for _ in range(120)),
    ]

    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert (
        dict(
            connected_components(
                spark.createDataFrame(edges, "one int, other int")
            ).collect()
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_uses_broadcast_join(spark):
    df = spark.range(20_000).selectExpr("string(id div 2) AS key", "id")
    filtered_df = skew.apply_bloom_filter(df, df.filter("id % 20 = 0"), ["key"])
    assert (
        filtered_df.filter("id % 20 < 2").count() == 2000 <= filtered_df.count() < 2020
    )
    assert "BroadcastHashJoin" in get_executed_plan(filtered_df)


def test_bloom_filter_matches_keys_of_different_numeric_types(spark):
    df = spark.range(100)
    assert (
        skew.apply_bloom_filter(
            df, df.filter("id < 10").selectExpr("int(id) AS id"), ["id"]
        )
        .filter("id < 10")
        .count()
        == 10
    )
