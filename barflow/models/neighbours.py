"""Approximate nearest neighbour search over symbols, avoiding an all-pairs comparison.

Profiles are partitioned into cells around pivots sampled from the profiles themselves, so dense regions
get more cells and cell size is independent of the number of symbols. Each symbol is compared only with
members of its nearest cells, with two more probes each time the cell count doubles. The nearest cells
are found by searching the pivots recursively, so no pivot list is collected or broadcast.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from barflow.cluster import checkpoint, register_pickle_by_value
from barflow.models.profiles import PROFILE_MONTHS, build_return_profiles
from barflow.operators.skew import balanced_join

register_pickle_by_value(__name__)

N_NEIGHBOURS = 5
TARGET_CELL_SIZE = 512
CELL_PROBES_PER_DOUBLING = 2
ROWS_PER_BLOCK = 16_384

_MAX_SIMILARITIES_IN_MEMORY = 4_000_000
_NEIGHBOUR_SCHEMA = "symbol string, neighbour string, similarity double"


def find_similar_symbols(
    history: DataFrame, n_neighbours: int = N_NEIGHBOURS
) -> DataFrame:
    """Rank each symbol's nearest neighbours by the correlation of their returns over the last year.

    The search is approximate, but each reported `similarity` is the pair's exact correlation.
    """
    return find_nearest_neighbours(build_return_profiles(history), n_neighbours)


def find_nearest_neighbours(
    profiles: DataFrame,
    n_neighbours: int,
    rows_per_block: int = ROWS_PER_BLOCK,
    members_per_cell: int = TARGET_CELL_SIZE,
) -> DataFrame:
    """Return `symbol`, `rank`, `neighbour` and `similarity` for materialized, standardised `profiles`."""
    # Duplicate profiles are interchangeable as neighbours, so keep only enough of them to fill a top-k list.
    duplicate_window = Window.partitionBy(
        transform("profile", lambda value: F.round(value, 6))
    ).orderBy("symbol")
    candidates = checkpoint(
        profiles.withColumn("copy", row_number().over(duplicate_window))
        .where(col("copy") <= n_neighbours + 1)
        .drop("copy")
    )

    def search_top_k(members: DataFrame, k: int, self_similarity: float) -> DataFrame:
        """Rank the top `k` members for each profile, scoring self-matches as `self_similarity`."""
        n_members = members.count()
        is_pivot = pmod(xxhash64("symbol", lit(n_members)), lit(members_per_cell)) == 0
        n_cells = members.where(is_pivot).count()
        # Every cell contains at least its pivot, so probing more than k cells always yields k results.
        n_probes = max(
            k + 1, math.ceil(CELL_PROBES_PER_DOUBLING * math.log2(n_cells + 1))
        )
        if n_cells <= n_probes:
            # Base case: every cell would be probed anyway, so use a single cell.
            queries, members = (
                df.withColumn("cell", lit("")) for df in (profiles, members)
            )
        else:
            nearest_pivots = search_top_k(
                checkpoint(members.where(is_pivot)), n_probes, np.inf
            )
            cells = checkpoint(
                nearest_pivots.select("symbol", "rank", col("neighbour").alias("cell"))
            )
            queries = checkpoint(profiles.join(cells.drop("rank"), "symbol"))
            members = checkpoint(
                members.join(cells.where(col("rank") == 1).drop("rank"), "symbol")
            )
        matches = _tiles(queries, members, rows_per_block).applyInArrow(
            lambda left, right: _top_k_in_tile(left, right, k, self_similarity),
            _NEIGHBOUR_SCHEMA,
        )
        rank = row_number().over(
            Window.partitionBy("symbol").orderBy(desc("similarity"), "neighbour")
        )
        return matches.select(
            "symbol", rank.alias("rank"), "neighbour", "similarity"
        ).where(col("rank") <= k)

    clipped_similarity = least(greatest("similarity", lit(-1.0)), lit(1.0))
    return search_top_k(candidates, n_neighbours, -np.inf).withColumn(
        "similarity", clipped_similarity
    )


def _tiles(
    queries: DataFrame, members: DataFrame, rows_per_block: int
) -> PandasCogroupedOps:
    """Split each cell's queries and members into blocks and cogroup them by block pair, spreading large cells over tasks."""
    query_block_counts, member_block_counts = (
        df.groupBy("cell").agg(
            ceil(count("*") / rows_per_block).cast("int").alias(name)
        )
        for df, name in ((queries, "n_rows"), (members, "n_columns"))
    )
    block_counts = checkpoint(query_block_counts.join(member_block_counts, "cell"))
    queries, members = (
        balanced_join(df.select("cell", "symbol", "profile"), block_counts, ["cell"])
        for df in (queries, members)
    )
    queries = queries.withColumn("row", _block_id(col("n_rows"))).withColumn(
        "column", _explode_block_ids(col("n_columns"))
    )
    members = members.withColumn("column", _block_id(col("n_columns"))).withColumn(
        "row", _explode_block_ids(col("n_rows"))
    )
    tile_keys = ["cell", "row", "column"]
    # Both sides share lineage, so re-alias their columns to avoid ambiguous references in the cogroup.
    left, right = (
        df.toDF(*df.columns).groupBy(*tile_keys) for df in (queries, members)
    )
    return left.cogroup(right)


def _block_id(n_blocks: Column) -> Column:
    return pmod(F.hash("symbol"), n_blocks)


def _explode_block_ids(n_blocks: Column) -> Column:
    return explode(sequence(lit(0), n_blocks - 1))


def _top_k_in_tile(
    queries: pa.Table, members: pa.Table, k: int, self_similarity: float
) -> pa.Table:
    effective_k = min(k, members.num_rows)
    self_indices = _find_indices(queries["symbol"], members["symbol"].combine_chunks())
    query_vectors = _to_matrix(queries["profile"])
    candidate_vectors = _to_matrix(members["profile"])
    indices, similarities = _top_k_similar(
        query_vectors, candidate_vectors, effective_k, self_indices, self_similarity
    )
    valid_mask = similarities > -np.inf
    return pa.table(
        {
            "symbol": queries["symbol"].take(np.nonzero(valid_mask)[0]),
            "neighbour": members["symbol"].take(indices[valid_mask]),
            "similarity": similarities[valid_mask],
        }
    )


def _top_k_similar(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    self_indices: np.ndarray,
    self_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and similarities of each query's top `k` candidates, unsorted.

    `self_indices` holds each query's own index in `candidates`, or -1 if absent. Self-matches score `self_similarity`.
    """
    indices = np.empty((len(queries), k), np.int64)
    similarities = np.empty((len(queries), k))
    chunk_size = max(1, _MAX_SIMILARITIES_IN_MEMORY // max(1, len(candidates)))
    for start in range(0, len(queries) if k else 0, chunk_size):
        chunk = slice(start, start + chunk_size)
        scores = queries[chunk] @ candidates.T / PROFILE_MONTHS
        self_match_rows = np.nonzero(self_indices[chunk] >= 0)[0]
        scores[self_match_rows, self_indices[chunk][self_match_rows]] = self_similarity
        indices[chunk] = np.argpartition(scores, -k, axis=1)[:, -k:]
        similarities[chunk] = np.take_along_axis(scores, indices[chunk], axis=1)
    return indices, similarities


def _find_indices(
    symbols: pa.Array | pa.ChunkedArray, value_set: pa.Array
) -> np.ndarray:
    return pc.index_in(symbols, value_set).fill_null(-1).to_numpy()


def _to_matrix(profiles: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(profiles).to_numpy().reshape(-1, PROFILE_MONTHS)
