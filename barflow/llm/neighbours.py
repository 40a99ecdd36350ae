"""Approximate nearest neighbour search by cosine similarity, using a sharded index of robust-pruned graphs.

Vectors are hash-partitioned into shards of bounded size, so clusters and frequent vectors do not cause skew.
Each shard has its own graph. At search time, each task loads one shard once and streams all queries through
it in packed blocks. Beam search generates candidates per shard, which are reranked by exact score before
the results of all shards are merged into the top k.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    flatten,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from barflow.cluster import materialize
from barflow.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from barflow.llm.pruned_graph import POINTS_PER_BATCH, PrunedGraph

# The vector limit bounds a task's graph build time, and the byte limit bounds its memory.
VECTORS_PER_SHARD = 32_768
BYTES_PER_SHARD = 64 << 20
QUERIES_PER_BLOCK = 512
DEGREE = 32
BUILD_BEAM = 48
ALPHA = 1.2
SEARCH_BEAM = 256

# Candidates are ranked in single precision, so more than k are fetched for exact reranking.
_EXTRA_CANDIDATES = 96
# Each node is a distinct vector within a shard, with the ids of all rows that share it in ascending order.
_NODES_SCHEMA = "shard int, width int, node int, ids array<long>, vector array<double>, edges array<int>, is_entry boolean"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index. `nodes` holds all shards' graphs as a plain DataFrame that can be saved and reloaded.

    Indexed and query rows are ignored if the id or vector is null, or the vector is empty, all zeros or
    contains a null, NaN or infinity. Only vectors of the same dimension are compared. An empty index or
    query set returns no neighbours.
    """

    nodes: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        vectors_per_shard: int = VECTORS_PER_SHARD,
        degree: int = DEGREE,
        beam: int = BUILD_BEAM,
        alpha: float = ALPHA,
    ) -> "GraphIndex":
        """Build an index from the `vec_id` and `embedding` columns of `vectors`."""

        def build_shard_graph(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("id")
            unique_vectors, row_to_node = np.unique(
                _to_matrix(shard["vector"]), axis=0, return_inverse=True
            )
            graph = PrunedGraph.build(
                _l2_normalise(unique_vectors), degree, beam, alpha
            )
            indices = np.arange(len(unique_vectors) + 1)
            return pa.table(
                {
                    "shard": shard["shard"][: len(unique_vectors)],
                    "width": shard["width"][: len(unique_vectors)],
                    "node": indices[:-1].astype(np.int32),
                    "ids": build_list_array(
                        shard["id"].to_numpy()[np.argsort(row_to_node, kind="stable")],
                        lengths_to_offsets(np.bincount(row_to_node)),
                    ),
                    "vector": build_list_array(
                        unique_vectors.ravel(), indices * unique_vectors.shape[1]
                    ),
                    "edges": build_list_array(graph.edges.ravel(), indices * degree),
                    "is_entry": np.isin(indices[:-1], graph.entries),
                }
            )

        sharded_vectors, n_shards = _assign_groups(vectors, "shard", vectors_per_shard)
        shards = sharded_vectors.repartitionById(n_shards, "shard").groupBy(
            "shard", "width"
        )
        return cls(
            materialize(shards.applyInArrow(build_shard_graph, _NODES_SCHEMA)), n_shards
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int = SEARCH_BEAM,
        per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Find `k` neighbours for each `vec_id` and `embedding` of `queries`, or all if there are fewer.

        Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the cosine similarity of the original vectors
        in double precision. Ties are broken by ascending id. A query never matches its own id. Rows that share
        an id are deduplicated, keeping the highest score.
        """

        def make_beam_search(
            nodes: pa.Table, points: np.ndarray
        ) -> Callable[[np.ndarray], np.ndarray]:
            graph = PrunedGraph(
                points,
                _to_matrix(nodes["edges"]),
                np.flatnonzero(nodes["is_entry"].to_numpy()),
            )
            return lambda query_vectors: graph.search(query_vectors, max(beam, k + 1))[
                0
            ][:, : k + _EXTRA_CANDIDATES]

        return self._nearest(queries, k, per_block, make_beam_search)

    def search_exactly(
        self, queries: DataFrame, k: int, per_block: int = QUERIES_PER_BLOCK
    ) -> DataFrame:
        """Run a brute-force version of `search`. Use it as the ground truth for `recall`."""

        def make_brute_force_search(
            _: pa.Table, points: np.ndarray
        ) -> Callable[[np.ndarray], np.ndarray]:
            return lambda query_vectors: np.argsort(-(query_vectors @ points.T))[
                :, : k + _EXTRA_CANDIDATES
            ]

        return self._nearest(queries, k, per_block, make_brute_force_search)

    def _nearest(
        self, queries: DataFrame, k: int, per_block: int, search_factory: Callable
    ) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_key = None
            for (*graph_key, is_query_block), group in groupby(
                _split_batches_by_group(batches), itemgetter(0)
            ):
                if not is_query_block:
                    loaded_key = graph_key
                    nodes = pa.Table.from_batches(rows for _, rows in group)
                    vectors = _to_matrix(nodes["vector"])
                    ids = nodes["ids"].combine_chunks()
                    find_candidates = search_factory(nodes, _l2_normalise(vectors))
                elif graph_key == loaded_key:
                    for query_ids, query_vectors in _unpack_query_blocks(
                        rows for _, rows in group
                    ):
                        yield from _rerank_top_k(
                            query_ids,
                            query_vectors,
                            find_candidates(_l2_normalise(query_vectors)),
                            vectors,
                            ids,
                            k,
                        ).to_batches()

        grouped_queries, _ = _assign_groups(queries, "block", per_block)
        blocks = grouped_queries.groupBy("block", "width").agg(
            collect_list(struct("id", "vector")).alias("asked")
        )
        all_shards = explode(sequence(lit(0), lit(self.n_shards - 1))).alias("shard")
        packed_columns = col("asked.id").alias("ids"), flatten("asked.vector").alias(
            "vector"
        )
        nodes_and_queries = self.nodes.unionByName(
            blocks.select(all_shards, "width", *packed_columns),
            allowMissingColumns=True,
        )
        partitioned = nodes_and_queries.repartitionById(self.n_shards, "shard")
        partitioned = partitioned.sortWithinPartitions(
            "shard", "width", asc_nulls_last("node")
        )
        shard_results = partitioned.mapInArrow(
            search_partition, "query_id long, vec_id long, score double"
        )
        deduplicated = shard_results.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return deduplicated.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of `ground_truth` neighbours present in `results`, or 1 if `ground_truth` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(*join_keys).join(
        results.select(*join_keys, lit(1).alias("found")), join_keys, "left"
    )
    hit_rate = joined.agg(avg(coalesce("found", lit(0)))).first()[0]
    return 1.0 if hit_rate is None else hit_rate


def _assign_groups(
    vectors: DataFrame, group_col: str, rows_per_group: int
) -> tuple[DataFrame, int]:
    """Deduplicate the valid rows and hash them evenly into groups. Return the rows and the number of groups."""
    rows = vectors.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    valid_rows = rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    n_rows, n_bytes = valid_rows.agg(count("*"), 8 * F.sum(size("vector"))).first()
    n_groups = max(
        1, -(-n_rows // rows_per_group), -(-(n_bytes or 0) // BYTES_PER_SHARD)
    )
    group = pmod(xxhash64("id", "vector"), lit(n_groups)).cast("int")
    return (
        valid_rows.distinct().withColumns({group_col: group, "width": size("vector")}),
        n_groups,
    )


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever the shard, the width or the row type (node or query block) changes."""
    for batch in batches:
        key_columns = (
            batch["shard"].to_numpy(),
            batch["width"].to_numpy(),
            np.asarray(batch["node"].is_null()),
        )
        starts = np.unique(
            np.concatenate([find_run_starts(column) for column in key_columns])
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield tuple(column[start] for column in key_columns), batch[start:end]


def _unpack_query_blocks(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query ids and vectors in batches of at most `POINTS_PER_BATCH`."""
    for batch in blocks:
        for ids, vectors in zip(batch["ids"], batch["vector"]):
            ids, split_indices = ids.values.to_numpy(), range(
                POINTS_PER_BATCH, len(ids), POINTS_PER_BATCH
            )
            yield from zip(
                np.split(ids, split_indices),
                np.split(
                    vectors.values.to_numpy().reshape(len(ids), -1), split_indices
                ),
            )


def _rerank_top_k(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    candidates: np.ndarray,
    vectors: np.ndarray,
    ids: pa.ListArray,
    k: int,
) -> pa.Table:
    """Rerank the candidate nodes by exact cosine similarity and keep the top `k` ids per query."""
    query_idx, candidate_idx = np.nonzero(candidates >= 0)
    nodes = candidates[query_idx, candidate_idx]
    left = _rescale_vectors(query_vectors)[query_idx]
    right = _rescale_vectors(vectors[nodes])
    scores = (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )

    # All ids of a node have the same score, so the first k + 1 are enough even if one is the query's own id.
    n_ids = np.minimum(ids.value_lengths().to_numpy()[nodes], k + 1)
    neighbour_ids = ids.values.to_numpy()[
        concat_ranges(ids.offsets.to_numpy()[nodes], n_ids)
    ]
    query_idx = np.repeat(query_idx, n_ids)
    scores = np.repeat(scores, n_ids)
    order = np.lexsort((neighbour_ids, -scores, query_idx))
    order = order[neighbour_ids[order] != query_ids[query_idx[order]]]
    order = order[
        np.sort(
            np.unique(
                np.column_stack([query_idx, neighbour_ids])[order],
                axis=0,
                return_index=True,
            )[1]
        )
    ]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.table(
        [query_ids[query_idx[order]], neighbour_ids[order], scores[order]],
        _RESULT_SCHEMA,
    )


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow or underflow when squaring. Cosines are unaffected."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)
