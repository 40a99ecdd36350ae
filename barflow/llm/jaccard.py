"""Exact Jaccard similarity self-join on word shingles, using blocked sparse matrix multiplication.

Let A be the incidence matrix with a row for each distinct shingle set and a column for each shingle.
A times its transpose gives every pairwise overlap. It is computed in four steps, without ever
shuffling document pairs:

1. Partition by column and count the shingles each row shares with any other row. Most rows share too few
   to reach the threshold and are pruned. Blocks emit nothing for unshared shingles.
2. Sort each remaining row's shingles from rare to common. Two rows can be linked only if their prefixes
   intersect (prefix filter) and enough shingles remain after that point given both set sizes (size filter).
3. Partition rows into well-filled blocks of bounded size, co-locating similar rows. Using only ids and sizes,
   the filters determine which block pairs (tiles) can contain a link, and which rows each tile needs.
4. Multiply each tile, returning its rows' link counts and a spanning forest of its links.

Because every link is counted, a large cluster of near-duplicates requires many tiles, which are evenly distributed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barflow.cluster import materialize
from barflow.llm.arrays import (
    build_binary_array,
    get_values_and_offsets,
    build_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_batches,
)
from barflow.llm.rows import HashFilter, row_key, unique_column_name
from barflow.llm.words import NON_SPACE_TABLE, Words
from barflow.operators.components import connected_components
from barflow.operators.skew import KeyCensus, balanced_join

_PACKED_SCHEMA = "block long, numbers binary, owners binary"
_PANEL_COLUMNS = 2048
_PAIRS_PER_BATCH = 1 << 21
# `home` groups under a quarter of a block are hashed into shared blocks. These fill unevenly, so target half capacity.
_SMALL_HOME, _POOLED_FILL = 0.25, 0.5
_CELLS_PER_CHUNK = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `n_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than `n_words` is a single shingle.
    Rows with null or blank text or a null `doc_id` are never linked. Repeated rows count as exact duplicates.
    Each shingle set is identified by its minimum `doc_id`, so different sets with the same minimum id share a
    component. Empty input gives an empty result. The block sizes limit task memory and do not affect the result.
    """

    n_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    rows_per_block: int = 2048
    entries_per_block: int = 1 << 20

    def components(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` (the minimum reachable id) and `n_links` for every row."""
        return self._linked(documents).select(
            "key.doc_id", "n_shingles", "component_id", "n_links"
        )

    def drop_near_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep the rows with the minimum id in each connected component, preserving all columns."""
        key_column = unique_column_name(documents, "row_key")
        duplicates = self._linked(documents).filter(
            col("component_id") != col("key.doc_id")
        )
        return documents.join(
            materialize(duplicates.select(col("key").alias(key_column))),
            row_key("text") == col(key_column),
            "left_anti",
        )

    def shingle_sets(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as one flat array, plus the size and digest of each set."""
        words = Words.of(texts, NON_SPACE_TABLE)
        gram_hashes = words.grams(self.n_words)
        n_grams = np.maximum(words.counts - self.n_words + 1, words.counts > 0)
        sorted_hashes = [
            np.sort(gram_hashes[start : start + n])
            for start, n in zip(words.offsets.tolist(), n_grams.tolist())
        ]
        shingles = np.concatenate([gram_hashes[:0], *sorted_hashes])
        offsets = lengths_to_offsets(n_grams)
        is_first = np.diff(shingles, prepend=0) != 0
        is_first[offsets[:-1][n_grams > 0]] = True
        shingles = shingles[is_first]
        offsets = lengths_to_offsets(is_first)[offsets]
        return (
            shingles,
            np.diff(offsets),
            np.diff(lengths_to_offsets(mix64(shingles))[offsets]),
        )

    def _linked(self, documents: DataFrame) -> DataFrame:
        texts = documents.select(row_key("text").alias("key"), "text")
        doc_stats = materialize(self._sizes(texts))
        doc_id = col("key.doc_id")
        is_linkable = doc_id.isNotNull() & (col("n_shingles") > 0)
        grouped_by_set = doc_stats.filter(is_linkable).groupBy("digest", "n_shingles")
        distinct_sets = materialize(
            grouped_by_set.agg(F.min("key").alias("key"), F.count("*").alias("copies"))
        )

        # From here on, each shingle set is represented by the document with the minimum key.
        shared_counts = self._shared_counts(
            texts, distinct_sets.agg(F.sum("n_shingles")).first()[0] or 0
        )
        is_candidate = self._reaches(col("n_shared"), col("n_shingles"))
        candidates = materialize(
            distinct_sets.join(shared_counts, "digest")
            .filter(is_candidate)
            .drop("n_shared")
        )
        rows = materialize(
            self._ordered_rows(self._candidate_shingles(texts, candidates), candidates)
        )
        id_type = documents.schema["doc_id"].dataType.simpleString()
        schema = f"digest long, node {id_type}, joins {id_type}, n_links long"
        tiles = self._tiles(rows).groupBy("left", "right")
        links = materialize(
            tiles.applyInArrow(lambda tile: self._multiply(tile), schema)
        )

        roots = connected_components(links.select("node", "joins"))
        link_counts = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
        set_results = distinct_sets.select(
            "digest", doc_id.alias("node"), "copies"
        ).join(link_counts, "digest", "left")
        n_links = col("copies") - 1 + coalesce("n_links", lit(0))
        set_results = set_results.join(roots, "node", "left").select(
            "digest", coalesce("root", "node").alias("root"), n_links.alias("n_links")
        )
        return balanced_join(doc_stats, set_results, ["digest"], "left").select(
            "key",
            "n_shingles",
            when(is_linkable, col("root")).otherwise(doc_id).alias("component_id"),
            when(is_linkable, col("n_links")).otherwise(0).alias("n_links"),
        )

    def _reaches(self, count, total):
        return count * self.threshold.denominator >= total * self.threshold.numerator

    def _sizes(self, texts: DataFrame) -> DataFrame:
        def compute_set_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                _, sizes, digests = self.shingle_sets(batch["text"])
                yield pa.record_batch(
                    {"key": batch["key"], "n_shingles": sizes, "digest": digests}
                )

        return texts.mapInArrow(
            compute_set_stats,
            f"key {texts.schema['key'].dataType.simpleString()}, n_shingles long, digest long",
        )

    def _shared_counts(self, texts: DataFrame, n_entries: int) -> DataFrame:
        """Count each set's shared shingles. Exact duplicates and 32-bit hash truncation can only overcount."""
        n_blocks = n_entries // self.entries_per_block + 1

        def pack_partial_counts(owners: np.ndarray) -> pa.RecordBatch:
            """Count entries per digest and pack the counts into separate blocks, identified by negative ids."""
            digests, counts = np.unique(owners[owners != 0], return_counts=True)
            return _pack_blocks(~(digests % n_blocks), counts, digests)

        def partition_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, 4 * self.entries_per_block):
                parts = [
                    self.shingle_sets(sub_batch["text"])
                    for sub_batch in split_batches([batch])
                ]
                shingles, sizes, digests = map(np.concatenate, zip(*parts))
                # Emit each column once per batch, so a shingle that appears in every document cannot skew a block.
                distinct_indices, owners, shared_owners = _find_column_owners(
                    shingles, np.repeat(digests, sizes)
                )
                order = np.argsort(distinct_indices)
                columns = shingles[distinct_indices[order]]
                yield _pack_blocks((columns >> 32) % n_blocks, columns, owners[order])
                yield pack_partial_counts(shared_owners)

        def count_shared_shingles(block: pa.Table) -> pa.Table:
            if block["block"][0].as_py() < 0:
                return block
            return pa.table(
                pack_partial_counts(_find_column_owners(*_unpack_block(block))[2])
            )

        def sum_partial_counts(block: pa.Table) -> pa.Table:
            counts, owners = _unpack_block(block)
            digests, digest_indices = np.unique(owners, return_inverse=True)
            return pa.table(
                {
                    "digest": digests,
                    "n_shared": np.bincount(digest_indices, counts).astype(np.int64),
                }
            )

        by_column = (
            texts.select("text")
            .mapInArrow(partition_shingles, _PACKED_SCHEMA)
            .groupBy("block")
        )
        by_row = by_column.applyInArrow(count_shared_shingles, _PACKED_SCHEMA).groupBy(
            "block"
        )
        return by_row.applyInArrow(sum_partial_counts, "digest long, n_shared long")

    def _candidate_shingles(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        candidate_filter = HashFilter.of(
            candidates.select(xxhash64("key").alias("hash")), "hash"
        )

        def extract_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(
                batch.filter(candidate_filter.may_hold(batch["hash"].to_numpy()))
                for batch in batches
            ):
                shingles, sizes, digests = self.shingle_sets(batch["text"])
                yield pa.record_batch(
                    {
                        "digest": digests,
                        "shingles": build_list_array(
                            shingles, lengths_to_offsets(sizes)
                        ),
                    }
                )

        shingled = texts.select(xxhash64("key").alias("hash"), "text").mapInArrow(
            extract_shingles, "digest long, shingles array<long>"
        )
        deduplicated = shingled.dropDuplicates(["digest"]).join(
            candidates, "digest", "left_semi"
        )
        return materialize(deduplicated).select(
            "digest", explode("shingles").alias("column")
        )

    def _ordered_rows(self, entries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the remaining candidates with their shared `columns` (rarest first), `prefix` and `home` key."""
        shared_columns = (
            entries.groupBy("column")
            .agg(F.count("*").alias("n_rows"))
            .filter(col("n_rows") > 1)
        )
        # Bucketing frequencies by log2 gives near-duplicates the same order, regardless of which shingles each lacks.
        sort_key = struct(
            log2("n_rows").cast("int").alias("rarity"), "column", "n_rows"
        )
        columns_by_set = (
            balanced_join(entries, shared_columns, ["column"])
            .groupBy("digest")
            .agg(collect_list(sort_key).alias("ranked"))
        )
        rows = columns_by_set.join(candidates, "digest").withColumn(
            "ranked", sort_array("ranked")
        )
        size = col("n_shingles")
        n_shared = F.size("ranked")

        # `home` is the clustering key: near-duplicates usually share the first column of their median frequency bucket.
        median_rarity = get("ranked", (n_shared / 2).cast("int"))["rarity"]
        home_entry = get(
            "ranked", array_position("ranked.rarity", median_rarity).cast("int") - 1
        )
        min_overlap = ceil(size * self.threshold.numerator / self.threshold.denominator)
        return rows.filter(self._reaches(n_shared, size)).select(
            "digest",
            col("key.doc_id").alias("node"),
            "copies",
            "n_shingles",
            n_shared.cast("long").alias("n_shared"),
            col("ranked.column").alias("columns"),
            F.slice("ranked.column", 1, (n_shared - min_overlap + 1).cast("int")).alias(
                "prefix"
            ),
            home_entry["column"].alias("home"),
        )

    def _blocks(self, rows: DataFrame) -> DataFrame:
        """Assign each `digest` to a `block`. Large `home` groups get as many blocks as needed; small ones share."""
        block_fraction = greatest(
            lit(1 / self.rows_per_block), col("n_shared") / self.entries_per_block
        )
        group_sizes = materialize(
            rows.groupBy("home").agg(F.sum(block_fraction).alias("room"))
        )
        is_small = col("room") < _SMALL_HOME
        n_pooled_blocks = (
            int(
                (group_sizes.filter(is_small).agg(F.sum("room")).first()[0] or 0)
                / _POOLED_FILL
            )
            + 1
        )
        dedicated_block = xxhash64("home", pmod("digest", ceil("room")))
        block = when(is_small, pmod(xxhash64("home"), lit(n_pooled_blocks))).otherwise(
            dedicated_block
        )
        return balanced_join(
            rows.select("digest", "home"), group_sizes, ["home"]
        ).select("digest", block.alias("block"))

    def _tiles(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every block that may contain a match under the prefix and size filters."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        # The overlap of two rows is at most the number of columns from their first common column onward.
        # This bounds the size of the largest set that a row can still match (`reach`).
        reach_expr = f"(n_shared - place) * {numerator + denominator} div {numerator} - n_shingles AS reach"
        prefixes = rows.join(self._blocks(rows), "digest").select(
            "*", posexplode("prefix").alias("place", "column")
        )
        cells = prefixes.selectExpr(
            "column", "block", "digest", "n_shingles AS size", reach_expr
        ).groupBy("column", "block")
        size_bounds = struct(
            "block", F.min("size").alias("size"), F.max("reach").alias("reach")
        ).alias("extent")
        cells = materialize(
            cells.agg(
                size_bounds,
                collect_list(struct("digest", "size", "reach")).alias("members"),
            )
        )

        def passes_size_filter(struct_name: str) -> Column:
            return expr(
                f"{struct_name}.size <= other.reach AND other.size <= {struct_name}.reach"
            )

        # A frequent column replicates only one `extent` per block. Its members are exploded in their own block's task.
        bounds_by_column = cells.groupBy("column").agg(
            collect_list("extent").alias("others")
        )
        key_stats = KeyCensus.of(
            cells, on=["column"], min_rows_per_piece=_CELLS_PER_CHUNK
        )
        block_pairs = balanced_join(
            cells, bounds_by_column, ["column"], census=key_stats
        ).repartition("block")
        has_other_rows = (col("block") != col("other.block")) | (F.size("members") > 1)
        block_pairs = block_pairs.withColumn("other", explode("others")).filter(
            passes_size_filter("extent") & has_other_rows
        )
        members = block_pairs.select(
            "block", "other", explode("members").alias("member")
        ).filter(passes_size_filter("member"))
        partner_blocks = members.select(
            "block", "member.digest", col("other.block").alias("partner")
        ).distinct()
        tile_keys = {
            "left": least("block", "partner"),
            "right": greatest("block", "partner"),
        }
        return (
            rows.drop("n_shared", "prefix", "home")
            .join(partner_blocks, "digest")
            .withColumns(tile_keys)
        )

    def _multiply(self, tile: pa.Table) -> pa.Table:
        """Return each linked row's link count and, in `joins`, the root of its connected component within the tile."""
        digests, sizes, copies, blocks, left_block, right_block = (
            tile[name].to_numpy()
            for name in ("digest", "n_shingles", "copies", "block", "left", "right")
        )
        columns = tile["columns"].combine_chunks()
        left_rows = np.flatnonzero(blocks == left_block)
        right_rows = np.flatnonzero(blocks == right_block)
        overlaps = overlap_counts(columns.take(left_rows), columns.take(right_rows))

        # Jaccard(x, y) >= t if and only if the overlap is at least t / (1 + t) * (|x| + |y|).
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        is_linked = (
            overlaps * (numerator + denominator)
            >= (sizes[left_rows, None] + sizes[right_rows]) * numerator
        )
        is_linked &= left_rows[:, None] != right_rows
        n_links = np.zeros(len(tile), np.int64)
        n_links[left_rows] = np.einsum("lr,r", is_linked, copies[right_rows])
        n_links[right_rows] = np.einsum("lr,l", is_linked, copies[left_rows])

        labels = np.arange(len(tile))
        while True:
            previous_labels = labels.copy()
            for rows, other_rows, adjacency in (
                (left_rows, right_rows, is_linked),
                (right_rows, left_rows, is_linked.T),
            ):
                min_neighbour_labels = np.broadcast_to(
                    labels[other_rows], adjacency.shape
                ).min(axis=1, where=adjacency, initial=len(tile))
                labels[rows] = np.minimum(labels[rows], min_neighbour_labels)
            labels = labels[labels]
            if (labels == previous_labels).all():
                break
        nodes = tile["node"]
        return pa.table(
            {
                "digest": digests,
                "node": nodes,
                "joins": nodes.take(labels),
                "n_links": n_links,
            }
        ).filter(n_links > 0)


def overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the dense overlap matrix of two sparse binary matrices, given as lists of distinct columns per row."""
    (left_columns, left_rows), (right_columns, right_rows) = _sort_by_column(
        left
    ), _sort_by_column(right)
    left_starts = find_run_starts(left_columns)
    n_left = np.diff(left_starts, append=len(left_columns))
    right_starts = np.searchsorted(right_columns, left_columns[left_starts])
    n_right = (
        np.searchsorted(right_columns, left_columns[left_starts], side="right")
        - right_starts
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)

    # Frequent columns are multiplied as dense panels. The rest are scatter-added into the few cells they affect.
    is_dense = n_left * n_right * 256 > overlaps.size
    dense_columns = np.flatnonzero(is_dense)
    sparse_columns = np.flatnonzero(~is_dense & (n_right > 0))
    for offset in range(0, len(dense_columns), _PANEL_COLUMNS):
        panel_columns = dense_columns[offset : offset + _PANEL_COLUMNS]
        left_panel = _build_dense_panel(
            len(left), left_rows, left_starts[panel_columns], n_left[panel_columns]
        )
        right_panel = _build_dense_panel(
            len(right), right_rows, right_starts[panel_columns], n_right[panel_columns]
        )
        np.add(overlaps, left_panel @ right_panel.T, out=overlaps, casting="unsafe")
    for batch in np.split(
        sparse_columns,
        find_run_starts(
            np.cumsum((n_left * n_right)[sparse_columns]) // _PAIRS_PER_BATCH
        )[1:],
    ):
        n_matches = np.repeat(n_right[batch], n_left[batch])
        flat_indices = np.repeat(
            left_rows[concat_ranges(left_starts[batch], n_left[batch])] * len(right),
            n_matches,
        )
        flat_indices += right_rows[
            concat_ranges(np.repeat(right_starts[batch], n_left[batch]), n_matches)
        ]
        np.add.at(overlaps.reshape(-1), flat_indices, 1)
    return overlaps


def _sort_by_column(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    columns = rows.flatten().to_numpy()
    order = np.argsort(columns)
    return (
        columns[order],
        np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())[order],
    )


def _build_dense_panel(
    n_rows: int, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    panel = np.zeros((n_rows, len(starts)), np.float32)
    panel[
        rows[concat_ranges(starts, counts)], np.repeat(np.arange(len(starts)), counts)
    ] = 1
    return panel


def _pack_blocks(
    blocks: np.ndarray, values: np.ndarray, owners: np.ndarray
) -> pa.RecordBatch:
    """Pack each block's entries into a single row, which Spark shuffles much faster than one row per entry."""
    order = np.argsort(blocks, kind="stable")
    offsets = np.append(find_run_starts(blocks[order]), len(order))
    return pa.record_batch(
        {
            "block": blocks[order[offsets[:-1]]],
            "numbers": build_binary_array(values[order].astype(np.int32), offsets),
            "owners": build_binary_array(owners[order], offsets),
        }
    )


def _unpack_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        get_values_and_offsets(block["numbers"], np.int32)[0],
        get_values_and_offsets(block["owners"], np.int64)[0],
    )


def _find_column_owners(
    columns: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one index per distinct column, its sole owner (0 if shared), and the owners of all shared entries."""
    order = np.argsort(columns)
    starts = find_run_starts(columns[order])
    owners = owners[order]
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    is_shared = np.repeat(min_owner != max_owner, np.diff(starts, append=len(owners)))
    return (
        order[starts],
        np.where(min_owner == max_owner, min_owner, 0),
        owners[is_shared],
    )
