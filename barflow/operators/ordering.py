"""Exact global row numbering, without shuffling any group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from barflow.cluster import checkpoint
from barflow.functions.nested import array_literal

# `monotonically_increasing_id` stores the row number within a partition in these low bits and the partition ID above them.
_ROW_BITS = 33


def with_row_index(
    rows: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a zero-based row index, ascending by the `order_by` columns, which together must be unique.

    Rows are range-partitioned evenly, so a large group simply spans several partitions. Only the
    partition sizes are collected to the driver, to compute each partition's starting offset.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    local_index = col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed_df.withColumn(
        output_col, array_literal(offsets, "bigint")[partition_id] + local_index
    )
