"""Whether a table's key is unique, and how that is put to the operator."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from barflow.functions.nested import map_lookup
from barflow.operators.bars import union_bars
from barflow.schemas import KEY_COLUMN

OK = "ok"
DUPLICATES = "duplicates"
ERROR = "error"

# The wording of the notice that operators get after a run.
NOTIFICATION_SUBJECT = "Resultado del proceso"
NOTIFICATION_MESSAGES = {
    OK: "Proceso exitoso. No hay duplicados.",
    DUPLICATES: "Error en el proceso. Se generaron duplicados.",
    ERROR: "Error en el proceso general. Revisar el DAG",
}


def count_rows_per_key(
    rows: DataFrame, key: str = KEY_COLUMN, even_buckets: bool = False
) -> DataFrame:
    """Return each `key` with its `count`.

    `even_buckets` says that no key swamps its bucket, so that a bucketed table is counted without shuffling keys.
    """
    # Grouping by the key's bytes hides any bucketing. A hot key is then counted in parts by the
    # tasks that read it, instead of by the one task that owns its bucket.
    grouped_by = col(key) if even_buckets else col(key).cast("string").cast("binary")
    return rows.groupBy(grouped_by.alias("key")).count()


def key_count_aggregates() -> list[Column]:
    """Aggregate `rows_per_key` to the exact `n_rows`, `n_keys` (not null) and `n_distinct`."""
    n_rows = col("count")
    return [
        coalesce(F.sum(n_rows), lit(0)).alias("n_rows"),
        coalesce(F.sum(when(col("key").isNotNull(), n_rows)), lit(0)).alias("n_keys"),
        count("key").alias("n_distinct"),
    ]


def count_keys(
    rows: DataFrame, key: str = KEY_COLUMN, even_buckets: bool = False
) -> DataFrame:
    """Return one row with the `key_totals`."""
    return count_rows_per_key(rows, key, even_buckets).agg(*key_count_aggregates())


def key_ratio() -> Column:
    """`n_keys` over `n_distinct`, rounded down, or null without keys."""
    return expr("n_keys div nullif(n_distinct, 0)")


def key_status() -> Column:
    """The verdict on `n_keys` and `n_distinct`. A table without keys is an error."""
    n_keys = col("n_keys")
    return (
        when(n_keys == 0, ERROR)
        .when(n_keys > col("n_distinct"), DUPLICATES)
        .otherwise(OK)
    )


def with_notification(verdicts: DataFrame) -> DataFrame:
    """Add the `subject` and `message` that go with each row's `status`."""
    return verdicts.withColumns(
        {
            "subject": lit(NOTIFICATION_SUBJECT),
            "message": map_lookup(col("status"), NOTIFICATION_MESSAGES),
        }
    )


def audit_key(rows: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """Return one row that says whether `key` is unique.

    `status` reports any duplicate. `ratio_status` is the lenient verdict on the whole-number ratio
    `unq`, which notices duplicates only once there are twice as many keys as distinct ones.
    """
    unq = key_ratio()
    verdict = count_keys(rows, key).select(
        "n_keys",
        "n_distinct",
        (col("n_keys") - col("n_distinct")).alias("n_duplicates"),
        unq.alias("unq"),
        key_status().alias("status"),
        when(unq.isNull(), ERROR)
        .when(unq == 1, OK)
        .otherwise(DUPLICATES)
        .alias("ratio_status"),
    )
    return with_notification(verdict)


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Audit the key of several tables, one row each, under their `table_name`."""
    return union_bars(
        audit_key(rows).select(lit(name).alias("table_name"), "*")
        for name, rows in tables.items()
    )
