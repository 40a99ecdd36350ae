"""Jobs that compact, redact or export raw feed data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    length,
    lit,
    map_from_entries,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from barflow.cluster import checkpoint, new_scratch_path
from barflow.functions.nested import last_entries, map_lookup
from barflow.functions.redaction import count_api_keys, redact_api_keys
from barflow.operators.ordering import with_row_index
from barflow.operators.responses import (
    DYNAMIC_FIELDS_SCHEMA,
    HTTP_OK,
    deduplicate_responses,
    is_accepted,
    parse_responses,
)
from barflow.schemas import (
    BAR_VALUE_COLUMNS,
    BARS_SCHEMA,
    FIELD_COLUMNS,
    MONTHLY_SERIES,
)
from barflow.sources.tables import VersionedTable


def compact_archive(archive_df: DataFrame, target_table: VersionedTable) -> DataFrame:
    """Write a new archive of only those responses whose series differs from the symbol's previous one.

    Series are compared by labels and the five bar fields, not by their JSON text. Failed responses
    are dropped. `n_responses` counts a retained response and the unchanged ones that follow it.

    A hot symbol has too many responses for one window partition, so responses get a global row index and
    are self-joined on it. Only digests are sorted; response bodies are shuffled once, at the end.
    """
    digest = unhex(sha2(to_json(sort_array("bars")), 256)).alias("digest")
    accepted_df = (
        parse_responses(archive_df)
        .filter(is_accepted())
        .select("symbol", "snapshot_id", "request_id", digest)
    )
    indexed_df = with_row_index(
        accepted_df.distinct(), ["symbol", "snapshot_id", "request_id"]
    )

    previous_df = indexed_df.select(
        "symbol", "digest", (col("position") + 1).alias("position")
    )
    changed_df = indexed_df.join(
        previous_df, ["position", "symbol", "digest"], "left_anti"
    ).select("request_id", "position")
    retained_df = with_row_index(changed_df, ["position"], "kept_position")
    run_ends_df = retained_df.select(
        (col("kept_position") - 1).alias("kept_position"), col("position").alias("end")
    )
    # Each symbol's first response is retained, so even a symbol's last run of unchanged responses ends at
    # the next retained response.
    n_responses = coalesce("end", lit(indexed_df.count())) - col("position")
    run_lengths_df = retained_df.join(run_ends_df, "kept_position", "left").select(
        "request_id", n_responses.alias("n_responses")
    )
    return target_table.replace(
        deduplicate_responses(archive_df).join(run_lengths_df, "request_id")
    )


def redact_archive(archive_df: DataFrame, target_table: VersionedTable) -> DataFrame:
    """Copy the archive with API keys redacted from its errors. Return each failed request's redacted error."""
    error = col("error")
    redacted_df = target_table.replace(
        archive_df.withColumn("error", redact_api_keys(error))
    )
    failed_df = (
        redacted_df.filter(error.isNotNull())
        .select("request_id", "snapshot_id", "symbol", error)
        .distinct()
    )
    # Each API key is replaced in place by a mask, so the keys can still be counted after redaction.
    return failed_df.withColumn("n_secrets", count_api_keys(error))


def write_bars_with_inferred_columns(
    archive_df: DataFrame, output_path: str
) -> DataFrame:
    """Write all bars to a new `output_path` with one string column for each field the service ever sent.

    Return one row per `field` with its `column_name`, non-null and null counts, and maximum value length.
    The five known fields get their standard column names. Other fields keep their names, including case,
    so reading the table may require `spark.sql.caseSensitive`. Only a field whose name exactly matches one
    of the seven standard columns gets " (2)" appended, repeatedly until the name is unique.
    """
    spark = archive_df.sparkSession
    scratch_path = new_scratch_path(archive_df.sparkSession)
    entries_df = (
        parse_responses(deduplicate_responses(archive_df), fields=DYNAMIC_FIELDS_SCHEMA)
        .select("symbol", inline("bars").alias("week_from", "fields"))
        .withColumn("fields", map_from_entries(last_entries(col("fields"))))
    )
    entries_df.write.parquet(scratch_path)
    bars_df = spark.read.schema(entries_df.schema).parquet(scratch_path)
    profile_df = checkpoint(
        bars_df.select(explode("fields").alias("field", "value"))
        .groupBy("field")
        .agg(
            count("value").alias("n_filled"), F.max(length("value")).alias("max_length")
        )
    )
    # This collects only one name per output column.
    column_names = _build_column_name_map(
        {row.field for row in profile_df.select("field").collect()}
    )

    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    columns = (col("fields")[field].alias(name) for field, name in column_names.items())
    case_sensitive_spark.read.schema(entries_df.schema).parquet(scratch_path).select(
        "week_from", "symbol", *columns
    ).write.parquet(output_path)

    field = col("field")
    return profile_df.select(
        field,
        coalesce(
            map_lookup(
                field, {old: new for old, new in column_names.items() if old != new}
            ),
            field,
        ).alias("column_name"),
        "n_filled",
        (bars_df.count() - col("n_filled")).alias("n_null"),
        "max_length",
    )


def _build_column_name_map(fields: set[str]) -> dict[str, str]:
    column_names = {
        field: name for field, name in FIELD_COLUMNS.items() if field in fields
    }
    for field in sorted(fields - set(column_names)):
        column_names[field] = field
        while field in BARS_SCHEMA.names and column_names[field] in fields:
            column_names[field] += " (2)"
    return column_names


def build_series_documents(flat_bars_df: DataFrame) -> DataFrame:
    """Build one JSON document per symbol from the latest version of each bar, in the service's response format.

    Labels are sorted newest first and null fields are omitted. Bars are deduplicated by label before
    being collected per symbol, so no task holds more data than the documents it writes.
    """
    latest_df = flat_bars_df.groupBy("symbol", "week_from").agg(
        F.max(struct("snapshot_id", "request_id", *BAR_VALUE_COLUMNS)).alias("bar")
    )
    fields = struct(
        *(col("bar")[name].alias(field) for field, name in FIELD_COLUMNS.items())
    )
    series = map_from_entries(
        sort_array(collect_list(struct("week_from", fields)), asc=False)
    )
    body = to_json(struct(series.alias(MONTHLY_SERIES)), {"ignoreNullFields": "true"})
    return latest_df.groupBy("symbol").agg(
        count("*").alias("n_bars"), body.alias("body")
    )


def export_series_documents(flat_bars_df: DataFrame, output_path: str) -> DataFrame:
    """Write the output of `build_series_documents` to a new `output_path` and read it back.

    The documents are written as responses, so a daily load can read them.
    """
    response_columns = {
        "request_id": xxhash64("symbol"),
        "status": lit(HTTP_OK),
        "error": lit(None).cast("string"),
    }
    documents_df = build_series_documents(flat_bars_df).withColumns(response_columns)
    documents_df.write.parquet(output_path)
    return flat_bars_df.sparkSession.read.schema(documents_df.schema).parquet(
        output_path
    )
