"""Parsing of raw quote API responses into bars.

A response has `symbol`, `status` and `body`. Bodies are parsed by Spark's built-in JSON parser in the
tasks that read them, so parsing needs no shuffle or Python UDF.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    inline_outer,
    lit,
    map_from_entries,
    size,
    struct,
    to_json,
    transform_values,
    when,
)
from pyspark.sql.types import (
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from barflow.functions.nested import last_entries, let
from barflow.functions.redaction import redact_api_keys
from barflow.schemas import FIELD_COLUMNS, MONTHLY_SERIES

HTTP_OK = 200
ACCEPTED = "accepted"
FAILURE_REASONS = (
    "transport_error",
    "http_status",
    "malformed",
    "missing_series",
    "empty_series",
    "null_bar",
)

KNOWN_FIELDS_SCHEMA = StructType(
    [StructField(field, StringType()) for field in FIELD_COLUMNS]
)
DYNAMIC_FIELDS_SCHEMA = MapType(StringType(), StringType())

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_responses(
    responses: DataFrame,
    series_key: str = MONTHLY_SERIES,
    fields: DataType = KNOWN_FIELDS_SCHEMA,
) -> DataFrame:
    """Add a `reason` to every response and, if it is `accepted`, the `bars` of its series.

    `bars` is an array of (`key`, `value`): each distinct label under the body's top-level `series_key`,
    with the fields of its last entry. `fields` is `KNOWN_FIELDS_SCHEMA` or `DYNAMIC_FIELDS_SCHEMA`.
    Any error rejects the whole response, and `reason` is the first of these that applies:

    - `transport_error`: no response was received.
    - `http_status`: the status is not 200. Other 2xx codes fail too.
    - `malformed`: the body is not a JSON object, or the series or an entry is neither an object nor null.
    - `missing_series`, `empty_series`: the series is absent or null, or has no entries.
    - `null_bar`: an entry is null.
    """
    status, body = col("status"), col("body")
    document = col("_document")
    bars = col("_bars")
    is_corrupt = document[_CORRUPT_RECORD_COLUMN].isNotNull()
    # A blank body and the literal `null` parse without error, but are not JSON objects.
    is_not_object = ~coalesce(body.rlike(r"^\s*\{"), lit(False))
    reason = (
        when(status.isNull(), "transport_error")
        .when(status != HTTP_OK, "http_status")
        .when(bars.isNull() & (is_corrupt | is_not_object), "malformed")
        .when(bars.isNull(), "missing_series")
        .when(size(bars) == 0, "empty_series")
        .when(array_size(array_compact(bars["value"])) < size(bars), "null_bar")
        .otherwise(ACCEPTED)
    )
    series = when(
        is_corrupt, _parse_deduplicated_series(body, series_key, fields)
    ).otherwise(document[series_key])
    parse_result = struct("_reason", when(col("_reason") == ACCEPTED, bars))
    return (
        responses.withColumn(
            "_document",
            _parse_json_member(when(status == HTTP_OK, body), series_key, fields),
        )
        .withColumn("_bars", let(series, last_entries))
        .withColumn("_reason", reason)
        # The generator blocks predicate pushdown. A filter pushed into the steps above would parse every body again.
        .select(*responses.columns, inline(array(parse_result)).alias("reason", "bars"))
    )


def _parse_json_member(body: Column, series_key: str, entry_type: DataType) -> Column:
    schema = StructType(
        [
            StructField(series_key, MapType(StringType(), entry_type)),
            StructField(_CORRUPT_RECORD_COLUMN, StringType()),
        ]
    )
    return from_json(body, schema, _STRICT_JSON_OPTIONS)


def _parse_deduplicated_series(
    body: Column, series_key: str, fields: DataType
) -> Column:
    """Re-parse a corrupt body after deduplicating its labels, since a later entry may override the malformed one."""
    entries = let(
        _parse_json_member(body, series_key, VariantType()),
        lambda document: when(
            document[_CORRUPT_RECORD_COLUMN].isNull(),
            last_entries(document[series_key]),
        ),
    )
    return from_json(to_json(map_from_entries(entries)), MapType(StringType(), fields))


def is_accepted() -> Column:
    return col("reason") == ACCEPTED


def with_failure_details(parsed_df: DataFrame) -> DataFrame:
    """Prepare parsed responses for storage: keep the body only for failures, and redact API keys from errors."""
    return parsed_df.withColumns(
        {
            "body": when(~is_accepted(), col("body")),
            "error": redact_api_keys(col("error")),
        }
    )


def classify_responses(
    responses: DataFrame, series_key: str = MONTHLY_SERIES
) -> DataFrame:
    """Add each response's `reason` and, for accepted responses, the bar count and the first and last labels."""
    labels = col("bars.key")
    return parse_responses(responses, series_key).select(
        *responses.columns,
        "reason",
        array_size(labels).cast("bigint").alias("n_bars"),
        array_min(labels).alias("first_label"),
        array_max(labels).alias("last_label"),
    )


def explode_bars(
    parsed_df: DataFrame, keep: Sequence[str] = (), with_failures: bool = False
) -> DataFrame:
    """Explode parsed responses into one row per bar, with the `keep` columns first.

    The symbol comes from the request, never from the body. If `with_failures` is set, each rejected
    response yields one row with a null label.
    """
    explode_fn = inline_outer if with_failures else inline
    return parsed_df.select(
        *keep, "symbol", explode_fn("bars").alias("week_from", "fields")
    ).select(
        *keep,
        "week_from",
        "symbol",
        *(col("fields")[field].alias(name) for field, name in FIELD_COLUMNS.items()),
    )


def extract_bars(
    responses: DataFrame, series_key: str = MONTHLY_SERIES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the bars of all accepted responses. Duplicate responses for a symbol produce duplicate bars."""
    return explode_bars(parse_responses(responses, series_key), keep)


def deduplicate_responses(archive_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered responses by `request_id`."""
    return archive_df.dropDuplicates(["request_id"])


def flatten_any_series(responses: DataFrame, suffix: str = "Time Series") -> DataFrame:
    """Flatten every series in each HTTP 200 response into one row per label and field.

    A series is a top-level JSON member whose name ends in `suffix` and whose value is an object of
    objects. Neither the series names nor their fields need to be known in advance.
    """
    body = col("body")
    # Parsed as StringType, a JSON-encoded string is indistinguishable from a real series. Variants preserve the type, but
    # are slow and reject duplicate keys. Such strings contain escaped quotes, so only try variants on bodies with a backslash.
    variant_members = from_json(
        when(body.contains("\\"), body),
        MapType(StringType(), VariantType()),
        _STRICT_JSON_OPTIONS,
    )
    json_members = coalesce(
        transform_values(variant_members, lambda _, value: to_json(value)),
        from_json(body, DYNAMIC_FIELDS_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    series_df = (
        responses.filter(col("status") == HTTP_OK)
        .select(
            "request_id",
            "symbol",
            "status",
            inline(let(json_members, last_entries)).alias("series", "text"),
        )
        .filter(col("series").endswith(suffix))
        .withColumn("body", concat(lit('{"entries":'), "text", lit("}")))
    )
    return (
        parse_responses(series_df, "entries", DYNAMIC_FIELDS_SCHEMA)
        .select(
            "request_id", "series", "symbol", inline("bars").alias("label", "fields")
        )
        .select("*", inline(last_entries(col("fields"))).alias("field", "value"))
        .select("request_id", "series", "label", "field", "symbol", "value")
    )
