"""Schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# JSON keys used by the quote service for the monthly series and the five bar fields.
MONTHLY_SERIES = "Monthly Time Series"
FIELD_COLUMNS = {
    "1. open": "open",
    "2. high": "high",
    "3. low": "low",
    "4. close": "close",
    "5. volume": "volume",
}

BAR_VALUE_COLUMNS = tuple(FIELD_COLUMNS.values())
KEY_COLUMN = "pk"

MIDPOINT_TYPE = DecimalType(18, 4)
MAX_TEXT_LENGTH = 256

_TEXT = StringType()
_PRICE = DoubleType()
_TIME = TimestampNTZType()
_ID_TYPE = _COUNT = LongType()


def _columns(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


# `week_from` is the bar's period label. Despite its name, it is usually the last weekday of a month.
_BAR_FIELDS = _columns(
    week_from=_TEXT, symbol=_TEXT, **dict.fromkeys(BAR_VALUE_COLUMNS, _TEXT)
)
_RESPONSE_FIELDS = _columns(symbol=_TEXT, status=IntegerType(), body=_TEXT, error=_TEXT)
_DELIVERY_FIELDS = _columns(
    request_id=_ID_TYPE, snapshot_id=_ID_TYPE, fetched_at=_TIME, landed_at=_TIME
)

BARS_SCHEMA = StructType(_BAR_FIELDS)
STAGE_SCHEMA = StructType(_BAR_FIELDS + _columns(avg=MIDPOINT_TYPE, pk=_TEXT))
HISTORY_SCHEMA = StructType(
    _columns(
        week_from=_TEXT,
        open=_PRICE,
        high=_TEXT,
        low=_TEXT,
        close=_PRICE,
        volume=_TEXT,
        symbol=_TEXT,
        avg=_PRICE,
        pk=_TEXT,
    )
)
WATCHLIST_SCHEMA = StructType(
    _columns(entry_id=_ID_TYPE, list_id=_ID_TYPE, symbol=_TEXT)
)
LOAD_RUNS_SCHEMA = StructType(
    _columns(snapshot_id=_ID_TYPE, process_date=_TEXT, run_type=_TEXT, started_at=_TIME)
)
RESPONSES_SCHEMA = StructType(_columns(request_id=_ID_TYPE) + _RESPONSE_FIELDS)
ATTEMPTS_SCHEMA = StructType(
    _columns(entry_id=_ID_TYPE, attempt=IntegerType())
    + _RESPONSE_FIELDS
    + _columns(wave=IntegerType(), outcome=_TEXT)
)
QUOTA_RESERVATIONS_SCHEMA = StructType(
    _columns(day=DateType(), fetch_id=_TEXT, wave=IntegerType(), n_requests=_COUNT)
)
RESPONSE_ARCHIVE_SCHEMA = StructType(_DELIVERY_FIELDS + _RESPONSE_FIELDS)
FETCHED_BARS_SCHEMA = StructType(_DELIVERY_FIELDS + _BAR_FIELDS)
LOADS_SCHEMA = StructType(
    _columns(
        load_id=_TEXT,
        **dict.fromkeys(
            ("n_deleted", "n_inserted", "n_rows", "n_keys", "n_distinct"), _COUNT
        )
    )
)
LOADED_RUNS_SCHEMA = StructType(
    _columns(snapshot_id=_ID_TYPE, status=_TEXT, verdict=_TEXT)
    + _columns(
        **dict.fromkeys(("n_rejected", "n_deleted", "n_inserted", "n_rows"), _COUNT)
    )
)
REFRESHES_SCHEMA = StructType(
    _columns(landing_date=DateType())
    + _columns(
        **dict.fromkeys(
            ("n_landed", "n_late", "n_rejected", "n_applied", "n_deleted"), _COUNT
        )
    )
    + _columns(n_rows=_COUNT, n_distinct=_COUNT)
)
WRITES_SCHEMA = StructType(HISTORY_SCHEMA.fields + _columns(tombstone=BooleanType()))
JOURNAL_SCHEMA = StructType(
    HISTORY_SCHEMA.fields
    + _columns(
        step=_ID_TYPE,
        delta=_COUNT,
        **dict.fromkeys(("source", "load_id", "action", "file", "record"), _TEXT)
    )
)
JOURNAL_SECTIONS = ("records", "keys", "keyless", "files", "deltas")

DATASET_SCHEMAS = {
    "load_runs": LOAD_RUNS_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "response_archive": RESPONSE_ARCHIVE_SCHEMA,
    "fetched_bars": FETCHED_BARS_SCHEMA,
    "staged_bars": STAGE_SCHEMA,
    "price_history": HISTORY_SCHEMA,
}
