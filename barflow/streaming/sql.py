"""DuckDB reference queries over the datasets. Tests compare each streaming job's final table against them."""

from barflow.functions.sql import to_finite
from barflow.operators.sql import (
    DEDUPLICATED_ARCHIVE,
    validate_stage_sql,
    parse_responses_sql,
    staged,
    upsert_sql,
)
from barflow.plans.sql import STAGE_COLUMNS

REFRESH_HISTORY_STREAM = f"""
    WITH {parse_responses_sql(DEDUPLICATED_ARCHIVE)},
    whole_runs AS (SELECT * FROM {validate_stage_sql(staged("bars"))} QUALIFY bool_and(valid) OVER (PARTITION BY snapshot_id)),
    newest AS (SELECT * FROM whole_runs QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY pk))
    SELECT * FROM {upsert_sql("newest")}"""

STREAM_STAGE_BARS = f"""
    WITH {parse_responses_sql(DEDUPLICATED_ARCHIVE)}
    SELECT request_id, snapshot_id, {STAGE_COLUMNS} FROM {staged("bars")}"""

STREAM_FETCH_HEALTH = f"""
    WITH {parse_responses_sql(DEDUPLICATED_ARCHIVE)},
    windows AS (
        SELECT status, reason, time_bucket(INTERVAL 15 MINUTE,
            fetched_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM outcomes)
    SELECT window_start, count(*) AS n_requests, count(*) FILTER (status IS NULL) AS n_transport,
        count(*) FILTER (status <> 200) AS n_http,
            count(*) FILTER (status = 200 AND reason <> 'accepted') AS n_bad_body,
        (n_transport + n_http + n_bad_body) / n_requests AS failure_share
    FROM windows GROUP BY window_start"""

STREAM_UPSERT_BARS = """
    SELECT symbol, week_from, open, high, low, close, volume, symbol || week_from AS pk, snapshot_id, request_id
    FROM fetched_bars WHERE (open || high || low || close || volume) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, week_from ORDER BY snapshot_id DESC, request_id DESC) = 1"""

STREAM_RESTATEMENT_ALERTS = f"""
    WITH closes AS (
        SELECT symbol, week_from, snapshot_id, {to_finite("close")} AS price FROM fetched_bars WHERE price IS NOT NULL),
    so_far AS (
        SELECT *, min(price) OVER runs < max(price) OVER runs AS restated
        FROM closes WINDOW runs AS (PARTITION BY symbol, week_from ORDER BY snapshot_id))
    SELECT symbol, week_from, count(DISTINCT price) AS n_closes, min(price) AS min_close, max(price) AS max_close,
        min(snapshot_id) AS first_snapshot, min(snapshot_id) FILTER (restated) AS alert_snapshot
    FROM so_far GROUP BY symbol, week_from HAVING bool_or(restated)"""

STREAM_DUPLICATE_AUDIT = """
    WITH copies AS (SELECT *, count(*) AS n FROM fetched_bars GROUP BY ALL)
    SELECT snapshot_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n - 1) AS BIGINT) AS n_redelivered,
        count(*) AS n_keys, count(DISTINCT symbol || week_from) AS n_distinct, n_keys // n_distinct AS unq,
        CASE WHEN n_keys > n_distinct THEN 'duplicates' ELSE 'ok' END AS status
    FROM copies GROUP BY snapshot_id"""
