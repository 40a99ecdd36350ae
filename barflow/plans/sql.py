"""DuckDB reference queries that compute each job's expected output from the datasets, for comparison in tests."""

from barflow.functions.sql import label_date, to_finite, to_volume
from barflow.operators.sql import (
    DEDUPLICATED_ARCHIVE,
    HISTORY_COLUMNS,
    validate_stage_sql,
    parse_responses_sql,
    staged,
    upsert_sql,
)
from barflow.plans.lineage import NO_RUN

STAGE_COLUMNS = "week_from, symbol, open, high, low, close, volume, avg, pk"

_DAILY_LOAD_CTES = f"""
    {parse_responses_sql("responses")},
    stage AS MATERIALIZED {validate_stage_sql(staged("bars"))},
    loaded AS (SELECT * FROM stage WHERE NOT EXISTS (FROM stage WHERE NOT valid)),
    history AS {upsert_sql("loaded")}"""

_VALID_STAGE_CTES = f"stage AS MATERIALIZED {validate_stage_sql('staged_bars')}, valid_rows AS (SELECT * FROM stage WHERE valid)"

DELIVERED_BARS_CTE = f"delivered AS MATERIALIZED {validate_stage_sql(staged('(SELECT DISTINCT * FROM fetched_bars)'))}"

DAILY_PRICE_LOAD = f"WITH {_DAILY_LOAD_CTES} SELECT * FROM history"

DAILY_RUN_REPORT = f"""
    WITH {_DAILY_LOAD_CTES}
    SELECT (SELECT count(*) FROM outcomes) AS n_requests,
        (SELECT count(*) FROM outcomes WHERE reason <> 'accepted') AS n_failed,
        (SELECT count(*) FROM stage) AS n_staged,
        (SELECT count(*) FROM price_history SEMI JOIN loaded USING (pk)) AS n_deleted,
        count(pk) AS n_keys, count(DISTINCT pk) AS n_distinct,
        CASE WHEN NOT EXISTS (FROM loaded) THEN 'error' WHEN count(pk) > count(DISTINCT pk) THEN 'duplicates'
            ELSE 'ok' END AS status
    FROM history"""

STAGE_MONTHLY_BARS = f"WITH {parse_responses_sql('responses')} SELECT {STAGE_COLUMNS} FROM {staged('bars')}"

TRANSFORM_FLAT_BARS = f"SELECT {STAGE_COLUMNS} FROM {staged('fetched_bars')}"

CLASSIFY_RESPONSES = f"""
    WITH {parse_responses_sql("responses")},
    labels AS (
        SELECT n, count(*) AS n_bars, min(week_from) AS first_label, max(week_from) AS last_label FROM bars GROUP BY n)
    SELECT request_id, symbol, status, reason, n_bars, first_label, last_label
    FROM outcomes LEFT JOIN labels USING (n)"""

PUBLISH_STAGE = f"""
    WITH {_VALID_STAGE_CTES}, loaded AS (SELECT * FROM stage WHERE NOT EXISTS (FROM stage WHERE NOT valid))
    SELECT CASE WHEN EXISTS (FROM stage WHERE NOT valid) THEN 'refused' ELSE 'loaded' END AS status,
        (SELECT count(*) FROM stage) AS n_staged,
        (SELECT count(*) FROM stage WHERE NOT valid) AS n_invalid,
        (SELECT count(*) FROM price_history SEMI JOIN loaded USING (pk)) AS n_deleted,
        (SELECT count(*) FROM loaded) AS n_inserted,
        (SELECT count(*) FROM {upsert_sql("loaded")}) AS n_rows"""

UPSERT_WITH_QUARANTINE = (
    f"WITH {_VALID_STAGE_CTES} SELECT * FROM {upsert_sql('valid_rows')}"
)

UPSERT_BY_MONTH = f"""
    WITH {_VALID_STAGE_CTES}
    SELECT {HISTORY_COLUMNS} FROM price_history AS h WHERE NOT EXISTS (
        FROM valid_rows AS s WHERE s.symbol = h.symbol AND (s.week_from = h.week_from
            OR date_trunc('month', {label_date("s.week_from")}) = date_trunc('month', {label_date("h.week_from")})))
    UNION ALL SELECT {HISTORY_COLUMNS} FROM valid_rows"""

APPEND_STAGE = f"""
    WITH {_VALID_STAGE_CTES}
    SELECT {HISTORY_COLUMNS} FROM price_history UNION ALL SELECT {HISTORY_COLUMNS} FROM valid_rows"""

CREATE_KEYED_HISTORY = (
    f"WITH {_VALID_STAGE_CTES} SELECT {HISTORY_COLUMNS} FROM valid_rows"
)

DELETE_STAGED_KEYS = (
    f"SELECT {HISTORY_COLUMNS} FROM price_history ANTI JOIN staged_bars USING (pk)"
)

BACKFILL_HISTORY = f"""
    WITH {DELIVERED_BARS_CTE},
    newest AS (SELECT * FROM delivered WHERE valid QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY pk))
    SELECT * FROM {upsert_sql("newest")}"""

_LANDED_BAR_COLUMNS = (
    "snapshot_id, request_id, week_from, symbol, open, high, low, close, volume"
)

REFRESH_FROM_BOTH_FEEDS = f"""
    WITH {parse_responses_sql(DEDUPLICATED_ARCHIVE)},
    landed AS (SELECT {_LANDED_BAR_COLUMNS} FROM bars UNION SELECT {_LANDED_BAR_COLUMNS} FROM fetched_bars),
    delivered AS MATERIALIZED {validate_stage_sql(staged("landed"))},
    newest AS (SELECT * FROM delivered WHERE valid QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY pk))
    SELECT * FROM {upsert_sql("newest")}"""

ACCOUNT_FOR_LANDED_BARS = f"""
    WITH {DELIVERED_BARS_CTE}, {_VALID_STAGE_CTES},
    dated AS (
        SELECT *, coalesce(landed_at::DATE > (SELECT max(started_at)::DATE FROM load_runs), false) AS late
        FROM delivered),
    fates AS (
        SELECT snapshot_id, symbol, CASE
            WHEN late THEN 'waiting'
            WHEN NOT valid THEN 'quarantined'
            WHEN pk IN (SELECT pk FROM valid_rows) THEN 'overridden'
            WHEN snapshot_id < max(snapshot_id) FILTER (valid AND NOT late) OVER (PARTITION BY pk) THEN 'superseded'
            ELSE 'held' END AS fate
        FROM dated)
    SELECT snapshot_id, symbol, count(*) AS n_landed,
        count(*) FILTER (fate = 'waiting') AS n_waiting, count(*) FILTER (fate = 'quarantined') AS n_quarantined,
        count(*) FILTER (fate = 'overridden') AS n_overridden, count(*) FILTER (fate = 'superseded') AS n_superseded,
        count(*) FILTER (fate = 'held') AS n_held, CAST(0 AS BIGINT) AS n_missing
    FROM fates GROUP BY snapshot_id, symbol"""

SUMMARISE_KEY_CLAIMS = f"""
    WITH {DELIVERED_BARS_CTE}, {_VALID_STAGE_CTES},
    runs AS (SELECT pk, max(snapshot_id) AS run FROM delivered WHERE valid GROUP BY pk),
    direct AS (
        SELECT DISTINCT pk, 'stage' AS stage_load,
            (SELECT CAST(coalesce(max(snapshot_id), {NO_RUN}) AS BIGINT) FROM fetched_bars) AS stage_rank
        FROM valid_rows WHERE pk IS NOT NULL)
    SELECT pk, run, stage_rank, stage_load FROM runs FULL JOIN direct USING (pk)"""

STORE_RUN_DELTAS = f"""
    WITH {DELIVERED_BARS_CTE},
    versions AS MATERIALIZED (
        SELECT snapshot_id, {HISTORY_COLUMNS} FROM delivered WHERE valid
        UNION ALL SELECT NULL, {HISTORY_COLUMNS} FROM price_history),
    holders AS (
        SELECT *, lead(snapshot_id) OVER (PARTITION BY pk ORDER BY snapshot_id NULLS FIRST) AS until
        FROM (SELECT DISTINCT pk, snapshot_id FROM versions)),
    entries AS (
        SELECT *, 1 AS delta FROM versions
        UNION ALL SELECT v.* REPLACE (until AS snapshot_id), -1
        FROM versions AS v JOIN holders AS h ON v.pk = h.pk AND v.snapshot_id IS NOT DISTINCT FROM h.snapshot_id)
    SELECT snapshot_id, {HISTORY_COLUMNS}, CAST(sum(delta) AS BIGINT) AS delta
    FROM entries WHERE snapshot_id IS NOT NULL GROUP BY ALL HAVING sum(delta) <> 0"""

CATCH_UP_LATE_RUNS = f"""
    WITH {DELIVERED_BARS_CTE},
    bars AS MATERIALIZED (SELECT pk, snapshot_id, valid, CAST(landed_at AS DATE) AS landed FROM delivered),
    days AS MATERIALIZED (
        SELECT landed AS day, lag(landed) OVER (ORDER BY landed) AS day_before,
            max(max(snapshot_id)) OVER (ORDER BY landed ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
        FROM bars GROUP BY landed),
    held AS MATERIALIZED (
        SELECT day, pk, landed FROM days JOIN bars ON valid AND landed <= day
        QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY day, pk)),
    histories AS MATERIALIZED (
        SELECT day, count(*) AS n_rows, count(DISTINCT pk) AS n_distinct, count(*) FILTER (landed = day) AS n_applied
        FROM (FROM held UNION ALL SELECT day, pk, NULL FROM (FROM days, price_history) ANTI JOIN held USING (day, pk))
        GROUP BY day)
    SELECT d.day AS landing_date, count(*) AS n_landed, count(*) FILTER (snapshot_id < newest) AS n_late,
        count(*) FILTER (NOT valid) AS n_rejected, h.n_applied,
        coalesce(b.n_rows, (SELECT count(*) FROM price_history)) + h.n_applied - h.n_rows AS n_deleted,
        h.n_rows, h.n_distinct
    FROM days AS d JOIN bars ON landed = d.day JOIN histories AS h ON h.day = d.day
        LEFT JOIN histories AS b ON b.day = d.day_before
    GROUP BY d.day, h.n_applied, h.n_rows, h.n_distinct, b.n_rows"""

DEDUPLICATE_HISTORY = """
    SELECT week_from, open, high, low, close, volume, symbol, avg, symbol || week_from AS pk,
        count(*) OVER (PARTITION BY symbol, week_from) AS n_rows
    FROM price_history
    QUALIFY row_number() OVER (
        PARTITION BY symbol, week_from ORDER BY close DESC, open DESC, high DESC, low DESC, volume DESC,
            avg DESC) = 1"""

DROP_STALE_MONTH_LABELS = f"""
    WITH dated AS (
        SELECT symbol, week_from, max(week_from) OVER (PARTITION BY symbol, date_trunc('month', day)) AS final_label
        FROM (SELECT *, {label_date("week_from")} AS day FROM price_history) WHERE day IS NOT NULL)
    SELECT symbol, week_from, final_label, count(*) AS n_rows FROM dated WHERE week_from < final_label GROUP BY ALL"""

PURGE_UNLISTED_SYMBOLS = """
    SELECT symbol, count(*) AS n_rows, min(week_from) AS first_label, max(week_from) AS last_label
    FROM price_history ANTI JOIN watchlist USING (symbol) GROUP BY symbol"""

MIGRATE_TYPED_HISTORY = f"""
    SELECT symbol, bar_date, CAST(year(bar_date) AS INTEGER) AS bar_year, open, high, low, close, volume, avg, pk
    FROM (SELECT * REPLACE ({to_finite("high")} AS high, {to_finite("low")} AS low, {to_volume("volume")} AS volume),
            {label_date("week_from")} AS bar_date FROM price_history)
    WHERE bar_date IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL"""

INFER_BAR_COLUMNS = f"""
    WITH {parse_responses_sql(DEDUPLICATED_ARCHIVE)},
    cells AS (
        SELECT f.key AS field, f.value ->> '$' AS text FROM entries, json_each(fields) AS f
        QUALIFY row_number() OVER (PARTITION BY n, week_from, f.key ORDER BY f.id DESC) = 1)
    SELECT field,
        CASE WHEN field IN ('1. open', '2. high', '3. low', '4. close', '5. volume') THEN field[4:]
            WHEN field NOT IN ('week_from', 'symbol', 'open', 'high', 'low', 'close', 'volume') THEN field
            ELSE (SELECT min(name) FROM (SELECT c.field || repeat(' (2)', n) AS name FROM range(1, 20) AS t(n))
                WHERE name NOT IN (SELECT field FROM cells)) END AS column_name,
        count(text) AS n_filled, (SELECT count(*) FROM bars) - count(text) AS n_null,
        CAST(max(length(text)) AS INTEGER) AS max_length
    FROM cells AS c GROUP BY field"""

EXPORT_SERIES_DOCUMENTS = """
    WITH newest AS (
        SELECT * FROM fetched_bars
        QUALIFY row_number() OVER (PARTITION BY symbol, week_from ORDER BY snapshot_id DESC, request_id DESC) = 1),
    entries AS (
        SELECT symbol, week_from, concat_ws(',',
            '"1. open":' || to_json(open), '"2. high":' || to_json(high), '"3. low":' || to_json(low),
            '"4. close":' || to_json(close), '"5. volume":' || to_json(volume)) AS fields
        FROM newest)
    SELECT symbol, count(*) AS n_bars, '{"Monthly Time Series":{'
        || string_agg(to_json(week_from) || ':{' || fields || '}', ',' ORDER BY week_from DESC) || '}}' AS body
    FROM entries GROUP BY symbol"""

COMPACT_RESPONSE_ARCHIVE = f"""
    WITH {parse_responses_sql(DEDUPLICATED_ARCHIVE)},
    contents AS (
        SELECT request_id, symbol, snapshot_id,
            CAST(to_json(list([week_from, open, high, low, close, volume] ORDER BY week_from)) AS VARCHAR) AS content
        FROM bars GROUP BY request_id, symbol, snapshot_id),
    compared AS (
        SELECT *, content IS DISTINCT FROM lag(content)
            OVER (PARTITION BY symbol ORDER BY snapshot_id, request_id) AS kept
        FROM contents),
    stretches AS (
        SELECT *, count_if(kept) OVER (PARTITION BY symbol ORDER BY snapshot_id, request_id) AS stretch FROM compared)
    SELECT request_id, symbol, snapshot_id, count(*) OVER (PARTITION BY symbol, stretch) AS n_responses
    FROM stretches QUALIFY kept"""

REDACT_REQUEST_ERRORS = r"""
    SELECT DISTINCT request_id, snapshot_id, symbol,
        regexp_replace(error, '([aA][pP][iI][kK][eE][yY]=)[^&''")[:space:]]+', '\1***', 'g') AS error,
        CAST(len(regexp_extract_all(error, '[aA][pP][iI][kK][eE][yY]=[^&''")[:space:]]+')) AS INTEGER) AS n_secrets
    FROM response_archive WHERE error IS NOT NULL"""

_VALID_STAGE_CTES = f"stage AS MATERIALIZED (SELECT {HISTORY_COLUMNS} FROM {validate_stage_sql('staged_bars')} WHERE valid)"

RECORD_LOAD_ACTIONS = f"""
    WITH {_VALID_STAGE_CTES},
    variants AS (
        SELECT pk, count(*) FILTER (staged) AS n_staged, count(*) FILTER (NOT staged) AS n_stored
        FROM (SELECT *, true AS staged FROM stage UNION ALL SELECT *, false FROM price_history WHERE pk IS NOT NULL)
        GROUP BY {HISTORY_COLUMNS})
    SELECT pk, CASE
            WHEN sum(n_stored) = 0 THEN 'added'
            WHEN count(*) = 1 AND sum(n_stored) = sum(n_staged) THEN 'unchanged'
            ELSE 'replaced' END AS action,
        CAST(sum(n_staged) AS BIGINT) AS n_rows
    FROM variants GROUP BY pk HAVING sum(n_staged) > 0"""

JOURNAL_REPEATED_LOADS = f"""
    WITH {_VALID_STAGE_CTES}, kept AS (FROM price_history ANTI JOIN staged_bars USING (pk))
    SELECT 'delete' AS load_id, (SELECT count(*) FROM price_history) - count(*) AS n_deleted, 0 AS n_inserted,
        count(*) AS n_rows, count(pk) AS n_keys, count(DISTINCT pk) AS n_distinct
    FROM kept
    UNION ALL
    SELECT 'append', 0, (SELECT count(*) FROM stage), count(*), count(pk), count(DISTINCT pk)
    FROM (FROM kept UNION ALL FROM stage)"""

UNDO_DAILY_LOAD = UPSERT_WITH_QUARANTINE


def _is_plausible_bar_sql(
    label: str, open_price: str, high: str, low: str, close_price: str, volume: str
) -> str:
    return f"""coalesce(
        {label_date(label)} IS NOT NULL AND {to_volume(volume)} IS NOT NULL AND {low} > 0
        AND {open_price} BETWEEN {low} AND {high} AND {close_price} BETWEEN {low} AND {high}, false)"""


REPAIR_FAULTY_BARS = rf"""
    WITH numbers AS (SELECT *, {to_finite("high")} AS h, {to_finite("low")} AS l FROM price_history),
    signed AS (
        SELECT *, CASE WHEN open < 0 AND h < 0 AND l < 0 AND close < 0 THEN -1 ELSE 1 END AS sign
        FROM numbers WHERE NOT {_is_plausible_bar_sql("week_from", "open", "h", "l", "close", "volume")}),
    fixed AS (
        SELECT symbol, week_from,
            regexp_replace(split_part(week_from, ' ', 1), '^(\d\d)/(\d\d)/(\d{{4}})$', '\3-\1-\2') AS label,
            sign * open AS o,
            CASE WHEN sign * h < sign * l THEN sign * l ELSE sign * h END AS top,
            CASE WHEN sign * h < sign * l THEN sign * h ELSE sign * l END AS bottom,
            CASE WHEN sign * close > top THEN sign * close / 100 ELSE sign * close END AS c,
            regexp_replace(replace(volume, ',', ''), '^0+(\d)', '\1') AS v
        FROM signed),
    judged AS (SELECT *, {_is_plausible_bar_sql("label", "o", "top", "bottom", "c", "v")} AS ok FROM fixed)
    SELECT symbol, week_from, if(ok, 'repaired', 'quarantined') AS outcome, if(ok, label, NULL) AS new_label,
        if(ok, o, NULL) AS open, if(ok, top, NULL) AS high, if(ok, bottom, NULL) AS low, if(ok, c, NULL) AS close,
        if(ok, {to_volume("v")}, NULL) AS volume
    FROM judged"""
