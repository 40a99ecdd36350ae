"""What each report returns, stated in DuckDB's SQL over the datasets. The tests compare the two."""

from barflow.functions.sql import label_date, midpoint, to_double, to_finite, to_volume
from barflow.operators.sql import DEDUPLICATED_ARCHIVE, parse_responses_sql

_BARS_PER_RUN_CTE = """
    per_run AS (
        SELECT symbol, week_from, snapshot_id, open, high, low, close, volume FROM fetched_bars
        QUALIFY row_number() OVER (PARTITION BY symbol, week_from, snapshot_id ORDER BY request_id DESC) = 1),
    compared AS (
        SELECT *, lag(snapshot_id) OVER runs IS NULL AS is_new,
            [open, high, low, close, volume] IS DISTINCT FROM lag([open, high, low, close, volume]) OVER runs AS differs
        FROM per_run WINDOW runs AS (PARTITION BY symbol, week_from ORDER BY snapshot_id))"""

DUPLICATE_KEY_REPORT = """
    SELECT pk, count(*) AS n_rows,
        count(DISTINCT (week_from, open, high, low, close, volume, symbol, avg)) AS n_variants,
        CASE WHEN count(DISTINCT (symbol, week_from)) > 1 THEN 'collision' WHEN n_variants > 1 THEN 'conflict'
            ELSE 'copies' END AS kind,
        min(close) AS min_close, max(close) AS max_close
    FROM price_history WHERE pk IS NOT NULL GROUP BY pk HAVING count(*) > 1"""

MISSING_MONTHS = f"""
    WITH months AS (
        SELECT DISTINCT symbol, CAST(date_trunc('month', {label_date("week_from")}) AS DATE) AS month
        FROM price_history),
    steps AS (
        SELECT *, lag(month) OVER (PARTITION BY symbol ORDER BY month) AS previous FROM months WHERE month IS NOT NULL)
    SELECT symbol, CAST(previous + INTERVAL 1 MONTH AS DATE) AS first_missing,
        CAST(month - INTERVAL 1 MONTH AS DATE) AS last_missing,
        CAST(date_diff('month', previous, month) - 1 AS INTEGER) AS n_months
    FROM steps WHERE n_months > 0"""

IMPLAUSIBLE_BARS = f"""
    WITH numbers AS (SELECT * REPLACE ({to_finite("high")} AS high, {to_finite("low")} AS low) FROM price_history),
    priced AS (
        SELECT *, coalesce(isfinite(open) AND isfinite(close) AND isfinite(high) AND isfinite(low), false) AS ok
        FROM numbers),
    broken AS (
        SELECT symbol, week_from, unnest([
            CASE WHEN {label_date("week_from")} IS NULL THEN 'bad_label' END,
            CASE WHEN NOT ok THEN 'bad_price' END,
            CASE WHEN {to_volume("volume")} IS NULL THEN 'bad_volume' END,
            CASE WHEN ok AND (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) THEN 'not_positive' END,
            CASE WHEN ok AND high < low THEN 'high_below_low' END,
            CASE WHEN ok AND high >= low AND (open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high)
                THEN 'outside_range' END]) AS rule
        FROM priced)
    SELECT symbol, week_from, rule, count(*) AS n_rows FROM broken WHERE rule IS NOT NULL GROUP BY ALL"""

DERIVED_COLUMN_MISMATCHES = f"""
    SELECT symbol, week_from, pk, symbol || week_from AS expected_pk,
        avg, CAST(CAST({midpoint("open", "close")} AS VARCHAR) AS DOUBLE) AS expected_avg,
        pk IS DISTINCT FROM expected_pk AS pk_wrong, avg IS DISTINCT FROM expected_avg AS avg_wrong
    FROM price_history WHERE pk_wrong OR avg_wrong"""

RECONCILE_HISTORY_WITH_SOURCE = f"""
    WITH {parse_responses_sql("responses")},
    sent AS (SELECT DISTINCT symbol, week_from, true AS is_sent FROM bars),
    kept AS (SELECT DISTINCT symbol, week_from, true AS is_kept FROM price_history SEMI JOIN sent USING (symbol))
    SELECT symbol, count(*) FILTER (is_sent AND is_kept) AS n_shared,
        count(*) FILTER (is_kept IS NULL) AS n_missing, count(*) FILTER (is_sent IS NULL) AS n_orphaned,
        min(week_from) FILTER (is_kept IS NULL) AS first_missing,
            min(week_from) FILTER (is_sent IS NULL) AS first_orphaned
    FROM sent FULL JOIN kept USING (symbol, week_from) GROUP BY symbol"""

RESTATED_BARS = f"""
    WITH {parse_responses_sql("responses")},
    sent AS (
        SELECT * REPLACE ({to_double("open")} AS open, {to_double("close")} AS close) FROM bars
        QUALIFY row_number() OVER (PARTITION BY symbol, week_from ORDER BY request_id DESC) = 1),
    compared AS (
        SELECT symbol, week_from, h.close AS stored_close, s.close AS sent_close, list_where(
            ['open', 'high', 'low', 'close', 'volume'],
            [s.open IS DISTINCT FROM h.open, s.high IS DISTINCT FROM h.high, s.low IS DISTINCT FROM h.low,
                s.close IS DISTINCT FROM h.close, s.volume IS DISTINCT FROM h.volume]) AS changed
        FROM sent AS s JOIN price_history AS h USING (symbol, week_from))
    SELECT symbol, week_from, array_to_string(changed, ',') AS changed_fields, stored_close, sent_close FROM compared
    QUALIFY len(changed) > 0
        AND row_number() OVER (PARTITION BY symbol, week_from
            ORDER BY len(changed), changed_fields, stored_close) = 1"""

LANDING_DELAYS = """
    SELECT snapshot_id, count(DISTINCT request_id) AS n_requests, count(*) - n_requests AS n_redelivered,
        count(DISTINCT request_id) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS n_after_hour,
        count(DISTINCT request_id) FILTER (landed_at > fetched_at + INTERVAL 1 DAY) AS n_after_day,
        max(date_sub('second', fetched_at, landed_at)) AS max_delay_seconds, max(landed_at) AS completed_at
    FROM response_archive GROUP BY snapshot_id"""

RUN_HEALTH_REPORT = f"""
    WITH {parse_responses_sql(DEDUPLICATED_ARCHIVE)},
    counts AS (
        SELECT r.snapshot_id, process_date, count(n) AS n_requests, count(n) FILTER (reason = 'accepted') AS n_accepted,
            count(DISTINCT symbol) AS n_symbols,
            count(DISTINCT symbol) - count(DISTINCT symbol) FILTER (reason = 'accepted') AS n_failed_symbols,
            (SELECT count(*) FROM bars WHERE bars.snapshot_id = r.snapshot_id) AS n_bars
        FROM load_runs AS r LEFT JOIN outcomes USING (snapshot_id) GROUP BY r.snapshot_id, process_date)
    SELECT *, CASE WHEN n_requests = 0 THEN 'no_data' WHEN n_accepted = 0 THEN 'all_failed'
        WHEN n_failed_symbols > 0 THEN 'partial' ELSE 'complete' END AS outcome
    FROM counts"""

SYMBOL_OUTAGES = f"""
    WITH {parse_responses_sql("response_archive")},
    runs AS (SELECT symbol, snapshot_id, bool_or(reason = 'accepted') AS fetched FROM outcomes GROUP BY ALL),
    numbered AS (
        SELECT *, count_if(fetched) OVER in_order AS successes, lead(snapshot_id) OVER in_order AS next_run
        FROM runs WINDOW in_order AS (PARTITION BY symbol ORDER BY snapshot_id))
    SELECT symbol, min(snapshot_id) AS first_snapshot, max(snapshot_id) AS last_snapshot, count(*) AS n_runs,
        last(next_run ORDER BY snapshot_id) AS recovered_snapshot
    FROM numbered WHERE NOT fetched GROUP BY symbol, successes"""

FIELD_DRIFT = f"""
    WITH {parse_responses_sql(DEDUPLICATED_ARCHIVE)},
    present AS (
        SELECT snapshot_id, field, count(*) AS n_present
        FROM (SELECT snapshot_id, unnest(list_distinct(json_keys(fields))) AS field FROM entries) GROUP BY ALL),
    runs AS (SELECT snapshot_id, count(*) AS n_bars FROM bars GROUP BY ALL),
    grid AS (
        SELECT snapshot_id, n_bars, unnest((SELECT list(DISTINCT field) FROM present)) AS field FROM runs)
    SELECT snapshot_id, field, coalesce(present.n_present, 0) AS n_present,
        n_bars - coalesce(present.n_present, 0) AS n_absent,
        CASE WHEN present.n_present IS NULL THEN 'absent'
            WHEN snapshot_id = min(present.snapshot_id) OVER (PARTITION BY field)
                AND snapshot_id > (SELECT min(snapshot_id) FROM runs) THEN 'new'
            WHEN n_absent > 0 THEN 'partial' ELSE 'full' END AS state
    FROM grid LEFT JOIN present USING (snapshot_id, field)"""

BAR_VERSION_HISTORY = f"""
    WITH {_BARS_PER_RUN_CTE},
    numbered AS (
        SELECT *, CAST(count_if(differs) OVER (PARTITION BY symbol, week_from ORDER BY snapshot_id) AS INTEGER)
            AS version
        FROM compared)
    SELECT symbol, week_from, version, open, high, low, close, volume, min(snapshot_id) AS from_snapshot,
        lead(min(snapshot_id)) OVER (PARTITION BY symbol, week_from ORDER BY version) AS to_snapshot, count(*) AS n_runs
    FROM numbered GROUP BY symbol, week_from, version, open, high, low, close, volume"""

RUN_CHANGE_COUNTS = f"""
    WITH {_BARS_PER_RUN_CTE},
    successions AS (
        SELECT symbol, snapshot_id AS earlier,
            lead(snapshot_id) OVER (PARTITION BY symbol ORDER BY snapshot_id) AS later
        FROM (SELECT DISTINCT symbol, snapshot_id FROM per_run)),
    expected AS (
        SELECT p.symbol, week_from, later AS snapshot_id
        FROM per_run AS p JOIN successions AS s ON s.symbol = p.symbol AND s.earlier = p.snapshot_id),
    dropped AS (SELECT * FROM expected ANTI JOIN per_run USING (symbol, week_from, snapshot_id))
    SELECT snapshot_id, count(*) FILTER (is_new) AS n_new, count(*) FILTER (differs AND NOT is_new) AS n_changed,
        count(*) FILTER (NOT differs) AS n_same,
        (SELECT count(*) FROM dropped WHERE dropped.snapshot_id = compared.snapshot_id) AS n_dropped
    FROM compared GROUP BY snapshot_id"""

POINT_IN_TIME_QUOTES = f"""
    SELECT r.snapshot_id, symbol, week_from, {to_finite("b.close")} AS close, b.snapshot_id AS source_snapshot
    FROM load_runs AS r JOIN fetched_bars AS b ON b.landed_at < r.started_at
    WHERE {label_date("week_from")} IS NOT NULL AND {to_finite("b.close")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.snapshot_id, symbol
        ORDER BY week_from DESC, b.snapshot_id DESC, request_id DESC) = 1"""

PROFILE_BAR_FIELDS = f"""
    WITH cells AS (
        SELECT snapshot_id, unnest(['open', 'high', 'low', 'close', 'volume']) AS field,
            unnest([open, high, low, close, volume]) AS text
        FROM fetched_bars),
    numbers AS (SELECT *, {to_finite("text")} AS number FROM cells)
    SELECT snapshot_id, field, count(*) AS n_rows, count(*) - count(text) AS n_null,
        count(text) - count(number) AS n_not_numeric,
        count(DISTINCT text) AS n_distinct, CAST(max(length(text)) AS INTEGER) AS max_length,
        min(number) AS min_value, max(number) AS max_value
    FROM numbers GROUP BY snapshot_id, field"""

EXACT_KEY_COUNTS = """
    SELECT snapshot_id, count(*) AS n_rows, count(DISTINCT symbol || week_from) AS run_keys,
        count(DISTINCT symbol) AS run_symbols,
        (SELECT count(DISTINCT symbol || week_from) FROM fetched_bars
        WHERE snapshot_id <= run.snapshot_id) AS total_keys
    FROM fetched_bars AS run GROUP BY snapshot_id"""

SYMBOLS_TO_REFETCH = f"""
    WITH {parse_responses_sql("responses")}
    SELECT symbol, count(DISTINCT list_id) AS n_lists,
        (SELECT count(*) FROM responses WHERE symbol = w.symbol) AS n_attempts,
        (SELECT last(status ORDER BY request_id) FROM responses WHERE symbol = w.symbol) AS last_status
    FROM watchlist AS w ANTI JOIN bars USING (symbol) WHERE symbol IS NOT NULL GROUP BY symbol"""

FETCH_SCHEDULE = f"""
    WITH listed AS (
        SELECT min(entry_id) AS entry_id, symbol, count(DISTINCT list_id) AS n_lists,
            (SELECT max({label_date("week_from")}) FROM price_history WHERE symbol = w.symbol) AS newest_date
        FROM watchlist AS w WHERE symbol IS NOT NULL GROUP BY symbol)
    SELECT *, row_number() OVER (ORDER BY newest_date NULLS FIRST, n_lists DESC, symbol) AS priority,
        (priority + 99) // 100 AS day
    FROM listed"""

WATCHLIST_COVERAGE = f"""
    WITH loaded AS (SELECT symbol, max({label_date("week_from")}) AS newest FROM price_history GROUP BY symbol)
    SELECT list_id, count(*) AS n_entries, count(DISTINCT w.symbol) AS n_symbols,
        count(DISTINCT loaded.symbol) AS n_loaded,
        count(DISTINCT w.symbol) FILTER (newest = (SELECT max(newest) FROM loaded)) AS n_current,
            min(newest) AS oldest_date
    FROM watchlist AS w LEFT JOIN loaded ON loaded.symbol = w.symbol GROUP BY list_id"""

SYMBOL_SPELLINGS = """
    WITH spellings AS (
        SELECT symbol, translate(trim(symbol, ' ' || chr(9) || chr(160)), 'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS canonical
        FROM (SELECT symbol FROM watchlist UNION SELECT symbol FROM price_history) WHERE symbol IS NOT NULL)
    SELECT symbol, canonical, count(*) OVER (PARTITION BY canonical) AS n_spellings,
        (SELECT count(*) FROM watchlist WHERE symbol = s.symbol) AS n_entries,
        (SELECT count(*) FROM price_history WHERE symbol = s.symbol) AS n_rows
    FROM spellings AS s QUALIFY symbol <> canonical OR n_spellings > 1"""
