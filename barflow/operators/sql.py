"""What each load step returns, stated in DuckDB's SQL over the datasets. The tests compare the two."""

from barflow.functions.sql import midpoint, to_double

HISTORY_COLUMNS = "week_from, open, high, low, close, volume, symbol, avg, pk"
DEDUPLICATED_ARCHIVE = "(SELECT DISTINCT * FROM response_archive)"


def parse_responses_sql(responses: str) -> str:
    """Define `outcomes` (a response with its number `n` and its `reason`), `entries` and `bars`."""
    return f"""
    requests AS MATERIALIZED (
        SELECT row_number() OVER () AS n, *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS document
        FROM {responses}),
    series AS MATERIALIZED (
        SELECT *, json_extract(document, '$."Monthly Time Series"') AS member FROM requests),
    all_entries AS MATERIALIZED (
        SELECT n, e.key AS week_from, e.value AS fields, e.type
        FROM series, json_each(CASE WHEN json_type(member) = 'OBJECT' THEN member END) AS e
        QUALIFY row_number() OVER (PARTITION BY n, e.key ORDER BY e.id DESC) = 1),
    outcomes AS MATERIALIZED (
        SELECT series.* EXCLUDE (document, member), CASE
            WHEN status IS NULL THEN 'transport_error'
            WHEN status <> 200 THEN 'http_status'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' OR json_type(member) NOT IN ('OBJECT', 'NULL')
                OR n IN (SELECT n FROM all_entries WHERE type NOT IN ('OBJECT', 'NULL')) THEN 'malformed'
            WHEN coalesce(json_type(member), 'NULL') = 'NULL' THEN 'missing_series'
            WHEN n NOT IN (SELECT n FROM all_entries) THEN 'empty_series'
            WHEN n IN (SELECT n FROM all_entries WHERE type = 'NULL') THEN 'null_bar'
            ELSE 'accepted' END AS reason
        FROM series),
    entries AS (
        SELECT outcomes.* EXCLUDE (body), week_from, fields FROM outcomes JOIN all_entries USING (n)
        WHERE reason = 'accepted'),
    bars AS MATERIALIZED (
        SELECT * EXCLUDE (fields),
            fields ->> '$."1. open"' AS open, fields ->> '$."2. high"' AS high, fields ->> '$."3. low"' AS low,
            fields ->> '$."4. close"' AS close, fields ->> '$."5. volume"' AS volume
        FROM entries)"""


def staged(bars: str) -> str:
    """Select bars with their midpoint and key."""
    avg = midpoint(to_double("open"), to_double("close"))
    return f"(SELECT *, {avg} AS avg, symbol || week_from AS pk FROM {bars})"


def validate_stage_sql(stage: str) -> str:
    """Select staged rows in the history's types, and whether each is `valid`."""
    return f"""(
        SELECT *, week_from IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
            AND close IS NOT NULL AND volume IS NOT NULL AND symbol IS NOT NULL AND avg IS NOT NULL
            AND greatest(length(week_from), length(high), length(low), length(volume), length(symbol),
                length(pk)) <= 256
            AS valid
        FROM (SELECT * REPLACE ({to_double("open")} AS open, {to_double("close")} AS close,
                                CAST(CAST(avg AS VARCHAR) AS DOUBLE) AS avg) FROM {stage}))"""


def upsert_sql(rows: str) -> str:
    """Select the history with `rows` in place of those that share their keys."""
    return f"""(
        SELECT {HISTORY_COLUMNS} FROM price_history ANTI JOIN {rows} USING (pk)
        UNION ALL SELECT {HISTORY_COLUMNS} FROM {rows})"""


FLATTEN_ANY_SERIES = """
    WITH members AS MATERIALIZED (
        SELECT request_id, symbol, m.key AS series, m.value AS member, m.type
        FROM responses, json_each(CASE WHEN status = 200 AND json_valid(body) THEN body END) AS m
        WHERE suffix(m.key, 'Time Series')
        QUALIFY row_number() OVER (PARTITION BY request_id, m.key ORDER BY m.id DESC) = 1),
    entries AS MATERIALIZED (
        SELECT request_id, symbol, series, e.key AS label, e.value AS fields, e.type
        FROM members, json_each(CASE WHEN members.type = 'OBJECT' THEN member END) AS e
        QUALIFY row_number() OVER (PARTITION BY request_id, series, e.key ORDER BY e.id DESC) = 1),
    whole AS (SELECT * FROM entries QUALIFY bool_and(type = 'OBJECT') OVER (PARTITION BY request_id, series))
    SELECT request_id, series, label, f.key AS field, symbol, f.value ->> '$' AS value
    FROM whole, json_each(fields) AS f
    QUALIFY row_number() OVER (PARTITION BY request_id, series, label, f.key ORDER BY f.id DESC) = 1"""

COMBINE_BAR_FEEDS = f"""
    WITH {parse_responses_sql("response_archive")}
    SELECT 'json' AS feed, snapshot_id, week_from, symbol, open, high, low, close, volume FROM bars
    UNION ALL SELECT 'flat', snapshot_id, week_from, symbol, open, high, low, close, volume FROM fetched_bars"""

FIND_TARGET_VIOLATIONS = (
    f"WITH stage AS MATERIALIZED {validate_stage_sql('staged_bars')}\n"
    + "\nUNION ALL ".join(
        [
            f"SELECT pk, '{column}' AS column_name, 'not_null' AS rule FROM stage WHERE {column} IS NULL"
            for column in (
                "week_from",
                "open",
                "high",
                "low",
                "close",
                "volume",
                "symbol",
                "avg",
            )
        ]
        + [
            f"SELECT pk, '{column}', 'max_length' FROM stage WHERE length({column}) > 256"
            for column in ("week_from", "high", "low", "volume", "symbol", "pk")
        ]
    )
)

AUDIT_KEYS = """
    WITH counts AS (
        SELECT 'price_history' AS table_name, count(pk) AS n_keys, count(DISTINCT pk) AS n_distinct FROM price_history
        UNION ALL SELECT 'staged_bars', count(pk), count(DISTINCT pk) FROM staged_bars)
    SELECT *, n_keys - n_distinct AS n_duplicates, n_keys // nullif(n_distinct, 0) AS unq,
        CASE WHEN n_keys = 0 THEN 'error' WHEN n_duplicates > 0 THEN 'duplicates' ELSE 'ok' END AS status,
        CASE WHEN unq IS NULL THEN 'error' WHEN unq = 1 THEN 'ok' ELSE 'duplicates' END AS ratio_status,
        'Resultado del proceso' AS subject,
        CASE status WHEN 'ok' THEN 'Proceso exitoso. No hay duplicados.'
            WHEN 'duplicates' THEN 'Error en el proceso. Se generaron duplicados.'
            ELSE 'Error en el proceso general. Revisar el DAG' END AS message
    FROM counts"""

PLAN_LOAD_CHANGES = f"""
    WITH stage AS (SELECT {HISTORY_COLUMNS} FROM {validate_stage_sql("staged_bars")}),
    history AS (SELECT {HISTORY_COLUMNS} FROM price_history),
    differing AS ((FROM stage EXCEPT FROM history) UNION (FROM history EXCEPT FROM stage)),
    old AS (SELECT pk, count(*) AS n_old FROM history WHERE pk IS NOT NULL GROUP BY pk),
    new AS (SELECT pk, count(*) AS n_new FROM stage WHERE pk IS NOT NULL GROUP BY pk)
    SELECT pk, CASE WHEN n_old IS NULL THEN 'insert' WHEN n_new IS NULL THEN 'keep'
            WHEN pk IN (SELECT pk FROM differing) THEN 'replace' ELSE 'unchanged' END AS action,
        coalesce(n_old, 0) AS n_old, coalesce(n_new, 0) AS n_new
    FROM old FULL JOIN new USING (pk)"""
