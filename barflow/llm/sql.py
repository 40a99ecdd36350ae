"""What the exact corpus queries return, stated plainly in DuckDB's SQL. The tests compare the two."""

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

NEAR_DUPLICATE_COMPONENTS = rf"""
    WITH RECURSIVE words AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS w FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, array_to_string(w[i:i + 4], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(w) - 4, 1) + 1)) AS i FROM words WHERE len(w) > 0)),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    overlap AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
        FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other FROM overlap JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
        WHERE 100 * n_shared >= 80 * (a.n + b.n - n_shared)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id,
        (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
    WITH texts AS MATERIALIZED (SELECT doc_id, {_WORDS} AS w FROM documents),
    items AS (
        SELECT item_id, w, least(len(w), 10) AS n
        FROM (SELECT item_id, {_WORDS} AS w FROM benchmark) WHERE len(w) > 0),
    windows AS MATERIALIZED (
        SELECT DISTINCT item_id, n, array_to_string(w[i:i + n - 1], ' ') AS span
        FROM (SELECT *, unnest(range(1, len(w) - n + 2)) AS i FROM items)),
    spans AS (
        SELECT doc_id, i, n, array_to_string(w[i:i + n - 1], ' ') AS span
        FROM (SELECT *, unnest(range(1, len(w) - n + 2)) AS i FROM texts, (SELECT DISTINCT n FROM windows))),
    hits AS (SELECT doc_id, item_id, unnest(range(i, i + n)) AS word FROM spans JOIN windows USING (n, span))
    SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        sha256(array_to_string(list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))), ',')) AS items_sha256,
        count(word) > 0 AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

TEXTS_WITHOUT_BOILERPLATE = """
    WITH lines AS MATERIALIZED (
        SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
        FROM (SELECT doc_id, source, md5(text) AS page, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
            FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))),
    sites AS (SELECT source, count(DISTINCT page) AS n_pages FROM lines WHERE trimmed <> '' GROUP BY source),
    boilerplate AS (
        SELECT l.source, trimmed FROM lines AS l JOIN sites AS s ON l.source IS NOT DISTINCT FROM s.source
        WHERE trimmed <> '' GROUP BY l.source, trimmed, n_pages
        HAVING count(DISTINCT page) >= 3 AND count(DISTINCT page) / n_pages > 0.01),
    rebuilt AS (
        SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (b.trimmed IS NULL), '') AS text,
            count(b.trimmed) AS n_removed
        FROM lines AS l LEFT JOIN boilerplate AS b ON l.source IS NOT DISTINCT FROM b.source AND l.trimmed = b.trimmed
        GROUP BY doc_id)
    SELECT doc_id, source, rebuilt.text, coalesce(n_removed, 0) AS n_removed_lines
    FROM documents LEFT JOIN rebuilt USING (doc_id)"""

TEXT_STATISTICS = r"""
    WITH texts AS MATERIALIZED (
        SELECT doc_id, t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
            [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM (SELECT doc_id, coalesce(text, '') AS t FROM documents)),
    words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM texts),
    windows AS (
        SELECT doc_id, i, word || ' ' || lead(word, 1) OVER next || ' ' || lead(word, 2) OVER next AS span
        FROM words WINDOW next AS (PARTITION BY doc_id ORDER BY i)),
    repeated AS (SELECT * FROM windows WHERE span IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, span) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT word) AS n
        FROM (SELECT doc_id, unnest(range(i, i + 3)) AS word FROM repeated) GROUP BY doc_id)
    SELECT doc_id, len(w) AS n_words, length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)"""
