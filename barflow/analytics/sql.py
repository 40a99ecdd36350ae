"""What each analysis returns, stated in DuckDB's SQL over the datasets. The tests compare the two."""

from barflow.functions.sql import label_date, to_finite, to_volume


def _monthly_ctes(price: str = "close", ties: str = "") -> str:
    """Define `usable` rows, and the one that counts for each symbol and month."""
    return f"""
    usable AS (
        SELECT * FROM (SELECT *, {label_date("week_from")} AS day FROM price_history)
        WHERE day IS NOT NULL AND isfinite({price}) AND {price} > 0),
    months AS MATERIALIZED (
        SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM usable
        QUALIFY row_number() OVER (PARTITION BY symbol, date_trunc('month', day)
            ORDER BY day DESC, {price} DESC {ties}) = 1)"""


def _month_offset_condition(earlier: str, later: str, n_months: int) -> str:
    return f"{earlier}.symbol = {later}.symbol AND {earlier}.month = {later}.month - INTERVAL {n_months} MONTH"


def _join_prior_month(alias: str, n_months: int, kind: str = "LEFT") -> str:
    return f"{kind} JOIN months AS {alias} ON {_month_offset_condition(alias, 'm', n_months)}"


_OHLCV_TIEBREAKERS = ", open DESC, high DESC, low DESC, volume DESC"

RETURNS_CTES = f"""{_monthly_ctes()},
    returns AS MATERIALIZED (
        SELECT m.symbol, m.month, m.close / p.close - 1 AS simple, ln(m.close / p.close) AS logarithmic
        FROM months AS m {_join_prior_month("p", 1, "INNER")})"""

_MEMBERS_CTE = "members AS (SELECT DISTINCT list_id, symbol FROM watchlist WHERE symbol IS NOT NULL)"

LATEST_BAR_PER_SYMBOL = f"""
    WITH {_monthly_ctes()}
    SELECT symbol, week_from, open, high, low, close, volume, avg,
        CAST(max(day) OVER () - day AS INTEGER) AS days_behind
    FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY day DESC, close DESC, open DESC, high DESC, low DESC, volume DESC, avg DESC) = 1"""

FILL_MISSING_MONTHS = f"""
    WITH {_monthly_ctes()},
    calendar AS (
        SELECT symbol, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
        FROM months GROUP BY symbol)
    SELECT c.symbol, c.month, close, CAST(date_diff('month', m.month, c.month) AS INTEGER) AS months_carried
    FROM calendar AS c ASOF JOIN months AS m ON m.symbol = c.symbol AND c.month >= m.month"""

MONTHLY_RETURNS = f"""
    WITH {_monthly_ctes()}
    SELECT m.symbol, m.month, m.close, m.close / p.close - 1 AS return_1m, m.close / y.close - 1 AS return_12m,
        m.close / d.close - 1 AS return_ytd
    FROM months AS m {_join_prior_month("p", 1)} {_join_prior_month("y", 12)}
    LEFT JOIN months AS d ON d.symbol = m.symbol AND d.month = date_trunc('year', m.month) - INTERVAL 1 MONTH"""

ROLLING_STATISTICS = f"""
    WITH {RETURNS_CTES}
    SELECT m.symbol, m.month, CAST(count(*) AS INTEGER) AS n_months,
        avg(w.close) AS mean_close, min(w.close) AS min_close, max(w.close) AS max_close,
        stddev_samp(logarithmic) * sqrt(12) AS volatility
    FROM months AS m JOIN months AS w ON w.symbol = m.symbol AND w.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
    LEFT JOIN returns AS r ON r.symbol = w.symbol AND r.month = w.month
    GROUP BY m.symbol, m.month"""

ROLLUP_BARS = f"""
    WITH {_monthly_ctes(ties=_OHLCV_TIEBREAKERS)},
    periods AS (
        SELECT *, 'quarter' AS grain, CAST(date_trunc('quarter', day) AS DATE) AS period_start FROM months
        UNION ALL SELECT *, 'year', CAST(date_trunc('year', day) AS DATE) FROM months)
    SELECT symbol, grain, period_start, first(open ORDER BY month) AS open,
        max({to_finite("high")}) AS high, min({to_finite("low")}) AS low, last(close ORDER BY month) AS close,
        CAST(sum({to_volume("volume")}) AS BIGINT) AS volume, CAST(count(*) AS INTEGER) AS n_months
    FROM periods GROUP BY symbol, grain, period_start"""

SPLIT_ADJUSTED_CLOSES = f"""
    WITH {_monthly_ctes(ties=", open DESC")},
    gaps AS (
        SELECT m.symbol, m.month, m.close, CASE WHEN isfinite(m.open) AND m.open > 0 THEN p.close / m.open END AS gap
        FROM months AS m {_join_prior_month("p", 1)}),
    ratios AS (
        SELECT *, CASE
            WHEN round(gap) BETWEEN 2 AND 20 AND abs(gap - round(gap)) <= 0.02 * round(gap) THEN round(gap)
            WHEN round(1 / gap) BETWEEN 2 AND 20 AND abs(1 / gap - round(1 / gap)) <= 0.02 * round(1 / gap)
                THEN 1 / round(1 / gap)
            ELSE 1 END AS split_ratio
        FROM gaps)
    SELECT symbol, month, close, split_ratio, close / coalesce(product(split_ratio) OVER (
        PARTITION BY symbol ORDER BY month ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjusted_close
    FROM ratios"""

MAX_DRAWDOWN = f"""
    WITH {_monthly_ctes()},
    peaks AS (SELECT symbol, month, close, max(close) OVER (PARTITION BY symbol ORDER BY month) AS peak FROM months),
    worst AS (
        SELECT *, 1 - close / peak AS drawdown FROM peaks
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, month) = 1)
    SELECT symbol, drawdown,
        (SELECT min(month) FROM months WHERE symbol = w.symbol AND close = w.peak AND w.drawdown > 0) AS peak_month,
        CASE WHEN drawdown > 0 THEN month END AS trough_month,
        (SELECT min(month) FROM months WHERE symbol = w.symbol AND month > w.month AND close >= w.peak
            AND w.drawdown > 0)
            AS recovery_month
    FROM worst AS w"""

TRADING_HALTS = f"""
    WITH {_monthly_ctes(ties=_OHLCV_TIEBREAKERS)},
    idle AS (SELECT * FROM months WHERE {to_volume("volume")} = 0),
    starts AS (SELECT m.* FROM idle AS m ANTI JOIN idle AS p ON {_month_offset_condition("p", "m", 1)}),
    ends AS (SELECT m.* FROM idle AS m ANTI JOIN idle AS n ON {_month_offset_condition("m", "n", 1)})
    SELECT s.symbol, s.month AS first_month, e.month AS last_month,
        CAST(date_diff('month', s.month, e.month) + 1 AS INTEGER) AS n_months,
        n.close / e.close - 1 AS return_on_resuming
    FROM starts AS s ASOF JOIN ends AS e ON e.symbol = s.symbol AND s.month <= e.month
    LEFT JOIN months AS n ON {_month_offset_condition("e", "n", 1)}"""

SMOOTHED_MIDPOINTS = f"""
    WITH {_monthly_ctes("avg")},
    so_far AS (SELECT symbol, month, avg, list(avg) OVER (PARTITION BY symbol ORDER BY month) AS midpoints FROM months)
    SELECT symbol, month, avg,
        list_reduce(midpoints, lambda before, x: 2 / 13 * x + (1 - 2 / 13) * before) AS fast,
        list_reduce(midpoints, lambda before, x: 2 / 27 * x + (1 - 2 / 27) * before) AS slow
    FROM so_far"""

TOP_MOVERS = f"""
    WITH {RETURNS_CTES},
    ranked AS (
        SELECT *, 'gain' AS side, row_number() OVER (PARTITION BY month ORDER BY simple DESC, symbol) AS rank
        FROM returns WHERE simple > 0
        UNION ALL SELECT *, 'loss', row_number() OVER (PARTITION BY month ORDER BY simple, symbol) FROM returns
        WHERE simple < 0)
    SELECT month, side, CAST(rank AS INTEGER) AS rank, symbol, simple AS monthly_return FROM ranked WHERE rank <= 10"""

MARKET_BREADTH = f"""
    WITH {_monthly_ctes()},
    moves AS (
        SELECT m.month, m.close, p.close AS previous,
            (SELECT max(close) FROM months WHERE symbol = m.symbol AND month < m.month) AS best_before
        FROM months AS m {_join_prior_month("p", 1)})
    SELECT month, count(*) AS n_symbols, count(*) FILTER (close > previous) AS n_up,
        count(*) FILTER (close < previous) AS n_down,
        count(*) FILTER (close = previous) AS n_flat, count(*) FILTER (close > best_before) AS n_records,
        median(close / previous - 1) AS median_return
    FROM moves GROUP BY month"""

MOMENTUM_DECILES = f"""
    WITH {_monthly_ctes()},
    signals AS (
        SELECT m.symbol, m.month, p.close / y.close AS signal, m.close / p.close AS growth
        FROM months AS m {_join_prior_month("p", 1, "INNER")} {_join_prior_month("y", 12, "INNER")}),
    ranked AS (
        SELECT *, 10 * (row_number() OVER (PARTITION BY month ORDER BY signal, symbol) - 1)
            // count(*) OVER (PARTITION BY month) + 1 AS tenth
        FROM signals)
    SELECT month, CAST(tenth AS INTEGER) AS decile, count(*) AS n_symbols,
        min(signal) AS min_signal, max(signal) AS max_signal, avg(growth) AS mean_growth
    FROM ranked GROUP BY month, tenth"""

MARKET_BETA = f"""
    WITH {RETURNS_CTES},
    paired AS (SELECT symbol, logarithmic AS y, avg(logarithmic) OVER (PARTITION BY month) AS x FROM returns)
    SELECT symbol, count(*) AS n_months,
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
        CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ^ 2 END AS r_squared
    FROM paired GROUP BY symbol HAVING count(*) >= 12"""

_FACTOR_ITERATION_CTES = ",".join(
    f"""
    factors_{step} AS MATERIALIZED (
        SELECT month, coalesce(sum(loading * value) / nullif(sum(loading * loading), 0), 0) AS factor
        FROM limited JOIN loadings_{step - 1} USING (symbol) GROUP BY month),
    loadings_{step} AS MATERIALIZED (
        SELECT symbol, count(*) AS n_returns, (0.01 + sum(factor * value)) / (0.01 + sum(factor * factor)) AS loading
        FROM limited JOIN factors_{step} USING (month) GROUP BY symbol)"""
    for step in range(1, 11)
)

COMMON_RETURN_FACTOR = f"""
    WITH {RETURNS_CTES},
    limited AS MATERIALIZED (SELECT symbol, month, greatest(-0.5, least(0.5, logarithmic)) AS value FROM returns),
    loadings_0 AS (SELECT DISTINCT symbol, CAST(1 AS DOUBLE) AS loading FROM limited),
    {_FACTOR_ITERATION_CTES}
    SELECT * FROM loadings_10"""

WATCHLIST_INDEX = f"""
    WITH {RETURNS_CTES}, {_MEMBERS_CTE}
    SELECT list_id, month, count(*) AS n_members, 1 + avg(simple) AS growth,
        100 * product(1 + avg(simple)) OVER (PARTITION BY list_id ORDER BY month) AS level
    FROM members JOIN returns USING (symbol) GROUP BY list_id, month"""

WATCHLIST_CORRELATIONS = f"""
    WITH {RETURNS_CTES}, {_MEMBERS_CTE},
    pairs AS (
        SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_lists
        FROM members AS a JOIN members AS b ON a.list_id = b.list_id AND a.symbol < b.symbol GROUP BY ALL)
    SELECT symbol_a, symbol_b, n_lists, count(*) AS n_months,
        CASE WHEN min(a.logarithmic) < max(a.logarithmic) AND min(b.logarithmic) < max(b.logarithmic)
            THEN corr(a.logarithmic, b.logarithmic) END AS correlation
    FROM pairs JOIN returns AS a ON a.symbol = symbol_a JOIN returns AS b ON b.symbol = symbol_b AND b.month = a.month
    GROUP BY symbol_a, symbol_b, n_lists HAVING count(*) >= 12"""

LINK_RENAMED_SYMBOLS = """
    WITH RECURSIVE traded AS (
        SELECT DISTINCT symbol, week_from, open, high, low, close, volume FROM price_history WHERE volume <> '0'),
    links AS (
        SELECT a.symbol AS one, b.symbol AS other
        FROM traded AS a JOIN traded AS b USING (week_from, open, high, low, close, volume)
        WHERE a.symbol <> b.symbol GROUP BY a.symbol, b.symbol HAVING count(DISTINCT week_from) >= 3),
    reached (symbol, other) AS (
        SELECT DISTINCT symbol, symbol FROM price_history
        UNION SELECT symbol, links.other FROM reached JOIN links ON links.one = reached.other)
    SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol"""

STITCH_RENAMED_HISTORIES = f"""
    WITH {_monthly_ctes()},
    named AS (
        SELECT *, max(month) OVER (PARTITION BY symbol) AS last_month
        FROM months JOIN ({LINK_RENAMED_SYMBOLS}) USING (symbol))
    SELECT first(symbol) OVER (PARTITION BY group_symbol ORDER BY last_month DESC, symbol DESC) AS instrument,
        month, close, symbol AS source_symbol
    FROM named
    QUALIFY row_number() OVER (PARTITION BY group_symbol, month ORDER BY last_month DESC, symbol DESC) = 1"""

WATCHLIST_TAIL_RISK = f"""
    WITH {RETURNS_CTES}, {_MEMBERS_CTE},
    shares AS MATERIALIZED (
        SELECT list_id, symbol, month, simple / count(*) OVER (PARTITION BY list_id, month) AS share
        FROM members JOIN returns USING (symbol)),
    tails AS MATERIALIZED (
        SELECT list_id, month, sum(share) AS value, count(*) OVER (PARTITION BY list_id) AS n_months
        FROM shares GROUP BY list_id, month
        QUALIFY n_months >= 20
            AND row_number() OVER (PARTITION BY list_id ORDER BY value, month) <= ceil(n_months / 20))
    SELECT list_id, symbol, n_months, -max(value) AS value_at_risk, -avg(value) AS expected_shortfall,
        -avg(coalesce(share, 0)) AS contribution
    FROM members JOIN tails USING (list_id) LEFT JOIN shares USING (list_id, symbol, month) GROUP BY ALL"""

BACKTEST_BREAKOUT_TRADES = f"""
    WITH RECURSIVE {_monthly_ctes()},
    steps AS MATERIALIZED (
        SELECT symbol, month, close, row_number() OVER own AS step,
            step > 6 AND close > max(close) OVER (own ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS breaks_out
        FROM months WINDOW own AS (PARTITION BY symbol ORDER BY month)),
    played(symbol, step, month, close, entry_month, peak, sold) AS (
        SELECT symbol, step, month, close, CAST(NULL AS DATE), close, false FROM steps WHERE step = 1
        UNION ALL
        SELECT s.symbol, s.step, s.month, s.close,
            CASE WHEN holding THEN p.entry_month WHEN breaks_out THEN s.month END,
            CASE WHEN holding THEN greatest(p.peak, s.close) ELSE s.close END,
            holding AND s.close < CAST(0.85 AS DOUBLE) * p.peak
        FROM (SELECT *, entry_month IS NOT NULL AND NOT sold AS holding FROM played) AS p
            JOIN steps AS s ON s.symbol = p.symbol AND s.step = p.step + 1),
    trades AS (
        SELECT symbol, entry_month, max(month) FILTER (sold) AS exit_month, arg_min(close, step) AS entry_close,
            arg_max(close, step) AS exit_close, exit_close / entry_close * pow(0.999, 1 + count_if(sold)) AS growth
        FROM played WHERE entry_month IS NOT NULL GROUP BY symbol, entry_month)
    SELECT *, product(growth) OVER (PARTITION BY symbol ORDER BY entry_month) AS equity FROM trades"""
