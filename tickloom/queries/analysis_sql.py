"""DuckDB reference queries for the analysis jobs."""

from tickloom.queries.common_sql import MEMBERS_CTE, SERIES_CTE, ohlcv_aggregates


def _trailing_window(size: int, offset: int = 0) -> str:
    return f"(PARTITION BY symbol ORDER BY date ROWS BETWEEN {size + offset - 1} PRECEDING AND {offset} PRECEDING)"


DAILY_RETURNS = f"""
    WITH {SERIES_CTE}
    SELECT symbol, date, close, lag(date) OVER history AS previous_date, growth - 1 AS simple_return,
        ln(growth) AS log_return,
        close / first_value(close) OVER history - 1 AS cumulative_return
    FROM steps WINDOW history AS (PARTITION BY symbol ORDER BY date)"""

PERIOD_BARS = f"""
    WITH {SERIES_CTE}
    SELECT symbol, period, CAST(date_trunc(period, date) AS DATE) AS period_start, {ohlcv_aggregates("date")}
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM series) GROUP BY 1, 2, 3"""

ROLLING_INDICATORS = f"""
    WITH {SERIES_CTE}
    SELECT symbol, date, close,
        CASE WHEN bar >= 20 THEN avg(close) OVER {_trailing_window(20)} END AS sma_20,
        CASE WHEN bar >= 50 THEN avg(close) OVER {_trailing_window(50)} END AS sma_50,
        CASE WHEN bar >= 21 THEN stddev_samp(ln(growth)) OVER {_trailing_window(20)} * sqrt(252) END AS volatility_20,
        CASE WHEN bar >= 21 AND avg(volume) OVER {_trailing_window(20, 1)} > 0 THEN volume / avg(volume) OVER {_trailing_window(20, 1)}
            END AS relative_volume
    FROM steps"""

SMOOTHED_INDICATORS = f"""
    WITH RECURSIVE {SERIES_CTE},
    smoothed AS (
        SELECT symbol, date, bar, close AS ema_12, close AS ema_26, CAST(0 AS DOUBLE) AS gain, CAST(0 AS DOUBLE) AS loss
        FROM steps WHERE bar = 1
        UNION ALL
        SELECT now.symbol, now.date, now.bar, ema_12 + 2 / 13 * (close - ema_12), ema_26 + 2 / 27 * (close - ema_26),
            (CASE WHEN now.bar <= 15 THEN 14 ELSE 13 END * gain + greatest(close - previous_close, 0)) / 14,
            (CASE WHEN now.bar <= 15 THEN 14 ELSE 13 END * loss + greatest(previous_close - close, 0)) / 14
        FROM smoothed JOIN steps AS now ON now.symbol = smoothed.symbol AND now.bar = smoothed.bar + 1
    )
    SELECT symbol, date, ema_12, ema_26,
        CASE WHEN bar >= 15 AND gain + loss > 0 THEN 100 * gain / (gain + loss) END AS rsi_14
    FROM smoothed"""

MOVING_AVERAGE_CROSSOVERS = f"""
    WITH {SERIES_CTE},
    averages AS (
        SELECT *, avg(close) OVER {_trailing_window(20)} AS fast, avg(close) OVER {_trailing_window(50)} AS slow FROM steps QUALIFY bar >= 50
    ),
    sided AS (
        SELECT *, CASE WHEN fast > slow THEN 'above' ELSE 'below' END AS side
        FROM averages WHERE abs(fast - slow) > slow * 1e-9
    ),
    crossings AS (SELECT * FROM sided QUALIFY side <> lag(side) OVER (PARTITION BY symbol ORDER BY date))
    SELECT symbol, date, side, close, fast, slow, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS previous_cross
    FROM crossings"""

MAX_DRAWDOWN = f"""
    WITH {SERIES_CTE},
    falls AS (
        SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak, 1 - close / peak AS drawdown FROM series
    ),
    troughs AS (
        SELECT symbol, drawdown AS max_drawdown, CASE WHEN drawdown > 0 THEN peak END AS peak,
            CASE WHEN drawdown > 0 THEN date END AS trough_date
        FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, date) = 1
    )
    SELECT symbol, max_drawdown, min(date) FILTER (close = peak) AS peak_date, trough_date,
        min(date) FILTER (date > trough_date AND close >= peak) AS recovery_date
    FROM troughs JOIN series USING (symbol) GROUP BY symbol, max_drawdown, trough_date"""

SYMBOL_YEAR_SUMMARY = f"""
    WITH {SERIES_CTE},
    aged AS (SELECT *, max(date) OVER (PARTITION BY symbol) - date AS age FROM series QUALIFY age < 365)
    SELECT symbol, max(date) AS last_date, arg_max(close, date) AS last_close, count(*) AS bars,
        max(close) AS high_close, min(close) AS low_close,
        first(date ORDER BY close DESC, date) AS high_date, CAST(median(volume) AS DOUBLE) AS median_volume,
        sum(close * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS weighted_close,
        last_close / arg_max(close, date) FILTER (age >= 30) - 1 AS change_30d
    FROM aged GROUP BY symbol"""

TOP_MOVERS = f"""
    WITH {SERIES_CTE}
    SELECT date, exchange_code, CASE WHEN daily_return > 0 THEN 'gainer' ELSE 'loser' END AS side,
        CAST(row_number() OVER (PARTITION BY date, exchange_code, daily_return > 0 ORDER BY abs(daily_return) DESC,
            symbol) AS INTEGER) AS rank,
        symbol, close, daily_return
    FROM returns JOIN instruments USING (symbol)
    WHERE exchange_code IS NOT NULL AND daily_return <> 0 QUALIFY rank <= 5"""

MARKET_BREADTH = f"""
    WITH {SERIES_CTE},
    classified AS (
        SELECT returns.*, coalesce(exchange_code, 'unknown') AS exchange_code, coalesce(sector, 'unknown') AS sector
        FROM returns LEFT JOIN instruments USING (symbol)
    )
    SELECT date, ['sector', 'exchange', 'all'][1 + grouping(exchange_code) + grouping(sector)] AS level, exchange_code,
        sector,
        count(*) FILTER (close > previous_close) AS advancing, count(*) FILTER (close < previous_close) AS declining,
        count(*) FILTER (close = previous_close) AS unchanged, max(daily_return) AS best_return,
        min(daily_return) AS worst_return
    FROM classified GROUP BY date, ROLLUP (exchange_code, sector)"""

MOMENTUM_DECILES = f"""
    WITH {SERIES_CTE},
    months AS (
        SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) AS close
        FROM series GROUP BY 1, 2
    ),
    monthly AS (
        SELECT now.symbol, now.month, now.close / before.close - 1 AS month_return
        FROM months AS now JOIN months AS before ON now.symbol = before.symbol
            AND before.month + INTERVAL 1 MONTH = now.month
    )
    SELECT now.month, now.symbol, now.month_return,
        row_number() OVER (PARTITION BY now.month ORDER BY now.month_return, now.symbol) AS rank,
        CAST(1 + 10 * (rank - 1) // count(*) OVER (PARTITION BY now.month) AS INTEGER) AS decile,
        after.month_return AS next_return
    FROM monthly AS now
    LEFT JOIN monthly AS after ON now.symbol = after.symbol AND now.month + INTERVAL 1 MONTH = after.month"""

BENCHMARK_BETA = f"""
    WITH {SERIES_CTE},
    paired AS (
        SELECT own.symbol, own.daily_return AS y, market.daily_return AS x
        FROM returns AS own JOIN returns AS market USING (date) WHERE market.symbol = '^ZQX' AND own.symbol <> '^ZQX'
    )
    SELECT symbol, count(*) AS pairs, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
        avg(y) - beta * avg(x) AS alpha,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
    FROM paired GROUP BY symbol HAVING pairs >= 60"""

WATCHLIST_PERFORMANCE = f"""
    WITH {SERIES_CTE}, {MEMBERS_CTE},
    daily AS (
        SELECT list_id, date, count(*) AS members, avg(growth) AS growth
        FROM members JOIN returns USING (symbol) GROUP BY list_id, date
    )
    SELECT *, 100 * product(growth) OVER (PARTITION BY list_id ORDER BY date) AS level FROM daily"""

WATCHLIST_VALUE_AT_RISK = f"""
    WITH {SERIES_CTE}, {MEMBERS_CTE},
    losses AS (SELECT list_id, date, -avg(daily_return) AS loss FROM members JOIN returns USING (symbol) GROUP BY ALL),
    pasts AS (
        SELECT *, list(loss) OVER earlier AS past FROM losses
        WINDOW earlier AS (PARTITION BY list_id ORDER BY date ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
    ),
    risks AS (
        SELECT list_id, date, loss, list_reverse_sort(past)[5] AS value_at_risk,
            list_avg(list_reverse_sort(past)[1:5]) AS expected_shortfall, loss - value_at_risk > 1e-9 AS breach
        FROM pasts WHERE len(past) = 100
    )
    SELECT *, avg(CAST(breach AS INTEGER)) OVER (PARTITION BY list_id ORDER BY date) AS breach_rate FROM risks"""

_CORRELATIONS_CTE = f"""{SERIES_CTE}, {MEMBERS_CTE},
    mates AS (
        SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_lists
        FROM members AS a JOIN members AS b ON a.list_id = b.list_id AND a.symbol < b.symbol GROUP BY 1, 2
    ),
    correlations AS (
        SELECT symbol_a, symbol_b, shared_lists, count(*) AS common_dates, CASE
            WHEN min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
                THEN corr(a.daily_return, b.daily_return)
        END AS correlation
        FROM mates JOIN returns AS a ON a.symbol = symbol_a JOIN returns AS b ON b.symbol = symbol_b AND b.date = a.date
        GROUP BY 1, 2, 3 HAVING common_dates >= 60
    )"""

WATCHLIST_CORRELATIONS = f"WITH {_CORRELATIONS_CTE} SELECT * FROM correlations"

CORRELATION_CLUSTERS = f"""
    WITH RECURSIVE {_CORRELATIONS_CTE},
    edges AS (
        SELECT unnest([symbol_a, symbol_b]) AS source, unnest([symbol_b, symbol_a]) AS target
        FROM correlations WHERE correlation >= 0.6
    ),
    reached AS (
        SELECT symbol, symbol AS other FROM members SEMI JOIN series USING (symbol)
        UNION
        SELECT symbol, target FROM reached JOIN edges ON other = source
    )
    SELECT symbol, min(other) AS cluster, count(DISTINCT other) AS cluster_size,
        (SELECT count(*) FROM edges WHERE source = symbol) AS links
    FROM reached GROUP BY symbol"""
