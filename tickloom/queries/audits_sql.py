"""DuckDB reference queries for the data quality checks and repairs."""

from tickloom.queries.common_sql import (
    SERIES_CTE,
    BAR_FIELDS_SQL,
    epoch_to_utc_date,
    qualify_latest,
    is_price,
    epoch_to_local_date,
)
from tickloom.schemas import BAR_COLUMNS, PRICE_FIELDS

_HAS_NULLS = " OR ".join(f"{column} IS NULL" for column in BAR_COLUMNS)
_ALL_PRICES_VALID = " AND ".join(map(is_price, PRICE_FIELDS))
_IN_RANGE = "(open BETWEEN low AND high AND close BETWEEN low AND high)"

CLEAN_DAILY_BARS = f"""
    SELECT symbol, date, {BAR_FIELDS_SQL}, count(*) OVER (PARTITION BY symbol, date) - 1 AS dropped_copies FROM warehouse_bars
    WHERE symbol <> '' AND NOT ({_HAS_NULLS}) AND {_ALL_PRICES_VALID} AND {_IN_RANGE} AND volume >= 0
    {qualify_latest("symbol, date", BAR_FIELDS_SQL)}"""

BAR_QUALITY_REPORT = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY symbol, date, {BAR_FIELDS_SQL}) AS copy,
            dense_rank() OVER (PARTITION BY symbol, date ORDER BY {BAR_FIELDS_SQL}) AS variant
        FROM warehouse_bars
    )
    SELECT symbol, count(*) AS row_count, count(*) FILTER ({_HAS_NULLS}) AS incomplete,
        count(*) FILTER (NOT ({_ALL_PRICES_VALID}) OR volume < 0) AS bad_values,
        count(*) FILTER ({" AND ".join(f"isfinite({field})" for field in PRICE_FIELDS)}
            AND NOT {_IN_RANGE}) AS bad_range,
        count(*) FILTER (date <> {epoch_to_utc_date("timestamp")}) AS wrong_date,
        count(*) FILTER (copy > 1) AS repeated_rows, count(DISTINCT date) FILTER (variant > 1) AS conflicting_dates,
        min(date) AS first_date, max(date) AS last_date
    FROM numbered GROUP BY symbol"""

EXCHANGE_LOCAL_DATES = f"""
    SELECT symbol, timestamp, coalesce(exchanges.time_zone, 'UTC') AS time_zone,
        {epoch_to_local_date("timestamp", "coalesce(exchanges.time_zone, 'UTC')")} AS local_date, date AS stored_date,
        local_date <> date AS differs
    FROM warehouse_bars LEFT JOIN instruments USING (symbol) LEFT JOIN exchanges USING (exchange_code)"""

_SESSIONS_CTE = f"""
    calendar AS (SELECT DISTINCT * FROM trading_days),
    covered AS (
        SELECT * FROM (
            SELECT symbol, exchange_code, {epoch_to_local_date("timestamp", "time_zone")} AS trade_date, timestamp, close, volume
            FROM warehouse_bars JOIN instruments USING (symbol) JOIN exchanges USING (exchange_code)
            WHERE {is_price("close")}
        ) JOIN calendar USING (exchange_code, trade_date)
        {qualify_latest("symbol, trade_date", "timestamp, close, volume")}
    ),
    spans AS (
        SELECT symbol, exchange_code, min(trade_date) AS first_day, max(trade_date) AS last_day
        FROM covered GROUP BY ALL
    ),
    sessions AS (
        SELECT symbol, trade_date, close, volume, close IS NULL AS filled,
            max(trade_date) FILTER (close IS NOT NULL) OVER (PARTITION BY symbol ORDER BY trade_date) AS source_date
        FROM spans JOIN calendar USING (exchange_code) LEFT JOIN covered USING (symbol, trade_date)
        WHERE trade_date BETWEEN first_day AND last_day
    )"""

MISSING_SESSIONS = f"""
    WITH {_SESSIONS_CTE}
    SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS sessions
    FROM sessions WHERE filled GROUP BY symbol, source_date"""

FILL_MISSING_SESSIONS = f"""
    WITH {_SESSIONS_CTE}
    SELECT symbol, trade_date, max(close) OVER (PARTITION BY symbol, source_date) AS close,
        CASE WHEN filled THEN 0 ELSE volume END AS volume, filled, source_date
    FROM sessions"""

STALE_SYMBOLS = """
    WITH watched AS (SELECT symbol, count(DISTINCT list_id) AS list_count FROM watchlists GROUP BY symbol),
    loaded AS (
        SELECT symbol, max(date) AS last_date
        FROM warehouse_bars WHERE close IS NOT NULL AND date <= DATE '2025-01-31' GROUP BY symbol
    ),
    report AS (
        SELECT symbol, last_date, CASE WHEN last_date IS NOT NULL THEN (
            SELECT count(DISTINCT trade_date) FROM trading_days AS day
            WHERE day.exchange_code = instruments.exchange_code AND trade_date > last_date
                AND trade_date <= DATE '2025-01-31'
        ) END AS sessions_behind, list_count
        FROM instruments JOIN watched USING (symbol) LEFT JOIN loaded USING (symbol)
        WHERE (listed_on IS NULL OR listed_on <= DATE '2025-01-31')
            AND (delisted_on IS NULL OR delisted_on > DATE '2025-01-31')
    )
    SELECT * FROM report WHERE last_date IS NULL OR sessions_behind > 2"""

STUCK_PRICES = f"""
    WITH {SERIES_CTE},
    islands AS (
        SELECT *, bar - row_number() OVER (PARTITION BY symbol, close ORDER BY date) AS island,
            bar = max(bar) OVER (PARTITION BY symbol) AS is_last
        FROM steps
    )
    SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS bars, close,
        CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume, bool_or(is_last) AS ongoing
    FROM islands GROUP BY symbol, close, island HAVING bars >= 5"""

PRICE_SPIKES = f"""
    WITH {SERIES_CTE}
    SELECT symbol, date, close, median(close) OVER around AS median_close, close / median_close AS ratio FROM series
    WINDOW around AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY count(*) OVER around >= 5 AND (ratio > 2 OR ratio < 0.5)"""

WATCHLIST_AUDIT = """
    WITH entries AS (
        SELECT list_id, symbol, count(*) AS copies,
            translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy,
            CASE WHEN symbol IN (SELECT symbol FROM instruments) THEN symbol ELSE tidy END AS candidate
        FROM watchlists GROUP BY list_id, symbol
    )
    SELECT list_id, entries.symbol, copies, instruments.symbol AS resolved_symbol, CASE
        WHEN coalesce(tidy, '') = '' THEN 'blank' WHEN resolved_symbol IS NULL THEN 'unknown'
        WHEN delisted_on IS NOT NULL THEN 'delisted'
        WHEN resolved_symbol <> entries.symbol THEN 'misspelt' ELSE 'ok'
    END AS verdict
    FROM entries LEFT JOIN instruments ON instruments.symbol = candidate"""
