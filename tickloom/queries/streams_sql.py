"""DuckDB reference queries for the final state of the streaming tables after all input is processed."""

from tickloom.queries.common_sql import (
    LATEST_VERSIONS_CTE,
    PROBES_CTE,
    RESPONSES_CTE,
    BAR_FIELDS_SQL,
    WAREHOUSE_COLUMNS_SQL,
    explode_bars_sql,
    epoch_to_utc_date,
    qualify_latest,
    is_price,
    ohlcv_aggregates,
)

_VALID_RESPONSES_CTE = f"{RESPONSES_CTE}, sound AS (SELECT *, doc_symbol AS symbol FROM responses WHERE verdict = 'valid')"

STREAM_SNAPSHOT_REFRESH = f"""
    WITH {_VALID_RESPONSES_CTE}, winners AS (SELECT * FROM sound {qualify_latest("doc_symbol", "fetched_at, response_id")})
    SELECT {WAREHOUSE_COLUMNS_SQL}, response_id FROM ({explode_bars_sql("winners", "symbol, response_id")})"""

STREAM_FLATTEN_RESPONSES = f"""
    WITH {_VALID_RESPONSES_CTE}
    SELECT response_id, quote_index, position, symbol, fetched_at, {BAR_FIELDS_SQL}, date
    FROM ({explode_bars_sql("sound", "response_id, symbol, fetched_at")})"""

STREAM_LATEST_QUOTES = f"""
    WITH {LATEST_VERSIONS_CTE},
    lagged AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY timestamp) AS previous_close FROM versions)
    SELECT symbol, timestamp, update_id, close, volume, previous_close,
        CASE WHEN {is_price("close")} AND {is_price("previous_close")} THEN close / previous_close - 1 END AS change
    FROM lagged {qualify_latest("symbol", "timestamp")}"""

STREAM_WEEKLY_BARS = f"""
    WITH {LATEST_VERSIONS_CTE}
    SELECT symbol, CAST(date_trunc('week', {epoch_to_utc_date("timestamp")}) AS DATE) AS week_start,
        {ohlcv_aggregates("timestamp")}
    FROM versions GROUP BY 1, 2"""

STREAM_BREAKOUT_ALERTS = f"""
    WITH ranges AS (
        SELECT symbol, min(close) AS lowest, max(close) AS highest
        FROM warehouse_bars WHERE {is_price("close")} GROUP BY symbol
    )
    SELECT symbol, {epoch_to_utc_date("timestamp")} AS date, CASE WHEN close > highest THEN 'high' ELSE 'low' END AS side,
        update_id, quoted_at,
        close, CASE WHEN close > highest THEN highest ELSE lowest END AS threshold
    FROM bar_updates JOIN ranges USING (symbol)
    WHERE timestamp IS NOT NULL AND quoted_at IS NOT NULL AND {is_price("close")} AND close NOT BETWEEN lowest
        AND highest
    QUALIFY row_number() OVER (PARTITION BY symbol, date, side ORDER BY quoted_at, update_id) = 1"""

STREAM_FEED_SESSIONS = """
    WITH paused AS (
        SELECT *, epoch_us(quoted_at) - lag(epoch_us(quoted_at)) OVER (PARTITION BY symbol ORDER BY quoted_at)
            > 14400000000 AS after_pause
        FROM (
            SELECT DISTINCT update_id, symbol, quoted_at
            FROM bar_updates WHERE symbol IS NOT NULL AND quoted_at IS NOT NULL
        )
    ),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY symbol ORDER BY quoted_at) AS spell FROM paused
    )
    SELECT symbol, min(quoted_at) AS first_at, max(quoted_at) AS last_at, count(*) AS updates
    FROM numbered GROUP BY symbol, spell"""

STREAM_PROVIDER_HEALTH = f"""
    WITH {PROBES_CTE}
    SELECT to_timestamp((floor(epoch(probed_at) / 300) - back) * 300) AS window_start, count(*) AS probes,
        count(*) FILTER (NOT up) AS down,
        count(DISTINCT run_id) FILTER (NOT up) AS runs_affected, count(*) >= 5 AND 5 * down > 4 * count(*) AS outage
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM probes) GROUP BY 1"""

STREAM_GATED_RESPONSES = f"""
    WITH {PROBES_CTE}
    SELECT response_id, response.run_id, requested_symbol, probe_id IS NOT NULL AS gated, probe_id, probed_at
    FROM chart_responses AS response LEFT JOIN probes
        ON up AND probes.run_id = response.run_id AND epoch_us(fetched_at) - epoch_us(probed_at) BETWEEN 0 AND 600000000
    {qualify_latest("response_id", "probed_at, probe_id")}"""
