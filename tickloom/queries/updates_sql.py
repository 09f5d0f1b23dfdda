"""DuckDB reference queries for the batch jobs on the bar update feed."""

from tickloom.queries.common_sql import (
    MEMBERS_CTE,
    BAR_FIELDS_SQL,
    WAREHOUSE_COLUMNS_SQL,
    timestamp_to_utc_date,
    epoch_to_utc_date,
    qualify_latest,
)
from tickloom.queries.ingestion_sql import RESOLVE_SYMBOL_ALIASES
from tickloom.schemas import QUOTE_FIELDS

MERGE_BAR_UPDATES = f"""
    WITH winners AS (
        SELECT {BAR_FIELDS_SQL}, {epoch_to_utc_date("timestamp")} AS date, symbol FROM bar_updates
        WHERE symbol IS NOT NULL AND timestamp IS NOT NULL {qualify_latest("symbol, date", "quoted_at, update_id")}
    )
    SELECT * FROM winners UNION ALL SELECT {WAREHOUSE_COLUMNS_SQL} FROM warehouse_bars ANTI JOIN winners USING (symbol, date)"""

EXPIRE_OLD_BARS = """
    SELECT symbol, count(*) FILTER (NOT expired) AS kept, count(*) FILTER (expired) AS archived,
        min(date) FILTER (NOT expired) AS first_kept, max(date) FILTER (expired) AS last_archived
    FROM (SELECT *, coalesce(date < DATE '2024-03-31', false) AS expired FROM warehouse_bars) GROUP BY symbol"""

MERGE_RENAMED_SYMBOLS = f"""
    WITH renamed AS (
        SELECT bars.*, coalesce(current_symbol, symbol) AS now_called, coalesce(hops, 0) AS steps
        FROM warehouse_bars AS bars LEFT JOIN ({RESOLVE_SYMBOL_ALIASES}) ON symbol = requested_symbol
    )
    SELECT {BAR_FIELDS_SQL}, date, now_called AS symbol FROM renamed
    QUALIFY date IS NULL OR rank() OVER (PARTITION BY now_called, date ORDER BY steps, renamed.symbol) = 1"""

BAR_VERSION_HISTORY = f"""
    WITH issued AS (
        SELECT * FROM bar_updates WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND quoted_at IS NOT NULL
        {qualify_latest("symbol, timestamp, quoted_at", "update_id")}
    ),
    changes AS (
        SELECT * FROM issued WINDOW by_issue AS (PARTITION BY symbol, timestamp ORDER BY quoted_at)
        QUALIFY row_number() OVER by_issue = 1
            OR {" OR ".join(f"{field} IS DISTINCT FROM lag({field}) OVER by_issue" for field in QUOTE_FIELDS)}
    )
    SELECT symbol, timestamp, CAST(row_number() OVER by_change AS INTEGER) AS version, update_id, close, high, low,
        open, volume,
        quoted_at AS valid_from, lead(quoted_at) OVER by_change AS valid_to
    FROM changes WINDOW by_change AS (PARTITION BY symbol, timestamp ORDER BY quoted_at)"""

PRICES_AT_RUN_START = f"""
    WITH {MEMBERS_CTE},
    asked AS (SELECT run_id, symbol, started_at FROM fetch_runs JOIN members USING (list_id)),
    ranked AS (
        SELECT *, row_number() OVER (ORDER BY timestamp, quoted_at NULLS FIRST, update_id) AS standing
        FROM (SELECT DISTINCT * FROM bar_updates WHERE timestamp IS NOT NULL AND close IS NOT NULL)
    ),
    known AS (
        SELECT DISTINCT symbol, received_at AS since,
            max(standing) OVER (PARTITION BY symbol ORDER BY received_at) AS standing
        FROM ranked
    )
    SELECT run_id, asked.symbol, update_id, timestamp, close, received_at
    FROM asked ASOF LEFT JOIN known ON asked.symbol = known.symbol AND started_at >= since
    LEFT JOIN ranked ON ranked.standing = known.standing"""

FEED_DELIVERY_REPORT = f"""
    WITH updates AS (
        SELECT *, count(*) AS copies, symbol IS NOT NULL AND timestamp IS NOT NULL AND quoted_at IS NOT NULL AS usable
        FROM bar_updates GROUP BY ALL
    ),
    compared AS (
        SELECT *, max(quoted_at) OVER (
            PARTITION BY symbol, usable ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) > quoted_at AS overtaken
        FROM updates
    )
    SELECT {timestamp_to_utc_date("received_at")} AS day, count(*) AS updates, CAST(sum(copies - 1) AS BIGINT) AS repeats,
        count(*) FILTER (NOT usable) AS unusable,
        count(*) FILTER (usable AND epoch_us(received_at) - epoch_us(quoted_at) > 3600000000) AS late,
        count(*) FILTER (usable AND overtaken) AS out_of_order,
        count(*) FILTER (usable AND epoch(quoted_at) - timestamp >= 86400) AS corrections
    FROM compared GROUP BY 1"""
