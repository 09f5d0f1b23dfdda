"""DuckDB SQL for the expected results of the maintenance jobs."""

from tickloom.queries.common_sql import (
    CSV_LINES_CTE,
    RESPONSES_CTE,
    SNAPSHOTS_CTE,
    WAREHOUSE_COLUMNS_SQL,
    explode_bars_sql,
    timestamp_to_utc_date,
    qualify_latest,
)

_QUALIFY_LATEST_RESPONSE = qualify_latest("requested_symbol", "fetched_at, response_id")

RESUME_FETCHING = f"""
    WITH {RESPONSES_CTE},
    before_stop AS (SELECT * FROM responses WHERE {timestamp_to_utc_date("fetched_at")} < DATE '2025-03-27' {_QUALIFY_LATEST_RESPONSE}),
    kept AS (SELECT *, 'kept' AS action FROM before_stop WHERE doc_symbol IS NOT NULL),
    requested AS (
        SELECT *, CASE WHEN doc_symbol IS NULL THEN 'failed' ELSE 'fetched' END AS action
        FROM responses ANTI JOIN kept USING (requested_symbol) {_QUALIFY_LATEST_RESPONSE}
    )
    SELECT symbol, coalesce(action, 'unanswered') AS action, status, body, fetched_at
    FROM (SELECT DISTINCT symbol FROM watchlists WHERE symbol IS NOT NULL)
    LEFT JOIN (FROM kept UNION ALL FROM requested) ON symbol = requested_symbol"""

OVERLAPPING_LOADS = f"""
    WITH {SNAPSHOTS_CTE}
    SELECT {WAREHOUSE_COLUMNS_SQL}, snapshot_id FROM ({explode_bars_sql("newest_snapshots", "symbol, snapshot_id")})
    UNION ALL SELECT {WAREHOUSE_COLUMNS_SQL}, NULL FROM warehouse_bars ANTI JOIN newest_snapshots USING (symbol)"""

RECLAIM_STORAGE = f"""
    WITH {SNAPSHOTS_CTE},
    weekly AS (
        SELECT *, date_trunc('week', {timestamp_to_utc_date("fetched_at")}) AS week
        FROM snapshots {qualify_latest("symbol, week", "fetched_at, snapshot_id")}
    ),
    counted AS (
        SELECT symbol, fetched_at, snapshot_id, count(position) AS lines
        FROM weekly LEFT JOIN ({explode_bars_sql("weekly", "snapshot_id")}) USING (snapshot_id) GROUP BY ALL
    )
    SELECT symbol, count(*) OVER own AS writes, snapshot_id, CAST(1 AS BIGINT) AS kept_documents, lines AS kept_lines,
        CAST(sum(lines) OVER own - lines AS BIGINT) AS freed_lines
    FROM counted WINDOW own AS (PARTITION BY symbol) {qualify_latest("symbol", "fetched_at, snapshot_id")}"""

CSV_AUDIT = f"""
    WITH {CSV_LINES_CTE}
    SELECT symbol, count(line) AS lines, count(fault) AS bad_lines,
        min(line_number) FILTER (fault IS NOT NULL) AS first_bad_line, count(fault) > 0 AS rejected
    FROM (SELECT DISTINCT symbol FROM csv_files) LEFT JOIN csv_lines USING (symbol) GROUP BY symbol"""

UNLOADABLE_LINES = f"""
    WITH {CSV_LINES_CTE}
    SELECT symbol, CAST(line_number AS BIGINT) AS line_number, fault FROM csv_lines WHERE fault IS NOT NULL"""

LOCATE_OUTPUTS = f"""
    WITH {CSV_LINES_CTE}
    SELECT symbol, count(*) AS file_count, CAST(sum(strlen(content)) AS BIGINT) AS size_bytes
    FROM csv_files SEMI JOIN watchlists USING (symbol) GROUP BY symbol"""

WAREHOUSE_ROW_COUNTS = (
    f'SELECT symbol, count(*) AS "rows" FROM ({OVERLAPPING_LOADS}) GROUP BY symbol'
)

SPLIT_SHARDS = f"SELECT {WAREHOUSE_COLUMNS_SQL} FROM warehouse_bars"
