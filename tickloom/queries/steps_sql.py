"""DuckDB reference queries for the individual steps of the daily job."""

from tickloom.queries import ingestion_sql, storage_sql
from tickloom.queries.common_sql import (
    CSV_LINES_CTE,
    PROBES_CTE,
    RAW_DOCUMENTS_CTE,
    RESPONSES_CTE,
    SNAPSHOTS_CTE,
    BAR_FIELDS_SQL,
    WAREHOUSE_COLUMNS_SQL,
    explode_bars_sql,
    epoch_to_utc_date,
    epoch_to_local_date,
)

HEALTH_PREDICATE = f"WITH {PROBES_CTE} SELECT * FROM probes"

REQUEST_URL = f"SELECT requested_symbol, url FROM ({ingestion_sql.FETCH_CHARTS})"

EXTRACT_SYMBOL = f"WITH {RESPONSES_CTE} SELECT response_id, requested_symbol, doc_symbol AS symbol FROM responses"

JSON_SCAN = f"WITH {RAW_DOCUMENTS_CTE} SELECT symbol, verdict, bar_count FROM raw_documents WHERE verdict <> 'no_result'"

EXPLODE_QUOTES = f"""
    WITH {SNAPSHOTS_CTE}
    SELECT snapshot_id, stamps AS timestamp, CAST(unnest(range(len(quotes))) AS INTEGER) AS quote_index,
        unnest(quotes) AS quote
    FROM snapshots"""

EXPAND_STRUCT = (
    f"SELECT snapshot_id, timestamp, quote_index, quote.* FROM ({EXPLODE_QUOTES})"
)

ZIP_ARRAYS = f"""
    SELECT snapshot_id, quote_index, [
        {{'timestamp': entry[1], 'close': entry[2], 'high': entry[3], 'low': entry[4], 'open': entry[5],
        'volume': entry[6]}}
        FOR entry IN list_zip({BAR_FIELDS_SQL})
    ] AS zipped FROM ({EXPAND_STRUCT})"""

EXPLODE_BARS = f"WITH {SNAPSHOTS_CTE} SELECT snapshot_id, quote_index, position, {BAR_FIELDS_SQL} FROM ({explode_bars_sql('snapshots', 'snapshot_id')})"

PROJECT_BARS = f"SELECT {BAR_FIELDS_SQL} FROM ({EXPLODE_BARS})"

EPOCH_TO_DATE = f"""
    SELECT symbol, timestamp, {epoch_to_utc_date("timestamp")} AS utc_date,
        {epoch_to_local_date("timestamp", "'America/New_York'")} AS zone_date
    FROM warehouse_bars"""

CSV_SINK = ingestion_sql.SNAPSHOT_REFRESH

STORAGE_PATHS = storage_sql.WATCHED_PATHS

SYMBOL_FROM_PATH = storage_sql.FILE_OWNERS

FILTER_OUTPUTS = (
    f"WITH {CSV_LINES_CTE} SELECT symbol, object_key, modified_at FROM csv_files"
)

CSV_SCAN = ingestion_sql.LOAD_DATABASE

ENSURE_TABLE = f"SELECT {WAREHOUSE_COLUMNS_SQL} FROM warehouse_bars"

FULL_REFRESH = ingestion_sql.LOAD_DATABASE

JDBC_LOAD = ENSURE_TABLE
