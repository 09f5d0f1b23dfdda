"""DuckDB reference queries for the bucket storage reports."""

from tickloom.queries.common_sql import CSV_LINES_CTE

_KEY_PARTS_CTE = """
    keyed AS (
        SELECT *, nullif(regexp_extract(object_key, '(?s)^(.+)/prices\\.json$', 1), '') AS raw_symbol,
            CASE WHEN strpos(object_key, '/formatted_prices/') > 1
                THEN string_split(object_key, '/formatted_prices/')[1] END AS output_symbol
        FROM bucket_objects
    )"""

FILE_MANIFEST = f"""
    WITH {_KEY_PARTS_CTE},
    kinds AS (
        SELECT *, CASE
            WHEN raw_symbol IS NOT NULL THEN 'raw'
            WHEN output_symbol IS NOT NULL AND ends_with(object_key, '.csv') THEN 'csv'
            WHEN object_key = output_symbol || '/formatted_prices/_SUCCESS' THEN 'marker'
            ELSE 'other'
        END AS kind FROM keyed
    )
    SELECT object_key, CASE WHEN kind <> 'other' THEN coalesce(raw_symbol, output_symbol) END AS symbol, kind,
        strlen(content) AS size_bytes, modified_at
    FROM kinds"""

FIRST_OUTPUT = f"""
    WITH {CSV_LINES_CTE},
    firsts AS (SELECT symbol, min(object_key) AS first_key, count(*) AS file_count FROM csv_files GROUP BY symbol)
    SELECT symbol, first_key, file_count, count(*) FILTER (object_key = first_key) AS first_lines,
        count(*) FILTER (object_key <> first_key) AS other_lines
    FROM firsts LEFT JOIN csv_lines USING (symbol) GROUP BY symbol, first_key, file_count"""

WATCHED_PATHS = """
    SELECT symbol, symbol || '/prices.json' AS raw_key, symbol || '/formatted_prices/' AS output_prefix,
        count(DISTINCT list_id) AS list_count
    FROM watchlists WHERE symbol <> '' GROUP BY symbol"""

MISSING_OUTPUTS = f"""
    SELECT symbol, raw_key, output_prefix, raw_key IN (SELECT object_key FROM bucket_objects) AS has_raw, list_count
    FROM ({WATCHED_PATHS})
    WHERE NOT EXISTS (SELECT 1 FROM bucket_objects
        WHERE starts_with(object_key, output_prefix) AND ends_with(object_key, '.csv'))"""

CSV_REJECTS = f"""
    WITH {CSV_LINES_CTE}
    SELECT object_key, CAST(line_number AS INTEGER) AS line_number, symbol, fault, line
    FROM csv_lines WHERE fault IS NOT NULL"""

FILE_OWNERS = f"WITH {_KEY_PARTS_CTE} SELECT object_key, coalesce(output_symbol, raw_symbol) AS symbol FROM keyed"

ORPHANED_STORAGE = f"""
    WITH {_KEY_PARTS_CTE},
    files AS (
        SELECT coalesce(output_symbol, raw_symbol) AS symbol, count(*) AS n, sum(strlen(content)) AS size
        FROM keyed GROUP BY 1
    ),
    loaded AS (SELECT symbol, count(*) AS n, max(date) AS last_date FROM warehouse_bars GROUP BY symbol)
    SELECT symbol, coalesce(files.n, 0) AS object_count, CAST(coalesce(size, 0) AS BIGINT) AS size_bytes,
        coalesce(loaded.n, 0) AS warehouse_rows, last_date
    FROM files FULL JOIN loaded USING (symbol)
    WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM watchlists WHERE symbol IS NOT NULL)"""
