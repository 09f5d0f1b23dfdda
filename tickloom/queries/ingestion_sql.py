"""DuckDB reference queries for the ingestion jobs."""

from tickloom.queries.common_sql import (
    CSV_LINES_CTE,
    MEMBERS_CTE,
    PROBES_CTE,
    RAW_DOCUMENTS_CTE,
    RESPONSES_CTE,
    SNAPSHOTS_CTE,
    BAR_FIELDS_SQL,
    WAREHOUSE_COLUMNS_SQL,
    explode_bars_sql,
    qualify_latest,
)

_PROBES_WITHIN_TIMEOUT_CTE = f"""{PROBES_CTE},
    timely AS (
        SELECT *
        FROM probes QUALIFY epoch_us(probed_at) <= epoch_us(min(probed_at) OVER (PARTITION BY run_id)) + 300000000
    )"""

_GATED_RESPONSES_CTE = f"""{_PROBES_WITHIN_TIMEOUT_CTE}, {RESPONSES_CTE},
    cleared AS (
        SELECT *, doc_symbol AS symbol FROM responses
        WHERE verdict = 'valid' AND run_id IN (SELECT run_id FROM timely WHERE up)
    )"""

MULTI_SYMBOL_REFRESH = f"""
    WITH {_GATED_RESPONSES_CTE}, winners AS (SELECT * FROM cleared {qualify_latest("doc_symbol", "fetched_at, response_id")})
    SELECT {WAREHOUSE_COLUMNS_SQL} FROM ({explode_bars_sql("winners", "symbol")})
    UNION ALL
    SELECT {WAREHOUSE_COLUMNS_SQL} FROM warehouse_bars ANTI JOIN winners USING (symbol)"""

REFRESH_OUTCOMES = f"""
    WITH {_GATED_RESPONSES_CTE},
    winners AS (
        SELECT symbol AS stored_symbol, bar_count FROM cleared {qualify_latest("doc_symbol", "fetched_at, response_id")}
    ),
    answers AS (
        SELECT requested_symbol, symbol AS stored_symbol FROM cleared
        {qualify_latest("requested_symbol", "fetched_at, response_id")}
    )
    SELECT symbol,
        CASE
            WHEN symbol NOT IN (SELECT requested_symbol FROM responses) THEN 'unanswered'
            WHEN symbol NOT IN (SELECT requested_symbol FROM responses JOIN timely USING (run_id) WHERE up)
                THEN 'gate_closed'
            WHEN stored_symbol IS NULL THEN 'invalid'
            ELSE 'loaded'
        END AS outcome,
        stored_symbol, bar_count AS warehouse_rows
    FROM (SELECT DISTINCT symbol FROM watchlists WHERE symbol IS NOT NULL)
    LEFT JOIN answers ON symbol = requested_symbol LEFT JOIN winners USING (stored_symbol)"""

SINGLE_SYMBOL_REFRESH = f"""
    WITH {_GATED_RESPONSES_CTE},
    winner AS (SELECT * FROM cleared WHERE requested_symbol = '^ZQX' ORDER BY fetched_at DESC, response_id DESC LIMIT 1)
    SELECT {BAR_FIELDS_SQL}, date FROM ({explode_bars_sql("winner", "symbol")})
    UNION ALL
    SELECT {BAR_FIELDS_SQL}, date FROM warehouse_bars WHERE NOT EXISTS (SELECT 1 FROM winner)"""

PROVIDER_GATE = f"""
    WITH {_PROBES_WITHIN_TIMEOUT_CTE},
    numbered AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY probed_at, probe_id) AS n FROM timely)
    SELECT run_id, coalesce(bool_or(up), false) AS available, min(probed_at) FILTER (up) AS ready_at,
        coalesce(min(n) FILTER (up), count(n)) AS probes_used
    FROM fetch_runs LEFT JOIN numbered USING (run_id) GROUP BY run_id"""

FETCH_CHARTS = f"""
    WITH newest AS (SELECT * FROM chart_responses {qualify_latest("requested_symbol", "fetched_at, response_id")})
    SELECT symbol AS requested_symbol, 'https://quotes.invalid/chart/' || symbol || '?interval=1d&range=1y' AS url,
        status, body,
        CASE WHEN response_id IS NULL THEN 'no answer' ELSE error END AS error, fetched_at
    FROM (
        SELECT DISTINCT symbol FROM watchlists WHERE symbol IS NOT NULL
    ) LEFT JOIN newest ON symbol = newest.requested_symbol"""

VALIDATE_DOCUMENTS = f"""
    WITH {RESPONSES_CTE}
    SELECT response_id, requested_symbol, doc_symbol AS symbol,
        CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'not_json' ELSE verdict END AS verdict, bar_count
    FROM responses"""

FORMAT_PRICES = f"""
    WITH {RAW_DOCUMENTS_CTE}, sound AS (SELECT * FROM raw_documents WHERE verdict = 'valid')
    SELECT {WAREHOUSE_COLUMNS_SQL} FROM ({explode_bars_sql("sound", "symbol")})"""

RESUME_FORMATTING = f"""
    WITH {RAW_DOCUMENTS_CTE}
    SELECT symbol,
        CASE WHEN marker.modified_at >= raw.modified_at THEN 'skipped'
            WHEN verdict = 'valid' THEN 'formatted' ELSE 'rejected' END AS action,
        CASE WHEN action = 'formatted' THEN bar_count END AS bar_count
    FROM raw_documents AS raw
    LEFT JOIN bucket_objects AS marker ON marker.object_key = symbol || '/formatted_prices/_SUCCESS'"""

ADOPT_BUCKET = f"""
    WITH {CSV_LINES_CTE},
    roles AS (
        SELECT *, string_split(object_key, '/formatted_prices/')[1] AS folder,
            CASE
                WHEN regexp_full_match(object_key, '(?s).+/prices\\.json') THEN 'raw'
                WHEN strpos(object_key, '/formatted_prices/') > 1 AND ends_with(object_key, '.csv') THEN 'csv'
                WHEN folder <> '' AND object_key = folder || '/formatted_prices/_SUCCESS' THEN 'marker'
            END AS role,
            CASE WHEN role = 'raw' THEN object_key[:-13] WHEN role IS NOT NULL THEN folder END AS symbol
        FROM bucket_objects
    ),
    owners AS (
        SELECT symbol, max(strlen(content)) FILTER (role = 'raw') AS raw_bytes, bool_or(role = 'csv') AS has_output,
            max(modified_at) FILTER (role = 'raw') AS stored_at, max(modified_at) FILTER (role = 'marker') AS marked_at,
            count(*) AS source_objects
        FROM roles GROUP BY symbol
    )
    SELECT symbol, raw_bytes, has_output,
        CASE WHEN symbol IS NOT NULL THEN (SELECT count(*) FROM csv_lines WHERE symbol = owners.symbol)
            END AS csv_lines,
        CASE WHEN symbol IS NOT NULL THEN coalesce(marked_at >= coalesce(stored_at, marked_at), false) END AS finished,
        source_objects
    FROM owners"""

LOAD_WAREHOUSE = f"""
    WITH {CSV_LINES_CTE}
    SELECT * FROM csv_bars UNION ALL SELECT {WAREHOUSE_COLUMNS_SQL} FROM warehouse_bars ANTI JOIN loadable_symbols USING (symbol)"""

LOAD_DATABASE = f"WITH {CSV_LINES_CTE} SELECT * FROM csv_bars"

SNAPSHOT_REFRESH = f"WITH {SNAPSHOTS_CTE} SELECT {WAREHOUSE_COLUMNS_SQL} FROM ({explode_bars_sql('newest_snapshots', 'symbol')})"

RUN_REPORT = f"""
    WITH {RESPONSES_CTE}, {MEMBERS_CTE},
    called AS (SELECT run_id, count(*) AS calls FROM responses GROUP BY run_id),
    answers AS (
        SELECT run_id, requested_symbol AS symbol, bool_or(verdict = 'valid') AS sound FROM responses GROUP BY ALL
    )
    SELECT run_id, list_id, count(symbol) AS expected, count(*) FILTER (sound) AS delivered,
        count(*) FILTER (NOT sound) AS failed,
        count(symbol) FILTER (sound IS NULL) AS unanswered, calls, delivered = expected AS succeeded
    FROM fetch_runs JOIN called USING (run_id) LEFT JOIN members USING (list_id)
    LEFT JOIN answers USING (run_id, symbol)
    GROUP BY run_id, list_id, calls"""

DOCUMENT_SCHEMA_DRIFT = f"""
    WITH RECURSIVE {RESPONSES_CTE},
    nodes AS (
        SELECT response_id, fetched_at, '' AS path, doc AS node FROM bodies WHERE json_type(doc) = 'OBJECT'
        UNION ALL
        SELECT response_id, fetched_at, path || unnest(names), coalesce(unnest(children), 'null')
        FROM (
            SELECT *,
                CASE WHEN json_type(node) = 'ARRAY' THEN json_extract(node, '$[*]') ELSE json_extract(node, '$.*')
                    END AS children,
                CASE WHEN json_type(node) = 'ARRAY' THEN ['[]' FOR child IN children]
                    ELSE ['.' || k FOR k IN json_keys(node)] END AS names
            FROM nodes WHERE json_type(node) IN ('ARRAY', 'OBJECT')
        )
    )
    SELECT substr(path, 2) AS path,
        CASE json_type(node)
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
        END AS json_type,
        count(DISTINCT response_id) AS documents, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM nodes WHERE nodes.path <> '' GROUP BY 1, 2"""

RESOLVE_SYMBOL_ALIASES = f"""
    WITH RECURSIVE {RESPONSES_CTE},
    pointers AS (
        SELECT requested_symbol, doc_symbol AS answered_symbol FROM responses WHERE doc_symbol IS NOT NULL
        {qualify_latest("requested_symbol", "fetched_at, response_id")}
    ),
    moves AS (SELECT requested_symbol AS source, answered_symbol AS target FROM pointers WHERE source <> target),
    walks AS (
        SELECT requested_symbol, requested_symbol AS place, [requested_symbol] AS seen FROM pointers
        UNION ALL
        SELECT requested_symbol, target, list_append(seen, target)
        FROM walks JOIN moves ON place = source WHERE NOT list_contains(seen, target)
    ),
    ends AS (SELECT * FROM walks ANTI JOIN moves ON place = source)
    SELECT requested_symbol, answered_symbol, place AS current_symbol, CAST(len(seen) - 1 AS INTEGER) AS hops
    FROM pointers LEFT JOIN ends USING (requested_symbol)"""
