"""Shared SQL fragments for the jobs' DuckDB reference queries.

The queries expect each input table to be registered as a view of the same name. They favour readability over
performance and share no logic with the Spark implementation.
"""

from tickloom.schemas import PRICE_FIELDS

BAR_FIELDS_SQL = "timestamp, close, high, low, open, volume"
WAREHOUSE_COLUMNS_SQL = f"{BAR_FIELDS_SQL}, date, symbol"

_QUOTES_JSON_SCHEMA = '[{"close": ["DOUBLE"], "high": ["DOUBLE"], "low": ["DOUBLE"], "open": ["DOUBLE"], "volume": ["BIGINT"]}]'
_MAX_ARRAY_LENGTH = "greatest(len(stamps), len(q.close), len(q.high), len(q.low), len(q.open), len(q.volume))"


def epoch_to_utc_date(epoch_seconds: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({epoch_seconds} / 86400) AS INTEGER))"


def timestamp_to_utc_date(timestamp: str) -> str:
    return epoch_to_utc_date(f"(epoch_us({timestamp}) / 1000000)")


def epoch_to_local_date(epoch_seconds: str, time_zone: str) -> str:
    return f"CAST(timezone({time_zone}, to_timestamp({epoch_seconds})) AS DATE)"


def is_price(column: str) -> str:
    return f"(isfinite({column}) AND {column} > 0)"


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def qualify_latest(partition_by: str, order_by: str) -> str:
    """Build a QUALIFY clause that keeps the first row per partition, sorted descending with nulls last."""
    order_by_desc = ", ".join(
        f"{column} DESC NULLS LAST" for column in order_by.split(", ")
    )
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by_desc}) = 1"


def _is_array(json_expr: str, path: str, *allowed_types: str) -> str:
    element_types = f"json_type({json_expr}, '{path}[*]')"
    return f"coalesce(json_type({json_expr}, '{path}') = 'ARRAY' AND list_has_all({[*allowed_types, 'NULL']}, {element_types}), false)"


def validate_documents_sql(source: str) -> str:
    """Build a query that validates the JSON column `source.doc`, adding `doc_symbol`, `verdict` and parsed arrays."""
    is_valid_quote = " AND ".join(
        [
            _is_array("q", f"$.{field}", "BIGINT", "UBIGINT", "DOUBLE")
            for field in PRICE_FIELDS
        ]
        + [_is_array("q", "$.volume", "BIGINT", "UBIGINT")]
    )
    return f"""
        SELECT *,
            CASE WHEN json_type(doc, '$.meta.symbol') = 'VARCHAR' THEN nullif(doc ->> '$.meta.symbol', '')
                END AS doc_symbol,
            CASE
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'no_result'
                WHEN doc_symbol IS NULL THEN 'no_symbol'
                WHEN NOT {_is_array("doc", "$.timestamp", "BIGINT", "UBIGINT")} THEN 'bad_timestamps'
                WHEN coalesce(json_array_length(doc, '$.indicators.quote'), 0) = 0 THEN 'no_quotes'
                WHEN len([q FOR q IN json_extract(doc, '$.indicators.quote[*]') IF NOT ({is_valid_quote})]) > 0
                    THEN 'bad_quote'
                ELSE 'valid'
            END AS verdict,
            from_json(doc -> '$.timestamp', '["BIGINT"]') AS stamps,
            from_json(doc -> '$.indicators.quote', '{_QUOTES_JSON_SCHEMA}') AS quotes,
            CASE WHEN verdict = 'valid' THEN CAST(list_sum([{_MAX_ARRAY_LENGTH} FOR q IN quotes]) AS BIGINT) END AS bar_count
        FROM {source}"""


def explode_bars_sql(source: str, passthrough_columns: str) -> str:
    """Build a query that explodes the `stamps` and `quotes` columns of `source` into one row per bar."""
    return f"""
        SELECT {passthrough_columns}, CAST(quote_index AS INTEGER) AS quote_index, CAST(i - 1 AS INTEGER) AS position,
            stamps[i] AS timestamp, q.close[i] AS close, q.high[i] AS high, q.low[i] AS low, q.open[i] AS open,
            q.volume[i] AS volume, {epoch_to_utc_date("stamps[i]")} AS date
        FROM (
            SELECT *, unnest(range(1, {_MAX_ARRAY_LENGTH} + 1)) AS i
            FROM (SELECT {passthrough_columns}, stamps, unnest(quotes) AS q, unnest(range(len(quotes))) AS quote_index FROM {source})
        )"""


RESPONSES_CTE = f"""
    bodies AS (
        SELECT DISTINCT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.chart.result[0]') END AS doc
        FROM chart_responses
    ),
    responses AS ({validate_documents_sql("bodies")})"""

PROBES_CTE = """
    probes AS (
        SELECT DISTINCT probe_id, run_id, probed_at,
            coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.finance.result') = 'NULL' END, false) AS up
        FROM health_probes
    )"""

SNAPSHOTS_CTE = """
    snapshots AS (
        SELECT snapshot_id, fetched_at, meta.symbol AS symbol, timestamp AS stamps, indicators.quote AS quotes
        FROM price_snapshots
        WHERE symbol <> '' AND stamps IS NOT NULL AND len(quotes) > 0 AND len([
            q FOR q IN quotes IF q.close IS NULL OR q.high IS NULL OR q.low IS NULL OR q.open IS NULL
                OR q.volume IS NULL
        ]) = 0
    ),
    newest_snapshots AS (
        SELECT *
        FROM snapshots QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, snapshot_id DESC) = 1
    )"""

RAW_DOCUMENTS_CTE = f"""
    raw_files AS (
        SELECT regexp_extract(object_key, '(?s)^(.+)/prices\\.json$', 1) AS symbol, modified_at,
            CASE WHEN json_valid(content) THEN CAST(content AS JSON) END AS doc
        FROM bucket_objects WHERE symbol <> ''
    ),
    raw_documents AS ({validate_documents_sql("raw_files")})"""


def _is_invalid_field(index: int, pattern: str, data_type: str) -> str:
    field = f"fields[{index}]"
    is_parseable = f"regexp_full_match({field}, '{pattern}') AND try_cast({field} AS {data_type}) IS NOT NULL"
    return f"{field} <> '' AND NOT ({is_parseable})"


_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"

CSV_LINES_CTE = f"""
    csv_files AS (
        SELECT *, string_split(object_key, '/formatted_prices/')[1] AS symbol,
            regexp_split_to_array(content, '\\r?\\n') AS lines
        FROM bucket_objects
        WHERE strpos(object_key, '/formatted_prices/') > 1 AND ends_with(object_key, '.csv')
    ),
    csv_lines AS (
        SELECT *, string_split(line, ',') AS fields,
            CASE
                WHEN len(fields) <> 7 THEN 'field_count'
                WHEN {_is_invalid_field(1, _INTEGER_PATTERN, "BIGINT")} THEN 'timestamp'
                WHEN {_is_invalid_field(2, _DECIMAL_PATTERN, "DOUBLE")} THEN 'close'
                WHEN {_is_invalid_field(3, _DECIMAL_PATTERN, "DOUBLE")} THEN 'high'
                WHEN {_is_invalid_field(4, _DECIMAL_PATTERN, "DOUBLE")} THEN 'low'
                WHEN {_is_invalid_field(5, _DECIMAL_PATTERN, "DOUBLE")} THEN 'open'
                WHEN {_is_invalid_field(6, _INTEGER_PATTERN, "BIGINT")} THEN 'volume'
                WHEN {_is_invalid_field(7, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")} THEN 'date'
            END AS fault
        FROM (
            SELECT object_key, symbol, unnest(lines) AS line, unnest(range(1, len(lines) + 1)) AS line_number
            FROM csv_files
        )
        WHERE line_number > 1 AND line <> ''
    ),
    loadable_symbols AS (SELECT symbol FROM csv_files EXCEPT SELECT symbol FROM csv_lines WHERE fault IS NOT NULL),
    csv_bars AS (
        SELECT try_cast(fields[1] AS BIGINT) AS timestamp, try_cast(fields[2] AS DOUBLE) AS close,
            try_cast(fields[3] AS DOUBLE) AS high, try_cast(fields[4] AS DOUBLE) AS low,
            try_cast(fields[5] AS DOUBLE) AS open,
            try_cast(fields[6] AS BIGINT) AS volume, try_cast(fields[7] AS DATE) AS date, symbol
        FROM csv_lines SEMI JOIN loadable_symbols USING (symbol)
    )"""

SERIES_CTE = f"""
    series AS (
        SELECT * FROM warehouse_bars
        WHERE symbol IS NOT NULL AND date IS NOT NULL AND {is_price("close")}
        {qualify_latest("symbol, date", BAR_FIELDS_SQL)}
    ),
    steps AS (
        SELECT *, row_number() OVER by_date AS bar, lag(close) OVER by_date AS previous_close,
            close / lag(close) OVER by_date AS growth
        FROM series WINDOW by_date AS (PARTITION BY symbol ORDER BY date)
    ),
    returns AS (SELECT *, growth - 1 AS daily_return FROM steps WHERE bar > 1)"""

MEMBERS_CTE = "members AS (SELECT DISTINCT list_id, symbol FROM watchlists WHERE symbol IS NOT NULL)"

LATEST_VERSIONS_CTE = f"""
    versions AS (
        SELECT * FROM bar_updates WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
        {qualify_latest("symbol, timestamp", "quoted_at, update_id")}
    )"""


def ohlcv_aggregates(order_by: str) -> str:
    """Build the aggregate expressions that resample rows, ordered by `order_by`, into one OHLCV bar."""
    return f"""
        arg_max({finite_or_null("close")}, {order_by}) AS close, max({finite_or_null("high")}) AS high, min({finite_or_null("low")}) AS low,
        arg_min({finite_or_null("open")}, {order_by}) AS open, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars"""
