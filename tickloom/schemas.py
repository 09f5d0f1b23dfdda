"""Column lists and explicit schemas. The library never infers a schema from data."""

PRICE_FIELDS = ("close", "high", "low", "open")
QUOTE_FIELDS = (*PRICE_FIELDS, "volume")
BAR_FIELDS = ("timestamp", *QUOTE_FIELDS)

# Column order in CSV files and in the warehouse; loads match columns by position.
BAR_COLUMNS = (*BAR_FIELDS, "date")
WAREHOUSE_COLUMNS = (*BAR_COLUMNS, "symbol")

BAR_SCHEMA = "timestamp bigint, close double, high double, low double, open double, volume bigint, date date"
WAREHOUSE_BAR_SCHEMA = f"{BAR_SCHEMA}, symbol string"

QUOTE_SCHEMA = (
    "struct<close: array<double>, high: array<double>, low: array<double>,"
    " open: array<double>, volume: array<bigint>>"
)
PRICE_ARRAYS_SCHEMA = (
    f"timestamp array<bigint>, indicators struct<quote: array<{QUOTE_SCHEMA}>>"
)
ARCHIVED_DOCUMENT_SCHEMA = f"meta struct<symbol: string, currency: string, exchange: string, name: string>, {PRICE_ARRAYS_SCHEMA}"

TABLE_SCHEMAS = {
    "exchanges": "exchange_code string, exchange_name string, time_zone string, currency string",
    "trading_days": "exchange_code string, trade_date date",
    "instruments": (
        "symbol string, name string, exchange_code string, kind string, sector string,"
        " listed_on date, delisted_on date"
    ),
    "watchlists": "list_id bigint, symbol string",
    "fetch_runs": "run_id bigint, list_id bigint, run_kind string, started_at timestamp",
    "health_probes": "probe_id bigint, run_id bigint, probed_at timestamp, status int, body string",
    "chart_responses": (
        "response_id bigint, run_id bigint, requested_symbol string, status int, body string,"
        " error string, fetched_at timestamp"
    ),
    "bucket_objects": "object_key string, modified_at timestamp, content string",
    "price_snapshots": f"snapshot_id bigint, fetched_at timestamp, {ARCHIVED_DOCUMENT_SCHEMA}",
    "warehouse_bars": WAREHOUSE_BAR_SCHEMA,
    "bar_updates": (
        "update_id bigint, symbol string, timestamp bigint, close double, high double, low double,"
        " open double, volume bigint, quoted_at timestamp, received_at timestamp"
    ),
}
