"""DuckDB reference queries for the snapshot archive jobs."""

from tickloom.queries.common_sql import (
    SNAPSHOTS_CTE,
    BAR_FIELDS_SQL,
    explode_bars_sql,
    qualify_latest,
    is_price,
)
from tickloom.schemas import BAR_FIELDS, QUOTE_FIELDS

_BARS_CTE = f"{SNAPSHOTS_CTE}, bars AS ({explode_bars_sql('snapshots', 'snapshot_id, fetched_at, symbol')})"

_SNAPSHOT_PAIRS_CTE = f"""{_BARS_CTE},
    pairs AS (
        SELECT snapshot_id, symbol, fetched_at,
            lag(snapshot_id) OVER (PARTITION BY symbol ORDER BY fetched_at, snapshot_id) AS previous_snapshot_id
        FROM snapshots QUALIFY previous_snapshot_id IS NOT NULL
    ),
    stamped AS (
        SELECT snapshot_id AS owner, {BAR_FIELDS_SQL} FROM bars WHERE quote_index = 0 AND timestamp IS NOT NULL
        {qualify_latest("snapshot_id, timestamp", "position")}
    ),
    compared AS (
        SELECT snapshot_id, timestamp, earlier.bar AS before, later.bar AS after
        FROM (
            SELECT snapshot_id, timestamp, stamped AS bar FROM pairs JOIN stamped ON owner = previous_snapshot_id
        ) AS earlier
        FULL JOIN (
            SELECT snapshot_id, timestamp, stamped AS bar FROM pairs JOIN stamped ON owner = snapshot_id
        ) AS later
        USING (snapshot_id, timestamp)
    )"""

FLATTEN_SNAPSHOTS = f"WITH {_BARS_CTE} SELECT snapshot_id, quote_index, position, symbol, {BAR_FIELDS_SQL}, date FROM bars"

_BAR_SORT_ORDER = ", ".join(f"bar.{field} NULLS FIRST" for field in BAR_FIELDS)

PACK_PRICE_DOCUMENTS = f"""
    SELECT symbol, count(*) AS bar_count,
        {", ".join(f"list(bar.{field} ORDER BY {_BAR_SORT_ORDER}) AS {field}" for field in BAR_FIELDS)}
    FROM warehouse_bars AS bar WHERE symbol IS NOT NULL GROUP BY symbol"""

_LENGTH_COLUMNS = [f"{field}_length" for field in BAR_FIELDS]

RAGGED_ARRAY_AUDIT = f"""
    WITH measured AS (
        SELECT snapshot_id, CAST(quote_index AS INTEGER) AS quote_index, meta.symbol AS symbol,
            CAST(len(timestamp) AS INTEGER) AS timestamp_length,
            {", ".join(f"CAST(len(q.{field}) AS INTEGER) AS {field}_length" for field in QUOTE_FIELDS)}
        FROM (
            SELECT *, unnest(indicators.quote) AS q, unnest(range(len(indicators.quote))) AS quote_index
            FROM price_snapshots
        )
    )
    SELECT snapshot_id, quote_index, symbol,
        CASE WHEN {" + ".join(_LENGTH_COLUMNS)} IS NULL THEN 'missing' ELSE 'ragged' END AS problem,
        {", ".join(_LENGTH_COLUMNS)}, 6 * greatest({", ".join(_LENGTH_COLUMNS)}) - ({" + ".join(_LENGTH_COLUMNS)}) AS padded_cells
    FROM measured WHERE padded_cells IS DISTINCT FROM 0"""

ACCUMULATE_HISTORY = f"""
    WITH {_BARS_CTE}
    SELECT symbol, date, {BAR_FIELDS_SQL}, snapshot_id,
        count(DISTINCT snapshot_id) OVER (PARTITION BY symbol, date) AS snapshots_seen
    FROM bars WHERE quote_index = 0 AND timestamp IS NOT NULL
    {qualify_latest("symbol, date", "fetched_at, snapshot_id, timestamp, position")}"""

SNAPSHOT_CHANGES = f"""
    WITH {_SNAPSHOT_PAIRS_CTE}
    SELECT snapshot_id, timestamp, symbol, previous_snapshot_id,
        CASE WHEN before.owner IS NULL THEN 'added'
            WHEN after.owner IS NULL THEN 'dropped' ELSE 'revised' END AS change,
        before.close AS old_close, after.close AS new_close, before.volume AS old_volume, after.volume AS new_volume
    FROM compared JOIN pairs USING (snapshot_id)
    WHERE change <> 'revised'
        OR {" OR ".join(f"before.{field} IS DISTINCT FROM after.{field}" for field in QUOTE_FIELDS)}"""

RESTATED_HISTORIES = f"""
    WITH {_SNAPSHOT_PAIRS_CTE}
    SELECT snapshot_id, symbol, previous_snapshot_id, fetched_at, count(*) AS shared_bars,
        median(before.close / after.close) AS factor
    FROM compared JOIN pairs USING (snapshot_id) WHERE {is_price("before.close")} AND {is_price("after.close")}
    GROUP BY ALL HAVING shared_bars >= 20 AND (factor < 0.95 OR factor > 1.05)"""

REDUNDANT_SNAPSHOTS = """
    WITH marked AS (
        SELECT snapshot_id, meta.symbol AS symbol, row_number() OVER by_fetch AS place,
            row_number() OVER by_fetch > 1
                AND timestamp IS NOT DISTINCT FROM lag(timestamp) OVER by_fetch
                AND indicators.quote IS NOT DISTINCT FROM lag(indicators.quote) OVER by_fetch AS is_copy
        FROM price_snapshots
        WHERE meta.symbol <> '' WINDOW by_fetch AS (PARTITION BY meta.symbol ORDER BY fetched_at, snapshot_id)
    )
    SELECT copy.snapshot_id, copy.symbol, original.snapshot_id AS original_id,
        CAST(copy.place - original.place AS INTEGER) AS copy_number
    FROM marked AS copy ASOF JOIN (SELECT * FROM marked WHERE NOT is_copy) AS original
        ON copy.symbol = original.symbol AND copy.place > original.place
    WHERE copy.is_copy"""

RECONCILE_WAREHOUSE = f"""
    WITH {SNAPSHOTS_CTE},
    fetched AS (SELECT symbol, {BAR_FIELDS_SQL} FROM ({explode_bars_sql("newest_snapshots", "symbol")})),
    loaded AS (SELECT symbol, {BAR_FIELDS_SQL} FROM warehouse_bars WHERE symbol IS NOT NULL),
    sorted AS (
        SELECT symbol, 'both' AS side FROM (FROM fetched INTERSECT ALL FROM loaded)
        UNION ALL SELECT symbol, 'snapshot' FROM (FROM fetched EXCEPT ALL FROM loaded)
        UNION ALL SELECT symbol, 'warehouse' FROM (FROM loaded EXCEPT ALL FROM fetched)
    )
    SELECT symbol, snapshot_id, count(*) FILTER (side = 'both') AS matching,
        count(*) FILTER (side = 'snapshot') AS only_in_snapshot,
        count(*) FILTER (side = 'warehouse') AS only_in_warehouse, only_in_snapshot + only_in_warehouse = 0 AS in_sync
    FROM sorted FULL JOIN newest_snapshots USING (symbol) GROUP BY 1, 2"""
