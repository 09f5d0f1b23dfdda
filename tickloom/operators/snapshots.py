"""Operators that flatten the archive of parsed price documents and compare consecutive snapshots.

Every watchlist fetches the benchmark index, so the archive can be heavily skewed towards one symbol. Each
symbol's snapshots are therefore ordered as narrow id rows in time buckets, and the documents themselves
are shuffled only by their unique id or by short sections of that ordering.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import documents
from tickloom.functions.dates import time_bucket, utc_date
from tickloom.functions.json_text import bind_once, to_json_line
from tickloom.functions.prices import is_valid_price, median_of_sorted
from tickloom.operators import ordered
from tickloom.operators.flatten import expand_quotes, explode_quotes, flatten_documents
from tickloom.operators.grouping import max_row_per_key, spread, with_expensive_column
from tickloom.operators.responses import is_valid
from tickloom.operators.units import resolve_common_units
from tickloom.schemas import BAR_COLUMNS, BAR_FIELDS, PRICE_FIELDS, QUOTE_FIELDS
from tickloom.scratch import checkpoint, materialize

FETCH_ORDER = ("fetched_at", "snapshot_id")

_STRETCH_SECONDS = 600
# Snapshots per section. Sections are enlarged if the archive would otherwise fill more than _MAX_SECTIONS.
_SECTION_SNAPSHOTS = 32
_MAX_SECTIONS = 10_000
# A relative change in close below this threshold is a correction, not a restatement.
_RESTATEMENT_TOLERANCE = 0.05
# Number of overlapping closes that confirms a restatement without further evidence.
_AMPLE_OVERLAP = 20
# If all prices of a bar change by more than this factor, it counts as restated regardless of its volume.
_LARGEST_CORRECTION = 1.2


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add `symbol` and `verdict`."""
    symbol = F.col("meta.symbol")
    verdict = documents.verdict(symbol, F.col("timestamp"), F.col("indicators.quote"))
    return snapshots.withColumns({"symbol": symbol, "verdict": verdict}).drop("meta")


def filter_valid_snapshots(snapshots: DataFrame) -> DataFrame:
    return validate_snapshots(snapshots).filter(is_valid()).drop("verdict")


def newest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest valid snapshot for each symbol."""
    return max_row_per_key(filter_valid_snapshots(snapshots), ["symbol"], FETCH_ORDER)


def split_by_period(snapshots: DataFrame, period: Column) -> list[DataFrame]:
    """Split snapshots into one DataFrame per non-empty calendar `period`, oldest first."""
    starts = snapshots.select(period).dropna().distinct().collect()
    return [snapshots.filter(period == start) for (start,) in sorted(starts)]


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """Flatten valid snapshots into bars, keeping the snapshot id, quote index and position for lineage."""
    bars = flatten_documents(
        filter_valid_snapshots(snapshots), ["snapshot_id", "symbol"]
    )
    return bars.select("snapshot_id", "quote_index", "position", "symbol", *BAR_COLUMNS)


def document_struct() -> Column:
    return F.struct("meta", "timestamp", "indicators")


def document_json() -> Column:
    """Serialize a snapshot's document losslessly to a single line of JSON."""
    return to_json_line(document_struct())


def serialize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return (snapshot_id, document) for every snapshot, including invalid ones."""
    return spread(snapshots).select("snapshot_id", document_json().alias("document"))


def find_ragged_quotes(snapshots: DataFrame) -> DataFrame:
    """Find quotes whose six arrays include a null ("missing") or differ in length ("ragged"), with each length."""
    with_symbol = snapshots.withColumn("symbol", F.col("meta.symbol"))
    quotes = expand_quotes(explode_quotes(with_symbol, ["snapshot_id", "symbol"]))
    lengths = [F.array_size(field) for field in BAR_FIELDS]
    padded_cells = len(lengths) * F.greatest(*lengths) - reduce(add, lengths)
    problem = F.when(padded_cells.isNull(), "missing").when(padded_cells > 0, "ragged")
    return quotes.filter(problem.isNotNull()).select(
        "snapshot_id",
        "quote_index",
        "symbol",
        problem.alias("problem"),
        *[
            length.alias(f"{field}_length")
            for field, length in zip(BAR_FIELDS, lengths)
        ],
        padded_cells.alias("padded_cells"),
    )


def _first_quote(fields: Sequence[str]) -> Column:
    """Build a struct of a snapshot's `timestamp` array and the `fields` of its first quote."""
    quote = F.get("indicators.quote", 0)
    return F.struct("timestamp", *[quote[field].alias(field) for field in fields])


def _deduplicate_bars(
    quote: Column, fields: Sequence[str], key_func: Callable[[Column], Column]
) -> Column:
    """Return the bars of a `_first_quote` struct in time order, keeping the last bar per `key_func(timestamp)`.

    Deduplication runs within the document's row to avoid shuffling bars.
    """
    timestamps = quote["timestamp"].alias("timestamp")
    positions = F.sequence(F.lit(0), F.size(quote["timestamp"]))
    bars = F.arrays_zip(
        timestamps,
        positions.alias("position"),
        *[quote[field].alias(field) for field in fields],
    )

    def keep_last_per_key(sorted_bars: Column) -> Column:
        def is_last(bar: Column, index: Column) -> Column:
            key = key_func(bar["timestamp"])
            next_key = key_func(F.get(sorted_bars, index + 1)["timestamp"])
            return key.isNotNull() & ~key.eqNullSafe(next_key)

        return F.filter(sorted_bars, is_last)

    return bind_once(F.sort_array(bars), keep_last_per_key)


def _fetch_order_window(ids: DataFrame) -> ordered.SkewAwareWindow:
    return ordered.SkewAwareWindow.of(
        ids, ["symbol"], FETCH_ORDER, time_bucket("fetched_at", _STRETCH_SECONDS)
    )


def extract_daily_bars(valid_snapshots: DataFrame) -> DataFrame:
    """Extract one bar per snapshot and UTC date from the first quote, with `snapshots_seen` set to 1."""
    passthrough_columns = [
        name
        for name in valid_snapshots.columns
        if name not in ("timestamp", "indicators")
    ]
    deduplicated = _deduplicate_bars(_first_quote(QUOTE_FIELDS), QUOTE_FIELDS, utc_date)
    bars = (
        spread(valid_snapshots)
        .select(*passthrough_columns, F.inline(deduplicated))
        .drop("position")
    )
    return bars.withColumns(
        {"date": utc_date("timestamp"), "snapshots_seen": F.lit(1).cast("bigint")}
    )


def merge_days(candidates: DataFrame) -> DataFrame:
    """Keep the most recently fetched bar per symbol and date, summing `snapshots_seen` over the group."""
    renamed = candidates.withColumnRenamed("snapshots_seen", "_seen")
    total_seen = F.sum("_seen").alias("snapshots_seen")
    return max_row_per_key(renamed, ["symbol", "date"], FETCH_ORDER, total_seen).drop(
        "_seen"
    )


def _split_into_sections(pairs: DataFrame, length: int) -> DataFrame:
    """Return the `first` and `last` snapshot of each `section` of `length` pairs, for symbols with multiple sections.

    Adjacent sections share their boundary snapshot, so every pair falls within exactly one section.
    """
    starts = pairs.filter((F.col("place") - 1) % length == 0)
    last = F.lead("previous").over(Window.partitionBy("symbol").orderBy(*FETCH_ORDER))
    sections = starts.select("symbol", "place", "previous", last).toDF(
        "symbol", "section", "first", "last"
    )
    return sections.filter((F.col("section") > 1) | F.col("last").isNotNull())


def _paired_in_sections(quotes: DataFrame, sections: DataFrame) -> DataFrame:
    """Pair each `new` quote with its predecessor (`old`) in a single shuffle. Snapshot ids must be unique."""
    snapshot = F.struct(*FETCH_ORDER)
    in_section = (F.col("symbol") == F.col("owner")) & snapshot.between(
        F.col("first"), F.coalesce("last", snapshot)
    )
    # Safe to broadcast: at most 2 * _MAX_SECTIONS narrow rows, regardless of archive size.
    with_section = quotes.join(
        F.broadcast(sections.withColumnRenamed("symbol", "owner")), in_section, "left"
    )
    window = Window.partitionBy("symbol", "section").orderBy(*FETCH_ORDER)
    lag_columns = {
        "previous_snapshot_id": F.lag("snapshot_id").over(window),
        "old": F.lag("new").over(window),
    }
    return with_section.withColumns(lag_columns).dropna(subset=["previous_snapshot_id"])


def _pair_quotes_by_id(quotes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pair consecutive quotes by id in three shuffles. A duplicate id matches all its quotes; a null id matches none."""
    new_quotes = quotes.select("snapshot_id", "new")
    return (
        pairs.withColumn("previous_snapshot_id", F.col("previous.snapshot_id"))
        # Force sort-merge joins: quotes are far larger in memory than on disk, so they must not be auto-broadcast.
        .join(new_quotes.hint("merge"), "snapshot_id").join(
            new_quotes.toDF("previous_snapshot_id", "old").hint("merge"),
            "previous_snapshot_id",
        )
    )


def _align_with_previous_snapshot(
    valid_snapshots: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return each snapshot that has a predecessor, with a `bars` map from timestamp to the `old` and `new` bar.

    Only the `fields` arrays are shuffled. They are converted to the larger bar structs after pairing.
    """
    ids = materialize(spread(valid_snapshots.select("symbol", *FETCH_ORDER)))
    ranked = _fetch_order_window(ids).add(
        ids,
        previous=ordered.previous(F.struct(*FETCH_ORDER)),
        place=ordered.count_before(),
    )
    pairs = ranked.dropna(subset=["previous"])
    quotes = valid_snapshots.select(
        "symbol", *FETCH_ORDER, _first_quote(fields).alias("new")
    )
    snapshot_count = ids.count()
    if ids.select("snapshot_id").dropna().distinct().count() == snapshot_count:
        paired_quotes = _paired_in_sections(
            quotes,
            _split_into_sections(
                pairs, max(_SECTION_SNAPSHOTS, snapshot_count // _MAX_SECTIONS + 1)
            ),
        )
    else:
        paired_quotes = _pair_quotes_by_id(quotes, pairs)

    def index_by_timestamp(quote_column: str) -> Column:
        bars = _deduplicate_bars(
            F.col(quote_column), fields, lambda timestamp: timestamp
        )
        return F.map_from_entries(
            F.transform(bars, lambda bar: F.struct(bar["timestamp"], bar))
        )

    bars = F.map_zip_with(
        index_by_timestamp("old"),
        index_by_timestamp("new"),
        lambda _, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    return paired_quotes.select(
        "snapshot_id",
        "symbol",
        "previous_snapshot_id",
        "fetched_at",
        bars.alias("bars"),
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the bars "added", "dropped" or "revised" in each valid snapshot relative to the previous one."""
    old, new = F.col("bar.old"), F.col("bar.new")
    is_revised = reduce(
        or_, [~old[field].eqNullSafe(new[field]) for field in QUOTE_FIELDS]
    )
    change = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(is_revised, "revised")
    )
    pairs = _align_with_previous_snapshot(
        filter_valid_snapshots(snapshots), QUOTE_FIELDS
    )
    # With a plain explode, Spark would evaluate each map a second time just to check whether it is empty.
    bars = pairs.select("*", F.explode_outer("bars").alias("timestamp", "bar")).dropna(
        subset=["timestamp"]
    )
    return bars.filter(change.isNotNull()).select(
        "snapshot_id",
        "timestamp",
        "symbol",
        "previous_snapshot_id",
        change.alias("change"),
        old["close"].alias("old_close"),
        new["close"].alias("new_close"),
        old["volume"].alias("old_volume"),
        new["volume"].alias("new_volume"),
    )


def detect_restatements(
    valid_snapshots: DataFrame,
    min_shared_bars: int = _AMPLE_OVERLAP,
    tolerance: float = _RESTATEMENT_TOLERANCE,
) -> DataFrame:
    """Find snapshots whose closes are the previous snapshot's closes divided by a common `factor`."""

    def close_ratio(bar: Column) -> Column:
        old = bar["old"]["close"]
        new = bar["new"]["close"]
        return F.when(is_valid_price(old) & is_valid_price(new), old / new)

    ratios = F.sort_array(
        F.array_compact(F.transform(F.map_values("bars"), close_ratio))
    )
    factors = with_expensive_column(
        _align_with_previous_snapshot(valid_snapshots, ["close"]), "ratios", ratios
    ).select(
        "snapshot_id",
        "symbol",
        "previous_snapshot_id",
        "fetched_at",
        F.size("ratios").cast("bigint").alias("shared_bars"),
        median_of_sorted(F.col("ratios")).alias("factor"),
    )
    exceeds_tolerance = ~F.col("factor").between(1 - tolerance, 1 + tolerance)
    return factors.filter((F.col("shared_bars") >= min_shared_bars) & exceeds_tolerance)


def _pair_with_previous_row(
    df: DataFrame, keys: Sequence[str], values: Column
) -> DataFrame:
    """Pair consecutive rows per key, returning the `older` and `newer` snapshots and their `old` and `new` values."""
    snapshot = F.struct(*FETCH_ORDER)
    previous_row = ordered.previous(
        F.struct(snapshot.alias("older"), values.alias("old"))
    )
    paired = ordered.with_running_aggregates(
        df,
        keys,
        FETCH_ORDER,
        time_bucket("fetched_at", _STRETCH_SECONDS),
        before=previous_row,
    )
    return paired.dropna(subset=["before"]).select(
        "before.*", snapshot.alias("newer"), values.alias("new")
    )


def _is_rescaled(old: Column, new: Column) -> Column:
    """Check whether a bar's other fields are consistent with a split at the ratio of its old and new close.

    Other prices must scale by the same ratio. Volume must scale inversely, unless the change is too large for a correction.
    """
    ratio = old["close"] / new["close"]

    def matches_ratio(field_ratio: Column) -> Column:
        return F.abs(F.try_divide(field_ratio, ratio) - 1) <= _RESTATEMENT_TOLERANCE / 2

    price_checks = [
        F.coalesce(matches_ratio(F.try_divide(old[field], new[field])), F.lit(True))
        for field in PRICE_FIELDS
    ]
    volume_check = F.coalesce(
        matches_ratio(F.try_divide(new["volume"], old["volume"])), F.lit(False)
    )
    return reduce(and_, price_checks) & (
        volume_check | ~ratio.between(1 / _LARGEST_CORRECTION, _LARGEST_CORRECTION)
    )


def _compute_adjustment_factors(valid_snapshots: DataFrame) -> DataFrame:
    """Compute the divisor that converts each snapshot's prices to the units of its symbol's latest snapshot.

    Each close is compared with the next one fetched for the same bar, and the factor between two snapshots is the
    median ratio. A sparse snapshot thus gets its own factor and can't mask a restatement between others. A few
    changed closes may just be corrections, so in a small overlap most bars must be rescaled across all fields. A
    snapshot is assumed to share the next one's units only when no chain of overlapping bars connects them.
    """
    deduplicated = _deduplicate_bars(
        _first_quote(QUOTE_FIELDS), QUOTE_FIELDS, lambda timestamp: timestamp
    )
    bars = spread(valid_snapshots).select(
        "symbol", *FETCH_ORDER, F.inline(deduplicated)
    )
    valid_bars = materialize(bars.filter(is_valid_price("close")).drop("position"))
    old = F.col("old")
    new = F.col("new")
    support = F.count("*")
    median_ratio = F.median(old["close"] / new["close"])
    is_confirmed = (support >= _AMPLE_OVERLAP) | (
        2 * F.count_if(_is_rescaled(old, new)) > support
    )
    factor = F.when(
        (F.abs(median_ratio - 1) > _RESTATEMENT_TOLERANCE) & is_confirmed, median_ratio
    ).otherwise(1.0)
    bar_pairs = _pair_with_previous_row(
        valid_bars, ["symbol", "timestamp"], F.struct(*QUOTE_FIELDS)
    )
    measured_edges = bar_pairs.groupBy("older", "newer").agg(
        factor.alias("factor"), support.alias("support")
    )
    ids = materialize(valid_snapshots.select("symbol", *FETCH_ORDER))
    snapshot_pairs = _pair_with_previous_row(ids, ["symbol"], F.lit(1.0))
    fallback_edges = snapshot_pairs.select(
        "older", "newer", new.alias("factor"), F.lit(0).alias("support")
    )
    units = resolve_common_units(
        ids.select(F.struct(*FETCH_ORDER).alias("node")), measured_edges, fallback_edges
    )
    return units.select("node.snapshot_id", F.col("factor").alias("adjustment"))


def build_split_adjusted_history(snapshots: DataFrame) -> DataFrame:
    """Build one bar per symbol and day from all valid snapshots, in the units of the symbol's latest snapshot.

    Each day comes from the latest snapshot that contains it. Its prices are divided, and its volume is
    multiplied, by `adjustment`: the product of the factors of all later restatements.
    """
    valid_snapshots = filter_valid_snapshots(snapshots)
    with_adjustment = valid_snapshots.join(
        materialize(_compute_adjustment_factors(valid_snapshots)), "snapshot_id"
    )
    adjustment = F.col("adjustment")
    volume = F.col("volume")
    return merge_days(extract_daily_bars(with_adjustment)).select(
        "symbol",
        "date",
        "timestamp",
        *[(F.col(field) / adjustment).alias(field) for field in PRICE_FIELDS],
        F.when(adjustment == 1, volume)
        .otherwise(F.round(volume * adjustment).try_cast("bigint"))
        .alias("volume"),
        "snapshot_id",
        "adjustment",
    )


def find_redundant_snapshots(snapshots: DataFrame) -> DataFrame:
    """Find snapshots whose arrays duplicate the previous snapshot's, with the first snapshot of each duplicate run.

    Arrays are compared by the SHA-256 of their JSON form, so only 32 bytes per snapshot are shuffled.
    """
    arrays_json = to_json_line(
        F.struct("timestamp", F.col("indicators.quote").alias("quote"))
    )
    # Normalize -0.0 to 0.0: they are equal but serialize differently.
    digest = F.unhex(F.sha2(F.regexp_replace(arrays_json, r"-(0\.0[,\]])", "$1"), 256))
    with_symbol = spread(snapshots.filter(F.col("meta.symbol") != ""))
    ids = checkpoint(
        with_symbol.select(
            F.col("meta.symbol").alias("symbol"), *FETCH_ORDER, digest.alias("digest")
        )
    )
    window = _fetch_order_window(ids)
    lagged = window.add(
        ids,
        previous=ordered.previous(F.struct(*FETCH_ORDER, "digest")),
        place=ordered.count_before(),
    )
    flagged = lagged.withColumn(
        "is_copy", F.col("digest").eqNullSafe(F.col("previous.digest"))
    )
    original = F.when(~F.col("is_copy"), F.struct("place", "snapshot_id"))
    return (
        window.add(flagged, original=ordered.max_before(original))
        .filter("is_copy")
        .select(
            "snapshot_id",
            "symbol",
            F.col("original.snapshot_id").alias("original_id"),
            (F.col("place") - F.col("original.place")).cast("int").alias("copy_number"),
        )
    )


def reconcile(snapshots: DataFrame, bars: DataFrame) -> DataFrame:
    """Count, per symbol, the bars found in both its latest snapshot and the warehouse, and those in only one."""
    latest = newest_snapshots(snapshots)
    fetched = flatten_documents(latest).select(
        "symbol", *BAR_FIELDS, F.lit(True).alias("fetched")
    )
    stored = bars.dropna(subset=["symbol"]).select(
        "symbol", *BAR_FIELDS, F.lit(False).alias("fetched")
    )
    bar_counts = (
        fetched.unionByName(stored)
        .groupBy("symbol", *BAR_FIELDS)
        .agg(
            F.count_if("fetched").alias("fetched"),
            F.count_if(~F.col("fetched")).alias("stored"),
        )
    )
    matching = F.least("fetched", "stored")
    symbol_counts = bar_counts.groupBy("symbol").agg(
        F.sum(matching).alias("matching"),
        F.sum(F.col("fetched") - matching).alias("only_in_snapshot"),
        F.sum(F.col("stored") - matching).alias("only_in_warehouse"),
    )
    unmatched_columns = ["only_in_snapshot", "only_in_warehouse"]
    report = (
        latest.select("symbol", "snapshot_id")
        .join(symbol_counts, "symbol", "full")
        .fillna(0, ["matching", *unmatched_columns])
    )
    return report.withColumn(
        "in_sync", reduce(and_, [F.col(name) == 0 for name in unmatched_columns])
    )
