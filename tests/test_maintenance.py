"""Table maintenance jobs produce the same result when interrupted, rerun or run in a different order."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SECONDS_PER_DAY,
    JAN_2_OPEN_TIMESTAMP,
    assert_same_rows,
    at,
    document,
    make_df,
    inject_before_next_call,
    collect_sorted_rows,
    run_sql,
)
from tickloom.operators import quality, snapshots
from tickloom.plans import maintenance
from tickloom.queries import archive_sql, updates_sql
from tickloom.sources.tables import read_table, read_tables

RUN_DAY = date(2025, 3, 31)


def stop(*_, **__):
    raise InterruptedError


def open_warehouse_and_archive(spark, name, root):
    return maintenance.get_or_create_monthly_warehouse(
        spark, name, root
    ), maintenance.get_or_create_monthly_archive(spark, f"{name}_archive", root)


def test_merge_updates_can_be_rerun_after_partial_merge(
    spark, odd_dir, table_name, root
):
    bars_df, updates_df = read_tables(spark, odd_dir, "warehouse_bars", "bar_updates")
    warehouse = maintenance.get_or_create_monthly_warehouse(spark, table_name, root)
    warehouse.append(bars_df)

    maintenance.merge_updates(
        updates_df.filter(F.col("update_id") < 300), warehouse, root
    )
    ignored_df = maintenance.merge_updates(updates_df, warehouse, root)
    assert_same_rows(warehouse.read(), run_sql(odd_dir, updates_sql.MERGE_BAR_UPDATES))
    assert_same_rows(
        ignored_df,
        run_sql(odd_dir, "FROM bar_updates WHERE symbol IS NULL OR timestamp IS NULL"),
    )


def test_archiving_expired_bars_does_not_lose_or_duplicate_rows(
    spark, odd_dir, table_name, root, monkeypatch
):
    bars_df = read_table(spark, odd_dir, "warehouse_bars")
    warehouse, archive = open_warehouse_and_archive(spark, table_name, root)
    warehouse.append(bars_df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "_land", stop)
        maintenance.archive_expired_bars(warehouse, archive, date(2025, 2, 15))
    for _ in range(2):
        assert_same_rows(
            maintenance.archive_expired_bars(warehouse, archive, RUN_DAY),
            run_sql(odd_dir, updates_sql.EXPIRE_OLD_BARS),
        )
    assert_same_rows(warehouse.read().union(archive.read().drop("move")), bars_df)


@pytest.mark.parametrize("overtaken", [False, True], ids=["stopped", "overtaken"])
def test_row_is_archived_once_despite_interleaved_upsert(
    spark, table_name, root, monkeypatch, overtaken
):
    warehouse, archive = open_warehouse_and_archive(spark, table_name, root)
    warehouse.append(
        make_df(spark, "warehouse_bars", [{"symbol": "A", "date": date(2020, 1, 2)}])
    )

    def upsert_from_other_writer():
        other_writer, _ = open_warehouse_and_archive(spark, table_name, root)
        other_writer.upsert(
            make_df(
                spark, "warehouse_bars", [{"symbol": "B", "date": date(2020, 1, 3)}]
            ),
            ["symbol", "date"],
        )

    if overtaken:
        inject_before_next_call(
            monkeypatch, warehouse, "_land", upsert_from_other_writer
        )
    else:
        inject_before_next_call(monkeypatch, warehouse, "_land", stop)
        with pytest.raises(InterruptedError):
            maintenance.archive_expired_bars(warehouse, archive, RUN_DAY)
        upsert_from_other_writer()
    counts_df = maintenance.archive_expired_bars(warehouse, archive, RUN_DAY)
    assert collect_sorted_rows(counts_df, "symbol", "kept", "archived") == [
        ("A", 0, 1),
        ("B", 0, 1),
    ]


def test_identical_row_expiring_later_is_appended_to_archive(spark, table_name, root):
    warehouse, archive = open_warehouse_and_archive(spark, table_name, root)
    for num_copies, expected_archived_count in ((3, 3), (1, 4)):
        warehouse.append(
            make_df(
                spark,
                "warehouse_bars",
                [{"symbol": "A", "date": date(2020, 1, 2)}] * num_copies,
            )
        )
        counts_df = maintenance.archive_expired_bars(warehouse, archive, RUN_DAY)
        assert collect_sorted_rows(counts_df, "kept", "archived") == [
            (0, expected_archived_count)
        ]


def test_merge_renamed_is_idempotent_after_interruption(
    spark, table_name, root, monkeypatch
):
    warehouse, archive = open_warehouse_and_archive(spark, table_name, root)
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    rows = [
        ("NEW", may, 1.0),
        ("OLD", may, 2.0),
        ("OLD", may, 2.0),
        ("OLD", june, 3.0),
        ("OLDER", june, 4.0),
    ]
    rows += [("OLDER", None, 5.0), ("OLD", None, 6.0), (None, may, 7.0)]
    warehouse.append(
        make_df(
            spark,
            "warehouse_bars",
            [dict(zip(("symbol", "date", "close"), row)) for row in rows],
        )
    )
    aliases_df = make_df(
        spark,
        "requested_symbol string, current_symbol string, hops int",
        [("OLD", "NEW", 1), ("OLDER", "NEW", 2)],
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "_land", stop)
        maintenance.merge_renamed(aliases_df, warehouse, archive)
    for _ in range(2):
        maintenance.merge_renamed(aliases_df, warehouse, archive)
    assert collect_sorted_rows(warehouse.read(), "symbol", "close") == [
        (None, 7.0),
        *[("NEW", close) for close in (1, 3, 5, 6)],
    ]
    assert collect_sorted_rows(archive.read(), "symbol", "close") == [
        ("OLD", 2.0),
        ("OLD", 2.0),
        ("OLDER", 4.0),
    ]


def test_accumulate_history_handles_overlapping_batches_and_interruption(
    spark, odd_dir, table_name, root, monkeypatch
):
    snapshots_df = read_table(spark, odd_dir, "price_snapshots")
    maintenance.accumulate_history(
        snapshots_df.filter(F.col("snapshot_id") > 200), table_name, root
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(snapshots, "merge_days", stop)
        maintenance.accumulate_history(snapshots_df, table_name, root)
    maintenance.accumulate_history(
        snapshots_df.filter(F.col("snapshot_id").between(100, 300)), table_name, root
    )
    maintenance.HistoryTable(spark, table_name, root).compact()

    history_df = maintenance.accumulate_history(
        snapshots_df.filter(F.col("snapshot_id") < 150), table_name, root
    )
    assert_same_rows(history_df, run_sql(odd_dir, archive_sql.ACCUMULATE_HISTORY))


def test_every_row_is_kept_dropped_or_quarantined(spark, odd_dir, table_name, root):
    bars_df = read_table(spark, odd_dir, "warehouse_bars")
    clean_df, quarantine_df = maintenance.publish_clean_bars(bars_df, table_name, root)

    assert (
        clean_df.agg(F.sum(F.col("dropped_copies") + 1)).first()[0]
        + quarantine_df.count()
        == bars_df.count()
    )
    assert {reason for (reason,) in collect_sorted_rows(quarantine_df, "reason")} == {
        "no_symbol",
        "incomplete",
        "bad_price",
        "bad_range",
        "bad_volume",
    }
    assert_same_rows(
        quality.clean_bars(clean_df).drop("dropped_copies"),
        clean_df.drop("dropped_copies"),
    )


def archived(spark, *documents):
    """Build a snapshots DataFrame with ascending fetch times and descending snapshot IDs."""
    return make_df(
        spark,
        "price_snapshots",
        [
            {"snapshot_id": -n, "fetched_at": at(n), **doc}
            for n, doc in enumerate(documents)
        ],
    )


def test_older_bars_are_adjusted_for_every_later_split(spark):
    expected_closes = [10.0 + day for day in range(50)]

    def make_snapshot(symbol, first_day, scale):
        return document(
            symbol,
            [close * scale for close in expected_closes[first_day : first_day + 30]],
            JAN_2_OPEN_TIMESTAMP + first_day * SECONDS_PER_DAY,
        )

    # Both splits must be detected despite the empty and invalid snapshots in between.
    split_snapshots = [
        make_snapshot("A", 0, 8),
        make_snapshot("A", 5, 8),
        document("A", []),
        make_snapshot("A", 10, 2),
        {**make_snapshot("A", 12, 99), "indicators": None},
        make_snapshot("A", 20, 1),
    ]
    history_df = snapshots.build_split_adjusted_history(
        archived(
            spark, *split_snapshots, make_snapshot("B", 0, 1), make_snapshot("B", 20, 1)
        )
    )

    for symbol in "AB":
        symbol_rows = collect_sorted_rows(
            history_df.filter(F.col("symbol") == symbol),
            "date",
            "close",
            "low",
            "volume",
            "adjustment",
        )
        assert (
            [row[1] for row in symbol_rows]
            == [row[2] for row in symbol_rows]
            == pytest.approx(expected_closes)
        )
        expected_factors = [8] * 10 + [2] * 10 + [1] * 30 if symbol == "A" else [1] * 50
        assert [row[4] for row in symbol_rows] == pytest.approx(expected_factors)
        assert [row[3] for row in symbol_rows] == [
            100 * factor for factor in expected_factors
        ]


def test_sparse_snapshots_get_their_own_adjustment_factor(spark):
    def make_snapshot(symbol, close, first_day, num_days):
        return document(
            symbol,
            [close] * num_days,
            JAN_2_OPEN_TIMESTAMP + first_day * SECONDS_PER_DAY,
        )

    cases = [
        *(
            make_snapshot("BETWEEN", 100.0, 0, 30),
            make_snapshot("BETWEEN", 50.0, 3, 4),
            make_snapshot("BETWEEN", 50.0, 5, 30),
        ),
        *(make_snapshot("NEWEST", 100.0, 0, 30), make_snapshot("NEWEST", 50.0, 27, 4)),
        # The sparse snapshot overlaps only the previous snapshot.
        *(
            make_snapshot("BEHIND", 100.0, 0, 30),
            make_snapshot("BEHIND", 100.0, 0, 4),
            make_snapshot("BEHIND", 50.0, 28, 30),
        ),
        # The first snapshot overlaps no other, so it is assumed to have the same price scale as the second.
        *(
            make_snapshot("APART", 100.0, 0, 3),
            make_snapshot("APART", 100.0, 10, 30),
            make_snapshot("APART", 50.0, 20, 30),
        ),
    ]
    close_counts_df = (
        snapshots.build_split_adjusted_history(archived(spark, *cases))
        .groupBy("symbol", "close")
        .count()
    )
    assert collect_sorted_rows(close_counts_df) == [
        ("APART", 50.0, 43),
        ("BEHIND", 50.0, 58),
        ("BETWEEN", 50.0, 35),
        ("NEWEST", 50.0, 31),
    ]


def test_single_day_revision_is_a_split_only_if_all_prices_and_volume_are_rescaled(
    spark,
):
    def make_original_and_revision(symbol, close, other_prices, volume):
        revised_doc = document(
            symbol, [other_prices], JAN_2_OPEN_TIMESTAMP + 29 * SECONDS_PER_DAY
        )
        revised_doc["indicators"]["quote"][0] |= {"close": [close], "volume": [volume]}
        return document(symbol, [100.0] * 30), revised_doc

    # A revises all prices and the volume, B only the close, and C all prices but not the volume.
    cases = [
        *make_original_and_revision("A", 90.0, 90.0, 111),
        *make_original_and_revision("B", 50.0, 100.0, 100),
        *make_original_and_revision("C", 107.0, 107.0, 100),
    ]
    close_counts_df = (
        snapshots.build_split_adjusted_history(archived(spark, *cases))
        .groupBy("symbol", F.round("close", 6))
        .count()
    )
    assert collect_sorted_rows(close_counts_df) == [
        ("A", 90, 30),
        ("B", 50, 1),
        ("B", 100, 29),
        ("C", 100, 29),
        ("C", 107, 1),
    ]
