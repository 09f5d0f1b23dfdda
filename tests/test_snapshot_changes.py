"""Tests for diffing consecutive snapshots. All symbols and prices are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SECONDS_PER_DAY,
    JAN_2_OPEN_TIMESTAMP,
    at,
    document,
    make_df,
    physical_plan,
    collect_sorted_rows,
)
from tickloom.operators import grouping, snapshots
from tickloom.queries import archive
from tickloom.session import temporary_settings

CLOSE_CHANGE_COLUMNS = (
    "snapshot_id",
    "previous_snapshot_id",
    "change",
    "old_close",
    "new_close",
)


def make_snapshot(snapshot_id, fetch_second, symbol, closes, **overrides):
    fetched_at = None if fetch_second is None else at(fetch_second)
    return {
        "snapshot_id": snapshot_id,
        "fetched_at": fetched_at,
        **document(symbol, closes),
        **overrides,
    }


def compute_snapshot_changes(spark, rows):
    return snapshots.diff_snapshots(make_df(spark, "price_snapshots", rows))


@pytest.mark.parametrize("job", [archive.snapshot_changes, archive.restated_histories])
def test_prices_are_shuffled_once(spark, sample_dir, job):
    plan = physical_plan(job(spark, sample_dir))

    # The second exchange only shuffles the narrow ID rows.
    assert plan.count("- Exchange ") == 2
    assert plan.count("map_zip_with") == 1


@pytest.mark.parametrize("rows_per_key", [9, 20_000])
def test_skewed_symbol_is_split_across_tasks_without_losing_pairs(
    spark, monkeypatch, rows_per_key
):
    monkeypatch.setattr(grouping, "ROWS_PER_KEY", rows_per_key)
    monkeypatch.setattr(snapshots, "_SECTION_SNAPSHOTS", 4)
    ids_by_symbol = {
        "INDEX": range(100, 160),
        "FITS": range(200, 205),
        "OVER": range(300, 306),
        "ALONE": range(1),
    }
    # Three snapshots share each fetch time, and the first few have a null fetch time.
    rows = [
        make_snapshot(n, n // 3 * 400 if n > 106 else None, symbol, [float(n)])
        for symbol, snapshot_ids in ids_by_symbol.items()
        for n in reversed(snapshot_ids)
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_sorted_rows(
            compute_snapshot_changes(spark, rows).withColumn(
                "task", F.spark_partition_id()
            ),
            *CLOSE_CHANGE_COLUMNS,
            "task",
        )

    expected = [
        (n, n - 1, "revised", n - 1, n)
        for snapshot_ids in ids_by_symbol.values()
        for n in snapshot_ids[1:]
    ]
    assert [row[:-1] for row in actual] == expected
    assert len({row[-1] for row in actual if row[0] in ids_by_symbol["INDEX"]}) > 3


def test_section_size_grows_to_bound_section_count(spark, monkeypatch):
    original_paired_in_sections = snapshots._paired_in_sections
    section_counts = []

    def record_section_count(quotes, sections):
        section_counts.append(sections.count())
        return original_paired_in_sections(quotes, sections)

    monkeypatch.setattr(snapshots, "_paired_in_sections", record_section_count)
    monkeypatch.setattr(snapshots, "_SECTION_SNAPSHOTS", 2)
    monkeypatch.setattr(snapshots, "_MAX_SECTIONS", 10)
    rows = [
        make_snapshot(n, n, "INDEX" if n % 2 else f"S{n // 4}", [float(n)])
        for n in range(400)
    ]

    assert compute_snapshot_changes(spark, rows).count() == 199 + 100
    assert section_counts == [5]


def test_handles_empty_invalid_and_ragged_snapshots(spark):
    rows = [
        make_snapshot(1, None, "A", []),
        make_snapshot(2, 2, "A", []),
        make_snapshot(
            3,
            3,
            "A",
            [1.0, 2.0, 3.0],
            timestamp=[
                JAN_2_OPEN_TIMESTAMP,
                None,
                JAN_2_OPEN_TIMESTAMP,
                JAN_2_OPEN_TIMESTAMP + SECONDS_PER_DAY,
            ],
        ),
        make_snapshot(4, 4, "A", [9.0], indicators=None),
        make_snapshot(5, 5, "A", [3.0]),
        *[
            make_snapshot(n, n, symbol, [float(n)])
            for n, symbol in enumerate([None, None, "", ""], 6)
        ],
    ]
    assert collect_sorted_rows(
        compute_snapshot_changes(spark, rows), *CLOSE_CHANGE_COLUMNS
    ) == [
        (3, 2, "added", None, None),
        (3, 2, "added", None, 3.0),
        (5, 3, "dropped", None, None),
    ]
    assert collect_sorted_rows(compute_snapshot_changes(spark, [])) == []


def test_duplicate_id_matches_all_its_documents_and_null_id_matches_none(spark):
    duplicate_id_rows = [make_snapshot(n, n, "A", [float(n)]) for n in (1, 2, 2)]
    assert (
        collect_sorted_rows(
            compute_snapshot_changes(spark, duplicate_id_rows), *CLOSE_CHANGE_COLUMNS
        )
        == [(2, 1, "revised", 1.0, 2.0)] * 2
    )

    null_id_rows = [
        make_snapshot(None if n == 2 else n, n, "A", [float(n)]) for n in (1, 2, 3, 4)
    ]
    assert collect_sorted_rows(
        compute_snapshot_changes(spark, null_id_rows), *CLOSE_CHANGE_COLUMNS
    ) == [(4, 3, "revised", 3.0, 4.0)]
