from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import plain_versions
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tickloom.llm import frames, merkle
from tickloom.operators import grouping

FIELDS = ("doc_id", "source", "text")
SIZES = {None: 4, "": 1, "a": 9, "b": 10, "￿": 2, "😀": 3, "hot": 40}
SOURCES = [source for source, size in SIZES.items() for _ in range(size)]
ROWS = [
    (7 * i % 101 - 20, source, EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)])
    for i, source in enumerate(SOURCES)
]
ROWS += [
    ROWS[-1],
    (ROWS[-1][0], "hot", "same id"),
    (None, "a", "no id"),
    (None, None, None),
]


def leaves(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    return merkle.compute_leaves(
        with_conflicting_columns(df).withColumn("leaf", F.lit(0)),
        FIELDS,
        "doc_id",
        "source",
    )


def listed(proofs):
    return sorted(((*row[:4], list(map(tuple, row[4]))) for row in proofs), key=repr)


@pytest.mark.parametrize(("arity", "rows_per_key"), [(2, 20_000), (3, 12), (5, 20_000)])
def test_proofs_match_reference(spark, monkeypatch, arity, rows_per_key):
    monkeypatch.setattr(grouping, "ROWS_PER_KEY", rows_per_key)
    manifest = merkle.build_manifest(leaves(spark, ROWS), arity)

    expected = plain_versions.reference_manifest_proofs(
        [(*row[:2], plain_versions.leaf(*row)) for row in ROWS], arity
    )
    assert listed(manifest.proofs().collect()) == listed(expected)
    assert {plain_versions.folded(row[1], row[4]) for row in expected} == {
        manifest.root()
    }
    assert {group: count for group, count, _ in manifest.subroots().collect()} == {
        **SIZES,
        None: 5,
        "a": 10,
        "hot": 42,
    }


def test_stored_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [
        (1, "a", "kept"),
        (2, "a", "two\nlines"),
        (3, "b", None),
        (4, "b", "lost"),
        (5, "b", "x"),
        (5, "b", "y"),
    ]
    rows += [(None, None, "no id")]
    merkle.build_manifest(leaves(spark, rows), 3, str(tmp_path / "manifest"))
    # Build a deliberately corrupted copy of the data.
    changed_rows = [
        (2, "a", "twolines"),
        (3, "b", ""),
        (5, "b", "z"),
        (6, "b", "added"),
    ]
    corrupted_df = leaves(spark, [rows[0], rows[0], rows[4], rows[6], *changed_rows])

    manifest = merkle.Manifest(spark, str(tmp_path / "manifest"))
    results = {row.leaf: row for row in manifest.verify(corrupted_df).collect()}
    results = [results.pop(plain_versions.leaf(*row)) for row in rows]
    assert [row.verified for row in results] == [
        True,
        False,
        False,
        False,
        True,
        False,
        True,
    ]
    assert results[1].folded_root == plain_versions.folded(
        plain_versions.leaf(*changed_rows[0]), results[1].proof
    )
    assert (results[3].found, results[3].folded_root) == (None, None)
    assert sorted(row.id for row in manifest.unlisted(corrupted_df).collect()) == [
        2,
        3,
        5,
        6,
    ]
    with pytest.raises(FileNotFoundError):
        merkle.Manifest(spark, str(tmp_path))


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    digest = plain_versions.leaf(1, "a", "é")
    assert listed(
        merkle.build_manifest(leaves(spark, [(1, "a", "é")])).proofs().collect()
    ) == [(1, *[digest] * 3, [])]
    empty = merkle.build_manifest(leaves(spark, []))
    assert empty.changes_since(empty).collect() == []
    assert empty.root() is None and empty.verify(leaves(spark, ROWS)).collect() == []
    with pytest.raises(ValueError, match="two children"):
        merkle.build_manifest(leaves(spark, []), 1)


def test_changes_between_releases_match_reference_diff(spark, monkeypatch):
    old_rows = [
        (1, "same", "x"),
        (2, "same", None),
        (3, "a", "x"),
        (4, "a", None),
        (5, "a", "twice"),
        (6, "a", "moves"),
    ]
    new_rows = [
        *old_rows[:3],
        (4, "a", ""),
        old_rows[4],
        old_rows[4],
        (6, "", "moves"),
        (None, None, "no id"),
    ]
    old_rows += [(7, "gone", "x")]
    old_manifest, new_manifest = (
        merkle.build_manifest(leaves(spark, rows), 4) for rows in (old_rows, new_rows)
    )

    diffs = Counter(new_rows) - Counter(old_rows), Counter(old_rows) - Counter(new_rows)
    added, removed = (
        Counter((source, doc_id) for doc_id, source, _ in rows.elements())
        for rows in diffs
    )
    expected = Counter((*key, added[key], removed[key]) for key in added | removed)
    assert (
        Counter(map(tuple, new_manifest.changes_since(old_manifest).collect()))
        == expected
        and len(expected) == 6
    )
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(grouping, "ROWS_PER_KEY", 3)
    assert (
        Counter(map(tuple, new_manifest.changes_since(old_manifest).collect()))
        == expected
    )

    # A manifest rebuilt from changed data matches that data, but fails against the previously published root.
    for root, verified in [
        (new_manifest.root().upper(), True),
        (old_manifest.root(), False),
    ]:
        assert {
            row.verified
            for row in new_manifest.verify(leaves(spark, new_rows), root).collect()
        } == {verified}
