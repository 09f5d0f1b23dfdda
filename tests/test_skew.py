"""Test that skew-aware operators return the same results as their standard equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_df,
    physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tickloom.operators import baskets, graphs, grouping, market, ordered
from tickloom.queries import analysis_sql
from tickloom.scratch import CHECKPOINT_SETTING, get_scratch_dir
from tickloom.sources.tables import read_table, read_tables


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "warm", f"cold {n % 40}"]),
            n * 7 % 601,
            rng.choice([None, *range(9)]),
        )
        for n in range(600)
    ]
    return make_df(spark, "key string, place bigint, value bigint", rows)


@pytest.mark.parametrize("rows_per_key", [50, 10_000])
def test_skew_aware_window_matches_standard_window(skewed, monkeypatch, rows_per_key):
    monkeypatch.setattr(grouping, "ROWS_PER_KEY", rows_per_key)
    order_col = F.col("place")
    value_col = F.col("value")
    skew_window = ordered.SkewAwareWindow.of(
        skewed, ["key"], ["place"], F.floor(order_col / 5)
    )
    actual_df = skew_window.add(
        skewed,
        best=ordered.max_before(value_col),
        last=ordered.previous(order_col),
        next=ordered.next_value(order_col),
        count=ordered.count_before(),
        rest=ordered.sum_after(value_col),
    )

    window = Window.partitionBy("key").orderBy("place")
    expected_df = skewed.withColumns(
        {
            "best": F.max(value_col).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "last": F.lag(order_col).over(window),
            "next": F.lead(order_col).over(window),
            "count": F.row_number().over(window).cast("bigint") - 1,
            "rest": F.sum(value_col).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert len(skew_window.hot) == (2 if rows_per_key == 50 else 0)
    assert_same_rows(actual_df.fillna({"rest": 0}), expected_df.fillna({"rest": 0}))


def test_rank_across_range_partitions_with_many_ties(skewed, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_KEY", 50)
    rank = (
        F.row_number()
        .over(Window.partitionBy("key").orderBy("value", "place"))
        .cast("bigint")
    )
    expected_df = skewed.withColumns(
        {"rank": rank, "group_size": F.count("*").over(Window.partitionBy("key"))}
    )
    skewed.sparkSession.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert_same_rows(
            ordered.with_rank(skewed, ["key"], ["value", "place"]), expected_df
        )
    finally:
        skewed.sparkSession.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (baskets.basket_correlations, analysis_sql.WATCHLIST_CORRELATIONS),
        (baskets.correlation_clusters, analysis_sql.CORRELATION_CLUSTERS),
    ],
    ids=["correlations", "clusters"],
)
def test_watchlists_split_into_blocks_match_reference_sql(spark, sample_dir, job, sql):
    tables = read_tables(spark, sample_dir, "warehouse_bars", "watchlists")
    assert_same_rows(job(*tables, block_size=3), run_sql(sample_dir, sql))


def test_salted_join_matches_standard_join(spark, skewed, monkeypatch):
    monkeypatch.setattr(grouping, "_ROWS_PER_SALT", 20)
    lookup_df = make_df(
        spark,
        "key string, name string",
        [("hot", "H"), ("cold 1", "C"), ("unused", "U")],
    )
    assert_same_rows(
        grouping.salted_join(skewed, lookup_df, "key"), skewed.join(lookup_df, "key")
    )


def test_top_movers_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = physical_plan(
        market.find_top_movers(
            *read_tables(spark, sample_dir, "warehouse_bars", "instruments")
        )
    )
    assert "row_number(), 5, Partial" in plan


def test_resolve_pointers_handles_long_chains_and_cycles(spark):
    chain = [(f"n{n}", f"n{n + 1}") for n in range(20)]
    cycle = [(f"c{n}", f"c{(n + 1) % 4}") for n in range(4)] + [("into", "c0")]
    pointers_df = make_df(
        spark,
        "node string, target string",
        [*chain, *cycle, ("self", "self"), ("before", "self")],
    )

    expected = [(f"n{n}", "n20", 20 - n) for n in range(20)] + [
        (node, None, None) for node, _ in cycle
    ]
    assert collect_sorted_rows(
        graphs.resolve_pointers(pointers_df), "node", "end", "hops"
    ) == sorted([*expected, ("self", "self", 0), ("before", "self", 1)])


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100, 160), 60)
    pairs = [*zip(path, path[1:]), *[(50, leaf) for leaf in range(30)]]
    edges_df = make_df(spark, "low int, high int", [sorted(pair) for pair in pairs])

    expected = [(node, 0) for node in [*range(1, 30), 50]] + [
        (node, 100) for node in range(101, 160)
    ]
    assert collect_sorted_rows(graphs.connected_components(edges_df)) == expected


def test_scratch_dir_uses_configured_checkpoint_dir(spark):
    assert get_scratch_dir(spark) == spark.conf.get(CHECKPOINT_SETTING)
