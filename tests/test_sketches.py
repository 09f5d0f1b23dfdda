"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, run_sql
from tickloom.operators import sketches
from tickloom.queries import analysis, updates
from tickloom.queries.common_sql import SERIES_CTE, timestamp_to_utc_date


@pytest.fixture(params=["sf0.1", "odd rows"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd rows" else f"{data_root}/{request.param}"


def assert_quantiles(estimates, exact, probabilities):
    """Check estimated (key..., count, quantiles...) rows against exact (key..., sorted values) rows."""
    assert len(estimates) == len(exact) > 0
    for row, (*key, values) in zip(estimates, exact):
        count, *quantiles = row[len(key) :]
        assert (list(row[: len(key)]), count) == (key, len(values))
        assert (
            quantiles == sorted(quantiles)
            and values[0] <= quantiles[0]
            and quantiles[-1] <= values[-1]
        )
        for probability, quantile in zip(probabilities, quantiles, strict=True):
            assert bisect_left(values, quantile) <= (probability + 0.005) * count + 1
            assert bisect_right(values, quantile) >= (probability - 0.005) * count - 1


def test_return_quantiles(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""WITH {SERIES_CTE}
        SELECT CAST(date_trunc('month', date) AS DATE), list_sort(list(daily_return)) FROM returns GROUP BY 1""",
    )
    assert_quantiles(
        collect_sorted_rows(analysis.approx_return_quantiles(spark, data_dir)),
        collect_sorted_rows(exact),
        [0.01, 0.05, 0.5, 0.95, 0.99],
    )


def test_arrival_delay(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""
        SELECT {timestamp_to_utc_date("quoted_at")}, coalesce(exchange_code, 'unknown'),
            list_sort(list((epoch_us(received_at) - epoch_us(quoted_at)) / 1e6))
        FROM (
            SELECT DISTINCT * FROM bar_updates WHERE quoted_at IS NOT NULL
        ) LEFT JOIN instruments USING (symbol) GROUP BY 1, 2""",
    )
    assert_quantiles(
        collect_sorted_rows(updates.approx_arrival_delay(spark, data_dir)),
        collect_sorted_rows(exact),
        [0.5, 0.95, 0.99],
    )


def test_feed_coverage(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""
        SELECT period, CAST(date_trunc(period, {timestamp_to_utc_date("received_at")}) AS DATE), count(*), count(DISTINCT symbol),
            count(DISTINCT (symbol, timestamp))
        FROM (
            SELECT *, unnest(['day', 'week', 'month']) AS period
            FROM bar_updates WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
        ) GROUP BY 1, 2""",
    )
    for estimate, expected in zip(
        collect_sorted_rows(updates.approx_feed_coverage(spark, data_dir)),
        collect_sorted_rows(exact),
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_feed_coverage_ignores_duplicates_and_row_order(spark):
    feed_df = spark.range(100_000).select(
        (F.col("id") % 50_000).cast("string").alias("symbol"),
        F.col("id").alias("timestamp"),
        F.timestamp_seconds(F.lit(0)).alias("received_at"),
    )
    baseline_df, duplicated_df = (
        sketches.estimate_feed_coverage(df).drop("row_count")
        for df in (feed_df, feed_df.union(feed_df).repartition(3))
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(duplicated_df)
    assert collect_sorted_rows(baseline_df)[0][2:] == pytest.approx(
        (50_000, 100_000), rel=0.05
    )


def assert_heavy_hitters(reported, exact):
    estimates = {
        (week, symbol): (count, total) for week, symbol, count, total in reported
    }
    assert len(estimates) == len(reported) > 0
    for week, symbol, count, total in exact:
        if (week, symbol) in estimates:
            assert count >= 0.001 * total and estimates[week, symbol] == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.002 * total


def test_busiest_symbols(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""
        SELECT CAST(date_trunc('week', {timestamp_to_utc_date("received_at")}) AS DATE) AS week, symbol, count(*),
            CAST(sum(count(*)) OVER (PARTITION BY week) AS BIGINT)
        FROM bar_updates WHERE symbol IS NOT NULL GROUP BY 1, 2""",
    )
    assert_heavy_hitters(
        collect_sorted_rows(updates.approx_busiest_symbols(spark, data_dir)),
        collect_sorted_rows(exact),
    )


def test_busiest_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    symbol = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 3 == 1, row_id % 450 + row_id % 7 % 2 * 1_000)
        .otherwise(row_id)
    )
    feed_df = spark.range(300_000).select(
        symbol.cast("string").alias("symbol"),
        F.timestamp_seconds(F.lit(0)).alias("received_at"),
    )

    reported = collect_sorted_rows(sketches.find_most_frequent_symbols(feed_df))
    assert_heavy_hitters(
        reported,
        [
            (reported[0][0], name, count, 300_000)
            for name, count in collect_sorted_rows(feed_df.groupBy("symbol").count())
        ],
    )
