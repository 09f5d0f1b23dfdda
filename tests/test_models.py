"""Test the models against brute-force results on synthetic data and against held-out days of the sample data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import SECONDS_PER_DAY, make_df, collect_sorted_rows, run_sql
from tickloom.models import (
    anomalies,
    factors,
    forecasts,
    risk_parity,
    sectors,
    segments,
    similarity,
    volatility,
)
from tickloom.queries import learning
from tickloom.queries.common_sql import SERIES_CTE
from tickloom.sources.tables import read_table

FIRST_DAY = date(2024, 1, 1)
CUTOFF = date(2024, 12, 1)


def bar(symbol, day_offset, close, volume=1_000):
    day = FIRST_DAY + timedelta(day_offset)
    return (
        (day - date(1970, 1, 1)).days * SECONDS_PER_DAY + 50_000,
        close,
        close * 1.01,
        close * 0.99,
        close,
        volume,
        day,
        symbol,
    )


def market(symbols=40, days=130, groups=4, seed=0):
    """Generate synthetic bars with a market factor, group factors, missing days, duplicates and invalid rows."""
    rng = np.random.default_rng(seed)
    factor_returns = rng.normal(0, 0.008, (groups + 1, days))
    rows = []
    for i in range(symbols):
        returns = (
            factor_returns[-1]
            + factor_returns[i % groups]
            + rng.normal(0, rng.uniform(0.004, 0.02), days)
        )
        closes = 50 * np.cumprod(1 + returns)
        rows += [
            bar(f"S{i:04}", day, closes[day])
            for day in range(days)
            if rng.random() > 0.03
        ]
    rows += [bar("FLAT", day, 7.0) for day in range(days)] + [
        bar("SHORT", day, 1.0 + day) for day in range(9)
    ]
    return (
        rows
        + rows[:50]
        + [
            bar("S0001", 3, float("nan")),
            bar("S0002", 400, -1.0),
            bar(None, 5, 3.0),
            (None,) * 8,
        ]
    )


def build_return_matrix(rows, min_returns=60) -> pd.DataFrame:
    """Return a symbol-by-date matrix of clipped returns, with NaN for missing values."""
    bars = pd.DataFrame(
        rows,
        columns=[
            "timestamp",
            "close",
            "high",
            "low",
            "open",
            "volume",
            "date",
            "symbol",
        ],
    )
    valid_bars = (
        bars[(bars.close > 0) & bars.symbol.notna()]
        .drop_duplicates(["symbol", "date"])
        .sort_values(["symbol", "date"])
    )
    valid_bars["move"] = (
        valid_bars.close / valid_bars.groupby("symbol").close.shift() - 1
    ).clip(-0.1, 0.1)
    matrix = valid_bars.dropna(subset="move").pivot(
        index="symbol", columns="date", values="move"
    )
    return matrix[matrix.count(axis=1) >= min_returns].dropna(axis=1, how="all")


def drop_zero_return_rows(matrix: pd.DataFrame) -> pd.DataFrame:
    return matrix[matrix.abs().max(axis=1) > 0]


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.fixture(scope="module")
def larger_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.mark.parametrize("block_size", [2_000, 7])
def test_risk_parity_equalises_contributions(spark, block_size):
    rows = market()
    watchlists = [(1, f"S{n:04}") for n in range(40)] + [
        (2, s) for s in ("S0001", "S0001", "S0007", "FLAT", "SHORT", None)
    ]
    watchlists += [(3, "S0005"), (4, "UNKNOWN")] + [(5, f"NONE{n}") for n in range(25)]
    watchlists += [(6, f"S{n:04}") for n in range(37, 70)]
    weights = risk_parity.compute_risk_parity_weights(
        make_df(spark, "warehouse_bars", rows),
        make_df(spark, "watchlists", watchlists),
        block_size,
    ).toPandas()

    assert weights.groupby("list_id").size().to_dict() == {1: 40, 2: 2, 3: 1, 6: 3}
    returns = build_return_matrix(rows).fillna(0)
    for _, members in weights.groupby("list_id"):
        vectors = returns.loc[members.symbol].to_numpy()
        weight = members.weight.to_numpy()
        gram = vectors @ vectors.T
        contributions = weight * ((0.9 * gram + 0.1 * np.diag(np.diag(gram))) @ weight)
        assert weight.min() > 0 and weight.sum() == pytest.approx(1, abs=1e-12)
        np.testing.assert_allclose(contributions, contributions.mean(), rtol=1e-9)


@pytest.mark.parametrize("symbols", [12, 90])
def test_factors_match_singular_vectors(spark, symbols):
    rows = market(symbols)
    actual = factors.compute_return_factors(
        make_df(spark, "warehouse_bars", rows)
    ).toPandas()

    returns = build_return_matrix(rows).fillna(0)
    _, singular_values, vectors = np.linalg.svd(returns.to_numpy())
    weights = actual.pivot(index="factor", columns="date", values="weight")
    assert list(weights.columns) == list(returns.columns)
    np.testing.assert_allclose(
        weights,
        vectors[:3] * np.sign(vectors[:3].sum(axis=1, keepdims=True)),
        atol=1e-5,
    )
    np.testing.assert_allclose(
        actual.groupby("factor").explained_share.max(),
        singular_values[:3] ** 2 / np.sum(singular_values**2),
        rtol=1e-9,
    )


@pytest.mark.parametrize(
    ("symbols", "cell_size", "share"), [(3, 1_024, 1), (60, 1_024, 1), (900, 48, 0.9)]
)
def test_similar_symbols_against_brute_force_search(spark, symbols, cell_size, share):
    rows = market(symbols, days=80, groups=12)
    actual = (
        similarity.find_similar_symbols(
            make_df(spark, "warehouse_bars", rows), cell_size=cell_size
        )
        .toPandas()
        .sort_values(["symbol", "rank"])
    )

    returns = drop_zero_return_rows(build_return_matrix(rows).fillna(0))
    unit_vectors = returns.div(np.linalg.norm(returns, axis=1), axis=0)
    cosines = unit_vectors @ unit_vectors.T
    neighbour_count = min(5, symbols - 1)
    assert actual.groupby("symbol")["rank"].apply(list).to_dict() == {
        s: list(range(1, neighbour_count + 1)) for s in returns.index
    }
    assert (actual.symbol != actual.neighbour).all() and not actual.duplicated(
        ["symbol", "neighbour"]
    ).any()
    assert (actual.groupby("symbol").similarity.diff().dropna() <= 0).all()
    np.testing.assert_allclose(
        actual.similarity,
        [cosines.at[pair] for pair in zip(actual.symbol, actual.neighbour)],
        atol=1e-12,
    )
    optimal_total = np.sort(cosines.to_numpy() - 9 * np.eye(len(cosines)), axis=1)[
        :, -neighbour_count:
    ].sum()
    assert actual.similarity.sum() >= share * optimal_total - 1e-9


def garch_loss(returns, alpha, beta):
    base_variance = np.mean(returns**2)
    variance = base_variance + 0 * alpha
    total_loss = 0
    for daily_return in returns:
        total_loss += np.log(variance / base_variance) + daily_return**2 / variance
        variance = (
            (1 - alpha - beta) * base_variance
            + alpha * daily_return**2
            + beta * variance
        )
    return total_loss / len(returns), np.sqrt(variance)


def test_volatility_fit_is_at_least_as_good_as_grid_search(spark):
    rows = market(symbols=6)
    rows += [
        bar("BURSTS", day, 10.0 * (1.2 if day % 40 < 6 and day % 2 else 1))
        for day in range(130)
    ]
    fits = volatility.fit_volatility(make_df(spark, "warehouse_bars", rows)).toPandas()

    returns = drop_zero_return_rows(build_return_matrix(rows, min_returns=100))
    assert sorted(fits.symbol) == list(returns.index)
    alphas, betas = np.array(
        [(a / 100, b / 100) for a in range(100) for b in range(100 - a)]
    ).T
    for fit in fits.itertuples():
        symbol_returns = returns.loc[fit.symbol].dropna().to_numpy()
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.99
        assert fit.base_variance == pytest.approx(np.mean(symbol_returns**2))
        assert (fit.loss, fit.next_volatility) == pytest.approx(
            garch_loss(symbol_returns, fit.alpha, fit.beta)
        )
        assert fit.loss <= garch_loss(symbol_returns, alphas, betas)[0].min() + 1e-5


def test_volume_forecast_beats_previous_day_baseline(spark, sample_dir):
    forecast_df = learning.volume_forecast(spark, sample_dir)
    expected = (
        run_sql(
            sample_dir,
            f"""WITH {SERIES_CTE}
        SELECT symbol, date, ln(volume) AS actual, ln(lag(volume) OVER history) AS baseline FROM series WHERE volume > 0
        WINDOW history AS (PARTITION BY symbol ORDER BY date)
        QUALIFY row_number() OVER history > 20 AND date >= '{CUTOFF}'""",
        )
        .to_pandas()
        .sort_values(["symbol", "date"], ignore_index=True)
    )

    predictions = forecast_df.toPandas().sort_values(
        ["symbol", "date"], ignore_index=True
    )
    pd.testing.assert_frame_equal(predictions[expected.columns], expected)
    rmse = {
        name: np.sqrt(np.mean((predictions[name] - predictions.actual) ** 2))
        for name in ("predicted", "baseline")
    }
    assert rmse["predicted"] <= 0.92 * rmse["baseline"]
    assert forecasts.evaluate_volume_forecast(forecast_df).first()[1:] == pytest.approx(
        tuple(rmse.values())
    )


def test_large_move_risk_meets_auc_and_calibration_thresholds(spark, larger_dir):
    forecast_df = learning.large_move_risk(spark, larger_dir)
    expected = run_sql(
        larger_dir,
        f"""WITH {SERIES_CTE}
        SELECT symbol, date, growth > 1.03 OR growth < 0.97 FROM steps WHERE bar > 21 AND date >= '{CUTOFF}'""",
    )

    assert collect_sorted_rows(
        forecast_df, "symbol", "date", "large_move"
    ) == collect_sorted_rows(expected)
    predictions = forecast_df.toPandas()
    assert predictions.probability.between(0, 1).all()
    assert roc_area(predictions.large_move, predictions.probability) >= 0.6
    assert predictions.probability.mean() == pytest.approx(
        predictions.large_move.mean(), abs=0.06
    )
    assert forecasts.large_move_quality(forecast_df).first().roc_area == pytest.approx(
        roc_area(predictions.large_move, predictions.probability), abs=0.002
    )


@pytest.mark.parametrize(
    ("forecast", "column"),
    [
        (forecasts.forecast_volume, "predicted"),
        (forecasts.forecast_large_moves, "probability"),
    ],
)
def test_forecasts_have_no_lookahead_bias(spark, sample_dir, forecast, column):
    bars_df = read_table(spark, sample_dir, "warehouse_bars")
    day = date(2024, 12, 16)
    is_future = F.col("date") >= day
    perturbed_df = bars_df.withColumns(
        {
            name: F.when(is_future, F.col(name) * 3).otherwise(F.col(name))
            for name in ("close", "volume")
        }
    )

    before, after = (
        collect_sorted_rows(
            forecast(df, CUTOFF).where(F.col("date") <= day), "symbol", "date", column
        )
        for df in (bars_df, perturbed_df)
    )
    assert len(before) > 100
    assert [row[2] for row in after] == pytest.approx(
        [row[2] for row in before], rel=1e-6
    )


@pytest.mark.parametrize(
    ("forecast", "column"),
    [
        (forecasts.forecast_volume, "predicted"),
        (forecasts.forecast_large_moves, "probability"),
    ],
)
@pytest.mark.parametrize("cutoff", [FIRST_DAY, FIRST_DAY + timedelta(25)])
def test_forecasts_are_finite_with_empty_or_constant_training_data(
    spark, forecast, column, cutoff
):
    constant_df = make_df(
        spark, "warehouse_bars", [bar("FLAT", day, 7.0) for day in range(30)]
    )
    values = [
        value for (value,) in collect_sorted_rows(forecast(constant_df, cutoff), column)
    ]
    assert values and np.isfinite(values).all()


def test_sector_classifier_accuracy_on_held_out_symbols(spark, larger_dir):
    predictions = learning.sector_classifier(spark, larger_dir).toPandas()
    expected = run_sql(
        larger_dir,
        f"""WITH {SERIES_CTE}
        SELECT symbol, CASE WHEN sector IS NULL THEN 'unlabelled' ELSE 'test' END FROM instruments
        WHERE kind = 'equity' AND (sector IS NULL OR month(listed_on) <= 3)
            AND symbol IN (SELECT symbol FROM steps WHERE bar > 60)""",
    )

    assert sorted(zip(predictions.symbol, predictions.role)) == collect_sorted_rows(
        expected
    )
    test_set = predictions[predictions.role == "test"]
    assert predictions.predicted_sector.notna().all()
    assert (test_set.predicted_sector == test_set.sector).mean() >= 0.75


def test_sector_classifier_does_not_leak_test_labels(spark):
    def make_instrument(i):
        is_held_out = i % 5 == 0
        sector = "misleading" if is_held_out else f"group {i % 4}"
        return {
            "symbol": f"S{i:04}",
            "kind": "equity",
            "sector": sector,
            "listed_on": date(2020, 2 if is_held_out else 7, 1),
        }

    late_bars = [bar("LATE", 500 + day, 5.0 + day % 3) for day in range(70)]
    instruments = [make_instrument(i) for i in range(60)] + [
        {"symbol": name, "kind": "equity"} for name in ("FLAT", "LATE", "SHORT")
    ]
    bars_df = make_df(spark, "warehouse_bars", market(60) + late_bars)

    predictions = dict(
        collect_sorted_rows(
            sectors.classify_sectors(
                bars_df, make_df(spark, "instruments", instruments)
            ),
            "symbol",
            "predicted_sector",
        )
    )
    assert predictions.pop("FLAT").startswith("group") and predictions.pop(
        "LATE"
    ).startswith("group")
    assert predictions == {f"S{i:04}": f"group {i % 4}" for i in range(0, 60, 5)}
    untrained_df = sectors.classify_sectors(
        bars_df, make_df(spark, "instruments", instruments[60:])
    )
    assert collect_sorted_rows(untrained_df, "symbol", "predicted_sector") == [
        ("FLAT", None),
        ("LATE", None),
    ]


def test_segments_have_low_within_cluster_variance(spark, larger_dir):
    actual = (
        learning.symbol_segments(spark, larger_dir)
        .toPandas()
        .sort_values("symbol", ignore_index=True)
    )
    expected = run_sql(
        larger_dir,
        f"""WITH {SERIES_CTE}
        SELECT symbol, stddev_samp(least(greatest(growth - 1, -0.1), 0.1)) FILTER (bar > 1) AS volatility,
            ln(avg(close)) AS log_price,
            coalesce(ln(1 + avg(volume) FILTER (volume >= 0)), 0) AS log_volume
        FROM steps GROUP BY symbol HAVING count(*) > 60 ORDER BY symbol""",
    ).to_pandas()

    pd.testing.assert_frame_equal(actual[expected.columns], expected)
    points = actual[list(segments.FEATURES)]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(actual.segment).mean()
    distances = np.square(points.to_numpy()[:, None] - centroids.to_numpy()).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert np.mean(distances.argmin(axis=1) == actual.segment) >= 0.98
    assert (
        distances[np.arange(len(actual)), actual.segment].sum()
        <= 0.45 * np.square(points.to_numpy()).sum()
    )


def test_segmentation_with_fewer_symbols_than_segments(spark):
    identical_series = [
        bar(symbol, day, 7.0) for symbol in ("A", "B") for day in range(70)
    ]
    assert collect_sorted_rows(
        segments.segment_symbols(make_df(spark, "warehouse_bars", identical_series)),
        "symbol",
        "segment",
    ) == [("A", 0), ("B", 0)]


def test_anomaly_scores_are_finite_for_edge_case_rows(spark, odd_dir):
    scored_df = learning.bar_anomaly_scores(spark, odd_dir)
    assert collect_sorted_rows(scored_df, "symbol", "date") == collect_sorted_rows(
        read_table(spark, odd_dir, "warehouse_bars"), "symbol", "date"
    )
    assert np.isfinite(scored_df.toArrow()["score"].to_numpy()).all()


def test_injected_anomalies_get_highest_scores(spark):
    rows = [
        row
        for row in dict.fromkeys(market(symbols=20))
        if row[-1] and row[-1].startswith("S0") and row[1] > 0
    ]
    corruptions = {
        "price_level": lambda t, c, h, lo, o, v, d, s: (
            t,
            c * 100,
            h * 100,
            lo * 100,
            o * 100,
            v,
            d,
            s,
        ),
        "day_range": lambda t, c, h, lo, o, v, d, s: (t, c, h * 3, lo, o, v, d, s),
        "volume_level": lambda t, c, h, lo, o, v, d, s: (
            t,
            c,
            h,
            lo,
            o,
            v * 1_000,
            d,
            s,
        ),
        "bad_range": lambda t, c, h, lo, o, v, d, s: (t, c, lo, h, o, v, d, s),
        "incomplete": lambda t, c, h, lo, o, v, d, s: (t, None, h, lo, o, v, d, s),
        "wrong_date": lambda t, c, h, lo, o, v, d, s: (
            t + SECONDS_PER_DAY,
            c,
            h,
            lo,
            o,
            v,
            d,
            s,
        ),
    }
    expected_reasons = {}
    for index, (reason, corrupt) in enumerate(corruptions.items()):
        position = 70 + 300 * index
        rows[position] = corrupt(*rows[position])
        expected_reasons[rows[position][-1], rows[position][-2]] = reason

    scored = anomalies.score_bars(make_df(spark, "warehouse_bars", rows)).toPandas()
    assert len(scored) == len(rows) and np.isfinite(scored.score).all()
    top_anomalies = scored.nlargest(len(expected_reasons), "score")
    assert (
        dict(zip(zip(top_anomalies.symbol, top_anomalies.date), top_anomalies.reason))
        == expected_reasons
    )
