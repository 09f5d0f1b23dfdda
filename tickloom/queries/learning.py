"""Models trained on warehouse data. Models with a holdout set also write and log their evaluation metrics."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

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
from tickloom.queries.workspace import Workspace
from tickloom.scratch import checkpoint
from tickloom.sinks.reports import write_report
from tickloom.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2024, 12, 1)


def _log_metrics(metrics_df: DataFrame, report_name: str) -> None:
    report_df = write_report(
        metrics_df, Workspace(metrics_df.sparkSession).root, report_name
    )
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", report_name, report_df.first().asDict())


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that give each symbol in a watchlist an equal risk contribution.

    Low-volatility symbols get higher weights than high-volatility ones. Each symbol needs at least 60 returns,
    which are clipped to +/-10 percent.
    """
    return risk_parity.compute_risk_parity_weights(
        *read_tables(spark, data_dir, "warehouse_bars", "watchlists")
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three common factors of daily returns across all symbols.

    Each factor has one weight per date; the first is usually the market factor. `explained_share` is the factor's
    share of the total sum of squared returns.
    """
    return factors.compute_return_factors(read_table(spark, data_dir, "warehouse_bars"))


def similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five nearest neighbors by cosine similarity of daily returns.

    Neighbors can serve as peers, or as proxies for a symbol with missing data. The search is approximate for a
    large symbol universe, but each reported similarity is exact.
    """
    return similarity.find_similar_symbols(
        read_table(spark, data_dir, "warehouse_bars")
    )


def volatility_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast next-day volatility.

    `alpha` measures the effect of a return shock on next-day variance, and `beta` its persistence. Each symbol
    needs at least 100 returns.
    """
    return volatility.fit_volatility(read_table(spark, data_dir, "warehouse_bars"))


def volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast next-day volume from `cutoff` onward with a model trained on earlier dates.

    Values are natural logarithms of volume. `baseline` is a naive forecast using the previous day's value. Error
    metrics are reported for both the model and the baseline.
    """
    forecast_df = forecasts.forecast_volume(
        read_table(spark, data_dir, "warehouse_bars"), cutoff
    )
    _log_metrics(
        forecasts.evaluate_volume_forecast(forecast_df), "volume_forecast_errors"
    )
    return forecast_df


def large_move_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a price move of over three percent for each day from `cutoff` onward.

    The model is trained on earlier dates, and `large_move` is the observed label. ROC AUC and calibration are
    reported for the holdout period.
    """
    forecast_df = forecasts.forecast_large_moves(
        read_table(spark, data_dir, "warehouse_bars"), cutoff
    )
    _log_metrics(forecasts.large_move_quality(forecast_df), "large_move_quality")
    return forecast_df


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sectors from price movements for unlabeled equities and a holdout set.

    Features come only from prices, never from names. Holdout accuracy is reported to indicate how reliable the
    imputed sectors are.
    """
    predictions_df = checkpoint(
        sectors.classify_sectors(
            *read_tables(spark, data_dir, "warehouse_bars", "instruments")
        )
    )
    _log_metrics(sectors.sector_accuracy(predictions_df), "sector_accuracy")
    return predictions_df


def symbol_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into six segments by volatility, price level and trading volume.

    Segments provide peer groups for thresholds and comparisons. They are numbered by ascending volatility.
    """
    return segments.segment_symbols(read_table(spark, data_dir, "warehouse_bars"))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every warehouse row with an anomaly score and its primary reason.

    Rows with impossible values score highest, followed by unit errors and stale or misdated bars.
    """
    return anomalies.score_bars(read_table(spark, data_dir, "warehouse_bars"))
