"""Unsupervised anomaly scoring for warehouse rows.

Each bar has four log-scale features. The model estimates each feature's centre and spread per symbol from its
quartiles, which are robust to the anomalies being detected. A row's score is the Euclidean norm of its robust
z-scores. Nearly all normal bars score below 8.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.dates import utc_date
from tickloom.functions.prices import clip, is_valid_price, median_of_sorted
from tickloom.operators import quality, series
from tickloom.schemas import BAR_FIELDS, WAREHOUSE_COLUMNS
from tickloom.scratch import checkpoint

# Rule checks are pass/fail, so violations contribute fixed deviations.
INVALID_BAR_SCORE = 1_000.0
SUSPECT_BAR_SCORE = 10.0

_NEIGHBOUR_BARS = 3
_STUCK_BARS = 5
_QUARTILES = [0.25, 0.5, 0.75]
_NORMAL_IQR = 1.349
# Floor each symbol's spread at this fraction of the market's; otherwise any move in a flat series would be flagged.
_SPREAD_FLOOR = 0.5
_MIN_SPREAD = 1e-4
# Cap deviations so that a valid row never scores higher than an invalid one.
_MAX_DEVIATION = INVALID_BAR_SCORE / 4


def _log_volume() -> Column:
    return F.when(F.col("volume") >= 0, F.log1p("volume"))


def _log_ratio(numerator: str, denominator: str) -> Column:
    return F.when(
        is_valid_price(numerator) & is_valid_price(denominator),
        F.log(numerator) - F.log(denominator),
    )


def _build_feature_columns() -> dict[str, Column]:
    return {
        "price_level": _log_ratio("close", "usual_close"),
        "day_range": _log_ratio("high", "low"),
        "day_change": _log_ratio("close", "open"),
        "volume_level": _log_volume() - F.col("usual_volume"),
    }


def _compute_rolling_context(bars: DataFrame) -> DataFrame:
    """Return each symbol's daily bars with rolling medians of close and log volume, and a stuck-price flag."""
    ends_stuck_run = F.lag("close", _STUCK_BARS - 1).over(
        series.symbol_date_window()
    ).isNotNull() & (
        F.max("close").over(series.trailing_window(_STUCK_BARS))
        == F.min("close").over(series.trailing_window(_STUCK_BARS))
    )
    daily_bars = series.get_daily_bars(bars).withColumns(
        {"log_volume": _log_volume(), "ends_stuck_run": ends_stuck_run}
    )
    with_neighbours = daily_bars.withColumns(
        {
            "usual_close": F.sort_array(
                series.neighbour_values("close", _NEIGHBOUR_BARS)
            ),
            "usual_volume": F.sort_array(
                series.neighbour_values("log_volume", _NEIGHBOUR_BARS)
            ),
            "stuck": F.max("ends_stuck_run").over(
                series.symbol_date_window().rowsBetween(0, _STUCK_BARS - 1)
            ),
        }
    )
    medians = {
        name: median_of_sorted(F.col(name)) for name in ("usual_close", "usual_volume")
    }
    return with_neighbours.withColumns(medians).drop("log_volume", "ends_stuck_run")


def _compute_baselines(bars: DataFrame) -> DataFrame:
    """Compute the rolling context per symbol and date, plus each symbol's `<feature>_centre` and `<feature>_spread`."""
    symbol_window = Window.partitionBy("symbol")
    quartiles = {
        name: F.percentile_approx(value, _QUARTILES).over(symbol_window)
        for name, value in _build_feature_columns().items()
    }
    centres = {f"{name}_centre": F.col(name)[1] for name in quartiles}
    spreads = {
        f"{name}_spread": (F.col(name)[2] - F.col(name)[0]) / _NORMAL_IQR
        for name in quartiles
    }
    with_stats = (
        _compute_rolling_context(bars)
        .withColumns(quartiles)
        .withColumns({"kept": F.struct(*BAR_FIELDS), **centres, **spreads})
    )
    baselines = checkpoint(with_stats.drop(*quartiles, *BAR_FIELDS))
    market_spreads = baselines.agg(
        *[F.avg(clip(F.col(name), 1.0)).alias(name) for name in spreads]
    ).first()
    floors = {
        name: max(_SPREAD_FLOOR * (market_spreads[name] or 0), _MIN_SPREAD)
        for name in spreads
    }
    return baselines.withColumns(
        {name: F.greatest(name, F.lit(floor)) for name, floor in floors.items()}
    )


def _robust_z_score(name: str, value: Column) -> Column:
    return clip(
        F.abs(value - F.col(f"{name}_centre")) / F.col(f"{name}_spread"), _MAX_DEVIATION
    )


def score_bars(bars: DataFrame) -> DataFrame:
    """Return every row with its anomaly `score` (higher is more anomalous) and top contributing `reason`."""
    with_baselines = bars.join(
        _compute_baselines(bars), ["symbol", "date"], "left"
    ).withColumn("defect", quality.defect())
    is_valid = F.col("defect").isNull()
    deviations = {
        **{
            name: F.when(is_valid, _robust_z_score(name, value))
            for name, value in _build_feature_columns().items()
        },
        "stuck_price": F.when(F.col("stuck"), SUSPECT_BAR_SCORE),
        "wrong_date": F.when(F.col("date") != utc_date("timestamp"), SUSPECT_BAR_SCORE),
        "conflicting_row": F.when(
            F.struct(*BAR_FIELDS) != F.col("kept"), SUSPECT_BAR_SCORE
        ),
        "impossible": F.when(~is_valid, INVALID_BAR_SCORE),
    }
    with_deviations = with_baselines.withColumns(
        {name: F.coalesce(value, F.lit(0.0)) for name, value in deviations.items()}
    )
    score = F.sqrt(reduce(add, [F.col(name) * F.col(name) for name in deviations]))
    largest_deviation = F.greatest(*deviations)
    reason = F.coalesce(
        "defect",
        *[F.when(F.col(name) == largest_deviation, name) for name in deviations],
    )
    return with_deviations.select(
        *WAREHOUSE_COLUMNS, score.alias("score"), reason.alias("reason")
    )
