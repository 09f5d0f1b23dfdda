"""K-means segmentation of symbols by volatility, price level and trading volume."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators import series
from tickloom.scratch import checkpoint

FEATURES = ("volatility", "log_price", "log_volume")


def build_symbol_profiles(bars: DataFrame) -> DataFrame:
    """Compute the `FEATURES` for every symbol with enough history."""
    avg_volume = F.avg(F.when(F.col("volume") >= 0, F.col("volume")))
    profiles = (
        series.with_previous_close(series.get_daily_bars(bars))
        .groupBy("symbol")
        .agg(
            F.count("growth").alias("returns"),
            F.stddev_samp(series.clipped_return()).alias("volatility"),
            F.log(F.avg("close")).alias("log_price"),
            F.coalesce(F.log1p(avg_volume), F.lit(0.0)).alias("log_volume"),
        )
    )
    return profiles.filter(F.col("returns") >= series.MIN_RETURNS).drop("returns")


def segment_symbols(bars: DataFrame, num_segments: int = 6, seed: int = 1) -> DataFrame:
    """Return each symbol's profile and k-means `segment` on standardised features, numbered by ascending volatility."""
    profiles = checkpoint(build_symbol_profiles(bars))
    stddev_exprs = [
        F.when(F.max(name) > F.min(name), F.stddev_pop(name)) for name in FEATURES
    ]
    means, stddevs, num_symbols = profiles.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*stddev_exprs), F.count("*")
    ).first()
    if not num_symbols:
        return profiles.withColumn("segment", F.lit(0))
    scaled_features = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    ]
    points = profiles.withColumn("features", array_to_vector(F.array(*scaled_features)))
    # The default block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=5e-3, solver="row").fit(
        points
    )
    segment_ids = np.argsort(
        np.argsort([centroid[0] for centroid in model.clusterCenters()])
    ).tolist()
    return model.transform(points).select(
        "symbol", *FEATURES, F.lit(segment_ids)[F.col("prediction")].alias("segment")
    )
