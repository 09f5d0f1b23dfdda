"""Spark sessions and the settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The data is often skewed toward one symbol, so splitting a skewed join is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # JSON may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single refresh or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tickloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def s3a_settings(
    endpoint: str,
    access_key: str | None = None,
    secret_key: str | None = None,
    *,
    path_style: bool = True,
    attempts: int = 5,
    connect_timeout_ms: int = 5_000,
    socket_timeout_ms: int = 10_000,
) -> dict[str, str]:
    """Return session settings for `s3a://` paths on an S3-compatible object store.

    If no keys are given, Hadoop's default credential providers apply. The endpoint's scheme controls TLS.
    """
    options = {
        "endpoint": endpoint,
        "connection.ssl.enabled": str(not endpoint.startswith("http://")).lower(),
        "path.style.access": str(path_style).lower(),
        "attempts.maximum": str(attempts),
        "connection.establish.timeout": str(connect_timeout_ms),
        "connection.timeout": str(socket_timeout_ms),
        "access.key": access_key,
        "secret.key": secret_key,
    }
    return {
        f"spark.hadoop.fs.s3a.{key}": value
        for key, value in options.items()
        if value is not None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
