"""Spark session settings."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Keep the last value of a duplicate JSON key. By default Spark rejects the whole document.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Split skewed join partitions even if that introduces an extra shuffle.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_STARTUP_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage; verbose modes are slow for parsing plans.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # HTML and JSON compress 10x and are expensive to parse, so even small partitions justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every column makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless it is already set on the session."""
    for name, value in settings.items():
        spark.conf.set(name, spark.conf.get(name, value))


@contextmanager
def temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults as ``apply_default_settings`` does, then unset the added keys on exit."""
    added_keys = [name for name in settings if spark.conf.get(name, None) is None]
    apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for name in added_keys:
            spark.conf.unset(name)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correctness to an existing session, leaving its tuning unchanged."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("postlens").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())
