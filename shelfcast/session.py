"""Spark session configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The data may be skewed by store or product. When a dimension table is too large to broadcast, adaptive query
# execution must split the skewed join partitions, even if that adds a shuffle before the next aggregation.
RECOMMENDED_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def is_local(master: str) -> bool:
    """Return whether the ``master`` URL runs Spark in local mode."""
    return master == "local" or master.startswith("local[")


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_CONFIG``, overridden by ``config``.

    If ``master`` is omitted, the master passed to ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**RECOMMENDED_CONFIG, **(config or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
