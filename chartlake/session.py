"""Spark session setup and concurrent execution of actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only improve performance or readability; results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Even a small write is too slow for one task when it spans many partition directories.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Cap listing parallelism; otherwise Spark launches one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def start_session(
    app_name: str = "chartlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, extended or overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to improve executor utilization.

    Waits for all of them, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def new_session_with_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of `spark`, using `settings` as defaults for unset keys.

    Threads share a session, so a job that needs different tuning must not modify the shared config.
    """
    session = spark.newSession()
    for key, value in {**settings, **spark.conf.getAll}.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session
