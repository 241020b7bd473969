"""Spark session settings and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# These only affect performance. Results are the same in any session, regardless of time zone.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Every load generates the same classes, and there are too many for the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site makes every column operation several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "martlet") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. ``spark-submit`` sets the master."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that stragglers do not leave the cluster idle.

    Returns results in input order. If any job fails, the first failure is raised after all finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
