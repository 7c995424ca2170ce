"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

# Each default applies only if neither the caller nor spark-submit has set the key.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for each column expression makes a scorecard slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The jobs also work with any other session."""
    user_conf = SparkConf().setAll(list((settings or {}).items()))
    if master:
        user_conf.setMaster(master)
    # Settings from spark-submit are visible only after the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=user_conf)
    conf = SparkConf().setAll(user_conf.getAll())
    for key, value in _DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run ``action(item)`` for a small number of independent items as concurrent Spark jobs.

    Overlapping the jobs avoids leaving the cluster idle while one job's last tasks finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
