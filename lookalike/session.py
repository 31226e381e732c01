"""SparkSession creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods above this size, so very wide stages run better without whole-stage codegen.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

DEFAULT_SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run hundreds of small plans that share generated classes, and the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds artifacts, and a separate class loader per session and stream would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession for the jobs. If ``master`` is omitted, the cluster configuration sets it."""
    builder = SparkSession.builder.appName("lookalike").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
