"""SparkSession helpers with defaults tuned for the jobs. Any other session also works and is never modified."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark otherwise records average block sizes, which hide hot keys from skew join detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Forecasts, backtests and streams repeat the same plans. These two settings let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM won't JIT-compile methods above this bytecode size, which fused cleaning, enrichment and scoring exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def get_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master comes from ``spark-submit`` unless set in ``conf``."""
    return (
        SparkSession.builder.appName("wardlens")
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession, conf: Mapping[str, str | int]) -> SparkSession:
    """Clone ``spark`` with its catalog and configuration, then apply the ``conf`` overrides to the clone."""
    # Unlike ``newSession``, cloning preserves configuration set at runtime.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def with_session_conf(df: DataFrame, conf: Mapping[str, str | int]) -> DataFrame:
    """Return ``df`` bound to a cloned session with the ``conf`` overrides. See ``clone_session``."""
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        return clone_session(df.sparkSession, conf).table(view_name)
    finally:
        df.sparkSession.catalog.dropTempView(view_name)
