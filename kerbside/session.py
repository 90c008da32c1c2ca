"""SparkSession for the CLI. Library functions use the caller's session and never reconfigure it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Timezone-aware timestamps are rare here, but should be interpreted the same on every machine.
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to ``spark-submit``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**DEFAULT_SPARK_CONF, **(conf_overrides or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
