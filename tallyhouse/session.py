"""SparkSession setup for the CLI. Library functions use the caller's session."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Jobs run unattended, so disable the Spark UI and DataFrame call-site capture.
_HEADLESS_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only to keys that the deployment (spark-submit, spark-defaults.conf) has not set.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow files of a few megabytes to be split across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Let identical stages, such as those in an iterative job, reuse cached generated code.
    "spark.sql.codegen.useIdInClassName": "false",
}


def get_or_create_session(
    name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession, using the deployment's master if ``master`` is omitted."""
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    builder = SparkSession.builder.appName(name).config(map=_HEADLESS_DEFAULTS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()

    sc = spark.sparkContext
    defaults = dict(_SQL_DEFAULTS)
    conf = sc.getConf()
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        if not conf.contains("spark.log.level"):
            sc.setLogLevel("ERROR")
    for key, value in defaults.items():
        if not conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the duration of the block, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
