"""SparkSession factory with the settings the jobs are tuned for. Every job also runs on a caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "smearlab",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Raise glibc's malloc thresholds so Python workers reuse memory for NumPy temporaries, avoiding repeated mmaps.
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(2**29),
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(2**25),
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    conf = SparkConf().setAll(list({**DEFAULTS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
