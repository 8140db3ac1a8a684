"""Build a Spark session with the settings the jobs are tuned for."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

_SKEW_JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)
_SKEWED_BLOCK_FACTOR_SETTING = "spark.shuffle.accurateBlockSkewedFactor"

SETTINGS = {
    # Joins are written so that adaptive query execution (AQE) can split skewed partitions.
    **dict.fromkeys(_SKEW_JOIN_SETTINGS, "true"),
    # Above 2000 shuffle partitions, Spark reports average block sizes, which hide skew.
    _SKEWED_BLOCK_FACTOR_SETTING: "5",
    # Most input files are small; the default would launch one task per 32 files.
    "spark.sql.files.openCostInBytes": "512k",
    # Jobs exceed the default cache of 100 classes, so streams would recompile every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    warn_if_hot_keys_stay_whole(spark)
    return spark


@lru_cache(maxsize=1)
def warn_if_hot_keys_stay_whole(spark: SparkSession) -> None:
    """Warn once if the session is missing settings required for skew join optimization."""
    missing = [
        name for name in _SKEW_JOIN_SETTINGS if spark.conf.get(name).lower() != "true"
    ]
    if spark.sparkContext.getConf().get(_SKEWED_BLOCK_FACTOR_SETTING) is None:
        missing.append(_SKEWED_BLOCK_FACTOR_SETTING)
    if missing:
        logger.warning(
            "hot keys may go unsplit: the session lacks %s", ", ".join(missing)
        )
