"""Spark session settings. Every job can also run on a caller-provided session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Inputs are small in local mode, so aim to keep every core busy and planning overhead low.
LOCAL_DEFAULTS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_WIDE_ROW_SETTINGS = {
    # Event rows are about twenty times larger in memory than in a compressed file.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_settings_lock = threading.RLock()
_saved_settings: dict[SparkSession, list[dict[str, str | None]]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("touchpoint").config(map=DEFAULTS)
    if master is not None:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_DEFAULTS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings and restore them on exit. Holds a lock, so keep the block short."""
    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            _apply_spark_conf(spark, settings)
            yield
        finally:
            _apply_spark_conf(spark, previous_settings)


@contextmanager
def wide_row_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings for wide rows, so that a task reads no more than it can sort.

    Other threads are not blocked. If contexts overlap, the last to exit restores the settings.
    """
    with _settings_lock:
        settings_stack = _saved_settings.setdefault(spark, [])
        settings_stack.append(
            {name: spark.conf.get(name, None) for name in _WIDE_ROW_SETTINGS}
        )
        _apply_spark_conf(spark, _WIDE_ROW_SETTINGS)
    try:
        yield
    finally:
        with _settings_lock:
            _apply_spark_conf(spark, settings_stack.pop())
            if not settings_stack:
                del _saved_settings[spark]


def _apply_spark_conf(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
