"""Helpers for building a Spark session and temporarily configuring an existing one."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = threading.Lock()
_SETTING_REF_COUNTS: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()


def build_session(
    app_name: str = "gaugehouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library defaults. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, skipping any that the user has set explicitly.

    Contexts may overlap across threads. Settings are reference-counted and are unset only when
    the last context using them exits.
    """
    with _SETTINGS_LOCK:
        ref_counts = _SETTING_REF_COUNTS.setdefault(spark, Counter())
        managed_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        ref_counts.update(managed_keys)
        for key in managed_keys:
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            ref_counts.subtract(managed_keys)
            for key in managed_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
