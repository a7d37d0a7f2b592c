"""Spark session setup and session-level helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Jobs receive written row counts as listener events, which must not be dropped in large stages.
    "spark.scheduler.listenerbus.eventqueue.capacity": "100000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, option) to the original value followed by the active overrides.
_option_stacks: dict[tuple[SparkSession, str], list[str | None]] = {}
_option_stacks_lock = Lock()


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Jobs also accept externally created sessions."""
    settings = {**SESSION_DEFAULTS, **(options or {})}
    return SparkSession.builder.appName("refillbook").config(map=settings).getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime options within a ``with`` block.

    Blocks may overlap across threads; the last one to exit restores the original values.
    """
    with _option_stacks_lock:
        for key, value in options.items():
            _option_stacks.setdefault((spark, key), [spark.conf.get(key, None)]).append(
                value
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _option_stacks_lock:
            for key, value in options.items():
                _release_option(spark, key, value)


def _release_option(spark: SparkSession, key: str, value: str) -> None:
    original, *overrides = _option_stacks.pop((spark, key))
    overrides.remove(value)
    if overrides:
        _option_stacks[spark, key] = [original, *overrides]
        spark.conf.set(key, overrides[-1])
    elif original is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, original)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
