"""Spark session setup and concurrent execution of independent actions."""

import pickle
import re
import socket
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache
from tempfile import TemporaryDirectory
from threading import Lock

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

from riskloom.errors import InputError

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
METHOD_LIMIT_CONFIG_KEY = "spark.sql.codegen.hugeMethodLimit"
MAX_CONCURRENT_ACTIONS = 8

# Bytecode size of a generated method that copies about forty columns.
WIDE_METHOD_BYTES = 2500

# These settings do not affect results. They are tuned for wide tables and unbounded stream state.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    METHOD_LIMIT_CONFIG_KEY: "8000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Over TCP, worker latency dominates short Python tasks, and training runs thousands of them.
# Clusters must opt in, because their temp paths may exceed the Unix socket path length limit.
LOCAL_MODE_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}

_local_temp_dir_lock = Lock()


def build_session(
    name: str = "riskloom", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``spark-submit`` sets resources and may override the defaults."""
    settings = STARTUP_SETTINGS | dict(options or {})
    if _is_local_master(settings.get("spark.master", "")) and hasattr(
        socket, "AF_UNIX"
    ):
        settings = LOCAL_MODE_SETTINGS | settings
    spark = SparkSession.builder.appName(name).config(map=settings).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, used for intermediate results.

    It is optional only in local mode, which falls back to a temp directory deleted on exit.
    """
    context = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or context.getCheckpointDir()
    ):
        return configured_dir
    if not _is_local_master(context.master):
        raise InputError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    with _local_temp_dir_lock:
        return _get_local_temp_dir().name


def _is_local_master(master: str) -> bool:
    return re.fullmatch(r"local(\[.*\])?", master) is not None


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="riskloom-", ignore_cleanup_errors=True)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count for a large stage, even while executors are still starting."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the whole-stage codegen method size limit. Results are unaffected.

    The JVM runs one method that copies dozens of columns several times slower than the short
    methods of separate operators. The previous limit is restored only if this block lowered it.
    """
    previous_limit = spark.conf.get(METHOD_LIMIT_CONFIG_KEY, None)
    if previous_limit is not None and int(previous_limit) <= WIDE_METHOD_BYTES:
        yield
        return
    spark.conf.set(METHOD_LIMIT_CONFIG_KEY, WIDE_METHOD_BYTES)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(METHOD_LIMIT_CONFIG_KEY)
        else:
            spark.conf.set(METHOD_LIMIT_CONFIG_KEY, previous_limit)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object and the package code it needs, once per Python worker, not per task."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    """Unpickles to the wrapped object. A plain broadcast would need its code on the workers."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions in a thread pool and return their results in order.

    Small Spark jobs leave most of a cluster idle, so submitting them together reduces run time.
    Threads inherit the caller's job group, tags and context variables. The first failure is raised.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit(action)) for action in actions
        ]
        return [future.result() for future in futures]
