"""Spark session setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SPARK_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many similar stages; these two settings let Spark compile their generated code once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_DIAGNOSTIC_COMMAND_MBEAN = "com.sun.management:type=DiagnosticCommand"
_TRIM_COMMAND = "systemTrimNativeHeap"


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings, leaving master and sizing to `spark-submit`."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SPARK_SETTINGS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def override_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def pin_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file splits consistent across scans within the block, even if executors are lost."""
    conf_key = "spark.sql.files.minPartitionNum"
    min_partitions = spark.conf.get(conf_key, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return override_settings(spark, {conf_key: min_partitions})


def release_native_memory(spark: SparkSession) -> None:
    """Release the driver JVM's freed native memory to the operating system.

    Each job makes the JVM compile code and start threads, and the C allocator retains the memory
    they free. Over many jobs this adds up to hundreds of megabytes, unbounded by the heap limit.
    Equivalent to `jcmd <pid> System.trim_native_heap`; a no-op on JVMs without that command.
    """
    jvm = spark._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J cannot access methods of a non-exported Java class, so look them up on its interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    args = spark.sparkContext._gateway.new_array(
        jvm.java.lang.Object, invoke.getParameterCount()
    )
    args[0], args[1] = (
        jvm.javax.management.ObjectName(_DIAGNOSTIC_COMMAND_MBEAN),
        _TRIM_COMMAND,
    )
    with suppress(Py4JJavaError):
        invoke.invoke(mbean_server, args)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that small ones do not leave the cluster idle.

    Returns results in input order. Waits for all actions to finish before raising the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
