"""Limit driver memory usage across a long sequence of Spark jobs."""

from __future__ import annotations

from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def release_idle_memory(spark: SparkSession) -> None:
    """Release memory that the driver JVM retains from finished jobs back to the operating system.

    Planning and compiling hundreds of queries grows both the Java heap and the native heap. Neither shrinks
    automatically, and both count toward a container's memory limit. If the JVM cannot trim its native heap, this
    only runs garbage collection.
    """
    jvm = spark._jvm
    jvm.java.lang.System.gc()
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Use reflection because Py4J resolves methods on the concrete class, and only the MBeanServer interface is public.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
