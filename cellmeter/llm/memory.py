"""Helpers that keep the driver within a tight memory limit during jobs with many stages."""

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession


def enable_native_heap_trim(spark: SparkSession) -> bool:
    """Ask the driver JVM to release freed native memory to the OS, and return whether it worked.

    Compiling a stage allocates off-heap memory. The allocator retains it afterwards, and it counts
    against the container's limit. This is the in-process equivalent of
    ``jcmd System.trim_native_heap``, and is a no-op on JVMs without that command.
    """
    sc = spark.sparkContext
    jvm = sc._jvm
    invoke_args = sc._gateway.new_array(jvm.java.lang.Object, 4)
    try:
        invoke_args[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        invoke_args[1] = "systemTrimNativeHeap"
        # Use reflection: the implementation class is not exported, so Py4J cannot call it directly.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getDeclaredMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        invoke_method.invoke(mbean_server, invoke_args)
    except Py4JError:
        return False
    return True
