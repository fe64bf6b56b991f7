"""SparkSession builders and the default configuration these jobs are tuned for."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_conf_lock = threading.Lock()


def build_session(
    name: str = "tillwise", extra: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and shared directory come from spark-submit."""
    conf = {**DEFAULT_SPARK_CONF, **(extra or {})}
    return SparkSession.builder.appName(name).config(map=conf).getOrCreate()


def local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Start a local-mode session with partition settings tuned for small inputs."""
    return build_session(
        extra={
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "512k",
        }
    )


def with_smaller_splits(spark: SparkSession, max_bytes: int) -> SparkSession:
    """Create a session with the config of ``spark`` and input splits capped at ``max_bytes``."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    key = "spark.sql.files.maxPartitionBytes"
    current_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(key)
        )
    )
    session.conf.set(key, min(current_bytes, max_bytes))
    return session


@contextmanager
def session_defaults(
    spark: SparkSession,
    defaults: Mapping[str, str],
    at_least: Mapping[str, int] | None = None,
) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys, restoring the original config on exit.

    Integer settings below their minimum in ``at_least`` are temporarily raised to that minimum.
    """
    with _conf_lock:
        conf = spark.conf
        overrides = {
            key: value for key, value in defaults.items() if conf.get(key, None) is None
        }
        overrides |= {
            key: n for key, n in (at_least or {}).items() if int(conf.get(key)) < n
        }
        original_values = {key: conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_values.items():
                if value is None:
                    conf.unset(key)
                else:
                    conf.set(key, value)
