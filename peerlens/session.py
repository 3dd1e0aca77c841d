"""SparkSession setup with defaults tuned for these jobs. The settings do not affect results."""

import atexit
import re
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # The JVM does not JIT-compile methods over 8,000 bytes, which Spark generates for wide
    # projections. With this limit Spark splits them instead, and cleaning runs twice as fast.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Cap the Arrow batch size: each batch sent to Python has several copies outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}

DEFAULTS = {
    **RUNTIME_DEFAULTS,
    "spark.app.name": "peerlens",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run submits many similar jobs, which would thrash the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression dominates planning on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying ``overrides`` on top of the default config."""
    return SparkSession.builder.config(
        map={**DEFAULTS, **(overrides or {})}
    ).getOrCreate()


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults to an existing session without overriding its own settings."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_local_checkpoint_dir(spark: SparkSession) -> str:
    """Create a fallback for an unset ``spark.checkpoint.dir``, deleted at exit. Local mode only."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="peerlens-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
