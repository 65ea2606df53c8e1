"""Build a SparkSession tuned for these jobs. The jobs also run with any other session."""

import os
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ratings compress to a few bytes per row, so even small files benefit from being split across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Iterative jobs rerun the same few plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Small Arrow batches let the JVM and Python work concurrently and reuse memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Unix sockets speed up Python task startup. Use /tmp, as the default temp directory may exceed the socket path limit.
UNIX_SOCKET_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.unix.domain.socket.dir": "/tmp",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("reelmatch").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
    if (
        re.fullmatch(r"local(\[.*\])?", master or "")
        and os.name == "posix"
        and os.access("/tmp", os.W_OK)
    ):
        builder = builder.config(map=UNIX_SOCKET_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
