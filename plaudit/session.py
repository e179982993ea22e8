"""SparkSession factory for the CLI and tests. Library users supply their own session."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Tuning and iterative training reuse more query plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": 2000,
    # Capturing the Python call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}

_LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.ui.enabled": False,
    "spark.ui.showConsoleProgress": False,
    # A single session does not need artifact isolation, and plans compile faster without it.
    "spark.sql.artifact.isolation.enabled": False,
}


def build_session(cores: int | None = None) -> SparkSession:
    """Build a local session with ``cores`` threads, or use the ``spark-submit`` config if None."""
    builder = SparkSession.builder.appName("plaudit").config(map=_SETTINGS)
    if cores is not None:
        local_settings = _LOCAL_SETTINGS | {"spark.sql.shuffle.partitions": cores}
        builder = builder.master(f"local[{cores}]").config(map=local_settings)
    return builder.getOrCreate()
