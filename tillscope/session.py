"""SparkSession setup for the CLI and tests. The library works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning the query does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillscope", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and cluster sizing come from `spark-submit` or `conf`."""
    merged_conf = {**_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=merged_conf).getOrCreate()


def local_conf(cores: int | str = "*", memory: str = "4g") -> dict[str, str]:
    """Return the Spark configuration for local mode."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": (
            "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
            " -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
