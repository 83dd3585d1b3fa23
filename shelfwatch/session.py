"""Spark session setup tuned for these jobs. Any other classic Spark session also works."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "shelfwatch", local_cores: int | None = None
) -> SparkSession:
    """Start a session on the ``spark-submit`` cluster, or locally with ``local_cores`` cores."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording the Python call site of every column expression slows down planning.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # The jobs run many short queries that share generated code.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
    )
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.driver.memory", "8g")
            # Opening a local file is cheap, so even small files are worth splitting across cores.
            .config("spark.sql.files.openCostInBytes", "1m")
            .config("spark.ui.showConsoleProgress", "false")
        )
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
