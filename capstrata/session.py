"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

# None of these settings affect results. Master, memory, shuffle partitions, storage credentials and
# spark.checkpoint.dir are cluster-specific and come from spark-submit.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str) -> SparkSession:
    """Get or create a Spark session configured with ``SESSION_SETTINGS``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
