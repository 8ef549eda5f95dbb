"""Spark session settings that limit the memory and disk usage of corpus jobs. They do not affect results.

Operators never modify the session. Pass `CORPUS_SETTINGS` when building one, or call `apply_corpus_settings`.
"""

from pyspark.sql import SparkSession

CORPUS_SETTINGS = {
    # A Python worker holds one batch of texts in memory, plus arrays many times that size.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(3 << 20),
    # Each step is materialized to a table, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def apply_corpus_settings(spark: SparkSession) -> SparkSession:
    """Apply any `CORPUS_SETTINGS` that are not already set. They stay in effect for the rest of the session."""
    for name, value in CORPUS_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
