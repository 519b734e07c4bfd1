"""Session settings recommended for large runs of the jobscope jobs.

These are ordinary Spark configuration keys.  Adaptive execution re-plans joins
and shuffle partition counts from runtime sizes and splits skewed shuffle
partitions; the partition sizes keep tasks well inside executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

LARGE_RUN = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Upper bound for shuffles; adaptive execution coalesces small ones.
    "spark.sql.shuffle.partitions": "4000",
}


def configure(builder: SparkSession.Builder, shared_folder: str,
              settings: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply the large-run settings and the shared folder used for tables,
    intermediates and stream checkpoints (``spark.checkpoint.dir``)."""
    for key, value in {**LARGE_RUN, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder.config("spark.checkpoint.dir", shared_folder)
