"""Sizes of stored tables."""

from __future__ import annotations

from pyspark.sql import SparkSession


def files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number and total size of the files of a table."""
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    summary = place.getFileSystem(sc._jsc.hadoopConfiguration()).getContentSummary(place)
    return summary.getFileCount(), summary.getLength()
