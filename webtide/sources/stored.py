"""Intermediate tables kept in the shared folder of the cluster."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from webtide.session import fresh_dir


# Makes Spark delete the shuffle files of a query when it ends, not when the driver collects garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Paths that ``stored`` has written for the result which ``stored_alone`` is building.
_STEPS: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table below ``spark.checkpoint.dir`` and read it back.

    What follows starts from the files, so a lost executor costs no
    recomputation of earlier steps, and the planner knows the table's real size.
    The shuffle files of the steps before are deleted.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    if (steps := _STEPS.get()) is not None:
        steps.append(path)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """``stored`` for what ``build`` returns; the tables that ``build`` stored on the way are deleted.

    They can be as large as the input, and nothing reads them once the result is written.
    """
    steps: list[str] = []
    outer = _STEPS.set(steps)
    try:
        result = build()
    finally:
        _STEPS.reset(outer)
    table = stored(result, name)
    sc = table.sparkSession.sparkContext
    for path in steps:
        place = sc._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(sc._jsc.hadoopConfiguration()).delete(place, True)
    return table
