"""Audit of topic partitions: lost, repeated, late, empty and undecodable records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 100_000  # offsets that one task looks at in order


def topic_health(messages: DataFrame, undecodable: Column, chunk: int = CHUNK) -> DataFrame:
    """One row per topic and partition.

    ``messages``: topic, partition, offset, timestamp, value; rows of equal offset are
    copies.  ``undecodable`` is true for bad values, and null where there is no format.

    A record is out of order if an earlier offset has a later timestamp.  The latest
    timestamp so far is kept within chunks of offsets, which cannot hold more records
    than offsets, and carried from chunk to chunk, so no task reads a whole partition.
    """
    records = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.max("timestamp").alias("timestamp"),
        F.bool_or(F.col("value").isNull()).alias("empty"), F.bool_or(undecodable).alias("bad"),
    ).withColumn("chunk", F.floor(F.col("offset") / chunk))
    place = ["topic", "partition", "chunk"]
    earlier = Window.partitionBy("topic", "partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    latest = records.groupBy(*place).agg(F.max("timestamp").alias("latest")).withColumn("before", F.max("latest").over(earlier))
    inside = Window.partitionBy(*place).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    late = F.col("timestamp") < F.greatest(F.max("timestamp").over(inside), "before")
    marked = records.join(latest.select(*place, "before"), place).withColumn("late", late)
    return marked.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"), (F.sum("copies") - F.count(F.lit(1))).alias("n_repeats"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("n_missing"),
        F.count_if("empty").alias("n_tombstones"), F.count_if("late").alias("n_out_of_order"), F.sum(F.col("bad").cast("long")).alias("n_undecodable"),
    )
