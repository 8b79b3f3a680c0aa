"""The latest event before another one, per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 60


def latest_before(left: DataFrame, right: DataFrame, found: list[str], span_seconds: int) -> DataFrame:
    """``left`` with the columns ``found`` of the latest row of ``right`` before or at its ``time``.

    Both have ``key`` and ``time``; ``right`` also has ``id``, the larger of which wins
    at the same time.  Rows of ``right`` more than ``span_seconds`` earlier don't count;
    without one the columns are null.

    Rows are put in order within slots of a minute, and the latest row of each slot
    is carried to the slots behind it.  So a key with a large share of all rows is
    spread over as many tasks as it has minutes.
    """
    slot = F.floor(F.unix_micros("time") / (SLOT_SECONDS * 1_000_000)).alias("slot")
    latest = F.struct("time", "id", *found)
    kept = [c for c in left.columns if c not in ("key", "time")]
    a = left.select("key", "time", slot, F.struct(*kept).alias("row"))
    b = right.select("key", "time", slot, latest.alias("match"))
    both = a.unionByName(b, allowMissingColumns=True)
    # At the same time, rows of the right side come first, by id.
    order = ["time", F.col("row").isNotNull(), F.col("match.id")]
    inside = Window.partitionBy("key", "slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = both.groupBy("key", "slot").agg(F.max("match").alias("last")).withColumn("before", F.last("last", ignorenulls=True).over(earlier))
    placed = both.withColumn("near", F.last("match", ignorenulls=True).over(inside)).where(F.col("row").isNotNull())
    joined = placed.join(slots.select("key", "slot", "before"), ["key", "slot"]).withColumn("hit", F.coalesce("near", "before"))
    recent = F.unix_micros("time") - F.unix_micros("hit.time") <= span_seconds * 1_000_000

    def column(name: str) -> Column:
        return F.when(recent, F.col(f"hit.{name}")).alias(name)

    return joined.select("key", "time", "row.*", *map(column, found))
