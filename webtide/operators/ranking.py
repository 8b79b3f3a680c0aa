"""Exact ranks within groups that may be heavily skewed.

A window partitioned by the group key sends a whole group to one task; one host
may hold a third of all hits.  ``rank_within_group`` instead range-partitions by
(group, order...) so even a hot group is spread over many tasks, numbers rows
inside each partition, and adds per-partition offsets computed from a small
table of (partition, group) counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtide.session import broadcast_if_small, ensure_checkpoint_dir, shuffle_partitions

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def rank_within_group(df: DataFrame, group: str, order: list[str], out: str = "seq") -> DataFrame:
    """Add ``out`` = 0-based position of each row within ``group`` ordered by ``order``.

    ``order`` must make rows unique within a group, so the rank is determined.

    The range-partitioned table is checkpointed (reliably, below the shared
    folder) because its partition boundaries come from sampling and must be the
    same for the counts and for the rows they are added back to.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [group, *order]
    ranged = (
        df.repartitionByRange(shuffle_partitions(spark), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _ROW_BITS))
        .withColumn("_row", F.col("_mid") - F.shiftleft("_part", _ROW_BITS))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    blocks = ranged.groupBy("_part", group).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_part",
        group,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    # The offsets table has one row per (partition, group) block: about the
    # number of groups plus the number of partitions.  It is broadcast when a
    # row count shows it is small; otherwise the join shuffles on
    # (partition, group), which spreads even a hot group evenly.
    return (
        ranged.join(broadcast_if_small(offsets), ["_part", group])
        .withColumn(out, F.col("_row") - F.col("_first") + F.col("_before"))
        .drop("_part", "_row", "_first", "_before")
    )
