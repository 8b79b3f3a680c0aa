"""Complement pairs: within each group, the first two amounts that sum to a target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complement_pairs(indexed: DataFrame, group: str, target: int) -> DataFrame:
    """For ``(group, i, amount)`` rows: per group the pair ``[i, j]`` where i is the
    smallest index whose complement ``target - amount`` occurs at a last index
    ``j`` different from ``i``.  Groups without such a pair give no row.

    An amount and its complement meet under the smaller of both, so first and last
    indexes are found by aggregation alone, without joining the rows to themselves.
    """
    rest = F.lit(target) - F.col("amount")
    sides = {"low": F.col("amount") <= rest, "high": F.col("amount") >= rest}
    ends = indexed.where(F.col(group).isNotNull() & F.col("amount").isNotNull()).groupBy(group, F.least("amount", rest).alias("_low")).agg(
        *[pick(F.when(on, F.col("i"))).alias(f"_{name}_{side}") for side, on in sides.items() for name, pick in (("first", F.min), ("last", F.max))]
    )
    ways = F.array(*[F.struct(F.col(f"_first_{a}").alias("i"), F.col(f"_last_{b}").alias("j")) for a, b in (("low", "high"), ("high", "low"))])
    best = ends.groupBy(group).agg(F.min(F.array_min(F.filter(ways, lambda p: p["i"] != p["j"]))).alias("_p"))
    return best.where(F.col("_p").isNotNull()).select(group, F.col("_p.i").alias("i"), F.col("_p.j").alias("j"))
