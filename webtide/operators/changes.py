"""What changed in a site's path tree between two periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tree_changes(v: DataFrame, is_new: Column) -> DataFrame:
    """The topmost branches that only one of two periods has.

    ``v``: host, segs and what ``is_new`` reads.  Returns host, path, change (added
    or removed), n_nodes and n_visits at or below the path in its period.

    Everything below a path that one period lacks is lacking too, so changed paths
    are those with a count of zero, and topmost are those whose parent has none.
    """
    node = F.slice("segs", 1, F.col("pos") + 1)
    nodes = v.select("host", "segs", is_new.alias("new"), F.posexplode("segs").alias("pos", "name")).groupBy("host", node.alias("path")).agg(
        F.count_if("new").alias("n_new"), F.count_if(~F.col("new")).alias("n_old")
    )
    changed = nodes.where((F.col("n_new") == 0) | (F.col("n_old") == 0))
    lasting = nodes.where((F.col("n_new") > 0) & (F.col("n_old") > 0)).select("host", F.col("path").alias("parent"))
    parent = F.slice("path", 1, F.size("path") - 1)
    top = changed.where(F.size("path") == 1).unionByName(
        changed.where(F.size("path") > 1).withColumn("parent", parent).join(lasting, ["host", "parent"], "left_semi").drop("parent")
    )
    # Each changed path lies below exactly one topmost branch, or is one.
    above = changed.select("host", F.explode(F.transform(F.sequence(F.lit(1), F.size("path")), lambda k: F.slice("path", 1, k))).alias("path"))
    sizes = above.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n_nodes"))
    return top.join(sizes, ["host", "path"]).select(
        "host", "path", F.when(F.col("n_old") == 0, "added").otherwise("removed").alias("change"), "n_nodes", (F.col("n_new") + F.col("n_old")).alias("n_visits")
    )
