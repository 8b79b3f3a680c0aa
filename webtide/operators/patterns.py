"""URL patterns: path trees in which directories with too many entries are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtide.session import ensure_checkpoint_dir


def url_patterns(v: DataFrame, limit: int = 50) -> DataFrame:
    """(host, pattern, n_paths, n_visits) of the visits ``v`` (host, segs).

    Level by level, the children of a directory with more than ``limit`` different
    ones become one child named ``*``.  Paths that become equal are combined at
    once, so a million article pages are one row on the next level.

    A directory with no more than ``limit`` paths below it holds no larger
    directory.  Its paths are settled and leave the loop, which ends at the depth
    of the last crowded directory, however deep single paths are.
    """
    ensure_checkpoint_dir(v.sparkSession)
    paths = v.groupBy("host", "segs").agg(F.lit(1).cast("long").alias("n_paths"), F.count(F.lit(1)).alias("n_visits"))
    current = paths.withColumn("open", F.size("segs") > 0).checkpoint()
    settled = []
    depth = 0
    while True:
        settled.append(current.where(~F.col("open")))
        going_on = current.where("open")
        if going_on.isEmpty():
            break
        # A path that ends here has no directory (null), so it joins with none.
        inside = going_on.withColumn("dir", F.when(F.size("segs") > depth, F.slice("segs", 1, depth)))
        children = inside.where("dir is not null").groupBy("host", "dir", F.col("segs")[depth].alias("child")).agg(F.count(F.lit(1)).alias("n"))
        crowded = children.groupBy("host", "dir").agg(F.count(F.lit(1)).alias("n_children"), F.sum("n").alias("n_below")).where(F.col("n_below") > limit)
        merged = F.concat(F.slice("segs", 1, depth), F.array(F.lit("*")), F.slice("segs", depth + 2, F.size("segs")))
        current = (
            inside.join(crowded, ["host", "dir"], "left")
            .groupBy("host", F.when(F.col("n_children") > limit, merged).otherwise(F.col("segs")).alias("segs"), F.col("n_children").isNotNull().alias("open"))
            .agg(F.sum("n_paths").alias("n_paths"), F.sum("n_visits").alias("n_visits"))
            .checkpoint()
        )
        depth += 1
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result.select("host", F.col("segs").alias("pattern"), "n_paths", "n_visits")
