"""Sites with the most similar path trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtide.operators.ranking import rank_within_group

COMMON = 200  # a path that more sites have is common
COPIED = 20_000_000  # numbers of common paths, over all sites, that each executor can hold


def similar_sites(nodes: DataFrame, k: int = 5, common: int = COMMON) -> DataFrame:
    """For each site the ``k`` others that share most of their paths with it.

    ``nodes``: host, path, each pair once.  Similarity is the number of common paths
    divided by that of all paths of both sites; equal ones go by the other host.

    Pairs are found by the paths that few sites have.  Sites that only share common
    paths are as similar as these paths and their sizes say, so of all sites with the
    same common paths only the smallest can be among the best.  They are looked up
    by common paths, rare ones first, and only as far as a site could still beat the
    best found before.  A path that every site has therefore pairs each site with a
    few others, not with all.  Common paths are numbered, rare ones first, so that pairs
    are compared by short lists of numbers.
    """
    spread = nodes.groupBy("path").agg(F.count(F.lit(1)).alias("n_sites")).where("n_sites > 1")
    shared = nodes.join(spread, "path").persist()
    often = shared.where(F.col("n_sites") > common)
    codes = rank_within_group(often.select(F.lit(0).alias("all"), "n_sites", "path").distinct(), "all", ["n_sites", "path"], "code")
    held = often.join(codes.select("path", F.col("code").cast("int")), "path").groupBy("host").agg(F.sort_array(F.collect_list("code")).alias("common"))
    sites = nodes.groupBy("host").agg(F.count(F.lit(1)).alias("size")).join(held, "host", "left")
    sites = sites.withColumn("common", F.coalesce("common", F.array().cast("array<int>"))).persist()
    n_codes = sites.agg(F.sum(F.size("common") + 10)).first()[0] or 0
    looked_up = F.broadcast(sites) if n_codes <= COPIED else sites
    other = looked_up.select(F.col("host").alias("other_host"), F.col("size").alias("other_size"), F.col("common").alias("other_common"))

    def scored(pairs: DataFrame) -> DataFrame:
        """Pairs (host, other_host, n_rare) with their similarity."""
        both = F.col("n_rare") + F.size(F.array_intersect("common", "other_common"))
        return pairs.join(looked_up, "host").join(other, "other_host").select("host", "other_host", both.alias("n_common"), "size", "other_size").select(
            "host", "other_host", "n_common", (F.col("n_common") / (F.col("size") + F.col("other_size") - F.col("n_common"))).alias("similarity")
        )

    def best(pairs: DataFrame) -> DataFrame:
        by_host = Window.partitionBy("host").orderBy(F.desc("similarity"), "other_host")
        return pairs.withColumn("rank", F.row_number().over(by_host)).where(F.col("rank") <= k)

    rare = shared.where(F.col("n_sites") <= common).select("host", "path")
    mates = rare.join(rare.select(F.col("host").alias("other_host"), "path"), "path").where(F.col("host") < F.col("other_host"))
    once = scored(mates.groupBy("host", "other_host").agg(F.count(F.lit(1)).alias("n_rare")))
    ways = F.array(F.struct("host", "other_host"), F.struct(F.col("other_host").alias("host"), F.col("host").alias("other_host")))
    near = best(once.select(F.explode(ways).alias("way"), "n_common", "similarity").select("way.*", "n_common", "similarity")).persist()

    # What a site has to beat, and how many common paths it takes at least.
    least = near.where(F.col("rank") == k).select("host", F.col("similarity").alias("least"))
    needed = F.greatest(F.lit(1), F.ceil(F.coalesce("least", F.lit(0.0)) * F.col("size") - 1e-6)).cast("int")
    open_sites = sites.join(least, "host", "left").withColumn("needed", needed).where(F.size("common") >= F.col("needed"))
    keys = open_sites.select("host", "size", "least", F.size("common").alias("n"), F.posexplode(F.slice("common", 1, F.size("common") - F.col("needed") + 1)).alias("at", "key"))
    smallest = Window.partitionBy("common").orderBy("size", "host")
    chosen = sites.where(F.size("common") > 0).withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
    others = chosen.select(F.col("host").alias("other_host"), F.col("size").alias("other_size"), F.size("common").alias("other_n"), F.posexplode("common").alias("other_at", "key"))
    # Behind the first path that two sites have in common, they share no more than what the shorter list still holds.
    most = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    promising = most >= (F.coalesce("least", F.lit(0.0)) - 1e-9) * (F.col("size") + F.col("other_size") - most)
    found = keys.join(others, "key").where((F.col("host") != F.col("other_host")) & promising).select("host", "other_host").distinct()
    # Pairs with rare paths in common are scored already, with those included.
    only_common = found.join(near.select("host", "other_host"), ["host", "other_host"], "left_anti").withColumn("n_rare", F.lit(0))
    ranked = best(near.drop("rank").unionByName(scored(only_common)))
    return ranked.select("host", "rank", "other_host", F.col("n_common").cast("long"), "similarity")
