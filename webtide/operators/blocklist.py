"""Screening visited paths against a blocklist of exact paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtide.functions.urls import split_path
from webtide.session import broadcast_if_small


def blocklist_entries(blocklist: DataFrame) -> DataFrame:
    """``(entry_id, segs)`` of each entry, split exactly as stored; empty entries dropped."""
    return blocklist.select("entry_id", split_path("path").alias("segs")).where(F.size("segs") > 0)


def blocked_segs(entries: DataFrame) -> DataFrame:
    """One row per distinct blocked path with the sorted ids of its entries."""
    return entries.groupBy("segs").agg(F.array_sort(F.collect_list("entry_id")).alias("entry_ids"))


def match_paths(v: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Each distinct visited path with ``blocked`` = it equals an entry in full."""
    blocked = broadcast_if_small(blocked_segs(blocklist_entries(blocklist)).select("segs"))
    return (
        v.select("segs")
        .distinct()
        .join(blocked.withColumn("_hit", F.lit(True)), "segs", "left")
        .select("segs", F.coalesce("_hit", F.lit(False)).alias("blocked"))
    )


def flag_visits(v: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Visits with ``entry_ids`` of the matching entries (null when allowed)."""
    blocked = broadcast_if_small(blocked_segs(blocklist_entries(blocklist)))
    return v.join(blocked, "segs", "left")


def split_screened(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(blocked visits, allowed visits) of a flagged visit table."""
    blocked = flagged.where(F.col("entry_ids").isNotNull())
    allowed = flagged.where(F.col("entry_ids").isNull()).drop("entry_ids")
    return blocked, allowed


def blocked_by_host(flagged: DataFrame) -> DataFrame:
    """Per host with a blocked visit: blocked visits, distinct blocked paths, all visits, share."""
    is_blocked = F.col("entry_ids").isNotNull()
    return (
        flagged.groupBy("host")
        .agg(
            F.count_if(is_blocked).alias("n_blocked"),
            F.count_distinct(F.when(is_blocked, F.col("segs"))).alias("n_paths"),
            F.count(F.lit(1)).alias("n_visits"),
        )
        .where(F.col("n_blocked") > 0)
        .withColumn("share", F.col("n_blocked") / F.col("n_visits"))
    )


def candidates(v: DataFrame, blocklist: DataFrame, min_support: int = 5, min_share: float = 0.8) -> DataFrame:
    """Paths that aren't blocked, but that mostly probers ask for: clients with a blocked visit anywhere.

    ``v``: host, client_id, segs.  At least ``min_support`` probers must have asked for
    the path, on as many sites, and make up the share ``min_share`` of its clients.
    """
    seen = flag_visits(v.select("segs", "client_id", "host").distinct(), blocklist)
    probers = seen.where(F.col("entry_ids").isNotNull()).select("client_id", F.lit(True).alias("prober")).distinct()
    asked = seen.where(F.col("entry_ids").isNull() & (F.size("segs") > 0)).join(probers, "client_id", "left")
    # Clients and sites are counted apart, so that a much visited path is combined before each shuffle.
    clients = asked.select("segs", "client_id", "prober").distinct().groupBy("segs").agg(
        F.count(F.lit(1)).alias("n_clients"), F.count("prober").alias("n_probers")
    ).where((F.col("n_probers") >= min_support) & (F.col("n_probers") / F.col("n_clients") >= min_share))
    hosts = asked.where("prober").select("segs", "host").distinct().groupBy("segs").agg(F.count(F.lit(1)).alias("n_hosts"))
    return clients.join(hosts.where(F.col("n_hosts") >= min_support), "segs")
