"""Visitors: their sessions, and which of them are crawlers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def visitor_sessions(v: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per session of each client over all sites.

    ``v``: hit_id, ts, client_id, host, segs.  A visit more than ``gap_seconds``
    after the client's previous one starts a new session.

    Visits within one time slot as long as the gap are always in one session, so
    the visits are first combined by slot, before they are shuffled.  What is left
    of a client are a few rows a day, however active it is, and sessions are runs
    of these slots.
    """
    gap = gap_seconds * 1_000_000
    visit = F.struct("ts", "hit_id", "segs")  # the host is in the key, so it isn't shuffled again
    with_host = lambda v: F.struct(f"{v}.ts", f"{v}.hit_id", "host", f"{v}.segs")
    slots = v.groupBy("client_id", F.floor(F.unix_micros("ts") / gap).alias("slot"), "host").agg(
        F.count(F.lit(1)).alias("n"), F.min(visit).alias("entry"), F.max(visit).alias("exit")
    )
    times = slots.groupBy("client_id", "slot").agg(F.min("entry.ts").alias("first"), F.max("exit.ts").alias("last"))
    by_client = Window.partitionBy("client_id").orderBy("slot")
    before = F.lag("last").over(by_client)
    starts = F.when(before.isNull() | (F.unix_micros("first") - F.unix_micros(before) > gap), F.col("first"))
    sessions = times.withColumn("start", starts).select("client_id", "slot", F.last("start", ignorenulls=True).over(by_client).alias("session_start"))
    per_host = slots.join(sessions, ["client_id", "slot"]).groupBy("client_id", "session_start", "host").agg(
        F.sum("n").alias("n"), F.min("entry").alias("entry"), F.max("exit").alias("exit")
    )
    return per_host.groupBy("client_id", "session_start").agg(
        F.max("exit.ts").alias("session_end"), F.sum("n").alias("n_visits"), F.count(F.lit(1)).alias("n_hosts"),
        F.min(with_host("entry")).alias("entry"), F.max(with_host("exit")).alias("exit"),
    ).select(
        "client_id", "session_start", "session_end", "n_visits", "n_hosts",
        F.col("entry.host").alias("entry_host"), F.col("entry.segs").alias("entry_segs"),
        F.col("exit.host").alias("exit_host"), F.col("exit.segs").alias("exit_segs"),
    )


def crawler_share(v: DataFrame, k: int = 10) -> DataFrame:
    """Per site, the share of visits made by the ``k`` clients with most visits over all sites.

    ``v``: host, client_id.
    """
    counts = v.groupBy("host", "client_id").agg(F.count(F.lit(1)).alias("n"))
    heavy = counts.groupBy("client_id").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "client_id").limit(k)
    marked = counts.join(F.broadcast(heavy.select("client_id", F.lit(True).alias("heavy"))), "client_id", "left")
    return marked.groupBy("host").agg(
        F.sum("n").alias("n_visits"), F.sum(F.when(F.col("heavy"), F.col("n")).otherwise(0)).alias("n_heavy"),
        F.count("heavy").alias("n_heavy_clients"),
    ).withColumn("share", F.col("n_heavy") / F.col("n_visits"))
