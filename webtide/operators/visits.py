"""Visits: one row per distinct hit, with a clean host and path segments.

Everything downstream of the hits table (path counts, trees, blocklist
screening, attribute profiles) starts from ``visits``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtide.functions.urls import clean_host, join_segments, split_path, strip_port, url_path
from webtide.operators.ranking import rank_within_group


def distinct_hits(hits: DataFrame) -> DataFrame:
    """Drop replayed hits.

    A replayed hit repeats its whole row, so a distinct over the selected
    columns keeps one row per ``hit_id``.  It runs as a hash aggregation with
    map-side combining; keeping "any row per id" instead would need a
    sort-based aggregation over string columns.
    """
    return hits.distinct()


def visits(hits: DataFrame, with_seq: bool = False, extra: list[str] | None = None) -> DataFrame:
    """Turn raw hits into visits ``(hit_id, host, [seq,] segs)``.

    Replayed hits are dropped, the host is cleaned (``clean_host``) and rows
    without a host are left out, and ``segs`` splits the path of the request
    target (``url_path`` then ``split_path``).  ``seq`` - the 0-based arrival
    rank within the host by ``(received_at, hit_id)`` - costs a range shuffle, so
    it is computed only on request.  ``extra`` names further hit columns to keep.
    """
    extra = list(extra or [])
    cols = ["hit_id", "host", "url", *extra]
    if with_seq:
        cols.append("received_at")
    base = (
        distinct_hits(hits.select(*cols))
        .withColumn("host", clean_host("host"))
        .where(F.col("host").isNotNull())
        .withColumn("segs", split_path(url_path("url")))
        .drop("url")
    )
    if not with_seq:
        return base.select("hit_id", "host", "segs", *extra)
    ranked = rank_within_group(base, "host", ["received_at", "hit_id"])
    return ranked.select("hit_id", "host", F.col("seq").cast("bigint"), "segs", *extra)


def dedupe_paths(v: DataFrame) -> DataFrame:
    """Distinct non-empty paths per host, each at its last occurrence (largest seq)."""
    return (
        v.where(F.size("segs") > 0)
        .groupBy("host", "segs")
        .agg(F.max("seq").alias("last_seq"))
    )


def paths_per_host(v: DataFrame) -> DataFrame:
    """Per host: all visits, and distinct non-empty paths (0 if every path is empty)."""
    return v.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count_distinct(F.when(F.size("segs") > 0, F.col("segs"))).alias("n_distinct_paths"),
    )


def path_prefixes(v: DataFrame) -> DataFrame:
    """One row per (visit, k): the first k segments joined by ``/``; repeats kept.

    ``posexplode`` yields each position once, so a visit with n segments gives
    n rows and an empty path gives none.
    """
    return v.select("hit_id", "host", "segs", F.posexplode("segs").alias("_pos", "_seg")).select(
        "hit_id",
        "host",
        (F.col("_pos") + 1).cast("int").alias("k"),
        join_segments(F.slice("segs", 1, F.col("_pos") + 1)).alias("prefix"),
    )


def prefix_counts(prefixes: DataFrame) -> DataFrame:
    """Visits at or below each (host, prefix); partial counts are combined map-side."""
    return prefixes.groupBy("host", "prefix").agg(F.count(F.lit(1)).alias("n"))


def top_prefixes(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k largest prefix counts per host, ties by prefix ascending.

    A ``row_number() <= k`` filter lets Spark insert a per-partition group limit
    before the shuffle, so at most k rows per host leave each map task.
    """
    w = Window.partitionBy("host").orderBy(F.col("n").desc(), F.col("prefix").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("host", F.col("rank").cast("int"), "prefix", "n")
    )


def host_with_stripped(hits: DataFrame) -> DataFrame:
    """Raw host values followed by their port-stripped forms, duplicates kept."""
    raw = hits.select("host")
    return raw.union(raw.select(strip_port("host").alias("host")))


def count_maps(counts: DataFrame) -> DataFrame:
    """Per host, a ``map<prefix, n>`` of its prefix counts."""
    return counts.groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("prefix", "n"))).alias("counts")
    )


def explode_count_map(maps: DataFrame) -> DataFrame:
    """One row per map entry: ``(host, prefix, n)``."""
    return maps.select("host", F.explode("counts").alias("prefix", "n"))
