"""Per-site path trees, kept as a node table.

Spark has no recursive type, so a tree is a table of nodes identified by their
full path: ``(host, path, parent, name, depth, is_terminal)``.  Fan-outs, leaves,
lookups and the nested JSON rendering are all joins or aggregations over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def json_string(col: Column | str) -> Column:
    """A string value as JSON text, quotes included, escaped by Spark's JSON writer."""
    c = F.col(col) if isinstance(col, str) else col
    wrapped = F.to_json(F.struct(c.alias("k")))  # {"k":...}
    return F.substr(wrapped, F.lit(6), F.length(wrapped) - 6)


def tree_nodes(v: DataFrame) -> DataFrame:
    """Node table of every host's prefix tree.

    Every non-empty prefix of every visit's segs is a node; ``is_terminal`` marks
    prefixes that some visit ends at.  Repeated visits collapse in the
    aggregation (combined map-side before the shuffle).
    """
    exploded = v.select("host", "segs", F.posexplode("segs").alias("_pos", "name"))
    return (
        exploded.groupBy("host", F.slice("segs", 1, F.col("_pos") + 1).alias("path"))
        .agg(F.bool_or((F.col("_pos") + 1) == F.size("segs")).alias("is_terminal"))
        .select(
            "host",
            "path",
            F.slice("path", 1, F.size("path") - 1).alias("parent"),
            F.element_at("path", -1).alias("name"),
            F.size("path").cast("int").alias("depth"),
            "is_terminal",
        )
    )


def leaf_paths(nodes: DataFrame) -> DataFrame:
    """Nodes without children, as ``host/seg/...`` text."""
    parents = nodes.select("host", F.col("parent").alias("path")).distinct()
    leaves = nodes.join(parents, ["host", "path"], "left_anti")
    return leaves.select("host", F.concat_ws("/", "host", "path").alias("leaf"))


def directory_fanout(nodes: DataFrame) -> DataFrame:
    """Distinct direct children of every inner node (the host root included).

    Node identity is the full path, so the children of a parent are already
    distinct and counting rows per parent counts distinct names.
    """
    return nodes.groupBy("host", "parent").agg(F.count(F.lit(1)).alias("n_children")).select(
        "host",
        F.concat_ws("/", "host", "parent").alias("node"),
        F.size("parent").cast("int").alias("depth"),
        "n_children",
    )


def child_names(nodes: DataFrame) -> DataFrame:
    """Per (host, node path): its children's names, sorted by code point."""
    return nodes.groupBy("host", F.col("parent").alias("path")).agg(
        F.array_sort(F.collect_list("name")).alias("children")
    )


def node_lookup(nodes: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe path that is a node of a host: its children and end mark."""
    hit = nodes.join(probes.select(F.col("segs").alias("path")), "path").select(
        "host", "path", "is_terminal"
    )
    return hit.join(child_names(nodes), ["host", "path"], "left").select(
        "host",
        F.col("path").alias("probe"),
        F.coalesce("children", F.array().cast("array<string>")).alias("children"),
        "is_terminal",
    )


def subtree_json(nodes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per host, the JSON text of its tree without the host wrapper (``{}`` if empty).

    Nodes are rendered in pre-order, which is the order of their path arrays.
    Each node emits ``"name":{`` and, when the next node is not its child, the
    braces that close it and its finished ancestors.  The work is split by the
    top-level segment first, so a large site is rendered by many tasks and only
    the final concatenation sees the whole site.
    """
    top = F.element_at("path", 1)
    w = Window.partitionBy("host", "_top").orderBy("path")
    d = F.col("depth")
    nd = F.col("_next")
    closing = F.when(
        nd <= d,
        F.concat(
            F.repeat(F.lit("}"), d - F.greatest(nd, F.lit(1)) + 1),
            F.when(nd == 0, F.lit("")).otherwise(F.lit(",")),
        ),
    ).otherwise(F.lit(""))
    frags = (
        nodes.select("host", "path", "name", "depth")
        .withColumn("_top", top)
        .withColumn("_next", F.lead("depth", 1, 0).over(w))
        .select(
            "host", "_top", "path", F.concat(json_string("name"), F.lit(":{"), closing).alias("_frag")
        )
    )
    per_top = frags.groupBy("host", "_top").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("path", "_frag"))), lambda s: s["_frag"]),
            "",
        ).alias("_text")
    )
    per_host = per_top.groupBy("host").agg(
        F.concat(
            F.lit("{"),
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("_top", "_text"))), lambda s: s["_text"]),
                ",",
            ),
            F.lit("}"),
        ).alias("tree")
    )
    return hosts.join(per_host, "host", "left").select(
        "host", F.coalesce("tree", F.lit("{}")).alias("tree")
    )


def nested_tree(nodes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per host, ``{"host": {...}}`` as JSON text with keys in code-point order."""
    sub = subtree_json(nodes, hosts)
    return sub.select(
        "host", F.concat(F.lit("{"), json_string("host"), F.lit(":"), "tree", F.lit("}")).alias("tree")
    )
