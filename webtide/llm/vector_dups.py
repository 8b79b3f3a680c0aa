"""Near-duplicate vectors by random-hyperplane signs.

The signs of a vector's products with random hyperplanes are its bucket in a
table; several tables make a pair above the threshold share a bucket almost
surely.  Bucket mates are compared by exact cosine in matrix products, in blocks
of bounded size.  A task returns sums and a spanning forest of its links, never
the pairs themselves, and equal vectors are one node, so large groups of copies
stay cheap.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtide.llm.components import connected_components
from webtide.session import ship_package
from webtide.sources.stored import stored

BUCKET_NODES = 256  # aimed-at nodes in a bucket; hyperplanes grow with the table
BLOCK_NODES = 2048
MISSED = 1e-4  # chance that a pair right at the threshold shares no bucket


def table_shape(nodes: int, cosine: float) -> tuple[int, int]:
    """Hyperplanes per table (4 to 16) and number of tables for so many vectors."""
    planes = min(16, max(4, math.ceil(math.log2(max(nodes, 1) / BUCKET_NODES))))
    same_sign = 1 - math.acos(cosine) / math.pi
    return planes, math.ceil(math.log(MISSED) / math.log(1 - same_sign**planes))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    x = np.array(column.to_pylist(), np.float64) if not len(column) else column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _buckets(nodes: DataFrame, planes: int, tables: int) -> DataFrame:
    """nodes with ``signs``: the bucket number in every table, two bytes each."""

    def run(batches):
        for b in batches:
            sizes = np.array(b.column("dims").to_numpy())
            for d in np.unique(sizes):
                part = b.filter(pa.array(sizes == d))
                normals = np.random.default_rng(int(d)).standard_normal((int(d), planes * tables))
                sign = (_matrix(part.column("embedding")) @ normals >= 0).reshape(len(part), tables, planes)
                signs = (sign * (1 << np.arange(planes))).sum(axis=2).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("node", "copies", "dims", "embedding")), pa.array([s.tobytes() for s in signs], pa.binary()),
                     pa.array(list(signs.astype(np.int32)), pa.list_(pa.int32()))],
                    ["node", "copies", "dims", "embedding", "signs", "buckets"],
                )

    kind = nodes.schema["embedding"].dataType.simpleString()
    return nodes.mapInArrow(run, f"node long, copies long, dims int, embedding {kind}, signs binary, buckets array<int>")


def _compare(cosine: float):
    def run(t: pa.Table) -> pa.Table:
        t = t.combine_chunks()
        node, copies, own = (t.column(c).to_numpy() for c in ("node", "copies", "own"))
        table, i, j = (t.column(c)[0].as_py() for c in ("table", "i", "j"))
        x = _matrix(t.column("embedding").chunk(0))
        signs = np.frombuffer(b"".join(t.column("signs").to_pylist()), np.uint16).reshape(len(node), -1)
        link = x @ x.T >= cosine
        np.fill_diagonal(link, False)
        if i != j:
            link &= own[:, None] != own[None, :]
        # A pair is counted in the first table in which it shares a bucket.
        for earlier in range(table):
            link &= signs[:, earlier][:, None] != signs[:, earlier][None, :]
        links = link.astype(np.float64) @ copies
        np.fill_diagonal(link, True)
        label = np.arange(len(node))
        while True:
            lower = np.where(link, label[None, :], len(node)).min(axis=1)
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        some = links > 0
        return pa.table({"a": node[some], "b": node[label[some]], "links": links[some].astype(np.int64)})

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links and group of every vector, one row per row of ``vectors`` (vec_id, embedding).

    Vectors are linked if their cosine, in double precision, is at least
    ``cosine``.  Returns vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id of the group) and kept (whether vec_id is that
    one).  Vectors that are null, empty or zero, or hold null or non-finite
    values, link with nothing, nor do vectors of different length with each
    other.  Rows that repeat a vec_id count as vectors of their own.
    """
    ship_package(vectors.sparkSession)
    usable = F.expr(
        "coalesce(size(embedding) > 0 and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> coalesce(abs(x) < double('infinity'), false)), false)"
    )
    rows = vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("node"))
    nodes = stored(
        rows.where("node is not null").groupBy("node").agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("smallest"), F.first("embedding").alias("embedding")
        ),
        "vectors",
    )
    planes, tables = table_shape(nodes.count(), cosine)
    placed = _buckets(nodes.select("node", "copies", F.size("embedding").alias("dims"), "embedding"), planes, tables)
    mates = placed.select("node", "copies", "dims", "embedding", "signs", F.posexplode("buckets").alias("table", "bucket"))
    key = ["dims", "table", "bucket"]
    sizes = mates.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    blocks = (
        mates.join(sizes, key)
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK_NODES).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    )
    found = stored(
        blocks.select("node", "copies", "embedding", "signs", "own", *key, "i", "j")
        .groupBy(*key, "i", "j").applyInArrow(_compare(cosine), "a long, b long, links long"),
        "vector-links",
    )
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    groups = connected_components(found.select("a", "b"))
    named = (
        nodes.select("node", "copies", "smallest").join(groups, "node", "left").join(links, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    lowest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = named.join(lowest, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (
        rows.select("vec_id", "node").join(named, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
        .withColumn("kept", F.col("component_id").isNull() | F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
