"""Near-duplicate documents by one-permutation MinHash.

1. Every text becomes its set of word shingles and a signature: the hash range
   is cut into bins, each bin keeps its smallest shingle hash, and empty bins
   borrow from a random non-empty one (optimal densification).  One hash per
   shingle thus gives all the values of a signature.
2. Bands of signature values are buckets.  Texts with equal sets are one node,
   so thousands of exact copies weigh as much as one.
3. Each node picks one lead: the most connected node of all its buckets.  Nodes
   with the same lead are compared with each other on their full sets, in blocks
   of bounded size, and only a spanning forest of the links leaves a task.  A
   large group of near copies therefore forms a star around its original rather
   than all its pairs.  Bucket mates with different leads are compared pair by
   pair, so every bucket mate has been compared with every other.
4. Connected components of the links are the duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtide.llm.components import connected_components
from webtide.llm.words import mix, ngrams, text_blocks, words
from webtide.session import ship_package
from webtide.sources.stored import stored, stored_alone

BANDS, ROWS = 25, 5  # a pair at similarity 0.8 shares a band with probability 0.99995
BLOCK_NODES = 1024  # nodes of one block when a large group is compared
COLUMNS = 4096  # shingles per step of a block comparison


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    for first, end, data, offsets in text_blocks(texts):
        found = words(data, offsets)
        hashes, at = ngrams(found.hashes, found.offsets, size)
        for i in range(end - first):
            yield np.unique(hashes[at[i] : at[i + 1]])


def _node(shingles: np.ndarray) -> int:
    """One id for a shingle set, the same for equal sets."""
    total = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(shingles))])).view(np.int64)[0])


def _lenders(bins: int) -> np.ndarray:
    """For each bin, all bins in a random order of its own."""
    return np.random.default_rng(3).permuted(np.tile(np.arange(bins), (bins, 1)), axis=1)


def band_keys(shingles: np.ndarray, lenders: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Bucket keys of a non-empty, sorted shingle set."""
    bins = bands * rows
    at = ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    signature, full = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    signature[at[first]], full[at[first]] = shingles[first], True
    empty = np.flatnonzero(~full)
    if len(empty):
        orders = lenders[empty]
        signature[empty] = signature[orders[np.arange(len(empty)), full[orders].argmax(axis=1)]]
    factors = np.random.default_rng(11).integers(1, 1 << 63, rows, dtype=np.uint64) | np.uint64(1)
    total = (signature.reshape(bands, rows) * factors).sum(axis=1, dtype=np.uint64)
    return mix(total + np.arange(1, bands + 1, dtype=np.uint64)).view(np.int64)


def text_signatures(docs: DataFrame, size: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """doc_id, text_key, node, n_shingles and bucket keys of every document."""
    ship_package(docs.sparkSession)

    def run(batches):
        lenders = _lenders(bands * rows)
        for batch in batches:
            nodes, counts, keys = [], [], []
            for s in _shingle_sets(batch.column("text"), size):
                nodes.append(_node(s) if len(s) else None)
                counts.append(len(s))
                keys.append(band_keys(s, lenders, bands, rows) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(nodes, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "node", "n_shingles", "bands"],
            )

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, "doc_id long, text_key long, node long, n_shingles long, bands array<long>"
    )


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest index of a set it is connected to by links.

    Two sets are linked if their intersection is at least ``percent`` percent of
    their union.  Intersections come from products of 0/1 matrices.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    if n == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([0, 0 if 100 * both >= percent * (sizes.sum() - both) else 1])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    both = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        part = np.zeros((n, int(column[b - 1]) - low + 1), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        both += part @ part.T
    union = sizes[:, None] + sizes[None, :] - both
    link = 100 * both >= percent * union
    np.fill_diagonal(link, True)
    label = np.arange(n)
    while True:
        lower = np.where(link, label[None, :], n).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _bucket_mates(signatures: DataFrame) -> DataFrame:
    """(key, node, n): the buckets with more than one node."""
    nodes = signatures.where("node is not null").dropDuplicates(["node"])
    rows = nodes.select("node", F.explode("bands").alias("key"))
    counts = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return rows.join(counts, "key").select("key", "node", "n")


def _leads(mates: DataFrame) -> DataFrame:
    """(node, lead): the node with most bucket mates among a node's mates and itself."""
    weight = mates.groupBy("node").agg(F.sum("n").alias("w"))
    best = mates.join(weight, "node").groupBy("key").agg(F.max(F.struct("w", "node")).alias("best"))
    found = mates.select("key", "node").join(best, "key").groupBy("node").agg(F.max("best").alias("best"))
    return found.select("node", F.col("best.node").alias("lead"))


def _full_sets(docs: DataFrame, signatures: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """(node, shingles): the full shingle sets of ``nodes``, from one text of each."""
    keys = (
        signatures.select("node", "text_key").join(nodes.select("node"), "node", "left_semi")
        .groupBy("node").agg(F.min("text_key").alias("text_key")).select("text_key")
    )

    def run(batches):
        for batch in batches:
            sets = list(_shingle_sets(batch.column("text"), size))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["node", "shingles"],
            )

    texts = docs.select("text", F.xxhash64("text").alias("text_key")).join(keys, "text_key", "left_semi")
    return texts.select("text").mapInArrow(run, "node long, shingles binary")


def _group_links(homes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between nodes with the same lead."""
    sizes = homes.groupBy("lead").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_NODES).cast("int")
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    members = (
        homes.join(sizes, "lead")
        .select("node", "lead", blocks.alias("blocks"))
        .withColumn("own", own)
        .select("node", "lead", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("node", "lead", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        nodes, first = np.unique(nodes, return_index=True)
        shingles = table.column("shingles")
        label = linked_groups([np.frombuffer(shingles[int(i)].as_py(), np.uint64) for i in first], percent) \
            if len(nodes) > 1 else np.zeros(len(nodes), int)
        moved = label != np.arange(len(nodes))
        return pa.table({"a": nodes[moved], "b": nodes[label[moved]]})

    return members.join(sets, "node").groupBy("lead", "i", "j").applyInArrow(compare, "a long, b long")


def _pair_links(mates: DataFrame, homes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between bucket mates whose leads differ."""
    placed = mates.select("key", "node").join(homes, "node")
    mixed = placed.groupBy("key").agg(F.min("lead").alias("x"), F.max("lead").alias("y")).where("x <> y").select("key")
    placed = placed.join(mixed, "key", "left_semi")
    a, b = placed.alias("a"), placed.alias("b")
    pairs = (
        a.join(b, F.expr("a.key = b.key and a.node < b.node and a.lead <> b.lead"))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        .distinct()
    )
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))

    def compare(batches):
        for batch in batches:
            x, y = batch.column("x"), batch.column("y")
            link = [
                linked_groups([np.frombuffer(x[i].as_py(), np.uint64), np.frombuffer(y[i].as_py(), np.uint64)], percent)[1] == 0
                for i in range(len(x))
            ]
            yield batch.select(["a", "b"]).filter(pa.array(link, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document.

    Words are maximal runs of characters other than ASCII white space, with A-Z
    lower-cased; a document's set is its distinct ``size``-word shingles (the
    whole sequence if it has fewer words).  Documents are linked if the
    intersection of their sets is at least ``percent`` percent of the union, and
    grouped by connection.

    Returns one row per row of ``docs``: doc_id, text_key (a hash of the text),
    n_shingles, component_id (smallest doc_id of the group) and kept (whether
    doc_id is that smallest one).  Texts that are null, empty or blank have
    n_shingles 0 and a group of their own.  Rows that repeat a doc_id share a
    decision if their texts are near-duplicates; a null doc_id is kept only if
    its group has no other id.  Other columns of ``docs`` are not read.
    """
    docs = docs.select("doc_id", "text")
    signatures = stored(text_signatures(docs, size), "signatures")
    mates = stored(_bucket_mates(signatures), "bucket-mates")
    homes = stored(_leads(mates), "leads")
    sets = stored(_full_sets(docs, signatures, homes, size), "shingle-sets")
    links = _group_links(homes, sets, percent).unionByName(_pair_links(mates, homes, sets, percent))
    groups = connected_components(links)
    own = signatures.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("smallest"))
    placed = own.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = placed.join(lowest, "component").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        signatures.drop("bands").join(named, "node", "left")
        .withColumn("component_id", component)
        .select("doc_id", "text_key", "n_shingles", "component_id",
                (F.col("component_id").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, and all its columns.

    The document with the smallest doc_id stays; of rows that repeat it with the
    same text, one stays.
    """
    groups = stored_alone(lambda: near_duplicate_groups(docs, size, percent), "near-duplicate-groups")
    key = F.xxhash64("doc_id", F.xxhash64("text"))
    decided = groups.select(F.xxhash64("doc_id", "text_key").alias("_row"), "kept", "n_shingles")
    dropped = decided.where("not kept").select("_row").distinct()
    left = docs.withColumn("_row", key).join(dropped, "_row", "left_anti")
    repeated = decided.where("kept and n_shingles > 0").groupBy("_row").count().where("count > 1").select("_row")
    if not repeated.isEmpty():
        again = left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        left = left.join(repeated, "_row", "left_anti").unionByName(again)
    return left.drop("_row")
