"""Ranked lexical search by exact inner products over sparse ball trees.

A document is a vector with one component per term: what the term adds to its
score.  A query is a vector of term counts, so a score is their inner product.
Every task puts the documents it reads into ball trees.  A node has the centroid
of its documents and their largest distance from it, and no document below can
score more than the centroid does plus that distance times the query's length.
Subtrees are visited in the order of these bounds and left out as soon as they
cannot change the best results.  Scores themselves are computed in integers.

Only the terms of the queries can matter, so vectors have no others.  Queries are
taken in blocks of bounded size, against all documents.
"""

from __future__ import annotations

import heapq
from collections import Counter
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtide.llm.words import text_blocks, words
from webtide.session import ship_package
from webtide.sources.stored import stored

K = 20
LEAF = 32  # documents of a leaf
TREE_CELLS = 1 << 22  # documents of a tree times terms of the queries
QUERY_BYTES = 4 << 20  # text of the queries that are searched together
BATCH = 1000  # rows of an output batch

# Terms are runs of 0-9, a-z and bytes of characters outside ASCII; the rest separates them.
TERM_BYTE = np.arange(256, dtype=np.uint8)
TERM_BYTE[65:91] += 32
for low, high in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
    TERM_BYTE[low : high + 1] = 0x20


class Queries(NamedTuple):
    """Queries over a sorted vocabulary: the term numbers of each, and how often they occur in it."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    counts: list[np.ndarray]


class Tree(NamedTuple):
    """A ball tree; node i has the children 2i + 1 and 2i + 2 and the rows first[i]:end[i]."""

    rows: np.ndarray  # row numbers of the documents, in the order of the leaves
    first: np.ndarray
    end: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    spread: np.ndarray  # largest squared distance from the centre along every term


def _terms(texts: pa.Array):
    """(first row, end row, term hashes, offsets by text) of blocks of texts."""
    for first, end, data, offsets in text_blocks(texts):
        found = words(TERM_BYTE[data], offsets, lower=False)
        yield first, end, found.hashes, found.offsets


def parse_queries(texts: list[str | None]) -> Queries:
    found = [Counter(h[a:b].tolist()) for _, _, h, at in _terms(pa.array(texts, pa.string())) for a, b in zip(at[:-1], at[1:])]
    vocabulary = np.array(sorted(set().union(*found)), np.uint64)
    terms = [np.searchsorted(vocabulary, np.array(sorted(c), np.uint64)) for c in found]
    return Queries(vocabulary, terms, [np.array([c[t] for t in sorted(c)], np.int64) for c in found])


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): number of terms, and those of ``vocabulary`` with their counts, of every document."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        vocabulary = known.value
        size = max(1, len(vocabulary))
        for b in batches:
            for first, end, hashes, offsets in _terms(b.column("text")):
                text = np.repeat(np.arange(end - first), np.diff(offsets))
                at = np.searchsorted(vocabulary, hashes)
                hit = np.flatnonzero(at < len(vocabulary))
                hit = hit[vocabulary[at[hit]] == hashes[hit]]
                pairs, counts = np.unique(text[hit] * size + at[hit], return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(1, end - first) * size)
                columns = [np.split(x.astype(np.uint32), cuts) for x in (pairs % size, counts)]
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id")[first:end], pa.array(np.diff(offsets)), *(pa.array([x.tobytes() for x in c], pa.binary()) for c in columns)],
                    ["doc_id", "n", "terms", "counts"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms binary, counts binary")


def document_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of ``size`` terms."""

    def run(batches):
        total = np.zeros(size, np.int64)
        for b in batches:
            for held in b.column("terms"):
                total[np.frombuffer(held.as_buffer(), np.uint32)] += 1
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["term", "n"])

    sums = vectors.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return out


def weights(held: np.ndarray, n_docs: int) -> np.ndarray:
    return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)


def build_tree(x: np.ndarray) -> Tree:
    """Halve the rows again and again, between the two that lie far apart, down to leaves."""
    depth = max(0, int(np.ceil(np.log2(max(1, len(x)) / LEAF))))
    nodes = (2 << depth) - 1
    rows = np.arange(len(x))
    first, end = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
    centre, spread, radius = np.zeros((nodes, x.shape[1])), np.zeros((nodes, x.shape[1])), np.zeros(nodes)
    end[0] = len(x)
    for i in range(nodes):
        inside = rows[first[i] : end[i]]
        part = x[inside]
        centre[i] = part.mean(axis=0)
        away = (part - centre[i]) ** 2
        distance = away.sum(axis=1)
        spread[i], radius[i] = away.max(axis=0), np.sqrt(distance.max())
        if 2 * i + 1 < nodes:
            a = part[distance.argmax()]
            b = part[((part - a) ** 2).sum(axis=1).argmax()]
            middle = first[i] + len(inside) // 2
            rows[first[i] : end[i]] = inside[np.argsort(part @ (a - b), kind="stable")]
            first[2 * i + 1], end[2 * i + 1] = first[i], middle
            first[2 * i + 2], end[2 * i + 2] = middle, end[i]
    return Tree(rows, first, end, centre, radius, spread)


def score_bounds(tree: Tree, counts: np.ndarray) -> np.ndarray:
    """For every query (row of ``counts``) and node, a number no document below the node scores more than.

    Within the terms of a query no document is farther from the centre than the
    spread of these terms says, which is often less than the radius.  The result is
    rounded up by more than all the rounding errors of the sums before it.
    """
    length = np.sqrt((counts**2).sum(axis=1))[:, None]
    reach = np.minimum(tree.radius, np.sqrt((counts > 0).astype(float) @ tree.spread.T))
    return np.ceil((counts @ tree.centre.T + length * reach) * (1 + 1e-9)) + 1


class Best:
    """The k best documents of one query so far: highest score, then smallest doc_id."""

    def __init__(self, k: int):
        self.k, self.heap = k, []

    @property
    def least(self) -> int:
        """What a document must score to be among them."""
        return self.heap[0][0] if len(self.heap) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for i in np.flatnonzero(scores >= self.least):
            entry = (int(scores[i]), -int(ids[i]))
            if len(self.heap) < self.k:
                heapq.heappush(self.heap, entry)
            else:
                heapq.heappushpop(self.heap, entry)


def search_tree(tree: Tree, x: np.ndarray, ids: np.ndarray, queries: Queries, bests: list[Best]) -> int:
    """Add the documents ``x`` to the best ones of every query; returns how many leaves were scored."""
    counts = np.zeros((len(bests), x.shape[1]))
    for row, terms, times in zip(counts, queries.terms, queries.counts):
        row[terms] = times
    bounds = score_bounds(tree, counts)
    scored = 0
    for q in np.flatnonzero(bounds[:, 0] >= [b.least for b in bests]):
        best, bound, terms, times = bests[q], bounds[q].tolist(), queries.terms[q], queries.counts[q]
        heap = [(-bound[0], 0)]
        while heap and -heap[0][0] >= best.least:
            _, i = heapq.heappop(heap)
            if 2 * i + 1 < len(bound):
                heapq.heappush(heap, (-bound[2 * i + 1], 2 * i + 1))
                heapq.heappush(heap, (-bound[2 * i + 2], 2 * i + 2))
                continue
            rows = tree.rows[tree.first[i] : tree.end[i]]
            best.add(x[rows[:, None], terms].astype(np.int64) @ times, ids[rows])
            scored += 1
    return scored


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """(item, item_id, doc_id, score): the best documents of every task for each query."""
    queries = parse_queries([r.text for r in items])
    size = len(queries.vocabulary)
    vectors = stored(term_counts(docs, queries.vocabulary), "term-counts")
    total = vectors.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    weight = weights(document_frequencies(vectors, size), total.docs)
    shared = docs.sparkSession.sparkContext.broadcast((queries, weight, [r.item_id for r in items]))
    at_once = max(LEAF, TREE_CELLS // max(1, size))

    def run(batches):
        queries, weight, item_ids = shared.value
        bests = [Best(k) for _ in item_ids]
        for b in batches:
            for low in range(0, len(b), at_once):
                part = b.slice(low, at_once)
                held = [np.frombuffer(t.as_buffer(), np.uint32) for t in part.column("terms")]
                row = np.repeat(np.arange(len(part)), [len(t) for t in held])
                term = np.concatenate(held)
                times = np.frombuffer(b"".join(part.column("counts").to_pylist()), np.uint32).astype(np.int64)
                length = 75 + 25 * part.column("n").to_numpy() * total.docs // total.terms
                x = np.zeros((len(part), len(weight)))
                x[row, term] = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * length[row]))
                search_tree(build_tree(x), x, part.column("doc_id").to_numpy(), queries, bests)
        found = [(q, item_ids[q], -doc, score) for q, best in enumerate(bests) for score, doc in best.heap]
        for low in range(0, len(found), BATCH):
            columns = zip(*found[low : low + BATCH])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "item_id", "doc_id", "score"])

    some = vectors.where("doc_id is not null and length(terms) > 0")
    return some.mapInArrow(run, "item long, item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` best documents for the text of every item: item_id, rank (from 1), doc_id and score.

    Terms are runs of digits, letters and characters outside ASCII; A-Z count as
    a-z.  Rare terms weigh more, and repeated terms and long documents ever less.
    Equal scores are ranked by doc_id.  Documents that share no term with an item
    are never returned for it, so items without terms have no rows.

    Null texts have no terms.  Repeated documents count and are returned each on
    their own; those without doc_id count but aren't returned.  Items that repeat
    both item_id and text count once, and items that share only the item_id are
    ranked separately.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    items = items.select("item_id", "text").distinct()
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text") + 8).alias("n")).first().n or 0) // QUERY_BYTES))
    found = []
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).orderBy("item_id", "text").collect()
        found.append(_search_block(docs, block, k).withColumn("block", F.lit(i)))
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
