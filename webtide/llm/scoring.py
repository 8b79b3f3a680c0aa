"""Scores of texts under an n-gram language model with stupid backoff.

A word's score is its share among the words that follow the same two words
elsewhere; if they never precede it, 0.4 times its share after the last word
alone, then 0.16 times its share of all words.  "Elsewhere" leaves out the
document itself, since a text always predicts itself best.

Documents are packed into chunks.  The distinct n-grams of a chunk are sent to
partitions by hash, where the count table of the whole corpus arises, and take
their totals back to the chunk.  A very frequent n-gram is sent once per chunk.
Single words go first, then pairs of words that other documents have, then triples
of such pairs, which leaves out most n-grams that occur only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtide.llm.words import ngrams, text_blocks, words
from webtide.session import ship_package
from webtide.sources.stored import stored

ORDER = 3
BACKOFF = 0.4
CHUNK_BYTES = 4 << 20  # text of a chunk; a longer text is a chunk of its own
PARTITION_WORDS = 1_000_000  # words of the corpus for each part of the count tables


def _pack_codes(codes: np.ndarray) -> bytes:
    """Numbers below 2^32, compressed byte by byte, as the high bytes are mostly zero."""
    return pa.compress(np.ascontiguousarray(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), "zstd", asbytes=True)


def _unpack_codes(data: bytes, n: int) -> np.ndarray:
    flat = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(4, n).T).view("<u4").ravel()


def _chunks(docs: DataFrame) -> DataFrame:
    """(chunk, doc_ids, ends, vocabulary, codes, size): texts as numbered words, many to a row.

    Frequent words have small numbers.
    """

    def run(batches):
        for b in batches:
            ids = b.column("doc_id")
            for first, end, data, offsets in text_blocks(b.column("text"), CHUNK_BYTES):
                w = words(data, offsets)
                vocabulary, codes, times = np.unique(w.hashes, return_inverse=True, return_counts=True)
                order = np.argsort(-times, kind="stable")
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order))
                yield pa.RecordBatch.from_arrays(
                    [b.column("row")[first : first + 1], pa.array([ids[first:end].to_pylist()], pa.list_(pa.int64())),
                     *(pa.array([x], pa.binary()) for x in (w.offsets.astype(np.int64).tobytes(), vocabulary[order].tobytes(), _pack_codes(rank[codes]))),
                     pa.array([len(codes)])],
                    ["chunk", "doc_ids", "ends", "vocabulary", "codes", "size"],
                )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(run, "chunk long, doc_ids array<long>, ends binary, vocabulary binary, codes binary, size long")


def _numbered(counts: np.ndarray) -> list[pa.Array]:
    """Counts with one byte each, and those from 255 on in full, as most are small."""
    small = np.minimum(counts, 255).astype(np.uint8)
    return [pa.array([small.tobytes()], pa.binary()), pa.array([counts[small == 255].astype(np.int64).tobytes()], pa.binary())]


def _counts(small: list[bytes], large: list[bytes]) -> np.ndarray:
    """What ``_numbered`` packed, for several arrays in a row."""
    counts = np.frombuffer(b"".join(small), np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(b"".join(large), np.int64)
    return counts


class _Chunk:
    """The words of a chunk, and how often the n-grams ending at them occur in other documents.

    An n-gram can occur elsewhere only if both shorter ones in it do, so the others are never looked up.
    """

    def __init__(self, row: dict):
        self.doc_ids = row["doc_ids"]
        self.offsets = np.frombuffer(row["ends"], np.int64)
        self.hashes = np.frombuffer(row["vocabulary"], np.uint64)[_unpack_codes(row["codes"], row["size"])]
        self.sizes = np.diff(self.offsets)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.elsewhere: list[np.ndarray] = []
        for n in range(1, ORDER + 1):
            if f"totals{n}" in row:
                parts = row[f"totals{n}"] or []
                self._learn(_counts([p["small"] for p in parts], [p["large"] for p in parts]))

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the n-grams of the next order that may occur elsewhere, and the positions of their last words."""
        n = len(self.elsewhere) + 1
        # Shorter texts have one n-gram for the whole sequence there; it is no n-gram here.
        found, at = ngrams(self.hashes, self.offsets, n)
        grams, last = found[np.repeat(self.sizes >= n, np.diff(at))], np.flatnonzero(np.arange(len(self.hashes)) - self.offsets[self.text] >= n - 1)
        if n > 1:
            shorter = self.elsewhere[-1] > 0
            likely = shorter[last] & shorter[last - 1]
            grams, last = grams[likely], last[likely]
        return grams, last

    def _learn(self, totals: np.ndarray) -> None:
        """Take the corpus totals of the distinct candidates, in the order of their hashes."""
        grams, last = self.candidates()
        distinct, which = np.unique(grams, return_inverse=True)
        _, own, times = np.unique(self.text[last] * np.int64(len(distinct)) + which, return_inverse=True, return_counts=True)
        counts = np.zeros(len(self.hashes), np.int64)
        counts[last] = totals[which] - times[own]
        self.elsewhere.append(counts)


def _parts(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut sorted hashes into equal ranges of the hash space: numbers of the ranges met, and bounds."""
    part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    return part[first], np.append(first, len(hashes))


def _low_bytes(hashes: np.ndarray) -> bytes:
    """The low six bytes of each hash; the range it lies in tells most of the others."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _rows(batches):
    """The rows of batches one at a time, as a row may hold megabytes."""
    for b in batches:
        for i in range(len(b)):
            yield b.slice(i, 1).to_pylist()[0]


def _totals(chunks: DataFrame, n: int, parts: int) -> DataFrame:
    """(chunk, totals): counts in the corpus of a chunk's distinct candidates of order ``n``, in the order of their hashes."""
    names = ["chunk", "part", "grams", "small", "large"]

    def send(batches):
        for r in _rows(batches):
            distinct, counts = np.unique(_Chunk(r).candidates()[0], return_counts=True)
            met, cuts = _parts(distinct, parts)
            for part, i, j in zip(met, cuts[:-1], cuts[1:]):
                sent = pa.array([_low_bytes(distinct[i:j])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([r["chunk"]]), pa.array([part]), sent, *_numbered(counts[i:j])], names)

    def count(t: pa.Table) -> pa.Table:
        raw = [np.frombuffer(x, np.uint8).reshape(-1, 6) for x in t.column("grams").to_pylist()]
        wide = np.zeros((sum(map(len, raw)), 8), np.uint8)
        wide[:, :6] = np.concatenate(raw)
        counts = _counts(t.column("small").to_pylist(), t.column("large").to_pylist())
        _, which = np.unique(wide.view("<u8").ravel(), return_inverse=True)
        totals = np.zeros(len(counts), np.int64)
        np.add.at(totals, which, counts)
        packed = [_numbered(x) for x in np.split(totals[which], np.cumsum([len(x) for x in raw])[:-1])]
        small, large = (pa.chunked_array(list(c), pa.binary()) for c in zip(*packed))
        return pa.table({"chunk": t.column("chunk"), "part": t.column("part"), "small": small, "large": large})

    sent = chunks.mapInArrow(send, "chunk long, part long, grams binary, small binary, large binary")
    totals = sent.groupBy("part").applyInArrow(count, "chunk long, part long, small binary, large binary")
    return totals.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("part", "small", "large"))).alias(f"totals{n}"))


def _word_scores(chunk: _Chunk, corpus_words: int) -> np.ndarray:
    """Natural logarithm of every word's score."""
    others = (corpus_words - chunk.sizes)[chunk.text]
    score = np.log(BACKOFF**ORDER / (others + 1))
    before = others
    for n, counts in enumerate(chunk.elsewhere):
        seen = counts > 0
        score[seen] = np.log(BACKOFF ** (ORDER - 1 - n) * counts[seen] / before[seen])
        before = np.concatenate([[0], counts[:-1]])
    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Language-model score of every document, one row per row of ``docs``.

    Returns doc_id, n_words, log_score (sum of the natural logarithms of the word
    scores) and mean_log_score (per word; null without words).  Words are split at
    ASCII white space, without regard to the case of A-Z.  A word that no other
    document has scores 0.064 / (words elsewhere + 1).  Null, empty and blank
    texts have no words and log_score 0.  Each row counts as a document, so
    repeated rows predict each other.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    chunks = stored(_chunks(docs), "text-chunks")
    corpus_words = chunks.agg(F.sum("size").alias("n")).first().n or 0
    for n in range(1, ORDER + 1):
        totals = stored(_totals(chunks, n, max(1, -(-corpus_words // PARTITION_WORDS))), f"totals-{n}")
        chunks = chunks.join(totals, "chunk", "left")

    def run(batches):
        for r in _rows(batches):
            chunk = _Chunk(r)
            total = np.concatenate([[0.0], np.cumsum(_word_scores(chunk, corpus_words))])
            ends = chunk.offsets
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunk.doc_ids, pa.int64()), pa.array(chunk.sizes), pa.array(total[ends[1:]] - total[ends[:-1]])],
                ["doc_id", "n_words", "log_score"],
            )

    scored = chunks.mapInArrow(run, "doc_id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
