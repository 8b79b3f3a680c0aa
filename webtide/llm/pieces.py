"""Encoding texts with a SentencePiece vocabulary, with the n best segmentations.

All ways to cut a text into pieces form a lattice.  A forward Viterbi pass gives
the best score of reaching each of its nodes.  Searching backward from the end,
these scores are exact estimates of what is still to come, so A* finds the best,
second-best and further segmentations without detours.

No piece spans the start of a word, so words have lattices of their own: each
distinct word of a block of texts is solved once, all words at the same time.
An n-best segmentation of a text differs from the best one only in those n - 1
words that lose least by a change; the backward search visits only them.
"""

from __future__ import annotations

import heapq
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtide.llm.words import mix, span_sums, text_blocks
from webtide.session import ship_package

SPACE = "▁"  # stands for a space in vocabularies
N_BEST = 4
BLOCK_BYTES = 1 << 18  # text whose words are solved together; its lattices take a hundred times as much memory
RARE = 10.0  # how much less likely a raw byte is than the rarest piece
SLOTS = 20  # bits of the table that rules out most strings that are no piece


class Pieces(NamedTuple):
    """A vocabulary: the bytes of every id, its score, and the ids of single raw bytes."""

    texts: list[bytes]
    scores: np.ndarray
    raw: np.ndarray
    usable: np.ndarray  # ids that match text; the others are control pieces and raw bytes


class Lattice(NamedTuple):
    """Edges into each node of the lattices of distinct words, and the solution."""

    start: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    into: np.ndarray  # edges into node i: into[i]:into[i + 1]
    forward: np.ndarray  # best score from the word's start to the node
    first: np.ndarray  # first and last node of each word
    last: np.ndarray
    ids: np.ndarray  # best pieces of all words, those of word i: cuts[i]:cuts[i + 1]
    cuts: np.ndarray
    gap: np.ndarray  # what the second-best segmentation of each word loses


def load_pieces(path: str | None = None) -> Pieces:
    """Read a SentencePiece model with byte fallback; by default piece_bpe_32k.model in TOKENIZER_DIR.

    Unigram models have log probabilities.  Merge-based ones only rank their
    pieces, which get the probabilities of Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    raw = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
    if len(raw) < 256:
        raise ValueError("the vocabulary has no pieces for single bytes, so not every text can be encoded")
    usable = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids])
    scores = np.array([model.get_score(i) for i in ids])
    if (scores[usable] == np.round(scores[usable])).all():
        rank = np.empty(len(scores))
        rank[np.argsort(np.where(usable, -scores, np.inf), kind="stable")] = np.arange(len(scores))
        scores = -np.log(rank + 2) - np.log(np.log(len(scores)))
    scores[~usable] = scores[usable].min() - RARE
    texts = [model.id_to_piece(i).replace(SPACE, " ").encode() if usable[i] else b"" for i in ids]
    for byte, i in raw.items():
        texts[i] = bytes([byte])
    return Pieces(texts, scores, np.array([raw[b] for b in range(256)]), usable)


class _Finder:
    """Finds the pieces that occur in a byte array."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.by_length = pieces, []
        usable = np.flatnonzero(pieces.usable)
        sizes = np.array([len(pieces.texts[i]) for i in usable])
        for size in sorted(set(sizes.tolist()) - {0}, reverse=True):
            ids = usable[sizes == size]
            data = np.frombuffer(b"".join(pieces.texts[i] for i in ids), np.uint8)
            at = np.arange(len(ids)) * size
            hashes = mix(span_sums(data)(at, at + size))
            order = np.argsort(hashes)
            known = np.zeros(1 << SLOTS, bool)
            known[hashes >> np.uint64(64 - SLOTS)] = True
            self.by_length.append((size, hashes[order], ids[order], known))

    def __call__(self, data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position, length, id) of pieces, longest first; ``room`` is the length left in the word."""
        sums, found = span_sums(data), []
        for size, hashes, ids, known in self.by_length:
            at = np.flatnonzero(room >= size)
            h = mix(sums(at, at + size))
            maybe = known[h >> np.uint64(64 - SLOTS)]
            at, h = at[maybe], h[maybe]
            place = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
            hit = hashes[place] == h
            found.append((at[hit], np.full(int(hit.sum()), size), ids[place[hit]]))
        found.append((np.arange(len(data)), np.ones(len(data), np.int64), self.pieces.raw[data]))
        return tuple(np.concatenate(x) for x in zip(*found))


class _Joiner:
    """Puts the bytes of pieces together; ids outside the vocabulary add nothing."""

    def __init__(self, pieces: Pieces):
        self.data = np.frombuffer(b"".join(pieces.texts), np.uint8)
        self.sizes = np.array([len(t) for t in pieces.texts])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        ids = ids[(ids >= 0) & (ids < len(self.sizes))]
        return self.data[_ranges(self.starts[ids], self.sizes[ids])]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def solve_words(data: np.ndarray, sizes: np.ndarray, finder: _Finder) -> Lattice:
    """Forward Viterbi over the lattices of all words (``data`` cut into ``sizes``, none empty)."""
    count, word = len(sizes), np.repeat(np.arange(len(sizes)), sizes)
    begin = np.cumsum(sizes) - sizes
    at, length, piece = finder(data, (begin + sizes)[word] - np.arange(len(data)))
    start = at + word[at]  # a word of k bytes has k + 1 nodes
    end = start + length
    order = np.argsort(end, kind="stable")
    start, end, piece = start[order], end[order], piece[order]
    score = finder.pieces.scores[piece]
    first, last = begin + np.arange(count), begin + sizes + np.arange(count)
    nodes = len(data) + count
    into = np.searchsorted(end, np.arange(nodes + 1))

    # Nodes at the same distance from their word's start are solved together.
    forward = np.zeros(nodes)
    by_size = np.argsort(-sizes, kind="stable")
    longer = np.searchsorted(-sizes[by_size], -np.arange(1, int(sizes.max(initial=0)) + 1), side="right")
    for step, n in enumerate(longer, 1):
        node = first[by_size[:n]] + step
        many = into[node + 1] - into[node]
        edges = _ranges(into[node], many)
        forward[node] = np.maximum.reduceat(forward[start[edges]] + score[edges], np.cumsum(many) - many)

    loss = forward[end] - (forward[start] + score)
    best = np.flatnonzero(loss == 0)
    best = best[np.diff(end[best], prepend=-1) > 0]
    back = np.zeros(nodes, np.int64)
    back[end[best]] = best
    loss[best] = np.inf
    node_gap = np.full(nodes, np.inf)
    inner = np.flatnonzero(np.diff(into) > 0)
    if len(inner):
        node_gap[inner] = np.minimum.reduceat(loss, into[inner])

    gap, words, ids = np.full(count, np.inf), [], []
    active, node = np.arange(count), last.copy()
    while len(active):
        gap[active] = np.minimum(gap[active], node_gap[node])
        edge = back[node]
        words.append(active)
        ids.append(piece[edge])
        node = start[edge]
        going = node != first[active]
        active, node = active[going], node[going]
    words, ids = (np.concatenate(x[::-1]) if x else np.zeros(0, np.int64) for x in (words, ids))
    ids = ids[np.argsort(words, kind="stable")]
    cuts = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=count))]).astype(np.int64)
    return Lattice(start, piece, score, into, forward, first, last, ids, cuts, gap)


def search_back(lattice: Lattice, words: list[int], n: int) -> list[tuple[float, list[list[int]]]]:
    """The ``n`` best segmentations of a sequence of words, best first: score, and pieces by word.

    Only the ``n`` best ways from a node to the end can be part of them, so a node
    is left that often at most, however many segmentations tie.
    """
    before = np.concatenate([[0.0], np.cumsum(lattice.forward[lattice.last[words]])]).tolist()
    found, made, left = [], 0, {}
    heap = [(-before[-1], 0, len(words) - 1, int(lattice.last[words[-1]]), 0.0, None)]
    while heap and len(found) < n:
        cost, _, k, node, behind, path = heapq.heappop(heap)
        left[k, node] = left.get((k, node), 0) + 1
        if left[k, node] > n:
            continue
        if node == lattice.first[words[k]]:
            if k == 0:
                pieces = [[] for _ in words]
                while path:
                    at, piece, path = path
                    pieces[at].append(piece)
                found.append((-cost, pieces))
                continue
            k -= 1
            node = int(lattice.last[words[k]])
        for e in range(lattice.into[node], lattice.into[node + 1]):
            start, score = int(lattice.start[e]), behind + float(lattice.score[e])
            made += 1
            heapq.heappush(heap, (-(before[k] + float(lattice.forward[start]) + score), -made, k, start, score, (k, int(lattice.piece[e]), path)))
    return found


def _others(lattice: Lattice, words: np.ndarray, places: np.ndarray, score: float, n: int) -> list[dict]:
    """The second to n-th best segmentation of a text, as changes to the best one."""
    gaps = lattice.gap[words]
    near = np.argpartition(gaps, n - 2)[: n - 1] if len(gaps) > n - 1 else np.arange(len(gaps))
    near = np.sort(near[np.isfinite(gaps[near])])
    if not len(near):
        return []
    chosen = words[near].tolist()
    best, *rest = search_back(lattice, chosen, n)
    out = []
    for total, pieces in rest:
        changes = []
        for at, w, new in zip(places[near].tolist(), chosen, pieces):
            old = lattice.ids[lattice.cuts[w] : lattice.cuts[w + 1]].tolist()
            if new != old:
                changes.append({"at": at, "n": len(old), "ids": new})
        out.append({"log_score": score + total - best[0], "changes": changes})
    return out


def segment(texts: pa.Array, finder: _Finder, n: int = N_BEST):
    """(ids, log_score, others, round_trip) of every text, see ``encode_texts``."""
    join = _Joiner(finder.pieces)
    for _, _, data, offsets in text_blocks(texts, BLOCK_BYTES):
        # Every text gets a space in front, so that its first word is like any other.
        some = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][some], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(some)])
        space = data == 32
        begins = space & ~np.concatenate([[False], space[:-1]])
        begins[offsets[:-1][some]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        _, at, which = np.unique(mix(span_sums(data)(starts, ends)), return_index=True, return_inverse=True)
        sizes = (ends - starts)[at]
        lattice = solve_words(data[_ranges(starts[at], sizes)], sizes, finder)
        many = np.diff(lattice.cuts)
        scores = lattice.forward[lattice.last]
        cuts = np.searchsorted(starts, offsets)
        for a, b, low, high in zip(cuts[:-1], cuts[1:], offsets[:-1], offsets[1:]):
            words = which[a:b]
            size = many[words]
            score = float(scores[words].sum())
            others = _others(lattice, words, np.cumsum(size) - size, score, n) if n > 1 and b > a else []
            ids = lattice.ids[_ranges(lattice.cuts[words], size)].astype(np.int32)
            yield ids, score, others, np.array_equal(join(ids), data[low:high])


OTHERS = pa.list_(pa.struct([("log_score", pa.float64()), ("changes", pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))


def encode_texts(docs: DataFrame, pieces: Pieces, n: int = N_BEST) -> DataFrame:
    """Piece ids of every text, one row per row of ``docs``.

    Returns doc_id, text_key (a hash of the text), ids (the best segmentation),
    log_score (sum of its pieces' scores), round_trip (whether decoding the ids gives
    the text back) and others: the next ``n`` - 1
    segmentations, best first, each with its log_score and its changes to ids:
    from position ``at``, ``n`` pieces are replaced by ``ids``.  Characters that
    the vocabulary lacks become raw bytes.  A null text has null ids, an empty one
    none.  Other columns are not read.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        finder = _Finder(pieces)
        for b in batches:
            texts = b.column("text")
            for low in range(0, len(b), 1000):
                part = texts[low : low + 1000]
                ids, scores, others, same = zip(*segment(part, finder, n))
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                known = part.is_valid().to_numpy(zero_copy_only=False)
                starts = pa.array(ends, mask=np.append(~known, False))
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id")[low : low + 1000], b.column("text_key")[low : low + 1000],
                     pa.ListArray.from_arrays(starts, np.concatenate(ids)), pa.array(scores), pa.array(same), pa.array(others, OTHERS)],
                    ["doc_id", "text_key", "ids", "log_score", "round_trip", "others"],
                )

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key long, ids array<int>, log_score double, round_trip boolean,"
        " others array<struct<log_score: double, changes: array<struct<at: int, n: int, ids: array<int>>>>>",
    )


def decode_ids(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` with ``text``, the text of ``ids``, in place of a column of that name.

    Control pieces and ids outside the vocabulary add nothing; bytes that form no
    character become U+FFFD.  Null ids give a null text.
    """
    from pyspark.sql.types import StringType, StructType

    encoded = encoded.drop("text")

    def run(batches):
        join = _Joiner(pieces)
        text_of = lambda ids: join(ids.values.to_numpy(zero_copy_only=False)).tobytes()[1:].decode("utf-8", "replace") if ids.is_valid else None
        for b in batches:
            # One text at a time: the ids of a whole batch as Python numbers would take many times its size.
            texts = pa.array(map(text_of, b.column("ids")), pa.string())
            yield pa.RecordBatch.from_arrays([*b.columns, texts], [*b.schema.names, "text"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields]).add("text", StringType()))
