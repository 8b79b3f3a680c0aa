"""Language of texts by string kernels.

Two texts are as similar as the number of byte n-grams (up to three bytes) that
occur in both: the blended-spectrum presence kernel, scaled by the texts' own
n-grams.  The kernel is approximated by its values on landmark texts (Nyström),
and one ridge regression per language separates it from the rest.  Because the
kernel is a product of 0/1 rows, landmarks and regression fold into one matrix,
and a batch of texts is scored by a single matrix product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtide.llm.grams import gram_rows, packed_rows, unpack
from webtide.llm.words import text_blocks
from webtide.session import ship_package

UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # one row per n-gram column, one column per language
    bias: np.ndarray


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by id, on which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_languages(
    docs: DataFrame, per_language: int = 500, landmarks: int = 256, ridge: float = 1e-3
) -> LanguageModel:
    """Fit on at most about ``per_language`` texts of each ``lang`` value.

    The sample is taken by a hash of doc_id, so it is the same in every run.
    Held-out documents and rows with a null lang, text or doc_id are not used.
    """
    ship_package(docs.sparkSession)
    usable = docs.select("doc_id", "text", "lang").where(~held_out() & F.col("doc_id").isNotNull() & F.col("lang").isNotNull())
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, 0), np.float32), np.zeros(0, np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    sample = usable.where(F.col("text").isNotNull() & (draw < share[F.col("lang")])).limit(2 * per_language * len(counts))

    def run(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("lang"), packed_rows(b.column("text"))], ["doc_id", "lang", "grams"])

    rows = sample.select("doc_id", "lang", "text").mapInArrow(run, "doc_id long, lang string, grams binary").collect()
    rows.sort(key=lambda r: (hash_order(r.doc_id), bytes(r.grams)))
    languages = sorted({r.lang for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((0, 0), np.float32), np.zeros(0, np.float32))
    scaled = lambda part: (x := unpack([bytes(r.grams) for r in part]).astype(np.float32)) / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
    # A language without a landmark of its own could hardly be told apart.
    first = {r.lang: r for r in reversed(rows)}
    covered = {r.lang for r in rows[:landmarks]}
    marks = scaled(rows[:landmarks] + [first[lang] for lang in languages if lang not in covered])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    real = values > 1e-6 * values[-1]
    root = vectors[:, real] / np.sqrt(values[real])
    features = np.concatenate([scaled(rows[i : i + 256]) @ marks.T @ root for i in range(0, len(rows), 256)])
    target = np.array([[1.0 if r.lang == lang else -1.0 for lang in languages] for r in rows])
    centre, mean = features.mean(axis=0), target.mean(axis=0)
    x, y = features - centre, target - mean
    solved = np.linalg.solve(x.T @ x + ridge * len(rows) * np.eye(x.shape[1]), x.T @ y)
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32), (mean - centre @ solved).astype(np.float32))


def hash_order(doc_id: int) -> int:
    """A fixed shuffle of ids, so that landmarks come from all languages and sources."""
    return (doc_id * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF


def _with_letters(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    found = []
    for first, end, data, offsets in text_blocks(texts):
        total = np.concatenate([[0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122))])
        some = total[offsets[1:]] > total[offsets[:-1]]
        for i in np.flatnonzero(~some & (offsets[1:] > offsets[:-1])):
            some[i] = any(map(str.isalpha, texts[first + int(i)].as_py()))
        found.append(some)
    return np.concatenate(found) if found else np.zeros(0, bool)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """lang_pred and score (0 to 1) of every text, one row per row of ``docs``, with doc_id.

    Only ``text`` is looked at.  Texts that are null or without a letter are
    ``und`` with score 0, as is everything if the model knows no language.
    """
    ship_package(docs.sparkSession)
    languages, weights, bias = model

    def run(batches):
        for b in batches:
            texts = b.column("text")
            best, scores = [], []
            for table in gram_rows(texts) if languages else ():
                rows = table.astype(np.float32)
                out = (rows @ weights) / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1)) + bias
                odds = np.exp(4 * (out - out.max(axis=1, keepdims=True)))
                best.append(out.argmax(axis=1))
                scores.append(1 / odds.sum(axis=1))
            best = np.concatenate(best) if best else np.zeros(len(b), int)
            scores = np.concatenate(scores).astype(float) if scores else np.zeros(len(b))
            known = _with_letters(texts) & bool(languages)
            names = np.array([*languages, UNKNOWN], object)[np.where(known, best, len(languages))]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(known, scores, 0.0))],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
