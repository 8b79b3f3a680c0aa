"""Mixing a corpus to target weights by iterative proportional fitting.

The tokens of every combination of source, language and topic are summed once.
Scaling the sums to the target share of each source, then each language, then
each topic, again and again, gives the mixture that meets all targets and is
otherwise closest to the corpus.  Documents are then drawn with the probability
that turns the corpus into that mixture.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtide.session import broadcast_if_small
from webtide.sources.stored import stored, stored_alone

TRAITS = ("source", "lang", "topic")

# Topics by what a text mentions, first match first; the rest is prose.
TOPICS = {
    "legal": r"[Ll]icen[cs]ed? |[Cc]opyright|©",
    "contact": r"[\w.]@\w+\.\w",
    "table": r" \| ",
}


def topic_of(text: Column) -> Column:
    topic = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def rake(sums: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray], rounds: int = 500, tolerance: float = 1e-9) -> np.ndarray:
    """Scale ``sums`` until the share of every value of every trait is its target.

    ``sums`` has one number per combination that occurs, and ``codes`` the number
    of its value for each trait.  Targets of values without tokens are left out and
    the others scaled up.
    """
    mixed = sums / max(sums.sum(), 1e-300)
    for _ in range(rounds):
        before = mixed
        for code, target in zip(codes, targets):
            now = np.bincount(code, mixed, len(target))
            goal = np.where(now > 0, target, 0)
            factor = np.divide(goal / max(goal.sum(), 1e-300), now, out=np.zeros_like(now), where=now > 0)
            mixed = mixed * factor[code]
        if np.abs(mixed - before).max() < tolerance:
            break
    return mixed


def _fill(sums: np.ndarray, codes: list[np.ndarray], shares: list[np.ndarray], total: float, rounds: int = 300, tolerance: float = 1e-4) -> np.ndarray | None:
    """``total`` tokens with the given shares, of no combination more than there are; None if that isn't found."""
    taken = sums * min(1.0, total / sums.sum())
    for _ in range(rounds):
        for code, share in zip(codes, shares):
            now = np.bincount(code, taken, len(share))
            taken = np.minimum(taken * np.divide(share * total, now, out=np.zeros_like(now), where=now > 0)[code], sums)
        if all(np.abs(np.bincount(c, taken, len(s)) - s * total).max() < tolerance * total for c, s in zip(codes, shares)):
            return taken
    return None


def draw_probabilities(sums: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray], keep: float) -> np.ndarray:
    """Probabilities that keep as many tokens as the targets allow, up to the share ``keep``.

    If all of a scarce source is taken and still too little, the others have to give
    way, so the corpus shrinks until every share is met.
    """
    mixed = rake(sums, codes, targets)
    if not mixed.any():
        return np.ones_like(sums)
    # These are the shares that can be met, which the targets need not be.
    shares = [np.bincount(code, mixed, len(target)) for code, target in zip(codes, targets)]
    # So many tokens have these shares without any combination running out.
    low = min(keep * sums.sum(), (sums[mixed > 0] / mixed[mixed > 0]).min())
    best, high = low * mixed, keep * sums.sum()
    for step in range(16 if low < high else 0):
        total = high if step == 0 else (low + high) / 2
        found = _fill(sums, codes, shares, total)
        if found is None:
            high = total
        else:
            best, low = found, total
            if total == high:
                break
    return np.divide(best, sums, out=np.ones_like(sums), where=sums > 0)


def mix_documents(
    docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = 0.8, temper: float = 0.9, seed: int = 0
) -> DataFrame:
    """Draw documents so that their tokens have the target shares.

    ``targets`` gives shares by trait (source, lang, topic) and value; values left
    out, and traits without targets, aim at their share in the corpus raised to
    the power ``temper``, which lifts small ones.  ``keep`` is the share of all
    tokens to keep at most; fewer are kept where a target can't be met otherwise.  Null is a value like any other.

    Returns one row per row of ``docs``: doc_id, text_key (a hash of the text),
    source, lang, topic, n_tokens, probability and kept.  The draw is a hash of
    doc_id, text and ``seed``, so it repeats, and repeated rows share it.
    """
    text = F.coalesce("text", F.lit(""))
    counted = stored(
        docs.select(
            "doc_id", F.xxhash64("text").alias("text_key"), "source", "lang", topic_of(text).alias("topic"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_tokens"),
        ),
        "token-counts",
    )
    cells = counted.groupBy(*TRAITS).agg(F.sum("n_tokens").alias("n")).orderBy(*TRAITS).toArrow()
    if not len(cells):
        return counted.withColumns({"probability": F.lit(1.0), "kept": F.lit(True)})
    sums = cells["n"].to_numpy().astype(float)
    codes, goals = [], []
    for t in TRAITS:
        coded = cells[t].combine_chunks().dictionary_encode(null_encoding="encode")
        code, values = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        share = np.bincount(code, sums, len(values)) / max(sums.sum(), 1)
        goal, given = share**temper * (share > 0), (targets or {}).get(t, {})
        goal /= max(goal.sum(), 1e-300)
        fixed = np.array([v in given for v in values])
        goal[~fixed] *= max(0.0, 1 - sum(given.values())) / max(goal[~fixed].sum(), 1e-300)
        goal[fixed] = [given[v] for v in values if v in given]
        codes.append(code)
        goals.append(goal)
    chance = draw_probabilities(sums, codes, goals, keep)
    table = docs.sparkSession.createDataFrame(
        pa.table({**{f"_{t}": cells[t] for t in TRAITS}, "probability": chance}), "_source string, _lang string, _topic string, probability double"
    )
    same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS]
    draw = F.pmod(F.xxhash64("doc_id", "text_key", F.lit(seed)), F.lit(1 << 52)) / (1 << 52)
    return counted.join(broadcast_if_small(table), same[0] & same[1] & same[2], "left").select(
        *counted.columns, "probability", (draw < F.col("probability")).alias("kept")
    )


def sample_mixture(docs: DataFrame, **options) -> DataFrame:
    """The documents that ``mix_documents`` draws, with all columns of ``docs``."""
    row = lambda text_key: F.xxhash64("doc_id", text_key, "lang", "source")
    left_out = stored_alone(
        lambda: mix_documents(docs, **options).where("not kept").select(row(F.col("text_key")).alias("_row")).distinct(), "left-out"
    )
    return docs.withColumn("_row", row(F.xxhash64("text"))).join(left_out, "_row", "left_anti").drop("_row")
