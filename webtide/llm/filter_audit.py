"""How five document filters interact, in every order they could be applied.

Documents are read as a stream of their files.  Four filters look at a text alone;
the fifth fails copies of a text under a smaller id, which may arrive later.  A
state for each text therefore holds the smallest id so far and how that document
was counted.  All documents are counted as copies but the one with the smallest id;
when a smaller one arrives, the earlier count is retracted.  What leaves a
micro-batch are changes to a few counters: documents by part, failed filters and
labels.  The figures of all orders follow from these counters.
"""

from __future__ import annotations

from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtide.session import fresh_dir, ship_package
from webtide.streaming.core import read_changelog, run_available

FILTERS = "ABCDE"
BLANKS = " \t\n\x0b\f\r"
WORD = f"[^{BLANKS}]"
COPY = 1 << FILTERS.index("E")
CLASS = ["part", "failed", "quality", "toxic"]
CLASS_TYPES = "part string, failed int, quality int, toxic int"
HELD = ["text_key", "doc_id", *CLASS]
SCHEMA = pa.schema([("text_key", pa.binary()), ("doc_id", pa.int64()), ("part", pa.string()), *((c, pa.int32()) for c in CLASS[1:])])
ORDERS = ["".join(p) for p in permutations(FILTERS)]


def failed_filters(text: Column, words: Column) -> Column:
    """The filters A to D that a text fails, as bits 0 to 3; ``words`` has one empty string if there is none."""
    n, distinct = F.when(text.rlike(WORD), F.size(words)).otherwise(0), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [n < 200, 100 * distinct < 50 * n, 100 * capitals > 3 * F.length(text), text.rlike(r"[#$%&*|]")]
    return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))


def _combine_copies(rows: DataFrame) -> DataFrame:
    """Rows of one text and class in a batch as one, so that a text with many copies is not sent copy by copy."""
    keys = ["text_key", *CLASS]

    def run(batches):
        for b in batches:
            t = pa.Table.from_batches([b]).group_by(keys).aggregate([("doc_id", "min"), ("doc_id", "count")])
            t = t.rename_columns([*keys, "doc_id", "n"])
            yield from t.to_batches()

    return rows.select(*keys, "doc_id").mapInArrow(run, f"text_key binary, {CLASS_TYPES}, doc_id long, n long")


def _count_bucket(key, frames, state):
    """Changes to the counters by new rows of a bucket of texts: all are copies, but for the smallest id of each text."""
    held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else SCHEMA.empty_table().to_pandas()
    new = pd.concat(frames)
    first = pd.concat([held, new[HELD]]).sort_values(["doc_id", *CLASS], kind="stable").drop_duplicates("text_key")
    counted = [_copies(new, 1)]
    for rows, sign in ((first, 1), (held, -1)):
        counted += [rows[CLASS].assign(n=sign), _copies(rows.assign(n=1), -sign)]
    table = pa.Table.from_pandas(first[HELD], SCHEMA, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, SCHEMA) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    changes = pd.concat(counted).astype({"n": "int64"}).groupby(CLASS, as_index=False)["n"].sum()
    yield changes[changes["n"] != 0]


def _copies(rows: pd.DataFrame, sign: int) -> pd.DataFrame:
    return rows[[*CLASS, "n"]].assign(failed=rows["failed"] | COPY, n=sign * rows["n"])


def count_failures(docs: DataFrame, labels: DataFrame, out: str, buckets: int) -> DataFrame:
    """Documents by part, failed filters (bits, E for copies) and labels.

    ``docs`` is a stream.  The run takes what is available, keeps its state and
    counters below ``out``, and goes on from there when called again.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.split(F.trim(text, F.lit(BLANKS)), f"[{BLANKS}]+").alias("words"))
    marked = split.select(F.unhex(F.md5("text")).alias("text_key"), "doc_id", "part", failed_filters(F.col("text"), F.col("words")).alias("failed"))
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    label = [F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("quality", "toxic")]
    rows = marked.join(known, "doc_id", "left").select("text_key", "part", "failed", *label, F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"))
    combined = _combine_copies(rows).withColumn("bucket", F.pmod(F.xxhash64("text_key"), F.lit(buckets)))
    changes = combined.groupBy("bucket").applyInPandasWithState(_count_bucket, f"{CLASS_TYPES}, n long", "held binary", "update", "NoTimeout")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*CLASS).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{out}/counters/batch_id={batch_id}")

    run_available(changes.writeStream.outputMode("update").foreachBatch(write), f"{out}/checkpoint")
    counters = read_changelog(spark, f"{out}/counters", f"{CLASS_TYPES}, n long, batch_id int")
    return counters.groupBy(*CLASS).agg(F.sum("n").alias("n")).where("n <> 0")


def filter_interactions(counters: DataFrame) -> DataFrame:
    """What every filter does at its place in every order, by part; see ``audit_filters``."""
    letters = F.split("filter_order", "")
    bit = lambda letter: F.pow(F.lit(2), F.ascii(letter) - ord("A")).cast("int")
    steps = (
        counters.withColumn("filter_order", F.explode(F.lit(ORDERS)))
        .select("*", F.posexplode(letters).alias("before", "letter"))
        .withColumn("own", bit(F.col("letter")))
        .withColumn("earlier", F.aggregate(F.slice(letters, 1, F.col("before")), F.lit(0), lambda total, x: total + bit(x)))
    )
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) != 0
    share = F.floor(F.lit(len(ORDERS)) / F.greatest(F.bit_count("failed"), F.lit(1)))  # orders in which this filter comes first
    total = lambda condition, n=F.col("n"): F.sum(F.when(condition, n).otherwise(0)).cast("long")
    return steps.groupBy("part", "filter_order", (F.col("before") + 1).alias("step")).agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone & (F.col("quality") == 1)).alias("good_lost"),
        total(fails & ~gone & (F.col("toxic") == 1)).alias("toxic_lost"),
        total(fails, F.col("n") * share).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame, out: str | None = None, buckets: int = 64) -> DataFrame:
    """What each of five filters removes, in all 120 orders they could be applied in.

    A fails texts of under 200 words, B those with under half their words distinct,
    C those with over 3 % of capitals A-Z, D those with one of ``#$%&*|``, and E those
    that a smaller doc_id has as well, removed or not.  Words are split at ASCII
    white space.

    ``docs`` is a stream of documents.  Calling again with the same ``out`` and
    ``buckets`` adds what has arrived since.  Texts are dealt to ``buckets`` groups, each
    with a state that holds what is known of its texts, so their number should grow
    with the corpus, by one for a few thousand texts.  Returns one row per part (value of lang),
    filter_order and step (1 to 5), with counts of documents: kept after the step,
    removed by it, redundant (failing its filter but removed before), unique_fails
    (failing its filter alone), good_lost and toxic_lost (removed by it, with that
    label), and shapley, what its filter removes summed over all orders.

    Null texts count as empty and null parts as the empty string; of rows that
    repeat doc_id and text one counts as the first, and of repeated labels the
    highest; a null doc_id is larger than all others.  An empty stream gives no rows.
    """
    return filter_interactions(count_failures(docs, labels, out or fresh_dir(docs.sparkSession, "filter-audit"), buckets))
