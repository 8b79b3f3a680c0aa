"""Streaming counts over topic records and hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtide.functions.text import space_tokens, utf8_text
from webtide.sources.topics import RECORD_ID


def dedupe_records(stream: DataFrame, delay: str | None = None) -> DataFrame:
    """Drop redelivered records, however late they come.

    Every record id stays in the state store.  Where redeliveries are known to
    follow soon, ``delay`` keeps ids only that long after their first arrival, on
    the clock of the micro-batches; no record is dropped for an old timestamp.
    """
    return drop_repeats(stream, RECORD_ID, delay)


def drop_repeats(stream: DataFrame, keys: list[str], delay: str | None = None) -> DataFrame:
    """Keep the first row of each key; see ``dedupe_records`` for ``delay``."""
    if delay is None:
        return stream.dropDuplicates(keys)
    clocked = stream.withColumn("_arrival", F.current_timestamp()).withWatermark("_arrival", delay)
    return clocked.dropDuplicatesWithinWatermark(keys).drop("_arrival")


def batch_column(seconds: int) -> F.Column:
    """Tumbling event-time window of ``seconds``, aligned to the epoch (UTC)."""
    return F.window("timestamp", f"{int(seconds)} seconds")


def token_counts_per_batch(records: DataFrame, seconds: int = 30) -> DataFrame:
    """(window, token) counts; every batch starts from zero."""
    toks = records.select(
        batch_column(seconds).alias("w"), F.explode(space_tokens(utf8_text("value"))).alias("token")
    )
    return toks.groupBy("w", "token").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("batch_start"), "token", "n"
    )


def record_counts_per_batch(records: DataFrame, seconds: int = 5) -> DataFrame:
    """(window, topic, key, value) counts of identical records; null equals null."""
    return (
        records.groupBy(batch_column(seconds).alias("w"), "topic", "key", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("batch_start"), "topic", "key", "value", "n")
    )


def running_token_totals(records: DataFrame, seeds: DataFrame) -> DataFrame:
    """Running totals per token: seed n plus occurrences.

    ``seeds`` is itself a stream (the seed table read as files), so the union
    is a stream and the file source records that the seeds were applied; a
    restart does not apply them again.
    """
    toks = records.select(F.explode(space_tokens(utf8_text("value"))).alias("token"), F.lit(1).cast("bigint").alias("w"))
    weighted = toks.unionByName(seeds.select("token", F.col("n").cast("bigint").alias("w")))
    return weighted.groupBy("token").agg(F.sum("w").alias("n"))
