"""Message topics: batch scans, streams and sinks.

A topic is read either from Kafka (pass ``kafka_options`` with at least
``kafka.bootstrap.servers``) or from a file-backed topic: Parquet data with the
broker's record layout (``MESSAGE_SCHEMA``).  Both give the same columns, so
every downstream job works on either transport.  A redelivered record repeats
(topic, partition, offset) and is dropped by ``distinct_records``.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtide.sources.tables import MESSAGE_SCHEMA, read_table, read_table_stream

RECORD_ID = ["topic", "partition", "offset"]
LATEST, EARLIEST = -1, -2  # offsets that stand for the ends of a Kafka partition


def _offset_filter(bounds: dict[int, int] | None, inclusive: bool) -> Column | None:
    """Per-partition bound: partitions not named are unbounded."""
    if not bounds:
        return None
    cond = None
    for part, off in bounds.items():
        side = F.col("offset") >= off if inclusive else F.col("offset") < off
        term = (F.col("partition") == int(part)) & ~side
        cond = term if cond is None else cond | term
    return ~cond


def kafka_offsets(topics: list[str], bounds: dict[int, int], partitions: int, others: int) -> str:
    """Offsets for every partition of every topic, as the Kafka reader wants them; ``others`` for partitions not named."""
    return json.dumps({t: {str(p): bounds.get(p, others) for p in range(partitions)} for t in topics})


def read_topic(
    spark: SparkSession,
    folder: str,
    topic: str | list[str] | None = None,
    starting: dict[int, int] | None = None,
    ending: dict[int, int] | None = None,
    kafka_options: dict[str, str] | None = None,
    table: str = "messages",
    partitions: int | None = None,
) -> DataFrame:
    """Batch read of topics between per-partition offsets (start inclusive, end exclusive).

    The offsets hold for each topic; partitions not named are read whole.  With
    ``partitions``, the number that each topic has, Kafka sends only the records
    between the offsets.  Without it, it sends all and the others are dropped here.
    """
    topics = [topic] if isinstance(topic, str) else topic
    if kafka_options:
        reader = spark.read.format("kafka").options(**kafka_options)
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        if topics and partitions:
            reader = reader.option("startingOffsets", kafka_offsets(topics, starting or {}, partitions, EARLIEST))
            reader = reader.option("endingOffsets", kafka_offsets(topics, ending or {}, partitions, LATEST))
        df = reader.load().select(*MESSAGE_SCHEMA.fieldNames())
    else:
        df = read_table(spark, folder, table, MESSAGE_SCHEMA)
        if topics:
            df = df.where(F.col("topic").isin(topics))
    for cond in (_offset_filter(starting, True), _offset_filter(ending, False)):
        if cond is not None:
            df = df.where(cond)
    return df


def read_topic_stream(
    spark: SparkSession,
    folder: str,
    topic: str | list[str] | None = None,
    kafka_options: dict[str, str] | None = None,
    max_records_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
    table: str = "messages",
) -> DataFrame:
    """Streaming read of a topic with the fixed record layout.

    Kafka caps a trigger with ``maxOffsetsPerTrigger``; a file-backed topic can
    only cap whole files per trigger.
    """
    topics = [topic] if isinstance(topic, str) else topic
    if kafka_options:
        reader = spark.readStream.format("kafka").options(**kafka_options)
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        if max_records_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_records_per_trigger))
        return reader.load().select(*MESSAGE_SCHEMA.fieldNames())
    df = read_table_stream(spark, folder, table, MESSAGE_SCHEMA, max_files_per_trigger)
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    A redelivery repeats the whole record, so a (hash-aggregated) distinct over
    the columns read keeps exactly one copy.
    """
    return messages.distinct()


def write_topic(
    df: DataFrame,
    target: str,
    topic: str,
    kafka_options: dict[str, str] | None = None,
) -> None:
    """Publish ``(key, value)`` rows to a topic.

    With Kafka options the rows go to the broker (the write returns after the
    producer flushed).  Otherwise they are appended to the file-backed topic
    folder ``target``; partition is the writing task and offsets rise within it
    (with gaps, as broker offsets may have), starting above those of earlier
    publishes.  A file-backed topic takes one publisher at a time.
    """
    records = df.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
    if kafka_options:
        records.withColumn("topic", F.lit(topic)).write.format("kafka").options(**kafka_options).save()
        return
    try:
        earlier = df.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(target).where(F.col("topic") == topic)
        start = (earlier.agg(F.max("offset")).first()[0] or 0) + 1
    except AnalysisException:  # the first publish makes the folder
        start = 0
    (
        records.select(
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("partition"),
            (F.monotonically_increasing_id() + start).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            "key",
            "value",
        )
        .write.mode("append")
        .parquet(target)
    )
