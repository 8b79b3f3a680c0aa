"""Running streams and keeping their results.

Aggregating streams run in ``update`` mode into a *changelog*: every
micro-batch writes the rows it changed into its own folder
(``batch_id=N``), overwriting that folder if the batch is replayed after a
failure, so the sink is idempotent.  The current table is the latest row per
key across the changelog.  Stream progress and state live in a checkpoint
below the shared folder, so a stopped or failed job resumes where it left off.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap (RocksDB state store)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def changelog_writer(path: str, hook: Callable[[DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``.

    ``hook`` runs after the write with the same batch; the batch is cached
    while both use it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist() if hook else batch
        try:
            batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
            if hook:
                hook(batch, batch_id)
        finally:
            if hook:
                batch.unpersist()

    return write


def read_changelog(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(path)


def latest_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The latest version of each key: the row from the largest batch_id.

    An aggregation (``max_by``), so partial results are combined before the
    shuffle and no key's history is gathered in one place.
    """
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_groups(changes: DataFrame, keys: list[str]) -> DataFrame:
    """All rows of each key group from the largest batch that wrote that group."""
    newest = changes.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return changes.join(newest, [*keys, "batch_id"]).drop("batch_id")


class StopSignal:
    """Set from a batch function; the thread that started the query stops it."""

    def __init__(self) -> None:
        self.event = threading.Event()
        self.batch_id: int | None = None

    def fire(self, batch_id: int) -> None:
        if not self.event.is_set():
            self.batch_id = batch_id
            self.event.set()


def run_available(writer, checkpoint: str, stop: StopSignal | None = None, poll: float = 0.5):
    """Process everything available now, then return; honour a stop signal.

    The query is stopped from this (the owning) thread, never from inside a
    batch, so the process keeps running and the checkpoint stays consistent.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    while query.isActive:
        if stop is not None and stop.event.wait(poll):
            # Let the batch that raised the signal commit before stopping.
            while query.isActive and (query.lastProgress or {}).get("batchId", -1) < stop.batch_id:
                query.awaitTermination(0.1)
            query.stop()
            break
        if stop is None:
            query.awaitTermination(poll)
    if query.exception() is not None:
        raise query.exception()
    return query
