"""Streaming jobs over a folder of tables, each run to the end of its input.

The ``messages`` table is read as a file-backed topic and ``hits`` as a stream
of hit files; with Kafka the same builders take ``read_topic_stream(...,
kafka_options=...)``.  Each job keeps its checkpoint and outputs below a run
folder in the shared folder (``spark.checkpoint.dir``), runs with an
``availableNow`` trigger, and returns its result table read back from what the
stream wrote.  Passing the same ``out`` again resumes from the checkpoint.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from webtide.functions.text import utf8_text
from webtide.functions.urls import clean_host, split_path, url_path
from webtide.operators import blocklist as bl
from webtide.operators.attribution import latest_before
from webtide.operators.payloads import BEACON_SCHEMA, decode_json
from webtide.operators.visits import path_prefixes
from webtide.plans.messages import BEACONS_SQL
from webtide.plans.sites import BLOCKLIST_ALERT_THRESHOLD
from webtide.session import broadcast_if_small, fresh_dir, ship_package
from webtide.sources import avro
from webtide.sources.tables import HITS_SCHEMA, read_table, read_table_stream
from webtide.sources.topics import read_topic_stream
from webtide.streaming.core import (
    StopSignal,
    changelog_writer,
    latest_groups,
    latest_rows,
    read_changelog,
    run_available,
    use_rocksdb_state,
)
from webtide.streaming.counts import (
    batch_column,
    dedupe_records,
    drop_repeats,
    record_counts_per_batch,
    running_token_totals,
    token_counts_per_batch,
)

WORDS, BEACONS, MEMBERS = "wordlines", "beacons-json", "members-avro"
WORD_BATCH_SECONDS = 30
RECORD_BATCH_SECONDS = 5
DEFAULT_THRESHOLD = 100_000
PREVIEW_ROWS = 10
SEED_SCHEMA = T.StructType([T.StructField("token", T.StringType()), T.StructField("n", T.LongType())])


def _records(spark, tables, topic=None, max_files=None) -> DataFrame:
    stream = read_topic_stream(spark, tables, topic, max_files_per_trigger=max_files)
    return dedupe_records(stream)


def _start(spark: SparkSession) -> None:
    use_rocksdb_state(spark)


# ------------------------------------------------------------ per-batch counts


def stream_word_count(
    spark,
    tables,
    seconds: int = WORD_BATCH_SECONDS,
    out: str | None = None,
    show: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Token counts within each event-time batch of ``seconds``; nothing carries over.

    ``max_files_per_trigger`` caps each trigger of a file-backed topic (Kafka
    caps with ``maxOffsetsPerTrigger``); ``show`` prints the first ten rows of
    each micro-batch's counts.
    """
    _start(spark)
    out = out or fresh_dir(spark, "word-count")
    recs = _records(spark, tables, WORDS, max_files_per_trigger).where(F.col("value").isNotNull())
    counts = token_counts_per_batch(recs, seconds)
    hook = (lambda batch, _id: batch.show(PREVIEW_ROWS, truncate=False)) if show else None
    writer = counts.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{out}/changes", hook))
    run_available(writer, f"{out}/checkpoint")
    return latest_rows(read_changelog(spark, f"{out}/changes"), ["batch_start", "token"])


def stream_record_count(spark, tables, seconds: int = RECORD_BATCH_SECONDS, out: str | None = None):
    """Counts of identical (topic, key, value) records within each event-time batch."""
    _start(spark)
    out = out or fresh_dir(spark, "record-count")
    counts = record_counts_per_batch(_records(spark, tables), seconds)
    writer = counts.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{out}/changes"))
    run_available(writer, f"{out}/checkpoint")
    return latest_rows(read_changelog(spark, f"{out}/changes"), ["batch_start", "topic", "key", "value"])


def stream_stop_on_batch_count(spark, tables, threshold: int = DEFAULT_THRESHOLD, out: str | None = None):
    """Per-batch record counts up to and including the first batch where one count reaches ``threshold``.

    Records may arrive in any order, so an older batch can still cross after a
    newer one did.  The query therefore stops once the available input is read,
    and only then is the first crossing batch settled.
    """
    current = stream_record_count(spark, tables, out=out or fresh_dir(spark, "record-count-stop"))
    first = current.where(F.col("n") >= threshold).agg(F.min("batch_start")).first()[0]
    return current if first is None else current.where(F.col("batch_start") <= F.lit(first))


# ------------------------------------------------------------ running totals


def _running_count(spark, tables, out, max_files=None, runs: int = 1):
    """Running totals over ``runs`` starts of one query; every start but the last
    is stopped after its first micro-batch, the last runs to the end."""
    _start(spark)
    recs = _records(spark, tables, WORDS, max_files).where(F.col("value").isNotNull())
    seeds = read_table_stream(spark, tables, "initial_counts", SEED_SCHEMA)
    totals = running_token_totals(recs, seeds)
    for run in range(runs):
        stop = StopSignal() if run < runs - 1 else None
        hook = (lambda _batch, batch_id, s=stop: s.fire(batch_id)) if stop else None
        writer = totals.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{out}/changes", hook))
        run_available(writer, f"{out}/checkpoint", stop)
    return latest_rows(read_changelog(spark, f"{out}/changes"), ["token"])


def stream_running_count(spark, tables, out: str | None = None):
    """Running token totals from seed totals, kept in checkpointed state; no key expires."""
    return _running_count(spark, tables, out or fresh_dir(spark, "running-count"))


def stream_checkpoint_restart(spark, tables, out: str | None = None, runs: int = 3, max_files_per_trigger=None):
    """Running totals over ``runs`` starts of the same query from one checkpoint.

    Every start but the last is stopped after one micro-batch; each later start
    resumes from the checkpoint, so records already counted and the seeds are
    not applied again.
    """
    out = out or fresh_dir(spark, "running-count-restart")
    return _running_count(spark, tables, out, max_files=max_files_per_trigger, runs=runs)


def first_batch_reaching(window_counts: DataFrame, key: str, threshold: int, start: Column):
    """Start of the first event-time batch after which some ``key``'s total, begun at ``start``, reaches ``threshold``."""
    upto = Window.partitionBy(key).orderBy("batch_start").rowsBetween(Window.unboundedPreceding, 0)
    totals = window_counts.withColumn("_total", F.sum("n").over(upto) + start)
    return totals.where(F.col("_total") >= threshold).agg(F.min("batch_start")).first()[0]


def crossing_batch(window_counts: DataFrame, seeds: DataFrame, threshold: int):
    """Start of the first event-time batch after which some running total (seed plus
    counts of batches so far) reaches ``threshold``, or None.  Seeds alone count
    from the first batch on."""
    if not seeds.where(F.col("n") >= threshold).limit(1).isEmpty():
        return window_counts.agg(F.min("batch_start")).first()[0]
    seeded = window_counts.join(seeds.withColumnRenamed("n", "_seed"), "token", "left")
    return first_batch_reaching(seeded, "token", threshold, F.coalesce("_seed", F.lit(0)))


def totals_as_of(window_counts: DataFrame, seeds: DataFrame, stop_at) -> DataFrame:
    """Seed plus occurrences in batches up to ``stop_at`` (all batches if None)."""
    counted = window_counts if stop_at is None else window_counts.where(F.col("batch_start") <= F.lit(stop_at))
    occ = counted.groupBy("token").agg(F.sum("n").alias("_occ"))
    return occ.join(seeds, "token", "full").select(
        "token",
        (F.coalesce("n", F.lit(0)) + F.coalesce("_occ", F.lit(0))).alias("n"),
        F.lit(stop_at).cast("timestamp").alias("stopped_batch"),
    )


def stream_stop_on_threshold(
    spark, tables, threshold: int = DEFAULT_THRESHOLD, out: str | None = None, max_files_per_trigger: int | None = None
):
    """Running token totals as of the first batch in which one reaches ``threshold``.

    Like ``stream_stop_on_batch_count``, the query stops when the available input
    is read, so the result does not depend on the order in which records arrive.
    """
    _start(spark)
    out = out or fresh_dir(spark, "running-count-stop")
    seeds = broadcast_if_small(read_table(spark, tables, "initial_counts", SEED_SCHEMA))
    recs = _records(spark, tables, WORDS, max_files_per_trigger).where(F.col("value").isNotNull())
    counts = token_counts_per_batch(recs, WORD_BATCH_SECONDS)
    writer = counts.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{out}/changes"))
    run_available(writer, f"{out}/checkpoint")
    current = latest_rows(read_changelog(spark, f"{out}/changes"), ["batch_start", "token"])
    return totals_as_of(current, seeds, crossing_batch(current, seeds, threshold))


def threshold_filter(spark, tables, threshold: int = DEFAULT_THRESHOLD):
    """Tokens whose running total reaches ``threshold``; an empty result means none does."""
    return stream_running_count(spark, tables).where(F.col("n") >= threshold)


# ------------------------------------------------------------ decoded topics


def _beacons(spark, tables):
    recs = _records(spark, tables, BEACONS)
    return recs.select("partition", "offset", "timestamp", "key", "value", *decode_json("value", BEACON_SCHEMA))


def _members(spark, tables):
    ship_package(spark)
    schema_json = avro.load_schema()
    recs = _records(spark, tables, MEMBERS)
    return recs.select(
        "partition", "offset", "timestamp", "key", "value",
        avro.decode_column(F.col("value"), schema_json).alias("d"),
    ).select("partition", "offset", "timestamp", "key", "value", "d.*")


def _table_writer(out: str, columns: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where("ok").select(*columns).write.mode("overwrite").parquet(f"{out}/table/batch_id={batch_id}")
            batch.where(~F.col("ok")).select("partition", "offset", "timestamp", "key", "value").write.mode(
                "overwrite"
            ).parquet(f"{out}/quarantine/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def _decoded_table(spark, stream, out, columns, schema):
    run_available(stream.writeStream.foreachBatch(_table_writer(out, columns)), f"{out}/checkpoint")
    return read_changelog(spark, f"{out}/table", schema).drop("batch_id")


def stream_json_to_table(spark, tables, out: str | None = None):
    """Beacon stream parsed into an appended table; malformed payloads quarantined."""
    out = out or fresh_dir(spark, "beacon-table")
    cols = ["partition", "offset", "timestamp", utf8_text("key").alias("key_text"), *BEACON_SCHEMA.fieldNames()]
    schema = "partition int, offset bigint, timestamp timestamp, key_text string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in BEACON_SCHEMA.fields
    ) + ", batch_id int"
    return _decoded_table(spark, _beacons(spark, tables), out, cols, schema)


def stream_avro_to_table(spark, tables, out: str | None = None):
    """Member stream decoded into an appended table; undecodable records quarantined."""
    out = out or fresh_dir(spark, "member-table")
    cols = ["partition", "offset", "timestamp", "name", "favorite_number", "favorite_color"]
    schema = (
        "partition int, offset bigint, timestamp timestamp, name string, favorite_number int, "
        "favorite_color string, batch_id int"
    )
    return _decoded_table(spark, _members(spark, tables), out, cols, schema)


def stream_json_beacon_counts(spark, tables, out: str | None = None):
    """Running beacon counts and mean latency per (host, status)."""
    _start(spark)
    out = out or fresh_dir(spark, "beacon-counts")
    good = _beacons(spark, tables).where(F.col("ok") & F.col("host").isNotNull())
    agg = good.groupBy("host", "status").agg(F.count(F.lit(1)).alias("n"), F.avg("ms").alias("mean_ms"))
    writer = agg.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{out}/changes"))
    run_available(writer, f"{out}/checkpoint")
    return latest_rows(read_changelog(spark, f"{out}/changes"), ["host", "status"])


def avro_stream_running_count(
    spark, tables, threshold: int = DEFAULT_THRESHOLD, out: str | None = None, seconds: int = RECORD_BATCH_SECONDS
):
    """Running record counts per decoded member name (undecodable under a null name).

    Only records up to the end of the first event-time batch of ``seconds`` count
    in which a total reaches ``threshold``; all of them if none does.
    """
    _start(spark)
    out = out or fresh_dir(spark, "member-counts")
    named = _members(spark, tables).where(F.col("value").isNotNull())
    counts = (
        named.select(batch_column(seconds).alias("w"), F.when(F.col("ok"), F.col("name")).alias("name"))
        .groupBy("w", "name").agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("batch_start"), "name", "n")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{out}/changes"))
    run_available(writer, f"{out}/checkpoint")
    current = latest_rows(read_changelog(spark, f"{out}/changes"), ["batch_start", "name"])
    last = first_batch_reaching(current, "name", threshold, F.lit(0))
    counted = current if last is None else current.where(F.col("batch_start") <= F.lit(last))
    return counted.groupBy("name").agg(F.sum("n").alias("n"))


# ------------------------------------------------------------ two streams


def _beacons_and_hits(spark, tables, max_files=None) -> DataFrame:
    """Beacons and hits as one stream of events, each record once."""
    beacons = read_topic_stream(spark, tables, BEACONS, max_files_per_trigger=max_files).select(
        F.col("partition").cast("long").alias("source"), F.col("offset").alias("id"), F.col("timestamp").alias("time"), "key", "value",
    )
    hits = read_table_stream(spark, tables, "hits", HITS_SCHEMA, max_files).select(
        F.lit(-1).cast("long").alias("source"), F.col("hit_id").alias("id"), F.col("ts").alias("time"), "client_id", "url",
    )
    return drop_repeats(beacons.unionByName(hits, allowMissingColumns=True), ["source", "id"])


def stream_beacon_attribution(
    spark, tables, span_seconds: int = 86_400, out: str | None = None, runs: int = 1, max_files_per_trigger: int | None = None
):
    """Each beacon with the latest hit of its visitor in the ``span_seconds`` before it.

    Either side may come late.  All events are logged by day, and a micro-batch works
    out anew the beacons of those days that its events can change, from the log of
    these days and of the span before.  Its work therefore depends on the days it
    touches, not on how long the stream has been running.  Malformed beacons are set
    aside in ``quarantine``.  Every start but the last of ``runs`` is stopped after one
    micro-batch.
    """
    _start(spark)
    out = out or fresh_dir(spark, "beacon-attribution")
    days_back = -(-span_seconds // 86_400)
    log_schema = "source long, id long, time timestamp, visitor long, ms double, url string, batch_id int, day date"
    day = F.to_date("time")

    def attribute(batch: DataFrame, batch_id: int, stop: StopSignal | None) -> None:
        batch = batch.persist()
        try:
            read = batch.where("source >= 0").select("source", "id", "time", "key", "value", *decode_json("value", BEACON_SCHEMA))
            read.where(~F.col("ok")).select("source", "id", "time", "key", "value").write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
            beacons = read.where("ok and visitor is not null").select("source", "id", "time", "visitor", "ms")
            hits = batch.where("source < 0").select("source", "id", "time", F.col("client_id").alias("visitor"), "url")
            events = beacons.unionByName(hits, allowMissingColumns=True).withColumn("day", day)
            events.write.mode("overwrite").partitionBy("day").parquet(f"{out}/log/batch_id={batch_id}")
        finally:
            batch.unpersist()
        log = spark.read.schema(log_schema).option("basePath", f"{out}/log").parquet(f"{out}/log").where(F.col("batch_id") <= batch_id)
        # A beacon changes its own day; a hit also the days its span reaches into.
        reach = F.when(F.col("source") < 0, F.date_add("day", days_back)).otherwise(F.col("day"))
        new = log.where(F.col("batch_id") == batch_id).select("source", "day").distinct()
        touched = [r.day for r in new.select(F.explode(F.sequence("day", reach)).alias("day")).distinct().collect()]
        needed = sorted({d - timedelta(days=n) for d in touched for n in range(days_back + 1)})
        left = log.where((F.col("source") >= 0) & F.col("day").isin(touched)).select(F.col("visitor").alias("key"), "time", "source", F.col("id").alias("offset"), "ms")
        right = log.where((F.col("source") < 0) & F.col("day").isin(needed)).select(
            F.col("visitor").alias("key"), "time", "id", F.col("id").alias("hit_id"), F.col("time").alias("hit_ts"), "url"
        )
        found = latest_before(left, right, ["hit_id", "hit_ts", "url"], span_seconds)
        found.withColumn("day", day).write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")
        if stop:
            stop.fire(batch_id)

    events = _beacons_and_hits(spark, tables, max_files_per_trigger)
    for run in range(runs):
        stop = StopSignal() if run < runs - 1 else None
        run_available(events.writeStream.foreachBatch(partial(attribute, stop=stop)), f"{out}/checkpoint", stop)
    schema = "key long, time timestamp, source long, offset long, ms double, hit_id long, hit_ts timestamp, url string, day date, batch_id int"
    final = latest_groups(read_changelog(spark, f"{out}/changes", schema), ["day"])
    return final.select(
        F.col("source").cast("int").alias("partition"), "offset", F.col("time").alias("timestamp"), F.col("key").alias("visitor"), "ms", "hit_id", "hit_ts", "url"
    )


# ------------------------------------------------------------ hits as a stream


def _hit_visits_stream(spark, tables, max_files=None):
    hits = read_table_stream(spark, tables, "hits", HITS_SCHEMA, max_files)
    distinct = drop_repeats(hits, ["hit_id"])
    return (
        distinct.select(
            "hit_id", "received_at", clean_host("host").alias("host"), split_path(url_path("url")).alias("segs")
        ).where(F.col("host").isNotNull())
    )


def stream_prefix_counts(spark, tables, out: str | None = None, runs: int = 2, max_files_per_trigger=None):
    """Running per-site prefix visit counts.

    Every start but the last is stopped after one micro-batch and the next
    resumes from the checkpoint; the final rows equal one uninterrupted run.
    """
    _start(spark)
    out = out or fresh_dir(spark, "prefix-counts")
    counts = path_prefixes(_hit_visits_stream(spark, tables, max_files_per_trigger)).groupBy("host", "prefix").agg(
        F.count(F.lit(1)).alias("n")
    )
    for run in range(runs):
        stop = StopSignal() if run < runs - 1 else None
        hook = (lambda _batch, batch_id, s=stop: s.fire(batch_id)) if stop else None
        writer = counts.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{out}/changes", hook))
        run_available(writer, f"{out}/checkpoint", stop)
    return latest_rows(read_changelog(spark, f"{out}/changes"), ["host", "prefix"])


def stream_blocklist_alerts(spark, tables, threshold: int = BLOCKLIST_ALERT_THRESHOLD, out: str | None = None):
    """Running blocked-visit counts per site with an alert at the ``threshold``-th one.

    Each micro-batch joins its visits to the static blocklist (broadcast after a
    size check), then merges its per-site figures with the state written by
    earlier batches.  The state holds the ``threshold`` earliest blocked visits of
    a site, so the visit that raised the alert is right in whatever order hits are
    read.  A batch replayed after a failure reads only earlier batches' state and
    overwrites its own output, so replays change nothing.
    """
    out = out or fresh_dir(spark, "blocklist-alerts")
    blocked_paths = broadcast_if_small(bl.blocked_segs(bl.blocklist_entries(read_table(spark, tables, "blocklist"))))
    changes = f"{out}/changes"
    state_schema = (
        "host string, n_blocked bigint, earliest array<struct<received_at: timestamp, hit_id: bigint>>, batch_id int"
    )
    in_order = Window.partitionBy("host").orderBy("received_at", "hit_id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        try:
            earlier = read_changelog(spark, changes, state_schema).where(F.col("batch_id") < batch_id)
            prev = latest_rows(earlier, ["host"])
        except AnalysisException:  # no earlier batch has written state
            prev = spark.createDataFrame([], state_schema).drop("batch_id")
        prev = prev.select("host", F.col("n_blocked").alias("_n"), F.col("earliest").alias("_earliest"))
        hit = batch.join(blocked_paths.select("segs"), "segs").select("host", "received_at", "hit_id").persist()
        try:
            first = hit.withColumn("_r", F.row_number().over(in_order)).where(F.col("_r") <= threshold)
            new = hit.groupBy("host").agg(F.count(F.lit(1)).alias("n")).join(
                first.groupBy("host").agg(F.collect_list(F.struct("received_at", "hit_id")).alias("new")), "host"
            )
            both = F.when(F.col("_earliest").isNull(), F.col("new")).otherwise(F.concat("_earliest", "new"))
            new.join(prev, "host", "left").select(
                "host",
                (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n_blocked"),
                F.slice(F.array_sort(both), 1, threshold).alias("earliest"),
            ).write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")
        finally:
            hit.unpersist()

    writer = _hit_visits_stream(spark, tables).writeStream.foreachBatch(merge)
    run_available(writer, f"{out}/checkpoint")
    final = latest_rows(read_changelog(spark, changes, state_schema), ["host"])
    return final.select(
        "host", "n_blocked", F.col("earliest")[0]["received_at"].alias("first_blocked_at"),
        (F.col("n_blocked") >= threshold).alias("alert"), F.get("earliest", F.lit(threshold - 1))["received_at"].alias("alert_at"),
    )


# ------------------------------------------------------------ previews, hooks, rate


def stream_preview(spark, tables, n: int = PREVIEW_ROWS, seconds: int = WORD_BATCH_SECONDS, out: str | None = None):
    """The first ``n`` records by (partition, offset) of each event-time batch.

    Each micro-batch keeps its own top ``n`` per batch window (limited before
    the shuffle), merges them with the rows kept so far for the same windows,
    and writes the new top ``n`` of those windows.
    """
    out = out or fresh_dir(spark, "preview")
    changes = f"{out}/changes"
    schema = "batch_start timestamp, partition int, offset bigint, text string, batch_id int"
    order = Window.partitionBy("batch_start").orderBy("partition", "offset")

    def top(df):
        return df.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n).drop("_r")

    def merge(batch: DataFrame, batch_id: int) -> None:
        cand = top(batch.select(
            F.window("timestamp", f"{seconds} seconds").start.alias("batch_start"), "partition", "offset",
            utf8_text("value").alias("text"),
        ))
        try:
            earlier = read_changelog(spark, changes, schema).where(F.col("batch_id") < batch_id)
            kept = latest_groups(earlier, ["batch_start"]).join(cand.select("batch_start").distinct(), "batch_start", "left_semi")
        except AnalysisException:  # no earlier batch has written rows
            kept = spark.createDataFrame([], schema).drop("batch_id")
        top(cand.unionByName(kept)).write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    run_available(_records(spark, tables, WORDS).writeStream.foreachBatch(merge), f"{out}/checkpoint")
    return latest_groups(read_changelog(spark, changes, schema), ["batch_start"])


def record_counts_by_topic(batch: DataFrame, batch_id: int, out: str) -> None:
    """Default batch function: records per topic in the micro-batch."""
    batch.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).withColumn("batch_id", F.lit(batch_id)).write.mode(
        "overwrite"
    ).parquet(f"{out}/hook/batch_id={batch_id}")


def stream_batch_hook(spark, tables, fn=record_counts_by_topic, out: str | None = None):
    """Write each micro-batch of records to a table and call ``fn`` on it beside that.

    The batch is cached while both outputs use it.  Returns what the default
    function wrote: records per topic and batch.
    """
    out = out or fresh_dir(spark, "batch-hook")

    def both(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{out}/records/batch_id={batch_id}")
            fn(batch, batch_id, out)
        finally:
            batch.unpersist()

    run_available(_records(spark, tables).writeStream.foreachBatch(both), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/hook").select("batch_id", "topic", "n")


def rate_limited_batch_sizes(stream: DataFrame, out: str, interval: str | None = None):
    """Records per micro-batch of a capped stream: ``(batch_id, n_records)``.

    The cap is set on the source (``maxOffsetsPerTrigger`` for Kafka,
    ``maxFilesPerTrigger`` for a file-backed topic of capped files).  With
    ``interval`` the query runs on a fixed processing-time trigger until
    stopped; without it, it processes what is available in capped batches.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.count(F.lit(1)).alias("n_records")).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
            "overwrite"
        ).parquet(f"{out}/sizes/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(count).option("checkpointLocation", f"{out}/checkpoint")
    if interval:
        return writer.trigger(processingTime=interval).start()
    run_available(stream.writeStream.foreachBatch(count), f"{out}/checkpoint")
    spark = stream.sparkSession
    return spark.read.parquet(f"{out}/sizes").select("batch_id", "n_records").where(F.col("n_records") > 0)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs whose result is a plain function of the tables.

_WORD_TOKENS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM messages
           WHERE topic = 'wordlines' AND value IS NOT NULL),
t AS (SELECT to_timestamp(floor(epoch_us("timestamp") / {us}) * {sec}) AS batch_start,
             unnest(string_split(decode(value), ' ')) AS token FROM r)
"""

STREAM_WORD_COUNT_SQL = (
    _WORD_TOKENS_SQL.format(us=WORD_BATCH_SECONDS * 1_000_000, sec=WORD_BATCH_SECONDS)
    + "SELECT batch_start, token, count(*) AS n FROM t GROUP BY batch_start, token"
)

STREAM_RECORD_COUNT_SQL = f"""
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM messages)
SELECT to_timestamp(floor(epoch_us("timestamp") / {RECORD_BATCH_SECONDS * 1_000_000}) * {RECORD_BATCH_SECONDS}) AS batch_start,
       topic, key, value, count(*) AS n
FROM r GROUP BY ALL
"""

STREAM_RUNNING_COUNT_SQL = (
    _WORD_TOKENS_SQL.format(us=WORD_BATCH_SECONDS * 1_000_000, sec=WORD_BATCH_SECONDS)
    + """,
occ AS (SELECT token, count(*) AS n FROM t GROUP BY token)
SELECT coalesce(o.token, s.token) AS token, (coalesce(o.n, 0) + coalesce(s.n, 0))::BIGINT AS n
FROM occ o FULL JOIN initial_counts s ON o.token = s.token
"""
)

STREAM_CHECKPOINT_RESTART_SQL = STREAM_RUNNING_COUNT_SQL

THRESHOLD_FILTER_SQL = f"SELECT * FROM ({STREAM_RUNNING_COUNT_SQL}) WHERE n >= {DEFAULT_THRESHOLD}"

STREAM_PREVIEW_SQL = f"""
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM messages WHERE topic = 'wordlines'),
b AS (SELECT to_timestamp(floor(epoch_us("timestamp") / {WORD_BATCH_SECONDS * 1_000_000}) * {WORD_BATCH_SECONDS}) AS batch_start,
             partition, "offset", decode(value) AS text FROM r)
SELECT batch_start, partition, "offset", text FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY partition, "offset") AS rn FROM b
) WHERE rn <= {PREVIEW_ROWS}
"""

STREAM_STOP_ON_BATCH_COUNT_SQL = f"""
WITH c AS ({STREAM_RECORD_COUNT_SQL}),
stop AS (SELECT min(batch_start) AS b FROM c WHERE n >= {DEFAULT_THRESHOLD})
SELECT c.* FROM c, stop WHERE stop.b IS NULL OR c.batch_start <= stop.b
"""

STREAM_STOP_ON_THRESHOLD_SQL = (
    _WORD_TOKENS_SQL.format(us=WORD_BATCH_SECONDS * 1_000_000, sec=WORD_BATCH_SECONDS)
    + f""",
w AS (SELECT batch_start, token, count(*) AS n FROM t GROUP BY batch_start, token),
s AS (SELECT token, n AS seed FROM initial_counts),
cum AS (
  SELECT w.batch_start, sum(w.n) OVER (PARTITION BY w.token ORDER BY w.batch_start) + coalesce(s.seed, 0) AS total
  FROM w LEFT JOIN s ON w.token = s.token
),
crossed AS (
  SELECT min(batch_start) AS b FROM cum WHERE total >= {DEFAULT_THRESHOLD}
  UNION ALL
  SELECT (SELECT min(batch_start) FROM w) FROM s WHERE seed >= {DEFAULT_THRESHOLD}
),
stop AS (SELECT min(b) AS b FROM crossed),
occ AS (SELECT token, sum(n) AS n FROM w, stop WHERE stop.b IS NULL OR w.batch_start <= stop.b GROUP BY token)
SELECT coalesce(o.token, s.token) AS token, (coalesce(o.n, 0) + coalesce(s.seed, 0))::BIGINT AS n,
       (SELECT b FROM stop) AS stopped_batch
FROM occ o FULL JOIN s ON o.token = s.token
"""
)

STREAM_JSON_TO_TABLE_SQL = BEACONS_SQL + """
SELECT partition, "offset", "timestamp", try(decode(key)) AS key_text, host, path, status, visitor, ms, ref
FROM b WHERE ok
"""

STREAM_JSON_BEACON_COUNTS_SQL = BEACONS_SQL + """
SELECT host, status, count(*) AS n, avg(ms) AS mean_ms FROM b WHERE ok AND host IS NOT NULL GROUP BY host, status
"""

STREAM_BEACON_ATTRIBUTION_SQL = BEACONS_SQL + """
, last_hits AS (SELECT client_id, ts, max(hit_id) AS hit_id, arg_max(url, hit_id) AS url FROM hits GROUP BY client_id, ts)
SELECT partition, "offset", "timestamp", visitor, ms,
       CASE WHEN near THEN hit_id END AS hit_id, CASE WHEN near THEN ts END AS hit_ts, CASE WHEN near THEN url END AS url
FROM (
  SELECT b.*, h.hit_id, h.ts, h.url, epoch_us("timestamp") - epoch_us(ts) <= 86400000000 AS near
  FROM b ASOF LEFT JOIN last_hits h ON b.visitor = h.client_id AND b."timestamp" >= h.ts
  WHERE ok AND visitor IS NOT NULL
)
"""
