"""Streaming jobs: final tables against DuckDB SQL, batch jobs and plain Python."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, spark_rows
from webtide.plans import messages, sites, streams

ORACLE_JOBS = [
    ("stream_word_count", streams.stream_word_count, streams.STREAM_WORD_COUNT_SQL),
    ("stream_record_count", streams.stream_record_count, streams.STREAM_RECORD_COUNT_SQL),
    ("stream_running_count", streams.stream_running_count, streams.STREAM_RUNNING_COUNT_SQL),
    ("stream_checkpoint_restart", streams.stream_checkpoint_restart, streams.STREAM_CHECKPOINT_RESTART_SQL),
    ("threshold_filter", streams.threshold_filter, streams.THRESHOLD_FILTER_SQL),
    ("stream_prefix_counts", streams.stream_prefix_counts, sites.PREFIX_COUNTS_SQL),
    ("stream_preview", streams.stream_preview, streams.STREAM_PREVIEW_SQL),
    ("stream_stop_on_batch_count", streams.stream_stop_on_batch_count, streams.STREAM_STOP_ON_BATCH_COUNT_SQL),
    ("stream_stop_on_threshold", streams.stream_stop_on_threshold, streams.STREAM_STOP_ON_THRESHOLD_SQL),
    ("stream_blocklist_alerts", streams.stream_blocklist_alerts, sites.STREAM_BLOCKLIST_ALERTS_SQL),
    ("stream_json_to_table", streams.stream_json_to_table, streams.STREAM_JSON_TO_TABLE_SQL),
    ("stream_json_beacon_counts", streams.stream_json_beacon_counts, streams.STREAM_JSON_BEACON_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLE_JOBS, ids=[j[0] for j in ORACLE_JOBS])
def test_stream_matches_sql(spark, medium, name, job, sql):
    assert_same(job(spark, medium), duck(medium), sql)


def test_stream_word_count_odd(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    assert_same(streams.stream_word_count(spark, odd), duck(odd), streams.STREAM_WORD_COUNT_SQL)


def test_beacon_stream_equals_batch(spark, medium):
    batch = messages.json_payload_decode(spark, medium).where("ok")
    want = batch.where(F.col("host").isNotNull()).groupBy("host", "status").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ms").alias("mean_ms")
    )
    assert spark_rows(streams.stream_json_beacon_counts(spark, medium)) == spark_rows(want)
    table = streams.stream_json_to_table(spark, medium).select("partition", "offset", "host", "status", "ms")
    assert spark_rows(table) == spark_rows(batch.select("partition", "offset", "host", "status", "ms"))


def test_member_stream_equals_batch(spark, medium):
    batch = messages.avro_consume(spark, medium)
    table = streams.stream_avro_to_table(spark, medium).select(
        "partition", "offset", "name", "favorite_number", "favorite_color"
    )
    assert spark_rows(table) == spark_rows(batch.where("ok").drop("ok"))
    counts = streams.avro_stream_running_count(spark, medium)
    recs = messages.avro_consume(spark, medium)
    raw = messages.topic_batch_scan(spark, medium, topic="members-avro").where(F.col("value_text").isNotNull())
    want = recs.join(raw.select("partition", "offset"), ["partition", "offset"]).select(
        F.when(F.col("ok"), F.col("name")).alias("name")
    ).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    assert spark_rows(counts) == spark_rows(want)


def test_stop_on_threshold_small(spark, medium):
    """With a low threshold, totals stop at the first 30 s batch that crosses it."""
    import collections
    import datetime

    rows = pq.read_table(os.path.join(medium, "messages.parquet")).to_pylist()
    recs = {}
    for r in rows:
        if r["topic"] == "wordlines" and r["value"] is not None:
            recs[(r["partition"], r["offset"])] = r
    seeds = {r["token"]: r["n"] for r in pq.read_table(os.path.join(medium, "initial_counts.parquet")).to_pylist()}
    by_batch = collections.defaultdict(collections.Counter)
    for r in recs.values():
        ts = r["timestamp"].timestamp()
        start = int(ts // 30) * 30
        by_batch[start].update(r["value"].decode("utf-8", "replace").split(" "))
    threshold = 40
    totals = collections.Counter(seeds)
    stopped = None
    for start in sorted(by_batch):
        totals.update(by_batch[start])
        if max(totals.values()) >= threshold:
            stopped = start
            break
    assert stopped is not None
    got = streams.stream_stop_on_threshold(spark, medium, threshold=threshold).collect()
    assert {r.token: r.n for r in got} == dict(totals)
    want_ts = datetime.datetime.fromtimestamp(stopped, datetime.timezone.utc).replace(tzinfo=None)
    assert {r.stopped_batch.astimezone(datetime.timezone.utc).replace(tzinfo=None) if r.stopped_batch.tzinfo else r.stopped_batch for r in got} <= {want_ts, datetime.datetime.fromtimestamp(stopped)}


def test_stop_on_batch_count(spark, medium):
    full = spark_rows(streams.stream_record_count(spark, medium))
    threshold = max(r[4] for r in full)
    got = streams.stream_stop_on_batch_count(spark, medium, threshold=threshold)
    firsts = sorted(r[0] for r in full if r[4] >= threshold)
    assert firsts, "no batch reaches the test threshold"
    assert spark_rows(got) == [r for r in full if r[0] <= firsts[0]]
    assert spark_rows(streams.stream_stop_on_batch_count(spark, medium, threshold=10**9)) == full


def test_blocklist_alerts_match_batch(spark, medium):
    v = sites._visits(spark, medium, extra=[])
    hits = spark.read.parquet(os.path.join(medium, "hits.parquet")).dropDuplicates(["hit_id"])
    from webtide.operators import blocklist as bl

    flagged = bl.flag_visits(v, spark.read.parquet(os.path.join(medium, "blocklist.parquet")))
    blocked = flagged.where(F.col("entry_ids").isNotNull()).join(hits.select("hit_id", "received_at"), "hit_id")
    threshold = 5
    from pyspark.sql import Window

    w = Window.partitionBy("host").orderBy("received_at", "hit_id")
    ranked = blocked.withColumn("r", F.row_number().over(w))
    want = ranked.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_blocked"),
        F.min("received_at").alias("first_blocked_at"),
        (F.count(F.lit(1)) >= threshold).alias("alert"),
        F.min(F.when(F.col("r") == threshold, F.col("received_at"))).alias("alert_at"),
    )
    got = streams.stream_blocklist_alerts(spark, medium, threshold=threshold)
    assert spark_rows(got) == spark_rows(want)


def test_preview_matches_python(spark, medium):
    rows = pq.read_table(os.path.join(medium, "messages.parquet")).to_pylist()
    recs = {(r["partition"], r["offset"]): r for r in rows if r["topic"] == "wordlines"}
    import collections

    groups = collections.defaultdict(list)
    for (p, o), r in recs.items():
        groups[int(r["timestamp"].timestamp() // 30)].append((p, o))
    want = sorted(k for g in groups.values() for k in sorted(g)[:10])
    got = sorted((r.partition, r.offset) for r in streams.stream_preview(spark, medium).collect())
    assert got == want


def test_restart_resumes_from_checkpoint(spark, medium, tmp_path):
    """A topic in several files, read one file per trigger with stops in between."""
    topic = tmp_path / "tables"
    (topic / "messages.parquet").mkdir(parents=True)
    table = pq.read_table(os.path.join(medium, "messages.parquet"))
    n = table.num_rows
    for i, lo in enumerate(range(0, n, n // 3 + 1)):
        pq.write_table(table.slice(lo, n // 3 + 1), topic / "messages.parquet" / f"part-{i}.parquet")
    pq.write_table(pq.read_table(os.path.join(medium, "initial_counts.parquet")), topic / "initial_counts.parquet")
    out = str(tmp_path / "run")
    first = streams._running_count(spark, str(topic), out, max_files=1)
    again = streams._running_count(spark, str(topic), out, max_files=1, runs=2)
    assert spark_rows(first) == spark_rows(again)
    assert_same(again, duck(medium), streams.STREAM_RUNNING_COUNT_SQL)


def test_stop_after_a_batch_and_resume(spark, medium, tmp_path):
    """Stopped after its first micro-batch twice, then run to the end: same totals as one run."""
    from webtide.sources.tables import read_table_stream
    from webtide.sources.topics import read_topic_stream
    from webtide.streaming.core import StopSignal, changelog_writer, latest_rows, read_changelog, run_available
    from webtide.streaming.counts import dedupe_records, running_token_totals

    topic = tmp_path / "tables"
    (topic / "messages.parquet").mkdir(parents=True)
    table = pq.read_table(os.path.join(medium, "messages.parquet"))
    n = table.num_rows
    step = n // 4 + 1
    for i, lo in enumerate(range(0, n, step)):
        pq.write_table(table.slice(lo, step), topic / "messages.parquet" / f"part-{i}.parquet")
    pq.write_table(pq.read_table(os.path.join(medium, "initial_counts.parquet")), topic / "initial_counts.parquet")
    out = tmp_path / "run"

    def run(stop_early: bool) -> None:
        recs = dedupe_records(read_topic_stream(spark, str(topic), "wordlines", max_files_per_trigger=1))
        seeds = read_table_stream(spark, str(topic), "initial_counts", streams.SEED_SCHEMA)
        totals = running_token_totals(recs.where(F.col("value").isNotNull()), seeds)
        stop = StopSignal() if stop_early else None
        hook = (lambda _batch, batch_id: stop.fire(batch_id)) if stop_early else None
        writer = totals.writeStream.outputMode("update").foreachBatch(changelog_writer(str(out / "changes"), hook))
        run_available(writer, str(out / "checkpoint"), stop)

    run(True)
    run(True)
    run(False)
    final = latest_rows(read_changelog(spark, str(out / "changes")), ["token"])
    assert_same(final, duck(medium), streams.STREAM_RUNNING_COUNT_SQL)


def test_stop_on_threshold_over_several_batches(spark, medium, tmp_path):
    """Time-ordered topic files read one per trigger: the query stops early and
    reports totals as of the first 30 s batch that crossed the threshold."""
    import collections

    table = pq.read_table(os.path.join(medium, "messages.parquet")).sort_by("timestamp")
    folder = tmp_path / "tables"
    (folder / "messages.parquet").mkdir(parents=True)
    n = table.num_rows
    step = n // 6 + 1
    for i, lo in enumerate(range(0, n, step)):
        pq.write_table(table.slice(lo, step), folder / "messages.parquet" / f"part-{i:02d}.parquet")
        os.utime(folder / "messages.parquet" / f"part-{i:02d}.parquet", (1_000_000 + i, 1_000_000 + i))
    pq.write_table(pq.read_table(os.path.join(medium, "initial_counts.parquet")), folder / "initial_counts.parquet")

    recs = {}
    for r in table.to_pylist():
        if r["topic"] == "wordlines" and r["value"] is not None:
            recs[(r["partition"], r["offset"])] = r
    seeds = {r["token"]: r["n"] for r in pq.read_table(os.path.join(medium, "initial_counts.parquet")).to_pylist()}
    by_batch = collections.defaultdict(collections.Counter)
    for r in recs.values():
        by_batch[int(r["timestamp"].timestamp() // 30) * 30].update(r["value"].decode("utf-8", "replace").split(" "))
    threshold = 60
    totals = collections.Counter(seeds)
    for start in sorted(by_batch):
        totals.update(by_batch[start])
        if max(totals.values()) >= threshold:
            break
    got = streams.stream_stop_on_threshold(spark, str(folder), threshold=threshold, max_files_per_trigger=1)
    assert {r.token: r.n for r in got.collect()} == dict(totals)


def test_prefix_counts_resume_over_hit_files(spark, medium, tmp_path):
    """Hits split over several files, stopped after a batch twice: same rows as the batch job."""
    folder = tmp_path / "tables"
    (folder / "hits.parquet").mkdir(parents=True)
    table = pq.read_table(os.path.join(medium, "hits.parquet"))
    n = table.num_rows
    step = n // 4 + 1
    for i, lo in enumerate(range(0, n, step)):
        pq.write_table(table.slice(lo, step), folder / "hits.parquet" / f"part-{i}.parquet")
    got = streams.stream_prefix_counts(spark, str(folder), runs=3, max_files_per_trigger=1)
    assert_same(got, duck(medium), sites.PREFIX_COUNTS_SQL)


def test_old_records_in_a_later_file_are_counted(spark, tmp_path):
    """Words read after much newer ones count, also when the folder is given as a URI."""
    import datetime as dt

    from webtide.plans.streams import stream_word_count
    from webtide.sources.tables import MESSAGE_SCHEMA

    for i, day in enumerate((9, 9, 9, 2, 2)):
        row = ("wordlines", 0, i, dt.datetime(2026, 3, day, 12, 0, i), None, b"word")
        spark.createDataFrame([row], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "messages.parquet"))
    counts = stream_word_count(spark, f"file://{tmp_path}", max_files_per_trigger=1)
    assert sum(r.n for r in counts.collect()) == 5


def _later_first(spark, folder, table, rows, schema):
    """Write one file per row in the given order, which is the order of reading."""
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(str(folder / f"{table}.parquet"))


def test_threshold_batch_does_not_depend_on_file_order(spark, tmp_path):
    """A newer file that crosses the threshold is read before the older one that crossed first."""
    import datetime as dt

    from webtide.sources.tables import MESSAGE_SCHEMA

    at = lambda minute: dt.datetime(2026, 3, 9, 1, minute)
    _later_first(spark, tmp_path, "messages", [
        ("wordlines", 0, 3, at(30), None, b"new new"), ("wordlines", 0, 1, at(3), None, b"old old"),
    ], MESSAGE_SCHEMA)
    spark.createDataFrame([("seed", 1)], streams.SEED_SCHEMA).write.parquet(str(tmp_path / "initial_counts.parquet"))
    got = streams.stream_stop_on_threshold(spark, str(tmp_path), threshold=2, max_files_per_trigger=1)
    assert {tuple(r) for r in got.collect()} == {("old", 2, at(3)), ("seed", 1, at(3))}


def test_alert_time_does_not_depend_on_file_order(spark, tmp_path, monkeypatch):
    """The alert belongs to the T-th blocked visit by time, though later visits are read first."""
    import datetime as dt

    at = lambda minute: dt.datetime(2026, 3, 9, 1, minute)
    visits = spark.createDataFrame(
        [(i, at(m), "h", ["bad"]) for i, m in enumerate((50, 40, 10, 20))], "hit_id long, received_at timestamp, host string, segs array<string>"
    )
    for i in range(4):
        visits.where(F.col("hit_id") == i).coalesce(1).write.mode("append").parquet(str(tmp_path / "visits"))
    stream = spark.readStream.schema(visits.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "visits"))
    monkeypatch.setattr(streams, "_hit_visits_stream", lambda *_: stream)
    monkeypatch.setattr(streams, "read_table", lambda *_: None)
    monkeypatch.setattr(streams.bl, "blocklist_entries", lambda _: None)
    monkeypatch.setattr(streams.bl, "blocked_segs", lambda _: spark.createDataFrame([(["bad"],)], "segs array<string>"))
    got = streams.stream_blocklist_alerts(spark, str(tmp_path), threshold=2).collect()
    assert [tuple(r) for r in got] == [("h", 4, at(10), True, at(20))]
