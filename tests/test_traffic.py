"""Traffic, topic and timing patterns against SQL and plain loops.  Small inputs are made up."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from webtide.operators import anomalies, patterns, sessions, similar
from webtide.operators.topic_health import topic_health
from webtide.plans import logs, messages, traffic

JOBS = [
    (traffic.visitor_sessions, traffic.VISITOR_SESSIONS_SQL),
    (traffic.crawler_share_by_site, traffic.CRAWLER_SHARE_SQL),
    (traffic.unusual_requests, traffic.UNUSUAL_REQUESTS_SQL),
    (traffic.site_tree_changes, traffic.SITE_TREE_CHANGES_SQL),
    (traffic.similar_sites, traffic.SIMILAR_SITES_SQL),
    (traffic.site_url_patterns, traffic.SITE_URL_PATTERNS_SQL),
    (traffic.blocklist_candidates, traffic.BLOCKLIST_CANDIDATES_SQL),
    (logs.rule_timing_regressions, logs.RULE_TIMING_REGRESSIONS_SQL),
]
START = datetime(2026, 3, 2, tzinfo=timezone.utc)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_dir, tables, job, sql):
    folder = os.path.join(data_dir, tables)
    assert_same(job(spark, folder), duck(folder), sql)


def test_sessions_of_a_very_active_client(spark):
    draw = random.Random(4)
    rows = [(i, START + timedelta(seconds=draw.randrange(0, 400_000, 60)), 1 if i % 3 == 0 else draw.randrange(2, 40), f"h{i % 7}", [str(i)]) for i in range(3000)]
    want = {}
    by_client = defaultdict(list)
    for hit, ts, client, host, segs in rows:
        by_client[client].append((ts, hit, host, segs))
    for client, seen in by_client.items():
        current = None
        for ts, hit, host, segs in sorted(seen):
            if current is None or ts - current[1] > timedelta(seconds=600):
                current = [ts, ts, 0, set(), host, segs, None, None]
                want[client, ts] = current
            current[1], current[2], current[6], current[7] = ts, current[2] + 1, host, segs
            current[3].add(host)
    got = sessions.visitor_sessions(spark.createDataFrame(rows[::-1], "hit_id long, ts timestamp, client_id long, host string, segs array<string>"), 600)
    stamp = lambda t: t.astimezone(timezone.utc)
    assert {
        (r.client_id, stamp(r.session_start)): [stamp(r.session_start), stamp(r.session_end), r.n_visits, r.n_hosts, r.entry_host, r.entry_segs, r.exit_host, r.exit_segs]
        for r in got.collect()
    } == {k: [*v[:3], len(v[3]), *v[4:]] for k, v in want.items()}


def test_few_pairs_for_paths_that_every_site_has(spark):
    draw = random.Random(6)
    trees = {f"s{i:03}": {"index", "robots"} | {f"c{draw.randrange(8)}" for _ in range(3)} | {f"p{draw.randrange(400)}" for _ in range(i % 5)} for i in range(90)}
    trees["alone"] = {"nothing"}
    nodes = spark.createDataFrame([(h, [p]) for h, t in trees.items() for p in t], "host string, path array<string>")
    want = set()
    for a, x in trees.items():
        scores = sorted((-len(x & y) / len(x | y), b) for b, y in trees.items() if a != b and x & y)
        want |= {(a, rank, b, len(x & trees[b]), -s) for rank, (s, b) in enumerate(scores[:4], 1)}
    for common in (5, 20, 1000):
        assert {tuple(r) for r in similar.similar_sites(nodes, 4, common).collect()} == want


def test_crowded_directories_become_one(spark):
    def condensed(rows, limit):
        visits = spark.createDataFrame([("h", p) for p in rows], "host string, segs array<string>")
        return {tuple(r.pattern): (r.n_paths, r.n_visits) for r in patterns.url_patterns(visits, limit).collect()}

    paths = [["a", "1", "x"], ["a", "2", "x"], ["a", "3", "y"], ["a", "3", "y"], ["a"], []]
    assert condensed(paths, 2) == {("a", "*", "x"): (2, 2), ("a", "*", "y"): (1, 2), ("a",): (1, 1), (): (1, 1)}
    # Only the merged directory has more than two entries.
    deep = [["b", str(i), f"c{i}", "end"] for i in range(3)] + [["*", "", "z"]]
    once = condensed(deep, 2)
    assert once == {("b", "*", "*", "end"): (3, 3), ("*", "", "z"): (1, 1)}
    assert set(condensed([list(p) for p in once], 2)) == set(once)
    assert condensed([], 2) == {}


@pytest.mark.parametrize("path,entry", [
    ("ADMIN/x/..%2Fsetup.php", "admin/setup.php"),
    ("a/%252e%252e/b", "b"),
    ("%2525252e/ b /%62", "b/b"),
    ("../../x/./y", "x/y"),
    ("%C3%A9%c3%a9", "éé"),
    ("50%/%zz/%4", "50%/%zz/%4"),
    ("a%00b%FF", "a%00b%ff"),
    ("É", None), ("a/..", None), ("%41%", None),
])
def test_disguised_paths(spark, path, entry):
    entries = [(1, entry or "é"), (2, entry or "a"), (3, ".."), (4, "other")]
    visit = spark.createDataFrame([(7, "h", path.split("/"))], "hit_id long, host string, segs array<string>")
    found = anomalies.disguised_visits(visit, spark.createDataFrame(entries, "entry_id long, path string")).collect()
    same = entry == path  # an exact match is no disguise
    assert [r.entry_ids for r in found] == ([[1, 2]] if entry and not same else [])


def test_bypasses_are_not_blocked_already(spark, medium):
    from webtide.plans import sites

    job = traffic.blocklist_bypass(spark, medium)
    assert "Python" not in job._jdf.queryExecution().executedPlan().toString()
    found = {r.hit_id for r in job.collect()}
    assert found and not found & {r.hit_id for r in sites.blocklist_screen(spark, medium).select("hit_id").collect()}


def test_order_within_a_topic_partition(spark):
    draw = random.Random(9)
    offsets = sorted(draw.sample(range(1000), 300))
    times = {o: START + timedelta(seconds=o - (draw.randrange(200) if draw.random() < 0.1 else 0)) for o in offsets}
    late = sum(any(times[p] > times[o] for p in offsets if p < o) for o in offsets)
    rows = [("t", 0, o, times[o], None if o % 9 == 0 else b"x") for o in offsets] + [("t", 0, offsets[5], times[offsets[5]], None if offsets[5] % 9 == 0 else b"x")]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    for chunk in (7, 100_000):
        r = topic_health(table, F.lit(None).cast("boolean"), chunk).first()
        empty = sum(o % 9 == 0 for o in offsets)
        assert tuple(r) == ("t", 0, 300, 1, offsets[0], offsets[-1], offsets[-1] - offsets[0] + 1 - 300, empty, late, None)


def test_undecodable_records_are_those_of_the_decoders(spark, data_dir):
    for tables in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, tables)
        health = {(r.topic, r.partition): r for r in messages.topic_health_report(spark, folder).collect()}
        for topic, job in (("beacons-json", messages.json_payload_decode), ("members-avro", messages.avro_consume)):
            values = messages.topic_batch_scan(spark, folder, topic).select("partition", "offset", "value_text")
            bad = job(spark, folder).join(values, ["partition", "offset"]).where("value_text is not null and not ok").groupBy("partition").count()
            assert {r.partition: r["count"] for r in bad.collect()} == {p: r.n_undecodable for (t, p), r in health.items() if t == topic and r.n_undecodable}
        assert all(r.n_records + r.n_missing == r.last_offset - r.first_offset + 1 for r in health.values())


def test_sites_are_compared_by_numbers_of_their_common_paths(spark):
    nodes = spark.createDataFrame([(f"site-{i}", [f"dir-{j}"]) for i in range(6) for j in range(i + 1)], "host string, path array<string>")
    found = similar.similar_sites(nodes, 2, 2)
    assert {r.other_host for r in found.where("host = 'site-5' and rank = 1").collect()} == {"site-4"}
    plan = found._jdf.queryExecution().toString()
    assert set(re.findall(r"collect_list\((\w+)", plan)) == {"code"}
