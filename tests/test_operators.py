"""Operators on small hand-built rows, including odd values."""

from __future__ import annotations

import json

from webtide.functions.urls import clean_host, split_path, strip_port, url_path
from webtide.operators import blocklist as bl
from webtide.operators import pairs, profiles, timings, trees, visits
from webtide.plans import orders


def test_strip_port(spark):
    cases = {"shop.test:443": "shop.test", "10.1.2.3:9000": "10.1.2.3", "plain": "plain", "[fe80::2]:80": "[fe80::2]", "[fe80::2": "[fe80::2", None: None}
    hosts = spark.createDataFrame([(h,) for h in cases], "h string")
    once = {r.h: r.s for r in hosts.select("h", strip_port("h").alias("s")).collect()}
    assert once == cases
    twice = {r.h: r.s for r in hosts.select("h", strip_port(strip_port("h")).alias("s")).collect()}
    assert twice == cases


def test_clean_host(spark):
    rows = [(" Portal.Example:8080. ",), ("A.B.",), ("\t:80",), ("ÄB.example",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "h string").select(clean_host("h")).collect()]
    assert got == ["portal.example", "a.b", None, "Äb.example", None]


def test_split_path(spark):
    cases = {
        "h/a/i.html?t=1": ["h", "a", "i.html"],
        "/a//b/": ["a", "b"],
        "/a/?x=1": ["a", ""],
        "/a?u=/b/c": ["a", "b", "c"],
        "http://h/a#f": ["http:", "h", "a#f"],
        "/": [],
        "": [],
    }
    df = spark.createDataFrame([(k,) for k in cases], "u string")
    got = {r.u: r.s for r in df.select("u", split_path("u").alias("s")).collect()}
    assert got == cases
    full = spark.createDataFrame([("HTTPS://Host:8/a/B?x#frag",), ("http://h",), ("/a#b/c",)], "u string")
    assert [r[0] for r in full.select(split_path(url_path("u"))).collect()] == [["a", "B"], [], ["a"]]


def _visits(spark, rows):
    return spark.createDataFrame(rows, "hit_id long, host string, seq long, segs array<string>")


def test_dedupe_and_counts(spark):
    # Every third visit of a host repeats a path, and every fifth asks for the root.
    rows = [(100 * h + i, f"host{h}", i, [] if i % 5 == 4 else ["page", str(i % 3)]) for h in range(2) for i in range(10 + h)]
    rows.append((900, "quiet", 0, []))
    v = _visits(spark, rows)
    last, per = {}, {}
    for _, host, seq, segs in rows:
        n, paths = per.setdefault(host, (0, set()))
        per[host] = (n + 1, paths | ({tuple(segs)} if segs else set()))
        if segs:
            last[host, tuple(segs)] = seq
    once = visits.dedupe_paths(v)
    assert {(r.host, tuple(r.segs)): r.last_seq for r in once.collect()} == last
    again = visits.dedupe_paths(once.withColumnRenamed("last_seq", "seq"))
    assert {(r.host, tuple(r.segs)): r.last_seq for r in again.collect()} == last
    assert {r.host: (r.n_visits, r.n_distinct_paths) for r in visits.paths_per_host(v).collect()} == {h: (n, len(s)) for h, (n, s) in per.items()}


def test_tree_operators(spark):
    paths = [["docs"], ["docs", "api", "v2"], ["docs", "api", "v2"], ["docs", "faq"], ["img", "logo"]]
    v = _visits(spark, [(i, "site", i, p) for i, p in enumerate(paths)])
    counts = {r.prefix: r.n for r in visits.prefix_counts(visits.path_prefixes(v)).collect()}
    assert counts == {"docs": 4, "docs/api": 2, "docs/api/v2": 2, "docs/faq": 1, "img": 1, "img/logo": 1}
    nodes = trees.tree_nodes(v)
    assert nodes.where("is_terminal").count() == 4
    fan = {r.node: r.n_children for r in trees.directory_fanout(nodes).collect()}
    assert fan == {"site": 2, "site/docs": 2, "site/docs/api": 1, "site/img": 1}
    assert {r.leaf for r in trees.leaf_paths(nodes).collect()} == {"site/docs/api/v2", "site/docs/faq", "site/img/logo"}
    tree = {"docs": {"api": {"v2": {}}, "faq": {}}, "img": {"logo": {}}}
    hosts = v.select("host").distinct()
    assert json.loads(trees.subtree_json(nodes, hosts).first().tree) == tree
    assert json.loads(trees.nested_tree(nodes, hosts).first().tree) == {"site": tree}
    probes = spark.createDataFrame([(["docs"],), (["img", "logo"],), (["none"],)], "segs array<string>")
    found = {tuple(r.probe): r.children for r in trees.node_lookup(nodes, probes).collect()}
    assert found[("docs",)] == ["api", "faq"] and ("none",) not in found


def test_line_separators_in_segments(spark):
    names = ["a\u2028b", "\u2029", "c\u0085"]
    v = _visits(spark, [(i, "h", i, [name, "x"]) for i, name in enumerate(names)])
    tree = trees.nested_tree(trees.tree_nodes(v), v.select("host").distinct()).first().tree
    assert json.loads(tree) == {"h": {name: {"x": {}} for name in names}}


def test_empty_segment_and_escapes(spark):
    v = _visits(spark, [(1, "h", 0, ["a", ""]), (2, "q", 0, ['x"y', "\\z", "é"])])
    nodes = trees.tree_nodes(v)
    fan = {r.node: r.n_children for r in trees.directory_fanout(nodes).collect()}
    assert fan["h"] == 1 and fan["h/a"] == 1
    docs = {r.host: json.loads(r.tree) for r in trees.nested_tree(nodes, v.select("host").distinct()).collect()}
    assert docs == {"h": {"h": {"a": {"": {}}}}, "q": {"q": {'x"y': {"\\z": {"é": {}}}}}}
    empty = _visits(spark, [(3, "e", 0, [])])
    out = trees.nested_tree(trees.tree_nodes(empty), empty.select("host").distinct()).first()
    assert out.tree == '{"e":{}}'


def test_blocklist_probes(spark):
    listed = {7: "/admin/setup/", 8: "backup.zip", 9: "admin/setup", 10: "//"}
    entries = spark.createDataFrame(list(listed.items()), "entry_id long, path string")
    asked = {("admin", "setup"): [7, 9], ("backup.zip",): [8], ("admin",): None, ("admin", "setup", "run"): None, (): None}
    v = _visits(spark, [(i, "h", i, list(p)) for i, p in enumerate(asked)])
    assert {tuple(r.segs): r.blocked for r in bl.match_paths(v, entries).collect()} == {p: bool(ids) for p, ids in asked.items()}
    flagged = {tuple(r.segs): r.entry_ids for r in bl.flag_visits(v, entries).collect()}
    assert all(flagged[p] == ids for p, ids in asked.items() if ids)


def test_profile_rounding(spark):
    rows = [("u", "GET", 200), ("u", "GET", None), ("u", "POST", 200)] + [("v", "GET", 1)] * 31 + [("v", "PUT", 1)]
    obs = spark.createDataFrame(rows, "e string, method string, status int")
    freq = profiles.value_frequency(profiles.value_counts(obs, "e", ["method", "status"]))
    got = {(r.entity, r.attr, r.value): (r.n, r.freq) for r in freq.collect()}
    assert got[("u", "method", "GET")] == (2, 0.6667)
    assert got[("u", "method", "POST")] == (1, 0.3333)
    assert got[("u", "status", None)] == (1, 0.3333)
    assert got[("v", "method", "PUT")] == (1, 0.0313)
    assert got[("v", "method", "GET")] == (31, 0.9688)


def test_complement_pairs(spark):
    cases = {1: [3, 3], 2: [3, 3, 3], 3: [3, 2, 4], 4: [3]}
    rows = [(g, i, a) for g, amts in cases.items() for i, a in enumerate(amts)]
    df = spark.createDataFrame(rows, "g long, i long, amount long")
    got = {r.g: [r.i, r.j] for r in pairs.complement_pairs(df, "g", 6).collect()}
    assert got == {1: [0, 1], 2: [0, 2], 3: [1, 2]}


def test_complement_pairs_take_more_tasks_for_a_larger_table(spark, tmp_path, monkeypatch):
    lines = [(order, line, float(10 * line)) for order in range(100) for line in range(1, 5)]
    spark.createDataFrame(lines, "l_orderkey long, l_linenumber int, l_quantity double").write.parquet(f"{tmp_path}/lineitem.parquet")
    monkeypatch.setattr(orders, "TASK_ROWS", 20)
    found = orders.complement_pair(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() == 20
    assert sorted(map(tuple, found.collect())) == [(order, 0, 3) for order in range(100)]


def test_timing_lines(spark):
    # Made-up log lines in the timing format, with odd spacing and broken shapes.
    lines = [
        "rule_name: demo_rule number: 10000 used_time: 1.25",
        "  rule_name:\tr2  number: 10000 used_time: 3\r",
        "RULE_NAME: r3 number: 10000 used_time: 1.0",
        "rule_name: r4 number: 10000 used_time: n/a",
        "rule_name: r5 number: 10000",
        "# comment",
        "",
        "rule_name: r6 number: 10000 used_time: 1.5 extra",
    ]
    log = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = [tuple(r)[1:] for r in timings.parse_timing_lines(log).orderBy("line_id").collect()]
    assert got == [("demo_rule", 10000, 1.25), ("r2", 10000, 3.0)]


def test_timing_summary_nearest_rank(spark):
    rows = [(i, "r", 10000, float(t)) for i, t in enumerate([5, 1, 4, 2, 3])] + [(9, "r", 5, 100.0)]
    parsed = spark.createDataFrame(rows, "line_id long, rule_name string, number long, used_time double")
    r = timings.timing_summary(parsed).first()
    assert (r.runs, r.min_time, r.median_time, r.p95_time, r.max_time, r.mean_time) == (5, 1.0, 3.0, 5.0, 5.0, 3.0)


def test_union_keeps_duplicates(spark):
    hits = spark.createDataFrame([("a:1",), ("a:1",), (None,)], "host string")
    got = sorted((r.host or "") for r in visits.host_with_stripped(hits).collect())
    assert got == sorted(["a:1", "a:1", "", "a", "a", ""])


def test_rank_equals_window(spark):
    """The range-partitioned rank equals a plain window rank, hot group included."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from webtide.operators.ranking import rank_within_group

    rows = [("hot", i % 97, i) for i in range(3000)] + [(f"g{i % 7}", i % 5, 10_000 + i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t long, id long")
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")) - 1)
    expect = sorted(tuple(r) for r in want.collect())
    got = rank_within_group(df, "g", ["t", "id"]).select("g", "t", "id", "seq")
    assert sorted(tuple(r) for r in got.collect()) == expect


def test_profile_tells_null_from_the_text_for_null(spark):
    from webtide.operators.profiles import profile_maps, value_counts, value_frequency

    df = spark.createDataFrame([("e", None), ("e", "<null>"), ("e", r"\<null>"), ("e", "x")], "entity string, a string")
    row = profile_maps(value_frequency(value_counts(df, "entity", ["a"]))).first()
    assert row.profile["a"] == {"<null>": 0.25, r"\<null>": 0.25, r"\\<null>": 0.25, "x": 0.25}


def test_broadcast_only_below_the_row_limit(spark):
    from webtide.session import broadcast_if_small

    side = spark.createDataFrame([(i,) for i in range(5)], "k long")
    hinted = broadcast_if_small(side, limit=10)._jdf.queryExecution().logical().toString()
    plain = broadcast_if_small(side, limit=3)._jdf.queryExecution().logical().toString()
    assert "broadcast" in hinted.lower()
    assert "broadcast" not in plain.lower()


def test_only_a_final_dot_is_dropped_from_a_host(spark):
    hosts = {"a.\n:80": "a.\n", "a.:80": "a", "a..": "a.", ".": None}
    rows = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", clean_host("host").alias("clean")).collect()
    assert {r.host: r.clean for r in rows} == hosts
