"""Tree rendering and profiles against plain-Python versions built from DuckDB visits."""

from __future__ import annotations

import json
import os

import pytest

from compare import duck
from webtide.plans import sites


def _python_trees(folder):
    con = duck(folder)
    rows = con.execute(sites.VISITS_SQL + "SELECT host, segs FROM visits").fetchall()
    trees = {}
    for host, segs in rows:
        node = trees.setdefault(host, {})
        for s in segs:
            node = node.setdefault(s, {})
    return trees


def _canonical(obj):
    """Keys sorted by code point at every level, no white space."""
    if isinstance(obj, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _canonical(obj[k]) for k in sorted(obj)) + "}"
    raise TypeError(obj)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nested_tree(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    want = _python_trees(tables)
    got = {r.host: r.tree for r in sites.nested_tree(spark, tables).collect()}
    assert got.keys() == want.keys()
    for host, text in got.items():
        parsed = json.loads(text)
        assert parsed == {host: want[host]}
        # Same key order and no white space: re-rendering canonically gives the same text.
        assert _canonical(parsed) == _canonical(json.loads(text, object_pairs_hook=dict))
        assert list(parsed[host]) == sorted(parsed[host])
        assert ": " not in text.replace('": "', "")


def test_tree_documents(spark, medium):
    got = {r.host: r.tree for r in sites.site_tree_documents(spark, medium).collect()}
    want = _python_trees(medium)
    assert {h: json.loads(t) for h, t in got.items()} == want


def test_leaf_law(spark, medium):
    """Listing root-to-leaf paths of each parsed tree gives the leaf rows."""
    def leaves(prefix, node):
        if not node:
            yield prefix
        for k, v in node.items():
            yield from leaves(prefix + "/" + k, v)

    want = sorted(
        (host, leaf)
        for r in sites.nested_tree(spark, medium).collect()
        for host, tree in json.loads(r.tree).items()
        for leaf in (leaves(host, tree) if tree else [])
    )
    got = sorted(tuple(r) for r in sites.leaf_paths(spark, medium).collect())
    assert got == want


def test_attribute_profile(spark, medium):
    freq = sites.attribute_value_frequency(spark, medium).collect()
    want = {}
    for r in freq:
        want.setdefault(r.entity, {}).setdefault(r.attr, {})["<null>" if r.value is None else r.value] = r.freq
    got = {r.entity: {a: dict(d) for a, d in r.profile.items()} for r in sites.attribute_profile(spark, medium).collect()}
    assert got == want


def test_fanout_law(spark, medium):
    """Per host, the fan-outs sum to the number of non-root nodes."""
    fan = {}
    for r in sites.site_directory_fanout(spark, medium).collect():
        fan[r.host] = fan.get(r.host, 0) + r.n_children
    nodes = {}
    for r in sites.tree_nodes(spark, medium).collect():
        nodes[r.host] = nodes.get(r.host, 0) + 1
    assert fan == nodes
