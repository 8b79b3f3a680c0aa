"""Physical plans of the relational jobs: no Python evaluation, no single-partition shuffle."""

from __future__ import annotations

import pytest

from webtide.plans import logs, messages, orders, sites

RELATIONAL = [
    sites.strip_port_values, sites.split_path_values, sites.dedupe_paths, sites.paths_per_host,
    sites.path_prefixes, sites.prefix_counts, sites.top_paths_per_host, sites.explode_count_map,
    sites.tree_nodes, sites.leaf_paths, sites.site_directory_fanout, sites.nested_tree,
    sites.tree_node_lookup, sites.blocklist_match, sites.blocked_hits_by_host, sites.union_all,
    sites.attribute_value_counts, sites.attribute_value_frequency, sites.attribute_profile,
    messages.tokenize, messages.json_payload_decode, messages.topic_batch_scan,
    logs.timing_log_parse, logs.rule_timing_summary, orders.complement_pair,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_plan_stays_in_the_jvm_and_partitioned(spark, medium, job):
    plan = _plan(job(spark, medium))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SinglePartition" not in plan, plan


def test_scans_read_only_needed_columns(spark, medium):
    plan = _plan(sites.site_directory_fanout(spark, medium))
    assert "ReadSchema: struct<hit_id:bigint,host:string,url:string>" in plan
