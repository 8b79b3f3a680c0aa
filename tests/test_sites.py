"""Site jobs against DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from webtide.plans import sites

ORACLE_JOBS = [
    ("hit_visits", sites.hit_visits, sites.HIT_VISITS_SQL),
    ("strip_port", sites.strip_port_values, sites.STRIP_PORT_SQL),
    ("split_path", sites.split_path_values, sites.SPLIT_PATH_SQL),
    ("dedupe_paths", sites.dedupe_paths, sites.DEDUPE_PATHS_SQL),
    ("paths_per_host", sites.paths_per_host, sites.PATHS_PER_HOST_SQL),
    ("path_prefixes", sites.path_prefixes, sites.PATH_PREFIXES_SQL),
    ("prefix_counts", sites.prefix_counts, sites.PREFIX_COUNTS_SQL),
    ("top_paths_per_host", sites.top_paths_per_host, sites.TOP_PATHS_PER_HOST_SQL),
    ("explode_count_map", sites.explode_count_map, sites.EXPLODE_COUNT_MAP_SQL),
    ("tree_nodes", sites.tree_nodes, sites.TREE_NODES_SQL),
    ("leaf_paths", sites.leaf_paths, sites.LEAF_PATHS_SQL),
    ("site_directory_fanout", sites.site_directory_fanout, sites.SITE_DIRECTORY_FANOUT_SQL),
    ("tree_node_lookup", sites.tree_node_lookup, sites.TREE_NODE_LOOKUP_SQL),
    ("blocklist_match", sites.blocklist_match, sites.BLOCKLIST_MATCH_SQL),
    ("blocklist_screen", sites.blocklist_screen, sites.BLOCKLIST_SCREEN_SQL),
    ("blocked_hits_by_host", sites.blocked_hits_by_host, sites.BLOCKED_HITS_BY_HOST_SQL),
    ("union_all", sites.union_all, sites.UNION_ALL_SQL),
    ("preview_limit", sites.preview_limit, sites.PREVIEW_LIMIT_SQL),
    ("attribute_value_counts", sites.attribute_value_counts, sites.ATTRIBUTE_VALUE_COUNTS_SQL),
    ("attribute_value_frequency", sites.attribute_value_frequency, sites.ATTRIBUTE_VALUE_FREQUENCY_SQL),
    ("attribute_distribution", sites.attribute_distribution, sites.ATTRIBUTE_DISTRIBUTION_SQL),
    ("site_hourly_traffic", sites.site_hourly_traffic, sites.SITE_HOURLY_TRAFFIC_SQL),
    ("attribute_profile", sites.attribute_profile, sites.ATTRIBUTE_PROFILE_SQL),
]


@pytest.fixture(scope="module")
def con(medium):
    return duck(medium)


@pytest.mark.parametrize("name,job,sql", ORACLE_JOBS, ids=[j[0] for j in ORACLE_JOBS])
def test_job_matches_sql(spark, medium, con, name, job, sql):
    assert_same(job(spark, medium), con, sql)


def test_odd_tables(spark, data_dir):
    """The small table copy with nulls and repeated keys runs through every job."""
    import os

    odd = os.path.join(data_dir, "odd")
    con = duck(odd)
    for name, job, sql in ORACLE_JOBS:
        assert_same(job(spark, odd), con, sql)
