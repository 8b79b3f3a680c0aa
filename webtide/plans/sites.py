"""Site jobs over the ``hits`` and ``blocklist`` tables of a folder.

Each public function takes ``(spark, tables)`` - a session and the folder
holding the Parquet tables - and returns a lazy DataFrame.  Jobs that write
(blocklist screening, tree documents) write below the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtide.functions.urls import split_path, strip_port
from webtide.operators import blocklist as bl
from webtide.operators import profiles as pr
from webtide.operators import trees as tr
from webtide.operators import visits as vi
from webtide.session import fresh_dir
from webtide.sources.files import read_json_lines, write_json_lines
from webtide.sources.tables import HITS_SCHEMA, read_table

# Entity and attribute whose distribution ``attribute_distribution`` shows by default.
DEFAULT_ENTITY = "portal.brightwater.example"
DEFAULT_ATTR = "status"
PROFILE_ATTRS = ["method", "status", "agent"]
TOP_K = 10
PREVIEW_ROWS = 20


def _hits(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "hits", HITS_SCHEMA)


def _visits(spark, tables, with_seq=False, extra=None):
    return vi.visits(_hits(spark, tables), with_seq=with_seq, extra=extra)


def _nodes(spark, tables):
    return tr.tree_nodes(_visits(spark, tables))


def hit_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Visits with arrival sequence, written as a table and read back."""
    out = fresh_dir(spark, "visits")
    _visits(spark, tables, with_seq=True).write.parquet(out)
    return spark.read.parquet(out)


def strip_port_values(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct raw host with its port-stripped form."""
    hosts = _hits(spark, tables).select("host").distinct()
    return hosts.select("host", strip_port("host").alias("stripped"))


def split_path_values(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct raw request target with its segments."""
    urls = _hits(spark, tables).select("url").distinct()
    return urls.select("url", split_path("url").alias("segs"))


def dedupe_paths(spark, tables):
    return vi.dedupe_paths(_visits(spark, tables, with_seq=True))


def paths_per_host(spark, tables):
    return vi.paths_per_host(_visits(spark, tables))


def path_prefixes(spark, tables):
    return vi.path_prefixes(_visits(spark, tables))


def prefix_counts(spark, tables):
    return vi.prefix_counts(vi.path_prefixes(_visits(spark, tables)))


def top_paths_per_host(spark, tables, k: int = TOP_K):
    return vi.top_prefixes(prefix_counts(spark, tables), k)


def explode_count_map(spark, tables):
    return vi.explode_count_map(vi.count_maps(prefix_counts(spark, tables)))


def tree_nodes(spark, tables):
    return _nodes(spark, tables)


def leaf_paths(spark, tables):
    return tr.leaf_paths(_nodes(spark, tables))


def site_directory_fanout(spark, tables):
    """For each directory of each site, the number of distinct entries directly inside it."""
    return tr.directory_fanout(_nodes(spark, tables))


def nested_tree(spark, tables):
    v = _visits(spark, tables)
    return tr.nested_tree(tr.tree_nodes(v), v.select("host").distinct())


def site_tree_documents(spark, tables, out: str | None = None):
    """Write (host, tree) JSON Lines documents, replacing what ``out`` holds, and reload them."""
    v = _visits(spark, tables)
    docs = tr.subtree_json(tr.tree_nodes(v), v.select("host").distinct())
    out = out or fresh_dir(spark, "tree-documents")
    write_json_lines(docs, out, mode="overwrite")
    return read_json_lines(spark, out, "host string, tree string")


def tree_node_lookup(spark, tables):
    probes = bl.blocklist_entries(read_table(spark, tables, "blocklist")).select("segs").distinct()
    return tr.node_lookup(_nodes(spark, tables), probes)


def blocklist_match(spark, tables):
    return bl.match_paths(_visits(spark, tables), read_table(spark, tables, "blocklist"))


def blocklist_screen(spark, tables):
    """Write blocked and allowed visits to separate folders of a new run folder;
    return the blocked ones."""
    flagged = bl.flag_visits(_visits(spark, tables), read_table(spark, tables, "blocklist"))
    blocked, allowed = bl.split_screened(flagged)
    out = fresh_dir(spark, "screen")
    blocked.select("hit_id", "host", "segs", "entry_ids").write.parquet(f"{out}/blocked")
    allowed.select("hit_id", "host", "segs").write.parquet(f"{out}/allowed")
    return spark.read.parquet(f"{out}/blocked")


def blocked_hits_by_host(spark, tables):
    flagged = bl.flag_visits(_visits(spark, tables), read_table(spark, tables, "blocklist"))
    return bl.blocked_by_host(flagged)


def union_all(spark, tables):
    return vi.host_with_stripped(_hits(spark, tables))


def preview_limit(spark, tables, n: int = PREVIEW_ROWS):
    """The n hits with the smallest id (a top-n sort, not a full sort)."""
    return _hits(spark, tables).orderBy("hit_id").limit(n)


LATE_AFTER_SECONDS = 3600  # a hit received more than this long after its event time is late


def site_hourly_traffic(spark, tables):
    """Per site and event-time hour: visits, distinct visitors and late arrivals.

    Hours come from the client event time ``ts``, so late rows count in the hour
    they happened.  Distinct visitors per (site, hour) are combined map-side on
    (site, hour, visitor) first, so a hot site is still spread over many tasks.
    """
    v = _visits(spark, tables, extra=["ts", "received_at", "client_id"])
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > LATE_AFTER_SECONDS * 1_000_000
    return v.groupBy("host", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count_distinct("client_id").alias("n_clients"),
        F.count_if(late).alias("n_late"),
    )


def attribute_value_counts(spark, tables):
    v = _visits(spark, tables, extra=PROFILE_ATTRS)
    return pr.value_counts(v, "host", PROFILE_ATTRS)


def attribute_value_frequency(spark, tables):
    return pr.value_frequency(attribute_value_counts(spark, tables))


def attribute_profile(spark, tables):
    return pr.profile_maps(attribute_value_frequency(spark, tables))


def attribute_distribution(spark, tables, entity: str = DEFAULT_ENTITY, attr: str = DEFAULT_ATTR):
    return pr.distribution(attribute_value_frequency(spark, tables), entity, attr)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

_CLEAN_HOST_SQL = r"""
  regexp_replace(
    CASE WHEN starts_with(h1, '[')
         THEN CASE WHEN strpos(h1, ']') > 0 THEN substr(h1, 1, strpos(h1, ']')) ELSE h1 END
         ELSE split_part(h1, ':', 1) END,
    '\.$', '')
"""

VISITS_SQL = rf"""
WITH d AS (SELECT DISTINCT ON (hit_id) * FROM hits ORDER BY hit_id),
c AS (
  SELECT hit_id, received_at, ts, client_id, method, status, agent,
         translate(regexp_replace(host, '^\s+|\s+$', '', 'g'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS h1,
         split_part(regexp_replace(url, '(?i)^https?://[^/]*', ''), '#', 1) AS p
  FROM d
),
c2 AS (SELECT *, {_CLEAN_HOST_SQL} AS h2 FROM c),
visits AS (
  SELECT hit_id, h2 AS host, received_at, ts, client_id, method, status, agent,
         (row_number() OVER (PARTITION BY h2 ORDER BY received_at, hit_id) - 1)::BIGINT AS seq,
         list_transform(list_filter(string_split(p, '/'), lambda x: x <> ''),
                        lambda x: split_part(x, '?', 1)) AS segs
  FROM c2 WHERE h2 IS NOT NULL AND h2 <> ''
),
prefixes AS (
  SELECT hit_id, host, k::INT AS k, segs, array_to_string(segs[1:k], '/') AS prefix
  FROM (SELECT hit_id, host, segs, unnest(range(1, len(segs) + 1)) AS k FROM visits)
),
nodes AS (
  SELECT host, segs[1:k] AS path, segs[1:k-1] AS parent, segs[k] AS name, k::INT AS depth,
         bool_or(k = len(segs)) AS is_terminal
  FROM prefixes GROUP BY host, segs[1:k], segs[1:k-1], segs[k], k
),
entries AS (
  SELECT entry_id, list_transform(list_filter(string_split(path, '/'), lambda x: x <> ''),
                                  lambda x: split_part(x, '?', 1)) AS segs
  FROM blocklist
),
blocked AS (
  SELECT segs, list_sort(list(entry_id)) AS entry_ids FROM entries WHERE len(segs) > 0 GROUP BY segs
)
"""

HIT_VISITS_SQL = VISITS_SQL + "SELECT hit_id, host, seq, segs FROM visits"

STRIP_PORT_SQL = r"""
SELECT host,
  CASE WHEN starts_with(host, '[')
       THEN CASE WHEN strpos(host, ']') > 0 THEN substr(host, 1, strpos(host, ']')) ELSE host END
       ELSE split_part(host, ':', 1) END AS stripped
FROM (SELECT DISTINCT host FROM hits)
"""

SPLIT_PATH_SQL = r"""
SELECT url, list_transform(list_filter(string_split(url, '/'), lambda x: x <> ''),
                           lambda x: split_part(x, '?', 1)) AS segs
FROM (SELECT DISTINCT url FROM hits)
"""

DEDUPE_PATHS_SQL = VISITS_SQL + """
SELECT host, segs, max(seq) AS last_seq FROM visits WHERE len(segs) > 0 GROUP BY host, segs
"""

PATHS_PER_HOST_SQL = VISITS_SQL + """
SELECT host, count(*) AS n_visits,
       count(DISTINCT CASE WHEN len(segs) > 0 THEN segs END) AS n_distinct_paths
FROM visits GROUP BY host
"""

PATH_PREFIXES_SQL = VISITS_SQL + "SELECT hit_id, host, k, prefix FROM prefixes"

PREFIX_COUNTS_SQL = VISITS_SQL + "SELECT host, prefix, count(*) AS n FROM prefixes GROUP BY host, prefix"

TOP_PATHS_PER_HOST_SQL = VISITS_SQL + f"""
SELECT host, rank::INT AS rank, prefix, n FROM (
  SELECT host, prefix, n, row_number() OVER (PARTITION BY host ORDER BY n DESC, prefix) AS rank
  FROM (SELECT host, prefix, count(*) AS n FROM prefixes GROUP BY host, prefix)
) WHERE rank <= {TOP_K}
"""

TREE_NODES_SQL = VISITS_SQL + "SELECT host, path, parent, name, depth, is_terminal FROM nodes"

LEAF_PATHS_SQL = VISITS_SQL + """
SELECT n.host, n.host || '/' || array_to_string(n.path, '/') AS leaf
FROM nodes n
WHERE NOT EXISTS (SELECT 1 FROM nodes c WHERE c.host = n.host AND c.parent = n.path)
"""

SITE_DIRECTORY_FANOUT_SQL = VISITS_SQL + """
SELECT host,
       CASE WHEN len(parent) = 0 THEN host ELSE host || '/' || array_to_string(parent, '/') END AS node,
       len(parent)::INT AS depth, count(*) AS n_children
FROM nodes GROUP BY host, parent
"""

TREE_NODE_LOOKUP_SQL = VISITS_SQL + """
SELECT n.host, n.path AS probe,
       coalesce((SELECT list_sort(list(c.name)) FROM nodes c
                 WHERE c.host = n.host AND c.parent = n.path), []) AS children,
       n.is_terminal
FROM nodes n JOIN blocked b ON n.path = b.segs
"""

BLOCKLIST_MATCH_SQL = VISITS_SQL + """
SELECT v.segs, b.segs IS NOT NULL AS blocked
FROM (SELECT DISTINCT segs FROM visits) v LEFT JOIN blocked b ON v.segs = b.segs
"""

BLOCKLIST_SCREEN_SQL = VISITS_SQL + """
SELECT v.hit_id, v.host, v.segs, b.entry_ids FROM visits v JOIN blocked b ON v.segs = b.segs
"""

BLOCKED_HITS_BY_HOST_SQL = VISITS_SQL + """
SELECT host, n_blocked, n_paths, n_visits, n_blocked / n_visits AS share FROM (
  SELECT v.host, count(b.segs) AS n_blocked, count(DISTINCT b.segs) AS n_paths, count(*) AS n_visits
  FROM visits v LEFT JOIN blocked b ON v.segs = b.segs GROUP BY v.host
) WHERE n_blocked > 0
"""

BLOCKLIST_ALERT_THRESHOLD = 100

STREAM_BLOCKLIST_ALERTS_SQL = VISITS_SQL + f"""
SELECT host, count(*) AS n_blocked, min(received_at) AS first_blocked_at,
       count(*) >= {BLOCKLIST_ALERT_THRESHOLD} AS alert,
       max(CASE WHEN rn = {BLOCKLIST_ALERT_THRESHOLD} THEN received_at END) AS alert_at
FROM (
  SELECT v.host, v.received_at,
         row_number() OVER (PARTITION BY v.host ORDER BY v.received_at, v.hit_id) AS rn
  FROM visits v JOIN blocked b ON v.segs = b.segs
) GROUP BY host
"""

UNION_ALL_SQL = r"""
SELECT host FROM hits
UNION ALL
SELECT CASE WHEN starts_with(host, '[')
            THEN CASE WHEN strpos(host, ']') > 0 THEN substr(host, 1, strpos(host, ']')) ELSE host END
            ELSE split_part(host, ':', 1) END
FROM hits
"""

PREVIEW_LIMIT_SQL = f"SELECT * FROM hits ORDER BY hit_id LIMIT {PREVIEW_ROWS}"

EXPLODE_COUNT_MAP_SQL = PREFIX_COUNTS_SQL

SITE_HOURLY_TRAFFIC_SQL = VISITS_SQL + f"""
SELECT host, date_trunc('hour', ts) AS hour, count(*) AS n_visits, count(DISTINCT client_id) AS n_clients,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > {LATE_AFTER_SECONDS * 1_000_000}) AS n_late
FROM visits GROUP BY ALL
"""

ATTRIBUTE_VALUE_COUNTS_SQL = VISITS_SQL + """,
obs AS (
  SELECT host AS entity, 'method' AS attr, method AS value FROM visits
  UNION ALL SELECT host, 'status', status::VARCHAR FROM visits
  UNION ALL SELECT host, 'agent', agent FROM visits
),
counts AS (
  SELECT entity, attr, value, count(*) AS n FROM obs GROUP BY entity, attr, value
)
SELECT entity, attr, value, n, (sum(n) OVER (PARTITION BY entity, attr))::BIGINT AS total FROM counts
"""

ATTRIBUTE_VALUE_FREQUENCY_SQL = (
    "SELECT entity, attr, value, n, ((20000 * n + total) // (2 * total)) / 10000.0 AS freq FROM ("
    + ATTRIBUTE_VALUE_COUNTS_SQL
    + ")"
)

ATTRIBUTE_PROFILE_SQL = (
    "SELECT entity, map_from_entries(list(struct_pack(k := attr, v := dist))) AS profile FROM ("
    "SELECT entity, attr, map_from_entries(list(struct_pack(k := coalesce(value, '<null>'), v := freq))) AS dist "
    "FROM (" + ATTRIBUTE_VALUE_FREQUENCY_SQL + ") GROUP BY entity, attr) GROUP BY entity"
)

ATTRIBUTE_DISTRIBUTION_SQL = (
    "SELECT value, n, freq FROM ("
    + ATTRIBUTE_VALUE_FREQUENCY_SQL
    + f") WHERE entity = '{DEFAULT_ENTITY}' AND attr = '{DEFAULT_ATTR}'"
)
