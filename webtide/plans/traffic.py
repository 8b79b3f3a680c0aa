"""Jobs that look for patterns in the traffic of many sites and visitors.

Each takes ``(spark, tables)``, the folder of the ``hits`` and ``blocklist`` tables,
and returns a DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtide.operators import anomalies, blocklist, changes, patterns, sessions, similar
from webtide.operators.profiles import value_counts
from webtide.operators.trees import tree_nodes
from webtide.operators.visits import visits
from webtide.plans.sites import PROFILE_ATTRS, VISITS_SQL
from webtide.session import fresh_dir
from webtide.sources.tables import HITS_SCHEMA, read_table

CUT = datetime(2026, 3, 9, tzinfo=timezone.utc)  # default end of the earlier period
RARE = 0.01
SESSION_GAP = 1800
CRAWLERS = 10
SIMILAR = 5
MIN_SUPPORT, MIN_SHARE = 5, 0.8
MAX_ENTRIES = 50


def _visits(spark: SparkSession, tables: str, *extra: str) -> DataFrame:
    return visits(read_table(spark, tables, "hits", HITS_SCHEMA), extra=list(extra))


def _from(cut: datetime) -> Column:
    return F.unix_micros("ts") >= int(cut.timestamp() * 1_000_000)


def visitor_sessions(spark: SparkSession, tables: str, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Each visitor's requests as sessions, cut where a visitor pauses for over ``gap_seconds``."""
    return sessions.visitor_sessions(_visits(spark, tables, "ts", "client_id"), gap_seconds)


def crawler_share_by_site(spark: SparkSession, tables: str, k: int = CRAWLERS) -> DataFrame:
    """Share of each site's visits made by the ``k`` busiest clients."""
    return sessions.crawler_share(_visits(spark, tables, "client_id"), k)


def unusual_requests(spark: SparkSession, tables: str, cut: datetime = CUT, limit: float = RARE, out: str | None = None) -> DataFrame:
    """Requests from ``cut`` on whose method, status or agent was rare or unknown at their site before.

    The profile of the earlier traffic is written below ``out`` and read from there.
    """
    v = _visits(spark, tables, "ts", *PROFILE_ATTRS)
    out = out or fresh_dir(spark, "unusual-requests")
    value_counts(v.where(~_from(cut)), "host", PROFILE_ATTRS).write.mode("overwrite").parquet(f"{out}/profile")
    return anomalies.unusual_values(v.where(_from(cut)), spark.read.parquet(f"{out}/profile"), PROFILE_ATTRS, limit)


def blocklist_bypass(spark: SparkSession, tables: str) -> DataFrame:
    """Visits that reach a blocked path by escapes, dot segments or letter case."""
    return anomalies.disguised_visits(_visits(spark, tables), read_table(spark, tables, "blocklist"))


def site_tree_changes(spark: SparkSession, tables: str, cut: datetime = CUT) -> DataFrame:
    """Topmost branches of each site's path tree that appeared or vanished with ``cut``."""
    return changes.tree_changes(_visits(spark, tables, "ts"), _from(cut))


def similar_sites(spark: SparkSession, tables: str, k: int = SIMILAR) -> DataFrame:
    """For each site, the ``k`` sites whose path trees are most alike."""
    return similar.similar_sites(tree_nodes(_visits(spark, tables)).select("host", "path"), k)


def site_url_patterns(spark: SparkSession, tables: str, limit: int = MAX_ENTRIES) -> DataFrame:
    """Each site's URL patterns, with ``*`` where a directory has more than ``limit`` entries."""
    return patterns.url_patterns(_visits(spark, tables), limit)


def blocklist_candidates(spark: SparkSession, tables: str, min_support: int = MIN_SUPPORT, min_share: float = MIN_SHARE) -> DataFrame:
    """Paths to block next: asked for on many sites, and almost only by clients that also ask for blocked ones."""
    return blocklist.candidates(_visits(spark, tables, "client_id"), read_table(spark, tables, "blocklist"), min_support, min_share)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).

_CUT_SQL = f"TIMESTAMP '{CUT:%Y-%m-%d %H:%M:%S}'"

VISITOR_SESSIONS_SQL = VISITS_SQL + f"""
, marked AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > {SESSION_GAP} * 1000000, true) AS begins
  FROM visits WINDOW w AS (PARTITION BY client_id ORDER BY ts, hit_id)
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY client_id ORDER BY ts, hit_id) AS number FROM marked)
SELECT client_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_visits, count(DISTINCT host) AS n_hosts,
       first(host ORDER BY ts, hit_id) AS entry_host, first(segs ORDER BY ts, hit_id) AS entry_segs,
       last(host ORDER BY ts, hit_id) AS exit_host, last(segs ORDER BY ts, hit_id) AS exit_segs
FROM numbered GROUP BY client_id, number
"""

CRAWLER_SHARE_SQL = VISITS_SQL + f"""
, heavy AS (SELECT client_id FROM visits GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT {CRAWLERS})
SELECT host, count(*) AS n_visits, count(h.client_id) AS n_heavy, count(DISTINCT h.client_id) AS n_heavy_clients,
       count(h.client_id) / count(*) AS share
FROM visits v LEFT JOIN heavy h ON v.client_id = h.client_id GROUP BY host
"""

UNUSUAL_REQUESTS_SQL = VISITS_SQL + f"""
, obs AS (
  SELECT hit_id, host, ts, 'method' AS attr, method AS value FROM visits
  UNION ALL SELECT hit_id, host, ts, 'status', status::VARCHAR FROM visits
  UNION ALL SELECT hit_id, host, ts, 'agent', agent FROM visits
),
totals AS (SELECT host, count(*) AS total FROM visits WHERE ts < {_CUT_SQL} GROUP BY host),
known AS (SELECT host, attr, value, count(*) AS n FROM obs WHERE ts < {_CUT_SQL} GROUP BY ALL)
SELECT hit_id, o.host, o.attr, o.value, coalesce(n, 0) AS n, total
FROM obs o JOIN totals t ON o.host = t.host
LEFT JOIN known k ON o.host = k.host AND o.attr = k.attr AND o.value IS NOT DISTINCT FROM k.value
WHERE ts >= {_CUT_SQL} AND coalesce(n, 0) / total < {RARE}
"""

SITE_TREE_CHANGES_SQL = VISITS_SQL + f"""
, counted AS (
  SELECT host, segs[1:k] AS path, count(*) FILTER (WHERE ts >= {_CUT_SQL}) AS n_new, count(*) FILTER (WHERE ts < {_CUT_SQL}) AS n_old
  FROM (SELECT host, ts, segs, unnest(range(1, len(segs) + 1)) AS k FROM visits) GROUP BY host, segs[1:k]
)
SELECT c.host, c.path, CASE WHEN c.n_old = 0 THEN 'added' ELSE 'removed' END AS change,
       (SELECT count(*) FROM counted d WHERE d.host = c.host AND d.path[1:len(c.path)] = c.path) AS n_nodes, c.n_new + c.n_old AS n_visits
FROM counted c LEFT JOIN counted p ON p.host = c.host AND p.path = c.path[1:len(c.path) - 1]
WHERE (c.n_new = 0 OR c.n_old = 0) AND (len(c.path) = 1 OR (p.n_new > 0 AND p.n_old > 0))
"""

SIMILAR_SITES_SQL = VISITS_SQL + f"""
, sizes AS (SELECT host, count(*) AS size FROM nodes GROUP BY host),
pairs AS (SELECT a.host, b.host AS other_host, count(*) AS n_common FROM nodes a JOIN nodes b ON a.path = b.path AND a.host <> b.host GROUP BY ALL),
scored AS (
  SELECT p.*, n_common / (a.size + b.size - n_common) AS similarity
  FROM pairs p JOIN sizes a ON p.host = a.host JOIN sizes b ON p.other_host = b.host
)
SELECT host, (row_number() OVER w)::INT AS rank, other_host, n_common, similarity FROM scored
WINDOW w AS (PARTITION BY host ORDER BY similarity DESC, other_host) QUALIFY rank <= {SIMILAR}
"""

SITE_URL_PATTERNS_SQL = VISITS_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + f"""
, condensed AS (
  SELECT host, segs, count(*) AS n, 0 AS depth FROM visits GROUP BY host, segs
  UNION ALL
  SELECT host, CASE WHEN count(DISTINCT segs[depth + 1]) OVER (PARTITION BY host, segs[1:depth]) > {MAX_ENTRIES}
                    THEN segs[1:depth] || ['*'] || segs[depth + 2:] ELSE segs END, n, depth + 1
  FROM condensed WHERE len(segs) > depth
)
SELECT host, segs AS pattern, count(*) AS n_paths, sum(n)::BIGINT AS n_visits FROM condensed WHERE len(segs) = depth GROUP BY host, segs
"""

BLOCKLIST_CANDIDATES_SQL = VISITS_SQL + f"""
, probers AS (SELECT DISTINCT client_id FROM visits WHERE segs IN (SELECT segs FROM blocked))
SELECT segs, count(DISTINCT v.client_id) AS n_clients, count(DISTINCT p.client_id) AS n_probers,
       count(DISTINCT host) FILTER (WHERE p.client_id IS NOT NULL) AS n_hosts
FROM visits v LEFT JOIN probers p ON v.client_id = p.client_id
WHERE len(segs) > 0 AND segs NOT IN (SELECT segs FROM blocked)
GROUP BY segs HAVING n_probers >= {MIN_SUPPORT} AND n_hosts >= {MIN_SUPPORT} AND n_probers / n_clients >= {MIN_SHARE}
"""
