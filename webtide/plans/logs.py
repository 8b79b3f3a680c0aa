"""Rule timing log jobs over the ``rule_log`` table of a folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from webtide.operators.timings import parse_timing_lines, timing_regressions, timing_summary
from webtide.session import fresh_dir
from webtide.sources.files import read_csv, write_csv
from webtide.sources.tables import read_table

TIMING_COLUMNS = "line_id bigint, rule_name string, number bigint, used_time double"


def timing_log_parse(spark: SparkSession, tables: str):
    return parse_timing_lines(read_table(spark, tables, "rule_log"))


def csv_export(spark, tables, out: str | None = None):
    """Export parsed timings as CSV with a header, replacing what ``out`` holds, and read back."""
    out = out or fresh_dir(spark, "timings-csv")
    write_csv(timing_log_parse(spark, tables), out, mode="overwrite")
    return read_csv(spark, out, TIMING_COLUMNS)


def rule_timing_summary(spark, tables):
    return timing_summary(timing_log_parse(spark, tables))


def rule_timing_regressions(spark, tables):
    """Log runs in which a rule became clearly slower than in the runs before."""
    return timing_regressions(read_table(spark, tables, "rule_log"))


_PARSE_SQL = r"""
WITH t AS (SELECT line_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS l FROM rule_log),
p AS (
  SELECT line_id,
    regexp_extract(l, '^rule_name:[ \t]+(\S+)[ \t]+number:[ \t]+([0-9]+)[ \t]+used_time:[ \t]+([0-9]+(?:\.[0-9]+)?)$', 1) AS rule_name,
    regexp_extract(l, '^rule_name:[ \t]+(\S+)[ \t]+number:[ \t]+([0-9]+)[ \t]+used_time:[ \t]+([0-9]+(?:\.[0-9]+)?)$', 2) AS num,
    regexp_extract(l, '^rule_name:[ \t]+(\S+)[ \t]+number:[ \t]+([0-9]+)[ \t]+used_time:[ \t]+([0-9]+(?:\.[0-9]+)?)$', 3) AS tm
  FROM t
  WHERE regexp_matches(l, '^rule_name:[ \t]+(\S+)[ \t]+number:[ \t]+([0-9]+)[ \t]+used_time:[ \t]+([0-9]+(?:\.[0-9]+)?)$')
),
parsed AS (SELECT line_id, rule_name, TRY_CAST(num AS BIGINT) AS number, tm::DOUBLE AS used_time FROM p)
"""

TIMING_LOG_PARSE_SQL = _PARSE_SQL + "SELECT * FROM parsed"

CSV_EXPORT_SQL = TIMING_LOG_PARSE_SQL

RULE_TIMING_SUMMARY_SQL = _PARSE_SQL + """
SELECT rule_name, count(*) AS runs, min(used_time) AS min_time,
       list_sort(list(used_time))[(count(*) + 1) // 2] AS median_time,
       list_sort(list(used_time))[(count(*) * 95 + 99) // 100] AS p95_time,
       max(used_time) AS max_time, avg(used_time) AS mean_time
FROM parsed WHERE number = 10000 GROUP BY rule_name
"""

RULE_TIMING_REGRESSIONS_SQL = _PARSE_SQL + """,
begins AS (SELECT file, min(line_id) AS begin FROM rule_log GROUP BY file),
runs AS (
  SELECT rule_name, file, list_sort(list(used_time))[(count(*) + 1) // 2] AS run_time
  FROM parsed JOIN rule_log USING (line_id) WHERE number = 10000 GROUP BY rule_name, file
),
placed AS (
  SELECT rule_name, file, run_time,
         list_sort(list(run_time) OVER (PARTITION BY rule_name ORDER BY begin ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)) AS before
  FROM runs JOIN begins USING (file)
)
SELECT rule_name, file, run_time, before[(len(before) + 1) // 2] AS baseline, run_time / before[(len(before) + 1) // 2] AS ratio
FROM placed WHERE before[(len(before) + 1) // 2] > 0 AND run_time / before[(len(before) + 1) // 2] > 1.3
"""
