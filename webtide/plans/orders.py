"""Order jobs over the ``lineitem`` table of a folder."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from webtide.operators.pairs import complement_pairs
from webtide.sources.tables import read_table

DEFAULT_TARGET = 50
TASK_ROWS = 1_000_000  # lines that a task sorts, so that its memory doesn't grow with the table


def complement_pair(spark: SparkSession, tables: str, target: int = DEFAULT_TARGET):
    """Per order, the first pair of whole line quantities summing to ``target``.

    Lines are numbered per order by (line number, quantity), a missing line
    number last; an order has a
    handful of lines, so the numbering window is cheap per key.
    """
    items = read_table(spark, tables, "lineitem").select("l_orderkey", "l_linenumber", "l_quantity")
    whole = items.where(F.col("l_quantity").isNotNull() & (F.col("l_quantity") == F.floor("l_quantity")))
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(items.count() / TASK_ROWS))
    w = Window.partitionBy("l_orderkey").orderBy(
        F.col("l_linenumber").asc_nulls_last(), F.col("l_quantity").asc_nulls_last()
    )
    indexed = whole.repartition(tasks, "l_orderkey").select(
        "l_orderkey",
        (F.row_number().over(w) - 1).cast("bigint").alias("i"),
        F.col("l_quantity").cast("bigint").alias("amount"),
    )
    return complement_pairs(indexed, "l_orderkey", target)


COMPLEMENT_PAIR_SQL = f"""
WITH idx AS (
  SELECT l_orderkey, (row_number() OVER (PARTITION BY l_orderkey ORDER BY l_linenumber NULLS LAST, l_quantity NULLS LAST) - 1)::BIGINT AS i,
         l_quantity::BIGINT AS amount
  FROM lineitem WHERE l_quantity IS NOT NULL AND l_quantity = floor(l_quantity)
),
last AS (SELECT l_orderkey, amount, max(i) AS j FROM idx GROUP BY l_orderkey, amount),
cand AS (
  SELECT a.l_orderkey, a.i, b.j FROM idx a JOIN last b
    ON a.l_orderkey = b.l_orderkey AND {DEFAULT_TARGET} - a.amount = b.amount
  WHERE a.i <> b.j
)
SELECT l_orderkey, min(i) AS i, arg_min(j, i) AS j FROM cand GROUP BY l_orderkey
"""
