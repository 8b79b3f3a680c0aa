"""Detection-rule timing logs: parsing lines and summarising run times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Shape of a timing line after trimming: label and value pairs separated by
# spaces or tabs.  Labels are lower case; the name has no white space, the
# count is decimal digits, the time is digits with an optional fraction.
TIMING_LINE = (
    r"^rule_name:[ \t]+(\S+)[ \t]+number:[ \t]+([0-9]+)[ \t]+used_time:[ \t]+([0-9]+(?:\.[0-9]+)?)$"
)
FULL_RUN = 10000  # records per run in a complete timing run


def parse_timing_lines(log: DataFrame) -> DataFrame:
    """Typed rows ``(line_id, rule_name, number, used_time)``; other lines are dropped."""
    line = F.regexp_replace("line", r"^\s+|\s+$", "")
    return (
        log.select("line_id", line.alias("_l"))
        .where(F.col("_l").rlike(TIMING_LINE))
        .select(
            "line_id",
            F.regexp_extract("_l", TIMING_LINE, 1).alias("rule_name"),
            F.regexp_extract("_l", TIMING_LINE, 2).try_cast("bigint").alias("number"),
            F.regexp_extract("_l", TIMING_LINE, 3).cast("double").alias("used_time"),
        )
    )


def timing_summary(parsed: DataFrame, number: int = FULL_RUN) -> DataFrame:
    """Per rule: runs, min, nearest-rank median and 95th percentile, max and mean.

    Quantiles come from (rule, time, count) rows with a running count per rule,
    so a rule with many runs costs one row per distinct time rather than one
    buffer holding all its runs.
    """
    runs = parsed.where(F.col("number") == number)
    stats = runs.groupBy("rule_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("used_time").alias("min_time"),
        F.max("used_time").alias("max_time"),
        F.avg("used_time").alias("mean_time"),
    )
    values = runs.groupBy("rule_name", "used_time").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy("rule_name").orderBy("used_time").rowsBetween(Window.unboundedPreceding, 0)
    cum = values.withColumn("_cum", F.sum("_c").over(upto)).join(stats.select("rule_name", "runs"), "rule_name")
    # Nearest rank: position ceil(q * runs), in integer arithmetic.
    median_pos = (F.col("runs") + 1) / 2
    p95_pos = (F.col("runs") * 95 + 99) / 100
    quant = cum.groupBy("rule_name").agg(
        F.min(F.when(F.col("_cum") >= F.floor(median_pos), F.col("used_time"))).alias("median_time"),
        F.min(F.when(F.col("_cum") >= F.floor(p95_pos), F.col("used_time"))).alias("p95_time"),
    )
    return stats.join(quant, "rule_name").select(
        "rule_name", "runs", "min_time", "median_time", "p95_time", "max_time", "mean_time"
    )


def timing_regressions(log: DataFrame, window: int = 10, factor: float = 1.3, number: int = FULL_RUN) -> DataFrame:
    """Log runs in which a rule took over ``factor`` times its usual time.

    ``log``: line_id, file, line.  A run is a file, in the order of first lines.  The
    usual time is the median of the rule's median times in up to ``window`` runs before.
    """
    begins = log.groupBy("file").agg(F.min("line_id").alias("begin"))
    parsed = parse_timing_lines(log).where(F.col("number") == number).join(log.select("line_id", "file"), "line_id")
    by_time = Window.partitionBy("rule_name", "file").orderBy("used_time", "line_id")
    runs = (
        parsed.withColumn("place", F.row_number().over(by_time))
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("rule_name", "file")))
        .where(F.col("place") == F.floor((F.col("n") + 1) / 2))
        .select("rule_name", "file", F.col("used_time").alias("run_time"))
        .join(begins, "file")
    )
    before = F.sort_array(F.collect_list("run_time").over(Window.partitionBy("rule_name").orderBy("begin").rowsBetween(-window, -1)))
    usual = F.get(before, F.floor((F.size(before) + 1) / 2).cast("int") - 1)
    judged = runs.withColumn("baseline", usual).where(F.col("baseline") > 0).withColumn("ratio", F.col("run_time") / F.col("baseline"))
    return judged.where(F.col("ratio") > factor).select("rule_name", "file", "run_time", "baseline", "ratio")
