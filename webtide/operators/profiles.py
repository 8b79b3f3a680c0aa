"""Attribute profiles: how often each value of each attribute occurs per entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Map keys cannot be null, so a null value is filed under this key.  A value with
# that very text gets a backslash in front (and one more if it has some already).
NULL_KEY = "<null>"


def half_up_4(n: Column, total: Column) -> Column:
    """n / total to four decimals with halves rounded up, in exact integer arithmetic."""
    num = F.lit(20000) * n + total
    den = F.lit(2) * total
    whole = (num - F.pmod(num, den)) / den  # exact: num - pmod is a multiple of den
    return whole / F.lit(10000.0)


def value_counts(obs: DataFrame, entity: str, attrs: list[str]) -> DataFrame:
    """Count each (entity, attribute, value); null is a value of its own.

    Attributes are cast to text and unpivoted into (attr, value) pairs; the
    counts are combined map-side, so a hot entity costs one row per map task.
    ``total`` is the number of rows of the entity.
    """
    long = obs.select(entity, *[F.col(a).cast("string").alias(a) for a in attrs]).unpivot(
        entity, attrs, "attr", "value"
    )
    counts = long.groupBy(entity, "attr", "value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(entity, "attr"))
    return counts.withColumn("total", total).withColumnRenamed(entity, "entity")


def value_frequency(counts: DataFrame) -> DataFrame:
    return counts.select(
        "entity", "attr", "value", "n", half_up_4(F.col("n"), F.col("total")).alias("freq")
    )


def profile_maps(freq: DataFrame) -> DataFrame:
    """Per entity: attr -> (value -> freq), nulls filed under ``NULL_KEY``."""
    text = F.regexp_replace("value", rf"\A(\\*{NULL_KEY})\z", r"\\$1")
    per_attr = freq.groupBy("entity", "attr").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.coalesce(text, F.lit(NULL_KEY)), "freq"))
        ).alias("dist")
    )
    return per_attr.groupBy("entity").agg(
        F.map_from_entries(F.collect_list(F.struct("attr", "dist"))).alias("profile")
    )


def distribution(freq: DataFrame, entity: str, attr: str) -> DataFrame:
    return freq.where((F.col("entity") == entity) & (F.col("attr") == attr)).select("value", "n", "freq")
