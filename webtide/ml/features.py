"""Pointer-event features: codes, ranks, scaling and model rows.

Fitted statistics (minimum and maximum, mean and deviation) are one small
aggregate per split (two rows at most), joined back; rows never leave the
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtide.operators.ranking import rank_within_group

# Integer codes of pointer buttons and states, as the event recorder numbers them.
BUTTON_CODES = {"NoButton": 1, "Left": 2, "Scroll": 3, "Right": 4}
STATE_CODES = {"Move": 5, "Pressed": 6, "Released": 7, "Down": 8, "Drag": 9, "Up": 10}
FEATURES = ["f1", "f2", "f3", "f4", "f5", "f6"]


def _lookup(codes: dict[str, int], col: str) -> Column:
    table = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(table, F.col(col)).cast("int")


def dictionary_codes() -> list[Column]:
    """The codes of button and state as features f3 and f4."""
    return [_lookup(BUTTON_CODES, "button").alias("f3"), _lookup(STATE_CODES, "state").alias("f4")]


def with_split(events: DataFrame) -> DataFrame:
    """``split`` from the workbook name; rows of other workbooks are left out."""
    split = (
        F.when(F.col("sheet").startswith("train"), F.lit("train"))
        .when(F.col("sheet").startswith("test"), F.lit("test"))
    )
    return events.withColumn("split", split).where(F.col("split").isNotNull())


def dictionary_encode(events: DataFrame) -> DataFrame:
    """Exact, case-sensitive codes; anything else (or null) becomes null."""
    return events.select(
        "event_id",
        _lookup(BUTTON_CODES, "button").alias("button_code"),
        _lookup(STATE_CODES, "state").alias("state_code"),
    )


def _with_record_rank(split: DataFrame) -> DataFrame:
    """Events with ``record_rank``, the number of distinct smaller record times in the same split.

    The distinct (split, time) values are ranked by a range-partitioned count,
    not a single-partition window, then joined back to the events.
    """
    values = split.select("split", "record_ts").where(F.col("record_ts").isNotNull()).distinct()
    ranks = rank_within_group(values, "split", ["record_ts"], out="record_rank")
    return split.join(ranks, ["split", "record_ts"], "left")


def ordinal_encode(events: DataFrame) -> DataFrame:
    """``record_rank`` = number of distinct smaller record times in the same split."""
    return _with_record_rank(with_split(events)).select("event_id", "split", F.col("record_rank").cast("bigint"))


def raw_features(events: DataFrame) -> DataFrame:
    """The six raw features per event: rank, client time, codes, x and y."""
    button, state = dictionary_codes()
    return _with_record_rank(with_split(events)).select(
        "event_id",
        "split",
        F.col("record_rank").cast("double").alias("f1"),
        F.col("client_ts").cast("double").alias("f2"),
        button.cast("double").alias("f3"),
        state.cast("double").alias("f4"),
        F.col("x").cast("double").alias("f5"),
        F.col("y").cast("double").alias("f6"),
        "label",
    )


def min_max_scale(raw: DataFrame) -> DataFrame:
    """(v - min) / (max - min) per split and feature; 0 when max = min; null stays null."""
    stats = raw.groupBy("split").agg(
        *[F.min(f).alias(f"{f}_lo") for f in FEATURES], *[F.max(f).alias(f"{f}_hi") for f in FEATURES]
    )
    joined = raw.join(F.broadcast(stats), "split")
    scaled = [
        F.when(F.col(f"{f}_hi") == F.col(f"{f}_lo"), F.when(F.col(f).isNotNull(), F.lit(0.0)))
        .otherwise((F.col(f) - F.col(f"{f}_lo")) / (F.col(f"{f}_hi") - F.col(f"{f}_lo")))
        .alias(f)
        for f in FEATURES
    ]
    return joined.select("event_id", "split", *scaled, "label")


def standard_scale(raw: DataFrame) -> DataFrame:
    """(v - mean) / population sd per split and feature; 0 when sd = 0."""
    stats = raw.groupBy("split").agg(
        *[F.avg(f).alias(f"{f}_mu") for f in FEATURES], *[F.stddev_pop(f).alias(f"{f}_sd") for f in FEATURES]
    )
    joined = raw.join(F.broadcast(stats), "split")
    scaled = [
        F.when(F.col(f"{f}_sd") == 0, F.when(F.col(f).isNotNull(), F.lit(0.0)))
        .otherwise((F.col(f) - F.col(f"{f}_mu")) / F.col(f"{f}_sd"))
        .alias(f)
        for f in FEATURES
    ]
    return joined.select("event_id", "split", *scaled, "label")


def model_rows(scaled: DataFrame) -> DataFrame:
    """``(event_id, split, features array<double>, label)`` for rows with all six features."""
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    return scaled.where(complete).select("event_id", "split", F.array(*FEATURES).alias("features"), "label")
