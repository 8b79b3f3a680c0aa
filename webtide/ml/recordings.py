"""Whole pointer recordings: sessions of events, described by their movement and classified."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 100_000  # row numbers that one task looks at in order
MOVEMENT = ["mean_step", "step_spread", "moving", "mean_pause", "left", "drag", "length"]


def pointer_sessions(events: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row per session of each sheet, with the features ``MOVEMENT``.

    A session starts at a sheet's first row and wherever the client time is smaller
    than in the row before.  Sheets are read in chunks of row numbers.  The last event
    and the latest start are carried from chunk to chunk, so a session may span many
    chunks and no task reads a whole sheet.

    Steps are distances between successive events, pauses the times between them.
    Events without a position count, but make no step.
    """
    place = ["split", "sheet", "chunk"]
    event = F.struct("row_no", "event_id", "client_ts", "x", "y")
    rows = events.withColumn("chunk", F.floor(F.col("row_no") / chunk))
    inside = Window.partitionBy(*place).orderBy("row_no", "event_id")
    earlier = Window.partitionBy("split", "sheet").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)

    ends = rows.groupBy(*place).agg(F.max(event).alias("end")).select(*place, F.last("end").over(earlier).alias("before"))
    follows = rows.join(ends, place).withColumn("before", F.coalesce(F.lag(event).over(inside), "before"))
    begins = F.col("before").isNull() | (F.col("client_ts") < F.col("before.client_ts"))
    step = F.hypot(F.col("x") - F.col("before.x"), F.col("y") - F.col("before.y"))
    marked = follows.select(
        *place, "label", "button", "state", event.alias("event"), F.when(~begins, step).alias("step"),
        F.last(F.when(begins, F.struct("row_no", "event_id")), ignorenulls=True).over(inside).alias("start"),
    )
    parts = marked.groupBy(*place, "start").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones"), F.min("event").alias("first"), F.max("event").alias("last"),
        F.count("step").alias("steps"), F.sum("step").alias("way"), F.sum(F.log1p("step")).alias("log_way"), F.count_if(F.col("step") > 0).alias("moves"),
        F.count_if(F.col("button") == "Left").alias("lefts"), F.count_if(F.col("state") == "Drag").alias("drags"),
    )
    starts = parts.groupBy(*place).agg(F.max("start").alias("latest")).select(*place, F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    sums = ["n", "ones", "steps", "way", "log_way", "moves", "lefts", "drags"]
    whole = parts.join(starts, place).groupBy("split", "sheet", F.coalesce("start", "carried").alias("start")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *(F.sum(c).alias(c) for c in sums)
    )
    duration = F.col("last.client_ts") - F.col("first.client_ts")
    per_step = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("steps")), F.lit(0.0))
    return whole.select(
        "split", F.col("start.event_id").alias("first_event_id"), "sheet", F.col("n").alias("n_events"), duration.alias("duration"),
        (2 * F.col("ones") > F.col("n")).cast("int").alias("label"),
        F.log1p(per_step("way")).alias("mean_step"), (F.log1p(per_step("way")) - per_step("log_way")).alias("step_spread"),
        per_step("moves").cast("double").alias("moving"), F.log(duration / F.col("n") + 0.001).alias("mean_pause"),
        (F.col("lefts") / F.col("n")).alias("left"), (F.col("drags") / F.col("n")).alias("drag"), F.log("n").alias("length"),
    )


def fit_sessions(train: DataFrame, path: str) -> None:
    """Fit a logistic regression on labelled sessions and save it as ``path``.

    If all have one label, every session gets it.
    """
    model = LogisticRegression(featuresCol="movement", regParam=0.01)
    Pipeline(stages=[VectorAssembler(inputCols=MOVEMENT, outputCol="movement"), model]).fit(train).save(path)


def judge_sessions(sessions: DataFrame, path: str) -> DataFrame:
    """Sessions with ``prob``, the probability of label 1 by the model saved as ``path``, and ``predicted``."""
    scored = PipelineModel.load(path).transform(sessions.drop("label"))
    probs = scored.select("first_event_id", vector_to_array("probability")[1].alias("prob"))
    return sessions.join(probs, "first_event_id").select(
        "first_event_id", "sheet", "n_events", "duration", "label", "prob", (F.col("prob") > 0.5).cast("int").alias("predicted")
    )
