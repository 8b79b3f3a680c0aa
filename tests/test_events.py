"""Pointer-event features and models."""

from __future__ import annotations

import glob
import inspect
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from webtide.ml import features
from webtide.plans import events

ORACLE_JOBS = [
    ("dictionary_encode", events.dictionary_encode, events.DICTIONARY_ENCODE_SQL),
    ("ordinal_encode", events.ordinal_encode, events.ORDINAL_ENCODE_SQL),
    ("min_max_scale", events.min_max_scale, events.MIN_MAX_SCALE_SQL),
    ("standard_scale", events.standard_scale, events.STANDARD_SCALE_SQL),
    ("feature_label_split", events.feature_label_split, events.FEATURE_LABEL_SPLIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", ORACLE_JOBS, ids=[j[0] for j in ORACLE_JOBS])
def test_job_matches_sql(spark, data_dir, folder, name, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same(job(spark, tables), duck(tables), sql)


def _arrays(df, cols):
    rows = df.collect()
    return [np.array([r[c] for r in rows]) for c in cols]


def test_kernel_svr_beats_constant(spark, medium):
    rows = events.feature_label_split(spark, medium)
    mean_train = rows.where("split = 'train'").agg(F.avg("label")).first()[0]
    pred = events.kernel_svr(spark, medium).join(rows.where("split = 'test'"), "event_id")
    mse = pred.agg(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).first()[0]
    base = pred.agg(F.avg(F.pow(F.lit(mean_train) - F.col("label"), 2))).first()[0]
    assert mse < base


def test_knn_exact_matches_numpy(spark, small):
    rows = events.feature_label_split(spark, small)
    tid, tf, tl = _arrays(rows.where("split = 'train'"), ["event_id", "features", "label"])
    qid, qf = _arrays(rows.where("split = 'test'"), ["event_id", "features"])
    tx, qx = np.vstack(tf), np.vstack(qf)
    want = {}
    for i in range(len(qx)):
        d = ((tx - qx[i]) ** 2).sum(1)
        nn = np.lexsort((tid, d))[:5]
        want[int(qid[i])] = float((tl[nn] == 1).mean())
    got = {r.event_id: r.prob for r in events.knn_classify(spark, small).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[i] - want[i]) < 1e-12 for i in want)


def test_knn_approx_agrees(spark, medium):
    exact = {r.event_id: r for r in events.knn_classify(spark, medium).collect()}
    approx = {r.event_id: r for r in events.knn_classify_approx(spark, medium).collect()}
    assert approx.keys() == exact.keys()
    same = np.mean([approx[i].predicted == exact[i].predicted for i in exact])
    diff = np.mean([abs(approx[i].prob - exact[i].prob) for i in exact])
    assert same >= 0.95 and diff <= 0.05
    assert all(abs(r.prob * 5 - round(r.prob * 5)) < 1e-9 for r in approx.values())


def test_model_job_builds_its_features_once(spark, small, monkeypatch, tmp_path):
    built, rows = [], events._rows
    monkeypatch.setattr(events, "_rows", lambda *a: built.append(a) or rows(*a))
    monkeypatch.setattr(events, "GRID_STEP", 0.5)
    events.event_classifier_job(spark, small, out=str(tmp_path / "job"), population=2, generations=1)
    assert len(built) == 1
    assert spark.read.parquet(str(tmp_path / "job" / "decision_grid")).count() == 3 * 36


def test_decision_grid_shape(spark, small):
    grid = events.decision_grid(spark, small, step=0.1)
    counts = {r.model: r["count"] for r in grid.groupBy("model").count().collect()}
    assert set(counts) == {"knn", "svr", "vote"} and len(set(counts.values())) == 1
    assert grid.where(~F.col("predicted").isin(0, 1)).count() == 0


def test_saved_classifier_scores_a_stream(spark, small, tmp_path):
    table = spark.read.parquet(f"{small}/pointer_events.parquet")
    whole = {r.event_id: r.prob for r in events.stream_event_scoring(spark, small, str(tmp_path / "whole")).collect()}
    test = features.with_split(table).where("split = 'test'")
    complete = test.where("x is not null and y is not null and button in ('NoButton', 'Left', 'Scroll', 'Right')"
                          " and state in ('Move', 'Pressed', 'Released', 'Down', 'Drag', 'Up') and record_ts is not null")
    labels = {r.event_id: r.label for r in complete.collect()}
    assert whole.keys() == labels.keys() and all(0 <= p <= 1 for p in whole.values())
    mean = features.with_split(table).where("split = 'train'").agg(F.avg("label")).first()[0]
    assert np.mean([(whole[i] - y) ** 2 for i, y in labels.items()]) < np.mean([(mean - y) ** 2 for y in labels.values()])
    # The same events in other files, some of which arrive after the first run.
    table.where("event_id % 3 > 0").repartition(3).write.parquet(f"{tmp_path}/pointer_events.parquet")
    shutil.copytree(tmp_path / "whole/model", tmp_path / "cut/model")
    events.stream_event_scoring(spark, str(tmp_path), str(tmp_path / "cut"), max_files_per_trigger=1)
    table.where("event_id % 3 = 0").write.mode("append").parquet(f"{tmp_path}/pointer_events.parquet")
    again = events.stream_event_scoring(spark, str(tmp_path), str(tmp_path / "cut"), max_files_per_trigger=1).collect()
    assert len(again) == len(whole) and all(abs(whole[r.event_id] - r.prob) < 1e-9 for r in again)


def test_features_read_the_ranked_events_once(spark, small):
    raw = features.raw_features(spark.read.parquet(f"{small}/pointer_events.parquet"))
    assert raw._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
