"""Sessions of pointer events against a plain loop, and the quality of their classifier."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from webtide.ml import features, recordings
from webtide.plans import events
from webtide.sources.tables import read_table


def _plain_sessions(rows):
    """Events of each session, by the id of its first one."""
    found, sheet, time = {}, None, None
    for r in sorted(rows, key=lambda r: (r.sheet, r.row_no, r.event_id)):
        if r.sheet != sheet or r.client_ts < time:
            current = found[r.event_id] = []
        current.append(r)
        sheet, time = r.sheet, r.client_ts
    return found


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sessions_equal_a_plain_loop(spark, data_dir, tables):
    table = features.with_split(read_table(spark, os.path.join(data_dir, tables), "pointer_events"))
    want = {}
    for first, seen in _plain_sessions(table.collect()).items():
        labels = Counter(r.label for r in seen)
        want[first] = (seen[0].sheet, len(seen), seen[-1].client_ts - seen[0].client_ts, int(labels[1] > labels[0]))
    by_size = []
    for chunk in (9, recordings.CHUNK):  # most sessions are longer than nine rows
        rows = recordings.pointer_sessions(table, chunk).collect()
        assert {r.first_event_id: (r.sheet, r.n_events, r.duration, r.label) for r in rows} == want
        by_size.append({r.first_event_id: [r[c] for c in recordings.MOVEMENT] for r in rows})
    assert all(by_size[0][k] == pytest.approx(by_size[1][k]) for k in want)


def test_probabilities_beat_the_mean_label_and_ignore_test_labels(spark, medium, tmp_path):
    judged = events.session_classifier_job(spark, medium, str(tmp_path / "job")).collect()
    sessions = spark.read.parquet(str(tmp_path / "job/sessions"))
    mean = sessions.where("split = 'train'").agg(F.avg("label")).first()[0]
    error = sum((r.prob - r.label) ** 2 for r in judged)
    assert error < 0.5 * sum((mean - r.label) ** 2 for r in judged)
    turned = sessions.where("split = 'test'").withColumn("label", 1 - F.col("label"))
    again = recordings.judge_sessions(turned, str(tmp_path / "job/model")).collect()
    assert {r.first_event_id: r.prob for r in again} == {r.first_event_id: r.prob for r in judged}
