"""Beacons joined with the latest hit of their visitor, in any order of arrival.  Small inputs are made up."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from compare import assert_same, duck
from webtide.operators.attribution import latest_before
from webtide.plans import streams

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_attribution_matches_sql(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    assert_same(streams.stream_beacon_attribution(spark, folder), duck(folder), streams.STREAM_BEACON_ATTRIBUTION_SQL)


def test_arrival_and_restarts_change_nothing(spark, data_dir, tmp_path):
    small = os.path.join(data_dir, "sf0.001")
    for name, order in {"hits": "hash(ts)", "messages": "hash(offset)"}.items():
        table = spark.read.parquet(f"{small}/{name}.parquet")
        table.selectExpr("*", f"{order} as o").repartitionByRange(3, "o").drop("o").write.parquet(f"{tmp_path}/{name}.parquet")
    job = streams.stream_beacon_attribution(spark, str(tmp_path), out=str(tmp_path / "out"), runs=2, max_files_per_trigger=1)
    assert_same(job, duck(small), streams.STREAM_BEACON_ATTRIBUTION_SQL)
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() > 0


def test_latest_before_matches_a_loop(spark):
    draw = random.Random(5)
    moment = lambda: START + timedelta(seconds=draw.randrange(0, 4000, 20))
    left = [(draw.choice("aaab"), moment(), i) for i in range(300)] + [(None, START, 900), ("c", START, 901)]
    right = [(draw.choice("aaab"), moment(), i, str(i)) for i in range(200)]
    want = {}
    for key, time, i in left:
        seen = [(t, j, u) for k, t, j, u in right if k == key and time - timedelta(seconds=100) <= t <= time]
        want[i] = max(seen)[2] if seen else None
    found = latest_before(
        spark.createDataFrame(left, "key string, time timestamp, n int"), spark.createDataFrame(right, "key string, time timestamp, id int, url string"), ["url"], 100
    )
    assert {r.n: r.url for r in found.collect() if r.key} == {i: u for i, u in want.items() if i != 900}
