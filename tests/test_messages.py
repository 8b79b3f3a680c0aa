"""Message, log and order jobs: DuckDB SQL where it applies, plain Python elsewhere."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from webtide.plans import logs, messages, orders
from webtide.sources import avro, topics

ORACLE_JOBS = [
    ("tokenize", messages.tokenize, messages.TOKENIZE_SQL),
    ("rows_to_table", messages.rows_to_table, messages.ROWS_TO_TABLE_SQL),
    ("timing_log_parse", logs.timing_log_parse, logs.TIMING_LOG_PARSE_SQL),
    ("csv_export", logs.csv_export, logs.CSV_EXPORT_SQL),
    ("rule_timing_summary", logs.rule_timing_summary, logs.RULE_TIMING_SUMMARY_SQL),
    ("complement_pair", orders.complement_pair, orders.COMPLEMENT_PAIR_SQL),
    ("json_payload_decode", messages.json_payload_decode, messages.JSON_PAYLOAD_DECODE_SQL),
    ("json_scan_drop_malformed", messages.json_scan_drop_malformed, messages.JSON_SCAN_DROP_MALFORMED_SQL),
    ("text_publish", messages.text_publish, messages.TEXT_PUBLISH_SQL),
    ("avro_file_roundtrip", messages.avro_file_roundtrip, messages.AVRO_FILE_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", ORACLE_JOBS, ids=[j[0] for j in ORACLE_JOBS])
def test_job_matches_sql(spark, data_dir, folder, name, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same(job(spark, tables), duck(tables), sql)


def _distinct_records(tables, topic):
    rows = pq.read_table(os.path.join(tables, "messages.parquet")).to_pylist()
    seen = {}
    for r in rows:
        if r["topic"] == topic:
            seen[(r["partition"], r["offset"])] = r
    return seen


def _beacon(value):
    """Plain-Python reading of one beacon payload."""
    nulls = (False, None, None, None, None, None, None)
    if value is None:
        return nulls
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return nulls
    if not isinstance(obj, dict):
        return nulls

    def text(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    def integer(k, bits):
        v = obj.get(k)
        ok = isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)
        return v if ok else None

    ms = obj.get("ms")
    ms = float(ms) if isinstance(ms, (int, float)) and not isinstance(ms, bool) else None
    return (True, text("host"), text("path"), integer("status", 32), integer("visitor", 64), ms, text("ref"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_payload_decode(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    want = sorted(
        (p, o, *_beacon(r["value"])) for (p, o), r in _distinct_records(tables, "beacons-json").items()
    )
    got = sorted(tuple(r) for r in messages.json_payload_decode(spark, tables).collect())
    assert got == want


def test_json_scan_drop_malformed(spark, medium):
    want = sorted(
        (
            _beacon(r["value"])[1:]
            for r in _distinct_records(medium, "beacons-json").values()
            if r["value"] is not None and _beacon(r["value"])[0]
        ),
        key=repr,
    )
    got = sorted((tuple(r) for r in messages.json_scan_drop_malformed(spark, medium).collect()), key=repr)
    assert got == want


def test_topic_batch_scan(spark, medium):
    recs = _distinct_records(medium, "wordlines")

    def text(b):
        return None if b is None else b.decode("utf-8", "replace")

    want = sorted((p, o, text(r["key"]), text(r["value"])) for (p, o), r in recs.items())
    got = sorted(
        (r.partition, r.offset, r.key_text, r.value_text)
        for r in messages.topic_batch_scan(spark, medium).collect()
    )
    assert got == want


def test_topic_batch_scan_offsets(spark, medium):
    recs = _distinct_records(medium, "wordlines")
    start, end = {0: 1010}, {0: 1020, 1: 1005}
    want = sorted(
        (p, o) for (p, o) in recs
        if o >= start.get(p, -1) and o < end.get(p, 1 << 62)
    )
    got = sorted(
        (r.partition, r.offset)
        for r in messages.topic_batch_scan(spark, medium, starting=start, ending=end).collect()
    )
    assert got == want


def test_avro_golden_bytes(spark):
    schema = avro.load_schema()
    rows = [("Ada", 256, None), ("Bo", 7, "red"), ("kim", None, None)]
    df = spark.createDataFrame(rows, "name string, favorite_number int, favorite_color string")
    enc = df.select(avro.encode_column(F.struct("name", "favorite_number", "favorite_color"), schema).alias("v"))
    got = [bytes(r.v).hex() for r in enc.collect()]
    assert got == ["0641646100800402", "04426f000e0006726564", "066b696d0202"]
    dec = enc.select(avro.decode_column(F.col("v"), schema).alias("d")).select("d.*")
    assert [tuple(r) for r in dec.collect()] == [(True, *r) for r in rows]


def test_avro_decode_modes(spark):
    schema = avro.load_schema()
    # Made-up payloads: a valid datum, a truncated one, trailing bytes and plain text.
    vals = [bytes.fromhex("04426f000e0006726564"), bytes.fromhex("04426f000e00067265"),
            bytes.fromhex("066b696d020200"), b"hello there", None]
    df = spark.createDataFrame([(v,) for v in vals], "v binary")
    got = [tuple(r) for r in df.select(avro.decode_column(F.col("v"), schema).alias("d")).select("d.*").collect()]
    assert got[0] == (True, "Bo", 7, "red")
    assert all(r == (False, None, None, None) for r in got[1:])
    with pytest.raises(Exception):
        df.select(avro.decode_column(F.col("v"), schema, "FAILFAST")).collect()


def test_avro_publish_then_consume(spark, medium):
    published = messages.avro_publish(spark, medium)
    members = pq.read_table(os.path.join(medium, "members.parquet")).to_pylist()
    valid = {m["member_id"]: m for m in members if m["name"] is not None}
    schema = avro.load_schema()
    back = published.select("member_id", avro.decode_column(F.col("value"), schema).alias("d")).select(
        "member_id", "d.*"
    )
    rows = back.collect()
    assert len(rows) == len(valid)
    for r in rows:
        m = valid[r.member_id]
        assert r.ok and (r.name, r.favorite_number, r.favorite_color) == (
            m["name"], m["favorite_number"], m["favorite_color"])


def test_avro_consume_counts(spark, medium):
    got = messages.avro_consume(spark, medium)
    recs = _distinct_records(medium, "members-avro")
    fields = avro.parse_fields(avro.load_schema())
    want = {}
    for key, r in recs.items():
        try:
            want[key] = (True, *avro.decode_datum(r["value"], fields))
        except (avro.AvroDecodeError, TypeError):
            want[key] = (False, None, None, None)
    assert {(r.partition, r.offset): tuple(r)[2:] for r in got.collect()} == want


def test_avro_file_roundtrip(spark, medium):
    members = pq.read_table(os.path.join(medium, "members.parquet")).to_pylist()
    want = sorted(
        ((m["name"], m["favorite_number"], m["favorite_color"]) for m in members if m["name"] is not None),
        key=repr,
    )
    got = sorted((tuple(r) for r in messages.avro_file_roundtrip(spark, medium).collect()), key=repr)
    assert got == want


def test_json_publish_round_trips(spark, small):
    rows = messages.json_publish(spark, small).collect()
    hits = {r["hit_id"]: r for r in pq.read_table(os.path.join(small, "hits.parquet")).to_pylist()}
    assert len(rows) == len(hits)
    for r in rows:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        h = hits[r.hit_id]
        assert list(obj) == list(h)
        for k, v in h.items():
            if hasattr(v, "isoformat"):
                from datetime import datetime

                assert datetime.fromisoformat(obj[k]) == v
            else:
                assert obj[k] == v


def test_text_publish_bytes(spark, medium):
    rows = messages.text_publish(spark, medium).collect()
    lines = {r["line_id"]: r["line"] for r in pq.read_table(os.path.join(medium, "rule_log.parquet")).to_pylist()}
    assert len(rows) == len(lines)
    assert all(bytes(r.value) == lines[r.line_id].encode("utf-8") and r.key is None for r in rows)


def test_json_decoding_is_strict(spark):
    """Made-up payloads with wrong types, text behind the object and repeated keys."""
    from webtide.operators.payloads import decode_json

    none = (None,) * 6
    cases = {
        '{"host":"a","path":"/","status":200,"visitor":7,"ms":1.5,"ref":null}': (True, "a", "/", 200, 7, 1.5, None),
        '{"host":123,"status":"OK","visitor":1.0,"ms":"NaN"}': (True, *none),
        '{"status":99999999999,"visitor":99999999999,"ms":3}': (True, None, None, None, 99999999999, 3.0, None),
        '{"host":"a","host":"b"}': (True, "b", *none[1:]),
        '{"host":{"x":1},"path":["y"],"ref":true}': (True, *none),
        "{}": (True, *none),
        '{"host":"a"}{"host":"b"}': (False, *none),
        '{"host":"a"},{"host":"b"}': (False, *none),
        '{"host":"a"} xyz': (False, *none),
        '{"host":"a"}] x': (False, *none),
        '{"host":"a"}} x': (False, *none),
        "{'host':'a'}": (False, *none),
        '{"ms":NaN}': (False, *none),
        '[{"host":"a"}]': (False, *none),
        "null": (False, *none),
        "": (False, *none),
    }
    df = spark.createDataFrame([(k, bytearray(k.encode())) for k in cases], "k string, v binary")
    got = {r.k: tuple(r)[1:] for r in df.select("k", *decode_json("v")).collect()}
    assert got == cases


def test_second_publish_has_offsets_of_its_own(spark, tmp_path):
    from webtide.sources.topics import write_topic

    rows = spark.createDataFrame([(None, bytearray(b"x")), (None, bytearray(b"y"))], "key binary, value binary")
    for _ in range(2):
        write_topic(rows, str(tmp_path / "topic"), "t")
    assert spark.read.parquet(str(tmp_path / "topic")).select("partition", "offset").distinct().count() == 4


def test_offsets_for_every_partition_of_every_topic():
    assert json.loads(topics.kafka_offsets(["a", "b"], {1: 50}, 3, topics.EARLIEST)) == {t: {"0": -2, "1": 50, "2": -2} for t in "ab"}


def test_offset_bounds_hold_for_each_topic(spark, small):
    found = topics.read_topic(spark, small, ["wordlines", "beacons-json"], starting={1: 1003}, ending={1: 1009, 2: 1005})
    every = topics.read_topic(spark, small, ["wordlines", "beacons-json"]).collect()
    want = [r for r in every if {1: 1003 <= r.offset < 1009, 2: r.offset < 1005}.get(r.partition, True)]
    assert len({r.topic for r in want if r.partition == 1}) == 2
    assert sorted((r.topic, r.partition, r.offset) for r in found.collect()) == sorted((r.topic, r.partition, r.offset) for r in want)
