"""Property tests: codec round trips and results that must not depend on partitioning."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from compare import spark_rows
from webtide.operators import trees, visits
from webtide.sources import avro

_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Probe",
        "fields": [
            {"name": "s", "type": "string"},
            {"name": "i", "type": ["int", "null"]},
            {"name": "l", "type": ["null", "long"]},
            {"name": "d", "type": "double"},
            {"name": "b", "type": "boolean"},
            {"name": "raw", "type": ["bytes", "null"]},
        ],
    }
)
_FIELDS = avro.parse_fields(_SCHEMA)


@settings(max_examples=300, deadline=None)
@given(
    st.text(),
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
    st.floats(allow_nan=False),
    st.booleans(),
    st.one_of(st.none(), st.binary()),
)
def test_avro_round_trip(s, i, l, d, b, raw):
    rec = (s, i, l, d, b, raw)
    assert avro.decode_datum(avro.encode_datum(rec, _FIELDS), _FIELDS) == rec


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=40))
def test_avro_decode_never_crashes(blob):
    try:
        avro.decode_datum(blob, _FIELDS)
    except avro.AvroDecodeError:
        pass


def test_results_do_not_depend_on_partitioning(spark):
    # Made-up visits with repeated paths, empty segments and an empty path.
    rows = [(i, f"h{i % 3}", i, segs) for i, segs in enumerate(
        [["a"], ["a", "b"], ["a", ""], [], ["c", "d", "e"], ["a", "b"], ["c"], ["a", "b", "c"]] * 5
    )]
    v = spark.createDataFrame(rows, "hit_id long, host string, seq long, segs array<string>")
    for parts in (1, 3, 7):
        w = v.repartition(parts)
        assert spark_rows(visits.prefix_counts(visits.path_prefixes(w))) == spark_rows(
            visits.prefix_counts(visits.path_prefixes(v))
        )
        assert spark_rows(trees.directory_fanout(trees.tree_nodes(w))) == spark_rows(
            trees.directory_fanout(trees.tree_nodes(v))
        )
