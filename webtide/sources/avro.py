"""Bare Avro datums in message values: schema loading, encoding and decoding.

A message value here is one Avro binary datum with no container header, magic
byte or schema id.  A small codec, written from the Avro specification for flat
records of primitive fields and two-branch nullable unions, runs inside Arrow
batches on the executors (``pandas_udf``).  It rejects a datum with bytes left
over or invalid UTF-8, which Spark's ``from_avro`` (when the spark-avro module
is loaded at all) would accept.
"""

from __future__ import annotations

import json
import os
import struct as _struct
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESOURCES = os.path.join(os.path.dirname(os.path.dirname(__file__)), "resources")
MEMBER_SCHEMA_PATH = os.path.join(RESOURCES, "member.avsc")

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "bytes": T.BinaryType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # a primitive Avro type name
    null_branch: int | None  # index of the null branch of a union, None if required


def load_schema(path: str = MEMBER_SCHEMA_PATH) -> str:
    """Read a record schema file; a missing file raises, failing the job."""
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    parse_fields(text)
    return text


def parse_fields(schema_json: str) -> list[Field]:
    """Fields of a flat record schema; other schemas are rejected."""
    schema = json.loads(schema_json)
    if schema.get("type") != "record":
        raise ValueError("only record schemas are supported")
    out = []
    for f in schema["fields"]:
        t = f["type"]
        if isinstance(t, str) and t in _SPARK_TYPES:
            out.append(Field(f["name"], t, None))
        elif isinstance(t, list) and len(t) == 2 and "null" in t:
            other = t[1 - t.index("null")]
            if other not in _SPARK_TYPES:
                raise ValueError(f"unsupported union branch {other!r}")
            out.append(Field(f["name"], other, t.index("null")))
        else:
            raise ValueError(f"unsupported field type {t!r}")
    return out


def spark_schema(schema_json: str) -> T.StructType:
    return T.StructType(
        [T.StructField(f.name, _SPARK_TYPES[f.kind], f.null_branch is not None) for f in parse_fields(schema_json)]
    )


# ---------------------------------------------------------------- codec


class AvroDecodeError(ValueError):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf):
            raise AvroDecodeError("truncated varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroDecodeError("varint too long")
    return (acc >> 1) ^ -(acc & 1), pos


def _take(buf: bytes, pos: int, n: int) -> tuple[bytes, int]:
    if n < 0 or pos + n > len(buf):
        raise AvroDecodeError("truncated value")
    return buf[pos : pos + n], pos + n


def _read_value(kind: str, buf: bytes, pos: int):
    if kind in ("int", "long"):
        v, pos = _read_long(buf, pos)
        if kind == "int" and not -(2**31) <= v < 2**31:
            raise AvroDecodeError("int out of range")
        return v, pos
    if kind == "string":
        n, pos = _read_long(buf, pos)
        raw, pos = _take(buf, pos, n)
        try:
            return raw.decode("utf-8"), pos
        except UnicodeDecodeError as exc:
            raise AvroDecodeError("invalid UTF-8") from exc
    if kind == "bytes":
        n, pos = _read_long(buf, pos)
        return _take(buf, pos, n)
    if kind == "boolean":
        raw, pos = _take(buf, pos, 1)
        if raw[0] > 1:
            raise AvroDecodeError("bad boolean")
        return bool(raw[0]), pos
    if kind == "float":
        raw, pos = _take(buf, pos, 4)
        return _struct.unpack("<f", raw)[0], pos
    if kind == "double":
        raw, pos = _take(buf, pos, 8)
        return _struct.unpack("<d", raw)[0], pos
    raise AvroDecodeError(f"unsupported type {kind}")


def decode_datum(buf: bytes, fields: list[Field]) -> tuple:
    """Decode one bare datum; it must be consumed exactly."""
    pos = 0
    out = []
    for f in fields:
        if f.null_branch is not None:
            branch, pos = _read_long(buf, pos)
            if branch not in (0, 1):
                raise AvroDecodeError("bad union branch")
            if branch == f.null_branch:
                out.append(None)
                continue
        v, pos = _read_value(f.kind, buf, pos)
        out.append(v)
    if pos != len(buf):
        raise AvroDecodeError("bytes left over")
    return tuple(out)


def _write_long(n: int, out: bytearray) -> None:
    z = (n << 1) ^ (n >> 63)
    while z & ~0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)


def encode_datum(values, fields: list[Field]) -> bytes:
    out = bytearray()
    for f, v in zip(fields, values):
        if v is not None and isinstance(v, float) and v != v and f.kind not in ("float", "double"):
            v = None
        if f.null_branch is not None:
            if v is None:
                _write_long(f.null_branch, out)
                continue
            _write_long(1 - f.null_branch, out)
        elif v is None:
            raise ValueError(f"field {f.name} is required")
        if f.kind in ("int", "long"):
            _write_long(int(v), out)
        elif f.kind == "string":
            raw = v.encode("utf-8")
            _write_long(len(raw), out)
            out += raw
        elif f.kind == "bytes":
            _write_long(len(v), out)
            out += bytes(v)
        elif f.kind == "boolean":
            out.append(1 if v else 0)
        elif f.kind == "float":
            out += _struct.pack("<f", v)
        elif f.kind == "double":
            out += _struct.pack("<d", v)
    return bytes(out)


# ---------------------------------------------------------------- columns


def decode_column(value: Column, schema_json: str, mode: str = "PERMISSIVE") -> Column:
    """Decode a binary column of bare datums to ``struct<ok, fields...>``.

    PERMISSIVE gives ``ok = false`` and null fields for an undecodable or null
    value; FAILFAST raises on the first undecodable value.
    """
    mode = mode.upper()
    if mode not in ("PERMISSIVE", "FAILFAST"):
        raise ValueError("mode must be PERMISSIVE or FAILFAST")
    fields = parse_fields(schema_json)
    # Every decoded field is nullable: an undecodable value gives nulls.
    out_type = T.StructType(
        [T.StructField("ok", T.BooleanType(), False)]
        + [T.StructField(f.name, _SPARK_TYPES[f.kind], True) for f in fields]
    )
    names = [f.name for f in fields]
    fail_fast = mode == "FAILFAST"

    @F.pandas_udf(out_type)
    def _decode(values: pd.Series) -> pd.DataFrame:
        rows = []
        for raw in values:
            if raw is None:
                if fail_fast:
                    raise AvroDecodeError("null value")
                rows.append((False, *([None] * len(fields))))
                continue
            try:
                rows.append((True, *decode_datum(bytes(raw), fields)))
            except AvroDecodeError:
                if fail_fast:
                    raise
                rows.append((False, *([None] * len(fields))))
        frame = pd.DataFrame(rows, columns=["ok", *names])
        for f in fields:
            if f.kind in ("int", "long"):
                frame[f.name] = frame[f.name].astype("Int32" if f.kind == "int" else "Int64")
        return frame

    return _decode(value)


def encode_column(record: Column, schema_json: str) -> Column:
    """Encode a struct column (fields in schema order) to bare datums."""
    fields = parse_fields(schema_json)
    names = [f.name for f in fields]

    @F.pandas_udf(T.BinaryType())
    def _encode(frame: pd.DataFrame) -> pd.Series:
        cols = [frame[n].astype(object).where(frame[n].notna(), None) for n in names]
        return pd.Series([encode_datum(vals, fields) for vals in zip(*cols)], dtype=object)

    return _encode(record)
