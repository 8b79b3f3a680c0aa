"""Decoding message payloads into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webtide.functions.text import is_utf8, space_tokens, utf8_text

BEACON_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("visitor", T.LongType()),
        T.StructField("ms", T.DoubleType()),
        T.StructField("ref", T.StringType()),
    ]
)


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# JSON types, as schema_of_variant names them, that a field of each Spark type accepts.
JSON_TYPES = {"string": "STRING", "int": "BIGINT", "bigint": "BIGINT", "double": r"BIGINT|DOUBLE|DECIMAL\(.*"}


def json_object_ok(text: Column) -> Column:
    """True when ``text`` is exactly one syntactically valid JSON object.

    The parser stops at the end of the first value and ignores what follows.
    Text that is valid both inside ``[]`` and inside ``{}`` has nothing behind it,
    as no stray bracket can close both.
    """
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", STRICT)
    in_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v map<string,string>", STRICT)["v"]
    return F.coalesce((F.size(in_array) == 1) & in_object.isNotNull(), F.lit(False))


def decode_json(value: Column | str, schema: T.StructType = BEACON_SCHEMA) -> list[Column]:
    """``ok`` plus one column per schema field, parsed from a binary JSON payload.

    ``ok`` is false for null, non-UTF-8, malformed or non-object payloads, and
    then every field is null.  A field of the wrong JSON type, or out of range, is
    null on its own; of a repeated key the last value counts.
    """
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    ok = v.isNotNull() & F.coalesce(is_utf8(v), F.lit(False)) & json_object_ok(text)
    parsed = F.from_json(text, ", ".join(f"`{f.name}` variant" for f in schema.fields), STRICT)

    def typed(field: T.StructField) -> Column:
        kind = field.dataType.simpleString()
        fits = F.schema_of_variant(parsed[field.name]).rlike(f"^({JSON_TYPES[kind]})$")
        return F.when(ok & fits, F.try_variant_get(parsed[field.name], "$", kind)).alias(field.name)

    return [ok.alias("ok"), *map(typed, schema.fields)]


def tokens(records: DataFrame) -> DataFrame:
    """One row per space-separated token of each record: (partition, offset, pos, token)."""
    return records.select(
        "partition",
        "offset",
        F.posexplode(space_tokens(utf8_text("value"))).alias("pos", "token"),
    ).withColumn("pos", F.col("pos").cast("int"))
