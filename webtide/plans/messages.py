"""Message jobs: scanning topics, decoding payloads and publishing tables.

Each public function takes ``(spark, tables)``; the topic is the ``messages``
table of that folder read as a file-backed topic.  Writers put their output
below the shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from webtide.functions.text import is_utf8, utf8_text
from webtide.operators.payloads import BEACON_SCHEMA, decode_json, tokens
from webtide.operators.topic_health import topic_health
from webtide.session import fresh_dir, ship_package
from webtide.sources import avro
from webtide.sources.files import read_avro, write_avro, write_text_lines
from webtide.sources.tables import HITS_SCHEMA, read_table
from webtide.sources.topics import distinct_records, read_topic, write_topic

WORDS = "wordlines"
BEACONS = "beacons-json"
MEMBERS = "members-avro"


def _records(spark, tables, topic, **kw) -> DataFrame:
    return distinct_records(read_topic(spark, tables, topic, **kw))


def topic_batch_scan(
    spark: SparkSession,
    tables: str,
    topic: str = WORDS,
    starting: dict[int, int] | None = None,
    ending: dict[int, int] | None = None,
) -> DataFrame:
    """Raw values of a topic between offsets, as UTF-8 text."""
    recs = _records(spark, tables, topic, starting=starting, ending=ending)
    return recs.select(
        "partition", "offset", "timestamp",
        utf8_text("key").alias("key_text"), utf8_text("value").alias("value_text"),
    )


def tokenize(spark, tables):
    """One row per space-separated token of each word line."""
    recs = _records(spark, tables, WORDS).where(F.col("value").isNotNull())
    return tokens(recs)


def json_payload_decode(spark, tables):
    """Beacon payloads as typed columns with an ``ok`` flag; nothing is dropped."""
    recs = _records(spark, tables, BEACONS)
    return recs.select("partition", "offset", *decode_json("value", BEACON_SCHEMA))


def json_scan_drop_malformed(spark, tables):
    """Write beacon payloads as JSON Lines, then read them with the beacon schema.

    Lines that are not one JSON object are dropped; a wrongly typed field becomes
    null.  Spark's own DROPMALFORMED mode would drop the whole line for such a
    field and keep lines with text behind the object, so lines are decoded here.
    """
    out = fresh_dir(spark, "beacon-lines")
    recs = _records(spark, tables, BEACONS).where(F.col("value").isNotNull())
    write_text_lines(recs.select(F.col("value").cast("string").alias("value")), out)
    lines = spark.read.option("lineSep", "\n").text(out)
    decoded = lines.select(*decode_json(F.col("value").cast("binary"), BEACON_SCHEMA))
    return decoded.where("ok").drop("ok")


def topic_health_report(spark, tables):
    """Lost, repeated, late, empty and undecodable records of every topic partition."""
    ship_package(spark)
    topic, value = F.col("topic"), F.col("value")
    member = avro.decode_column(F.when(topic == MEMBERS, value), avro.load_schema())["ok"]
    good = F.when(topic == WORDS, is_utf8(value)).when(topic == BEACONS, decode_json(value)[0]).when(topic == MEMBERS, member)
    return topic_health(read_topic(spark, tables), F.when(topic.isin(WORDS, BEACONS, MEMBERS), value.isNotNull() & ~good))


def avro_consume(spark, tables, mode: str = "PERMISSIVE"):
    """Decode the member topic into a table; undecodable records keep ``ok = false``."""
    ship_package(spark)
    schema_json = avro.load_schema()
    recs = _records(spark, tables, MEMBERS)
    decoded = recs.select("partition", "offset", avro.decode_column(F.col("value"), schema_json, mode).alias("d"))
    table = decoded.select("partition", "offset", "d.ok", "d.name", "d.favorite_number", "d.favorite_color")
    out = fresh_dir(spark, "members-decoded")
    table.write.parquet(out)
    return spark.read.parquet(out)


def avro_publish(spark, tables, schema_path: str = avro.MEMBER_SCHEMA_PATH):
    """Encode members as bare datums and publish them; null names go to a quarantine."""
    ship_package(spark)
    schema_json = avro.load_schema(schema_path)
    members = read_table(spark, tables, "members")
    out = fresh_dir(spark, "members-topic")
    members.where(F.col("name").isNull()).write.parquet(f"{out}/quarantine")
    valid = members.where(F.col("name").isNotNull())
    fields = [f.name for f in avro.parse_fields(schema_json)]
    messages = valid.select(
        "member_id",
        F.lit(None).cast("binary").alias("key"),
        avro.encode_column(F.struct(*fields), schema_json).alias("value"),
    )
    write_topic(messages, f"{out}/topic", MEMBERS)
    return messages


def json_publish(spark, tables, out: str | None = None):
    """Publish each distinct hit as one JSON object; nulls are written out.

    ``out`` is a file-backed topic folder to append to (a new one by default).
    """
    hits = read_table(spark, tables, "hits", HITS_SCHEMA).distinct()  # replays are whole-row copies
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    messages = hits.select(
        "hit_id",
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.to_json(F.struct(*HITS_SCHEMA.fieldNames()), options), "UTF-8").alias("value"),
    )
    write_topic(messages, out or fresh_dir(spark, "hits-topic"), "hits-json")
    return messages


def text_publish(spark, tables, out: str | None = None):
    """Publish each log line as a keyless UTF-8 message, byte for byte."""
    log = read_table(spark, tables, "rule_log")
    messages = log.select(
        "line_id", F.lit(None).cast("binary").alias("key"), F.encode("line", "UTF-8").alias("value")
    )
    write_topic(messages, out or fresh_dir(spark, "lines-topic"), "rule-lines")
    return messages


def avro_file_roundtrip(spark, tables):
    """Write members as Avro container files with the member schema and read them back."""
    schema_json = avro.load_schema()
    members = read_table(spark, tables, "members").where(F.col("name").isNotNull())
    out = fresh_dir(spark, "members-avro-files")
    write_avro(members.select("name", "favorite_number", "favorite_color"), out, schema_json)
    return read_avro(spark, out)


def rows_to_table(spark, tables):
    """Turn driver-side (token, n) pairs into a typed table.

    The pairs here are the seed totals, a reference table that stays small.
    """
    pairs = [(r.token, r.n) for r in read_table(spark, tables, "initial_counts").toLocalIterator()]
    schema = T.StructType([T.StructField("token", T.StringType(), False), T.StructField("n", T.LongType())])
    return spark.createDataFrame(pairs, schema)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).

TOKENIZE_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", value
           FROM messages WHERE topic = 'wordlines' AND value IS NOT NULL),
t AS (SELECT partition, "offset", string_split(decode(value), ' ') AS toks FROM r)
SELECT partition, "offset", (generate_subscripts(toks, 1) - 1)::INT AS pos, unnest(toks) AS token FROM t
"""

ROWS_TO_TABLE_SQL = "SELECT token, n FROM initial_counts"

# Beacon payloads decoded by the same rules: ok only for one valid UTF-8 JSON
# object; each field only when its JSON type fits the column.
BEACONS_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", key, value
           FROM messages WHERE topic = 'beacons-json'),
d AS (SELECT *, try(decode(value)) AS txt FROM r),
j AS (SELECT *, coalesce(json_valid(txt) AND json_type(try(json(txt))) = 'OBJECT', false) AS ok FROM d),
b AS (
  SELECT partition, "offset", "timestamp", key, ok,
    CASE WHEN ok AND json_type(txt, '$.host') = 'VARCHAR' THEN json_extract_string(txt, '$.host') END AS host,
    CASE WHEN ok AND json_type(txt, '$.path') = 'VARCHAR' THEN json_extract_string(txt, '$.path') END AS path,
    CASE WHEN ok AND json_type(txt, '$.status') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(try_cast(json_extract_string(txt, '$.status') AS BIGINT) AS INTEGER) END AS status,
    CASE WHEN ok AND json_type(txt, '$.visitor') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(txt, '$.visitor') AS BIGINT) END AS visitor,
    CASE WHEN ok AND json_type(txt, '$.ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(txt, '$.ms')::DOUBLE END AS ms,
    CASE WHEN ok AND json_type(txt, '$.ref') = 'VARCHAR' THEN json_extract_string(txt, '$.ref') END AS ref
  FROM j
)
"""

JSON_PAYLOAD_DECODE_SQL = BEACONS_SQL + 'SELECT partition, "offset", ok, host, path, status, visitor, ms, ref FROM b'

JSON_SCAN_DROP_MALFORMED_SQL = BEACONS_SQL + "SELECT host, path, status, visitor, ms, ref FROM b WHERE ok"

TEXT_PUBLISH_SQL = "SELECT line_id, NULL::BLOB AS key, encode(line) AS value FROM rule_log"

AVRO_FILE_ROUNDTRIP_SQL = "SELECT name, favorite_number, favorite_color FROM members WHERE name IS NOT NULL"
