"""File sinks and scans: JSON Lines, CSV, plain text and Avro container files.

Writers refuse a folder that already exists unless the caller passes
``mode="overwrite"``, so nothing is replaced that the caller did not ask to
replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Data source of Avro container files.  The short name needs the spark-avro
# module registered; the file format class also works with the bundled jars.
_AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line; null fields are left out, as Spark writes them."""
    df.write.mode(mode).json(path)


def read_json_lines(spark: SparkSession, path: str, schema, drop_malformed: bool = False) -> DataFrame:
    reader = spark.read.schema(schema)
    if drop_malformed:
        reader = reader.option("mode", "DROPMALFORMED")
    return reader.json(path)


def write_text_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a single string column as text files, one value per line."""
    df.write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def _avro_format(spark: SparkSession) -> str:
    for fmt in _AVRO_FORMATS:
        try:
            spark._jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
                fmt, spark._jsparkSession.sessionState().conf()
            )
            return fmt
        except Exception:
            continue
    raise RuntimeError("no Avro data source is available in this session")


def write_avro(df: DataFrame, path: str, schema_json: str, mode: str = "errorifexists") -> None:
    """Write Avro container files with the given writer schema."""
    fmt = _avro_format(df.sparkSession)
    df.write.format(fmt).option("avroSchema", schema_json).mode(mode).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro container files by the schema embedded in them."""
    return spark.read.format(_avro_format(spark)).load(path)


__all__ = [
    "read_avro",
    "read_csv",
    "read_json_lines",
    "write_avro",
    "write_csv",
    "write_json_lines",
    "write_text_lines",
]
