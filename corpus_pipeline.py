"""From raw documents to encoded training texts, in five stages.

Each stage is a function of ``(spark, docs, folder)``.  Its result is written to
the shared folder and read back as the next one's documents, so a failure costs
one stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtide.llm import mixing, near_dups, passages, quality_rules
from webtide.llm.queries import encode_and_decode
from webtide.sources.stored import stored
from webtide.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents outside the quality limits of their language and source."""
    return quality_rules.drop_low_quality(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return near_dups.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that another document keeps."""
    return passages.cut_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents so that small sources, languages and topics gain weight."""
    return mixing.sample_mixture(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the remaining texts as vocabulary pieces."""
    return encode_and_decode(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
