"""The corpus operators applied to the tables of a folder.

Every function takes ``(spark, folder)`` and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtide.llm import filter_audit, languages, licenses, mixing, near_dups, pieces, quality_model, quality_rules, scoring, search, vector_dups
from webtide.llm.tables import files_and_bytes
from webtide.sources.tables import read_table, read_table_stream, table_path

AUDIT_BATCHES = 4  # micro-batches of a filter audit
BUCKET_BYTES = 4 << 20  # size of the documents for each bucket of its state


def quality_rules_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rule and verdict of every document."""
    judged = quality_rules.judge_documents(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, on four-word shingles."""
    groups = near_dups.near_duplicate_groups(read_table(spark, folder, "documents"), size=4, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document."""
    return licenses.license_labels(read_table(spark, folder, "documents"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and draw of every document for a mixture that lifts small sources, languages and topics."""
    drawn = mixing.mix_documents(read_table(spark, folder, "documents"))
    return drawn.select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    predicted = languages.predict_languages(docs, languages.fit_languages(docs))
    return predicted.select("doc_id", languages.held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return vector_dups.near_duplicate_vectors(read_table(spark, folder, "embeddings"), cosine=0.95)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts every document."""
    return scoring.score_texts(read_table(spark, folder, "documents"))


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Piece ids of every text, the scores of the best segmentations, and whether the ids give the text back."""
    encoded = pieces.encode_texts(docs, pieces.load_pieces())
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), "log_score", "others", "round_trip")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids and next-best segmentations of every document."""
    return encode_and_decode(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = quality_model.fit_quality(docs, read_table(spark, folder, "labels"))
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", languages.held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in every order, by language."""
    files, size = files_and_bytes(spark, table_path(folder, "documents"))
    schema = read_table(spark, folder, "documents").schema
    docs = read_table_stream(spark, folder, "documents", schema, max_files_per_trigger=-(-files // AUDIT_BATCHES))
    return filter_audit.audit_filters(docs, read_table(spark, folder, "labels"), buckets=max(64, size // BUCKET_BYTES))
