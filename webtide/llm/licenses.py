"""License notices in texts, found by diagonal voting.

The hashes of all neighbouring word pairs of all texts are joined to the pairs of
a few license templates.  A match at word p of a text and word q of a template
votes for the diagonal p - q, the place where the template would start.  Votes on
neighbouring diagonals belong to one notice in which words were added or left
out; a notice counts if enough different word pairs of the template were seen.  All of it is DataFrame
functions; only the templates below are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Phrases that name a license; each counts wherever its words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of license texts and notices, which may be quoted with changes.
NOTICES = {
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
}

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DRIFT = 3  # words added or left out between two parts of a notice
SEEN = 0.8  # share of a notice's word pairs that must be found


def _template_pairs(spark) -> DataFrame:
    """(hash, template, q, pairs, label, phrase): every word pair of every template."""
    rows = [(t, label, t in PHRASES) for t, label in [*PHRASES.items(), *NOTICES.items()]]
    words = spark.createDataFrame(rows, "template string, label string, phrase boolean").withColumn("w", F.split("template", " "))
    return words.select(
        "template", "label", "phrase", (F.size("w") - 1).alias("pairs"), F.posexplode(F.expr("slice(w, 1, size(w) - 1)")).alias("q", "a"), "w"
    ).select("template", "label", "phrase", "pairs", "q", F.xxhash64("a", F.get("w", F.col("q") + 1)).alias("hash"))


def license_spans(docs: DataFrame) -> DataFrame:
    """Places of license phrases and notices.

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, with A-Z lower-cased.  For every row of ``docs`` there is one row
    with a null ``label`` that holds doc_id and n_words (a null text has none);
    the others hold a place each: label, phrase (a phrase, else a notice),
    first_word, last_word (counted from 0) and seen, the share of the template
    found.  ``row`` tells rows with the same doc_id apart.
    """
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.filter(F.split(text, NOT_WORD), lambda w: w != "").alias("w")
    )
    pair_hashes = F.expr(
        "transform(array(w), v -> if(size(v) < 2, array(0L), concat(array(0L),"
        " transform(sequence(0, size(v) - 2), i -> xxhash64(v[i], v[i + 1])))))[0]"
    )
    # Position 0 stands for the text itself, so that texts without a match stay.
    pairs = texts.select("row", "doc_id", F.size("w").cast("long").alias("n_words"), F.posexplode(pair_hashes).alias("at", "hash"))
    votes = (
        pairs.join(F.broadcast(_template_pairs(docs.sparkSession)), "hash", "left")
        .where("at = 0 or template is not null")
        .withColumn("template", F.when(F.col("at") > 0, F.col("template")))
        .withColumn("start", F.when(F.col("template").isNotNull(), F.col("at") - 1 - F.col("q")))
    )
    diagonals = votes.groupBy("row", "template", "start").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.first("label").alias("label"),
        F.first("phrase").alias("phrase"), F.first("pairs").alias("pairs"), F.collect_set("q").alias("places"),
        F.min("q").alias("low"), F.max("q").alias("high"),
    )
    # A phrase must be whole on its own diagonal; only notices are merged.
    in_order = Window.partitionBy("row", "template").orderBy("start")
    apart = F.col("phrase") | (F.col("start") - F.lag("start").over(in_order) > DRIFT)
    spans = (
        diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(in_order))
        .groupBy("row", "template", "span")
        .agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.first("label").alias("label"),
            F.first("phrase").alias("phrase"),
            F.min(F.col("start") + F.col("low")).cast("long").alias("first_word"),
            F.max(F.col("start") + F.col("high") + 1).cast("long").alias("last_word"),
            (F.size(F.array_distinct(F.flatten(F.collect_set("places")))) / F.first("pairs")).alias("seen"),
        )
    )
    return spans.where(F.col("template").isNull() | (F.col("seen") >= F.when(F.col("phrase"), 1.0).otherwise(SEEN))).select(
        "row", "doc_id", "n_words", "label", "phrase", "first_word", "last_word", "seen"
    )


def license_labels(docs: DataFrame) -> DataFrame:
    """Licenses named in every document, one row per row of ``docs``.

    Returns doc_id, n_words, n_base (places of license phrases), first_word and
    last_word (smallest and largest start of one, else null), base_labels (labels
    of the phrases), labels (those and the labels of notices; both sorted and
    comma-joined, empty if there are none) and score: 1 if a phrase was found,
    else the largest share seen of a notice, else 0.
    """
    phrase = F.col("label").isNotNull() & F.col("phrase")
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    return (
        license_spans(docs).groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.count(F.when(phrase, 1)).alias("n_base"),
            F.min(F.when(phrase, F.col("first_word"))).alias("first_word"),
            F.max(F.when(phrase, F.col("first_word"))).alias("last_word"),
            joined(F.when(phrase, F.col("label"))).alias("base_labels"), joined("label").alias("labels"),
            F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("seen"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
