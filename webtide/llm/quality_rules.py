"""Quality rules whose limits follow the corpus.

Every text is measured once.  The measures of each language and source are
summarised in KLL quantile sketches; sketches merge, so a language's sketch is
the merged sketches of its sources and groups with few documents borrow the
limits of the next larger one.  A document is dropped if a measure lies far
outside the middle half of its group.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtide.sources.stored import stored, stored_alone

BLANK = r"\x20\x09-\x0D"
WINDOW = 8  # words of a repeated passage
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Measures with limits taken from the sketches.  The step is the smallest spread
# a group is taken to have, so that groups of near-equal values keep theirs.
STEPS = {"symbols_per_word": 0.02, "marks_per_word": 0.02, "chars_per_word": 0.5, "repeated_lines": 0.1}
TWO_SIDED = {"chars_per_word"}
REACH = 6.0  # limits lie this many spreads beyond the quartiles
MIN_GROUP = 200  # documents a group needs for limits of its own


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside ``WINDOW``-word passages that occur at least twice."""
    n = F.size(words)
    starts = F.when(n >= WINDOW, F.sequence(F.lit(0), n - WINDOW)).otherwise(F.array().cast("array<int>"))

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            twin = F.transform(
                s,
                lambda x, j: F.when((x.h == F.get(s, j - 1).h) | (x.h == F.get(s, j + 1).h), x.i),
            )
            return F.array_sort(F.filter(twin, lambda i: i.isNotNull()))

        return F.aggregate(
            _let(ordered, positions),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
            lambda a, i: F.struct(
                (a.n + WINDOW - F.greatest(F.lit(0), a.upto - i)).alias("n"), (i + WINDOW).alias("upto")
            ),
            lambda a: a.n,
        )

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered(windows)).otherwise(F.lit(0))

    return _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: _let(F.transform(starts, lambda i: F.xxhash64(F.slice(h, i + 1, WINDOW))), count),
    )


def text_measures(text: Column) -> Column:
    """Counts of one text as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"[{BLANK}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    by_word = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    by_line = _let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return F.struct(
        by_word.alias("w"),
        by_line.alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_marks"),
    )


def _limits(measured: DataFrame) -> DataFrame:
    """Limits of every (lang, source), from its own, its language's or all documents."""
    sketches = [F.kll_sketch_agg_double(m).alias(m) for m in STEPS]
    merged = [F.kll_merge_agg_double(m).alias(m) for m in STEPS]
    by_source = measured.where("n_words > 0").groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches)
    by_lang = by_source.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    overall = by_lang.agg(F.sum("n").alias("n"), *merged)

    def fences(df: DataFrame, name: str, *keys: str) -> DataFrame:
        at = lambda m, q: F.kll_sketch_get_quantile_double(m, F.lit(q))
        limits = []
        for m, step in STEPS.items():
            spread = F.greatest(at(m, 0.75) - at(m, 0.25), F.lit(step)) * REACH
            low = at(m, 0.25) - spread if m in TWO_SIDED else F.lit(float("-inf"))
            limits.append(F.struct(low.alias("low"), (at(m, 0.75) + spread).alias("high")).alias(m))
        return df.select(*keys, F.when(F.col("n") >= (MIN_GROUP if keys else 1), F.struct(*limits)).alias(name))

    own = fences(by_source, "own", "lang", "source")
    lang = fences(by_lang, "wider", "lang").withColumnRenamed("lang", "_lang")
    return (
        own.join(lang, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .join(fences(overall, "widest"))
        .select("lang", "source", F.coalesce("own", "wider", "widest").alias("limits"))
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document, one row per row of ``docs``.

    Returns doc_id, text_key (a hash of the text), lang, source, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, failed (the
    names of the measures outside their limits) and kept.  base_failed marks
    texts of fewer than 20 words or with over 30 percent of their words in
    repeated passages; null, empty and blank texts are among them.  Null
    languages and sources form groups like any other.  Other columns of ``docs``
    are not read.
    """
    counted = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "lang", "source", text_measures(F.col("text")).alias("m")),
        "text-measures",
    )
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    measured = counted.select("doc_id", "text_key", "lang", "source", "m.w.*", "m.l.*", "m.n_symbols", "m.n_marks").withColumns(
        {
            "symbols_per_word": per("n_symbols", "n_words"),
            "marks_per_word": per("n_marks", "n_words"),
            "chars_per_word": per("word_chars", "n_words"),
            "repeated_lines": per("n_dup_lines", "n_lines"),
        }
    )
    limits = stored(_limits(measured), "quality-limits").select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), "limits"
    )
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    outside = F.array_compact(
        F.array(*[F.when((F.col(m) < F.col(f"limits.{m}.low")) | (F.col(m) > F.col(f"limits.{m}.high")), F.lit(m)) for m in STEPS])
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        measured.join(limits, same, "left")
        .withColumns({"base_failed": base_failed, "failed": outside})
        .select("doc_id", "text_key", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                "n_repeat_words", "base_failed", "failed", (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"))
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``judge_documents`` rejects, with all columns."""
    row = lambda text_key: F.xxhash64("doc_id", text_key, "lang", "source")
    rejected = stored_alone(
        lambda: judge_documents(docs).where("not kept").select(row(F.col("text_key")).alias("_row")).distinct(), "rejected-documents"
    )
    return docs.withColumn("_row", row(F.xxhash64("text"))).join(rejected, "_row", "left_anti").drop("_row")
