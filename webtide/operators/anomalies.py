"""Requests that are unusual for their site, or that reach blocked paths in disguise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtide.operators.blocklist import blocked_segs, blocklist_entries
from webtide.operators.profiles import value_counts


def unusual_values(later: DataFrame, profile: DataFrame, attrs: list[str], limit: float = 0.01) -> DataFrame:
    """One row per (visit, attribute) whose value has a share below ``limit`` in the site's profile.

    ``later``: hit_id, host and ``attrs``; ``profile``: the result of
    ``value_counts`` over earlier visits.  Sites without a profile give no rows.

    Values are judged once per site, not once per visit.  Usual values never leave
    that step, so visits are only joined with the few unusual ones.
    """
    seen = value_counts(later, "host", attrs).select("entity", "attr", "value").alias("s")
    totals = profile.groupBy("entity").agg(F.max("total").alias("total"))
    known = profile.select("entity", "attr", "value", "n").alias("k")
    same = (F.col("s.entity") == F.col("k.entity")) & (F.col("s.attr") == F.col("k.attr")) & F.col("s.value").eqNullSafe(F.col("k.value"))
    judged = seen.join(known, same, "left").select("s.*", F.coalesce("n", F.lit(0)).alias("n")).join(totals, "entity")
    rare = judged.where(F.col("n") / F.col("total") < limit).alias("r")
    long = later.select("hit_id", "host", *[F.col(a).cast("string").alias(a) for a in attrs]).unpivot(["hit_id", "host"], attrs, "attr", "value").alias("v")
    hit = (F.col("v.host") == F.col("r.entity")) & (F.col("v.attr") == F.col("r.attr")) & F.col("v.value").eqNullSafe(F.col("r.value"))
    return long.join(rare, hit).select("v.hit_id", "v.host", "v.attr", "v.value", "r.n", "r.total")


def plain_path(segs: Column | str) -> Column:
    """A path as a web server may read it: unescaped, lower-cased and with dot segments resolved.

    Escapes are bytes and may be nested.  To keep bytes that form no character, the
    text is handled with one character per byte, and the result stays in that form.
    """
    text = F.decode(F.array_join(segs, "/").cast("binary"), "ISO-8859-1")
    escape = "^[0-9A-Fa-f]{2}"

    def unescaped(part: Column) -> Column:
        byte = F.decode(F.unhex(F.substring(part, 1, 2)), "ISO-8859-1")
        return F.when(part.rlike(escape), F.concat(byte, F.substr(part, F.lit(3)))).otherwise(F.concat(F.lit("%"), part))

    def unescape(t: Column) -> Column:
        parts = F.split(t, "%")
        return F.concat(parts[0], F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), unescaped), ""))

    # A pass takes two characters off, so this many passes are enough for any nesting.
    passes = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) / 2).cast("int"))
    nested = F.aggregate(passes, text, lambda t, _: F.when(t.rlike("%[0-9A-Fa-f]{2}"), unescape(t)).otherwise(t))
    text = F.when(text.contains("%"), nested).otherwise(text)
    text = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    pieces = F.filter(F.transform(F.split(text, "/"), lambda p: F.trim(p)), lambda p: (p != "") & (p != "."))
    up = lambda kept: F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))
    return F.aggregate(pieces, F.array().cast("array<string>"), lambda kept, p: F.when(p == "..", up(kept)).otherwise(F.concat(kept, F.array(p))))


def disguised_visits(v: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Visits that match no blocklist entry as they are, but do in plain form, with the ids of these entries."""
    entries = blocklist_entries(blocklist)
    plain = entries.select("entry_id", plain_path("segs").alias("plain")).where(F.size("plain") > 0)
    blocked = plain.groupBy("plain").agg(F.array_sort(F.collect_list("entry_id")).alias("entry_ids"))
    paths = v.select("segs").distinct().join(blocked_segs(entries), "segs", "left_anti")
    hidden = paths.withColumn("plain", plain_path("segs")).join(blocked, "plain").select("segs", "entry_ids")
    return v.join(hidden, "segs").select("hit_id", "host", "segs", "entry_ids")
