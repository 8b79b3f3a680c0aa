"""The filter audit against filtering every document in every order.  All texts are made up."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from webtide.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, lang string, part string, failed int"


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        f for f, fails in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
        }.items() if fails
    }


def audited(docs, labels):
    """Rows by part, order and step, from the documents themselves."""
    seen, out, shapley = {}, Counter(), Counter()
    for i, text, _ in docs:
        seen[text or ""] = min(i, seen.get(text or "", i))
    judged = [(i, lang or "", failed(text or "") | ({"E"} if seen[text or ""] < i else set())) for i, text, lang in docs]
    for order in map("".join, permutations("ABCDE")):
        for i, part, fails in judged:
            gone = False
            for step, f in enumerate(order, 1):
                now = f in fails and not gone
                quality, toxic = labels.get(i, (0, 0))
                add = [not gone and not now, now, f in fails and gone, fails == {f}, now and quality == 1, now and toxic == 1]
                for k, x in enumerate(add):
                    out[part, order, step, k] += x
                shapley[part, f] += now
                gone |= now
    parts = {part for _, part, _ in judged}
    return {
        (p, o, s, *(out[p, o, s, k] for k in range(6)), shapley[p, o[s - 1]])
        for p in parts for o in map("".join, permutations("ABCDE")) for s in range(1, 6)
    }


@pytest.fixture(scope="module")
def docs():
    long = " ".join(f"w{i}" for i in range(250))
    texts = [long, long, "Ab Cd", "Ab Cd", None, "", " \n", long + " #", "same " * 300, "SAME " * 300, long + "\x0bx|Y", long, "Ab Cd", None]
    # The smallest id of most texts comes last, so that earlier counts have to be taken back.
    return [(100 - i, t, [None, "en", "de", ""][i % 4]) for i, t in enumerate(texts)]


def test_any_order_of_files_gives_the_same_audit(spark, docs, tmp_path):
    labels = {i: (i % 2, i % 3 % 2) for i, _, _ in docs if i % 5}
    table = spark.createDataFrame([(i, *l) for i, l in labels.items()], "doc_id long, quality int, toxic int")
    want = audited(docs, labels)
    for name, rows in {"falling": docs, "rising": docs[::-1]}.items():
        folder, out = str(tmp_path / name), str(tmp_path / f"{name}-out")
        # Half of the documents arrive after the first run, which a second one continues.
        for half in (rows[:7], rows[7:]):
            for row in half:
                spark.createDataFrame([(*row, "p", 1)], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
            stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 3).parquet(folder)
            got = audit_filters(stream, table, out, buckets=3)
        assert {tuple(r) for r in got.collect()} == want


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "none")), labels).count() == 0
