"""Vector duplicates against all pairs, and held-out accuracy of the classifiers, on made-up rows."""

from __future__ import annotations

import random

import numpy as np

from webtide.llm import languages, quality_model, vector_dups

SYLLABLES = {"aa": "ka lo mi tu re", "bb": "sch ung ein ich ver", "cc": "eau oux ille ent que"}


def sentence(draw: random.Random, lang: str, n: int = 30) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(n))


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((60, 16))
    near = [x[0] + 0.05 * k * rng.standard_normal(16) for k in range(1, 8)]
    vectors = [v.tolist() for v in [*x, *near, x[1], x[1] * 3]] + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    usable = [i for i in range(69)]
    unit = np.array([vectors[i] for i in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    link = unit @ unit.T >= 0.95
    np.fill_diagonal(link, False)
    root = list(range(len(vectors)))
    for _ in usable:
        for i, j in zip(*np.nonzero(link)):
            root[i] = root[j] = min(root[i], root[j])
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dups.near_duplicate_vectors(rows).collect()}
    links = [*link.sum(axis=1).tolist(), *[0] * 6]
    assert got == {i: (links[i], root[i], root[i] == i) for i in range(len(vectors))}
    assert vector_dups.near_duplicate_vectors(rows.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    draw = random.Random(2)
    rows = [(i, sentence(draw, lang), lang) for i, lang in enumerate(draw.choices(list(SYLLABLES), k=600))]
    odd = [(600, None, "aa"), (601, "", "aa"), (602, "123 !?", None), (None, "kalo", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = languages.predict_languages(docs, languages.fit_languages(docs)).withColumn("held_out", languages.held_out()).collect()
    by_id = {r.doc_id: r for r in got}
    tested = [i for i, _, _ in rows if by_id[i].held_out]
    assert len(got) == 604 and sum(by_id[i].lang_pred == rows[i][2] for i in tested) >= 0.95 * len(tested)
    assert all(by_id[i].lang_pred == "und" for i in (600, 601, 602))
    assert languages.fit_languages(docs.limit(0)).languages == []


def test_quality_of_held_out_texts(spark):
    draw = random.Random(3)
    good = [draw.random() < 0.6 for _ in range(600)]
    texts = [sentence(draw, "aa").capitalize() + "." if g else sentence(draw, "aa", 10).upper() + " $$$ click!!" for g in good]
    docs = spark.createDataFrame([*enumerate(texts), (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = quality_model.score_quality(docs, quality_model.fit_quality(docs, labels)).withColumn("held_out", languages.held_out())
    got = {r.doc_id: r for r in scored.collect()}
    tested = [i for i in range(600) if got[i].held_out]
    assert sum((got[i].score >= 0.7) == good[i] for i in tested) >= 0.95 * len(tested)
    assert got[600].score == got[601].score and all(0 <= r.score <= 1 for r in got.values())
    neutral = quality_model.score_quality(docs, quality_model.fit_quality(docs, labels.limit(0)))
    assert {r.score for r in neutral.collect()} == {0.5}


def test_rare_languages_are_learned(spark):
    # Texts and language names are made up for this test.
    rows = [(i, f"word{i // 10} text{i // 10}", f"l{i // 10:03}") for i in range(1100)] + [(1100 + i, "zzz yyy xxx", "rare") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit_languages(docs)
    assert len(model.languages) == 111
    assert {r.lang_pred for r in languages.predict_languages(docs.where("lang = 'rare'"), model).collect()} == {"rare"}
