import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from corpus import SCHEMA, odd_rows, text
from estimark.llm import fingerprints, language, licenses, quality, toxicity


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)


def test_quality_ranks_held_out_texts(spark):
    good = [text(i, 60) + "." for i in range(200)]
    bad = [" ".join(w + "!!" for w in text(i, 60).upper().split()) if i % 2 else f"{text(i, 2)} " * 40
           for i in range(200)]
    docs = documents(spark, good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"))
    model = quality.fit_quality(docs, labels.where("doc_id % 4 > 0"))
    score = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert min(score[i] for i in range(0, 200, 4)) > max(score[i] for i in range(200, 400, 4))
    kept = quality.keep_good(docs.withColumn("score", F.lit(1)), labels)
    assert kept.columns == [*docs.columns, "score"]
    assert abs(kept.count() - 200) <= 2
    odd = spark.createDataFrame(odd_rows(), SCHEMA)
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd, model).collect())
    assert {r["score"] for r in quality.score_quality(odd, quality.fit_quality(odd, labels.limit(0))).collect()} == {0.5}
    assert quality.score_quality(odd.limit(0), model).count() == 0


def test_quality_learns_from_every_labelled_text(spark):
    """Blocks hold every document, also when one label is rare, and more than a few thousand count."""
    rows = spark.range(9000).select(F.col("id").alias("doc_id"), (F.col("id") % 300 > 0).cast("int").alias("label"),
                                    F.encode(F.col("id").cast("string"), "utf-8").alias("x"))
    blocks = quality.comparison_blocks(rows, {0: 30, 1: 8970}).collect()
    assert sorted(int(x) for b in blocks for x in b["good"]) == [i for i in range(9000) if i % 300]
    assert {int(x) for b in blocks for x in b["bad"]} == set(range(0, 9000, 300))
    assert all(b["good"] and b["bad"] for b in blocks)

    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "Good plain words.").otherwise(
        "BAD!! WORDS!!").alias("text"))
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    seen = quality.labelled_features(docs, labels, "doc_id", "text", "quality")
    assert {r["label"]: r["count"] for r in seen.groupBy("label").count().collect()} == {0: 4500, 1: 4500}


def test_kept_share_is_exact_in_large_tables(spark):
    """As many texts are rejected as labels mark bad, though the made-up labels say little about the texts."""
    docs = spark.range(14000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.transform(
        F.sequence(F.lit(1), 5 + F.col("id") % 40), lambda i: F.substring(F.md5((F.col("id") * 50 + i).cast("string")), 1, 5))).alias("text"))
    labels = docs.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 2).cast("int").alias("quality"))
    good = labels.where("quality = 1").count()
    assert abs(quality.keep_good(docs, labels).count() - good) <= 2


def test_quality_pair_sums_equal_a_loop_over_pairs():
    draw = np.random.default_rng(1)
    good, bad, w = draw.normal(size=(5, 3)), draw.normal(size=(4, 3)), draw.normal(size=3)
    gradient, curve = np.zeros(3), np.zeros((3, 3))
    for d in (g - b for g in good for b in bad):
        p = 1 / (1 + np.exp(w @ d))
        gradient, curve = gradient - p * d, curve + p * (1 - p) * np.outer(d, d)
    assert np.allclose(quality.pair_sums(good, bad, w), [20, *gradient, *curve.ravel()])


def test_quality_weights_minimise_the_loss_over_all_pairs(spark):
    """Documents of different blocks are compared too; the features are made up."""
    draw = np.random.default_rng(2)
    k, n = quality.N_FEATURES, 1300
    x = np.zeros((2 * n, k), np.float32)
    x[:, :3] = draw.normal(size=(2 * n, 3)) + np.repeat([[0.8, 0, -0.4], [0, 0, 0]], n, axis=0)
    rows = spark.createDataFrame([(i, int(i < n), bytearray(r.tobytes())) for i, r in enumerate(x)], "doc_id long, label int, x binary")
    blocks = quality.comparison_blocks(rows, {0: n, 1: n}).cache()
    assert blocks.count() == 3
    w = quality.rank_pairs(blocks, np.zeros(k), np.ones(k))
    sums = quality.pair_sums(x[:n].astype(float), x[n:].astype(float), w)
    assert np.abs(w[:3]).max() > 0.3 and np.abs(sums[1:k + 1] / sums[0] + 1e-3 * w).max() < 1e-6


def test_toxicity_finds_misspelt_insults_in_long_texts(spark):
    """The insults are made-up words."""
    draw = random.Random(3)
    insults = ["grobnak", "vilschmut", "zorpling"]

    def toxic(i, spell):
        own = text(i, 80 + i % 200).split()
        for _ in range(3):
            own[draw.randrange(len(own))] = spell(draw.choice(insults))
        return " ".join(own)
    clean = [text(1000 + i, 80 + i % 200) for i in range(300)]
    rude = [toxic(i, str) for i in range(270)] + [toxic(i, lambda w: w[:4] + w[3:]) for i in range(270, 300)]
    docs = documents(spark, clean + rude)
    labels = docs.select("doc_id", (F.col("doc_id") >= 300).cast("int").alias("toxic")).where(
        "doc_id < 240 or doc_id between 300 and 539")
    model = toxicity.fit_toxicity(docs, labels)
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([score[i] >= toxicity.THRESHOLD for i in range(540, 570)]) > 0.9
    assert np.mean([score[i] > score[j] for i in range(570, 600) for j in range(240, 300)]) > 0.8
    assert np.mean([score[i] >= toxicity.THRESHOLD for i in range(240, 300)]) < 0.1
    odd = spark.createDataFrame(odd_rows(), SCHEMA)
    found = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(odd, model).collect()}
    assert found[4] == found[5] == found[6] == 0 and all(0 <= s <= 1 for s in found.values())
    assert {r["score"] for r in toxicity.score_toxicity(odd, toxicity.fit_toxicity(odd, labels.limit(0))).collect()} == {0}


def test_language_of_held_out_texts(spark):
    from corpus import words
    texts = [" ".join(words(i, 30, ["abcde", "defgh", "жзийк"][i % 3])) for i in range(240)]
    docs = documents(spark, texts).withColumn("lang", F.expr("array('x', 'y', 'z')[cast(doc_id % 3 as int)]"))
    model = language.fit_language(docs, docs.where("doc_id < 180"))
    found = {r["doc_id"]: r for r in language.predict_language(docs, model).collect()}
    assert np.mean([found[i]["lang_pred"] == "xyz"[i % 3] for i in range(180, 240)]) > 0.95
    assert (model.weights == 0).mean() > 0.5
    odd = {r["doc_id"]: r for r in language.predict_language(
        spark.createDataFrame(odd_rows() + [(77, "12 34 !", None, None, None)], SCHEMA), model).collect()}
    assert {odd[i]["lang_pred"] for i in (4, 5, 6, 77)} == {"und"} and odd[1]["lang_pred"] in "xyz"
    unknown = language.fit_language(docs, docs.limit(0))
    assert {r["lang_pred"] for r in language.predict_language(docs, unknown).collect()} == {"und"}


def test_licence_phrases_match_a_word_by_word_search(spark):
    texts = [r[1] for r in odd_rows()] + [
        "Licensed under the MIT License.", "CC BY-NC cc by nc", "under the MIT-ish license", "xcc by nc",
        "Apache License, Version 2.0 and under the mit license", "the apache license version", "by nc cc by",
        "Permission is hereby granted, free of charge, to every person obtaining one copy of this software and its "
        "associated documentation files", "é under the mit licenseé", "cc by", "nc"]
    found = {}
    for r in licenses.license_spans(documents(spark, texts)).collect():
        found.setdefault(r["doc_id"], []).append(r)
    for i, t in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        places = sorted((label, p) for phrase, label in licenses.PHRASES.items()
                        for p in range(len(own)) if own[p:p + len(phrase.split())] == phrase.split())
        assert sorted((r["label"], r["first_word"]) for r in found[i] if r["literal"]) == places
        assert [r["last_word"] for r in found[i] if r["label"] is None] == [len(own)]
    edited = found[len(odd_rows()) + 7]
    assert {r["label"] for r in edited} == {None, "mit"}
    assert licenses.license_spans(documents(spark, texts).limit(0)).count() == 0


def nearness(spark, pairs):
    docs = spark.createDataFrame(pairs, "a string, b string")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(docs, "a", "x"), "b", "y")
    return [r["n"] for r in both.select(fingerprints.likeness(F.col("x"), F.col("y")).alias("n")).collect()]


def test_fingerprints_follow_edits(spark):
    texts = ["\n".join(text(10 * i + j, 30) for j in range(20)) for i in range(3)]
    lines = texts[0].split("\n")
    changed, more = [*lines[:13], "something else", *lines[14:]], [*lines[:5], "a new line", *lines[5:]]
    docs = spark.createDataFrame([(1, texts[0], "\n".join(changed)), (2, texts[1], texts[1]), (3, None, ""), (4, "", "a"),
                                  (5, texts[0], "\n".join(more)), (6, texts[0], "\n".join(lines[2:]))],
                                 "doc_id long, a string, b string")
    found = {r["doc_id"]: (r["edited"], r["removed"]) for r in fingerprints.edited_paragraphs(docs, "a", "b").collect()}
    assert found == {1: ([13], [13]), 2: ([], []), 3: ([], []), 4: ([0], [0]), 5: ([5], []), 6: ([], [0, 1])}
    near = nearness(spark, [(texts[0], "\n".join(changed)), (texts[1], texts[1]), (None, ""), ("", "a"), (texts[0], texts[2])])
    assert 0.9 < near[0] < 1 and near[1] == near[2] == 1 and near[3] == 0 and near[4] < 0.2


def test_insertions_leave_the_rest_alike(spark):
    line, long = text(77, 200), text(78, 9000)
    assert min(nearness(spark, [(line, "x" + line), (line, line + "x"), (line, "\n" + line), (long, "x" + long),
                                (long, long[:20_000] + " new " + long[20_000:]), ("漢字" * 9 + line, "x" + "漢字" * 9 + line)])) > 0.9


def test_likeness_of_long_texts_is_close_to_their_shared_part(spark):
    a, b, c = (text(i, 8000) for i in (80, 81, 82))
    assert abs(nearness(spark, [(a + "\n" + b, a + "\n" + c)])[0] - 0.5) < 0.1


def test_toxicity_learns_from_long_texts(spark):
    """All toxic examples are long; the insults are made-up words."""
    def rude(i):
        own = text(i, 6000).split()
        own[::40] = ["grobnak", "vilschmut", "zorpling"] * 50
        return " ".join(own)
    texts = [text(2000 + i, [100, 6000][i % 2]) for i in range(60)] + [rude(3000 + i) for i in range(60)]
    docs = documents(spark, texts + [rude(1), text(2, 6000)])
    labels = docs.where("doc_id < 120").select("doc_id", (F.col("doc_id") >= 60).cast("int").alias("toxic"))
    assert min(len(t) for t in texts[60:]) > 20_000
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert score[120] > 0.9 and score[121] < 0.1
