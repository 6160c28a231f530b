"""Ratios equal those of a plain count in Python, and scores hold on labels kept apart."""

from __future__ import annotations

import math
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from panelcast.llm.toxicity import (
    DISCOUNT, SHARED, STEM, count_expressions, fit_toxicity, log_ratios, score_toxicity, toxicity_scores, words,
)


def invented(rnd, toxic):
    """Made-up words for the test; toxic texts hold some with the stem 'grubl'."""
    words = ["".join(rnd.choice(["ta", "mi", "so", "re", "lun"]) for _ in range(3)) for _ in range(rnd.randrange(20, 200))]
    for _ in range(max(2, len(words) // 40) if toxic else 0):
        words[rnd.randrange(len(words))] = "grubl" + rnd.choice(["an", "ek", "ost", "i"])
    return " ".join(words)


def test_held_out_accuracy(spark):
    rnd = random.Random(1)
    rows = [(i, invented(rnd, i % 8 == 0), int(i % 8 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t, 7) for i, t, _ in rows] + [(5000, None, 7), (5001, "", 7)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(1, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.toxicity for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert len(got) == 1202 and got[5000] == got[5001] < 0.3
    apart = [(got[i] >= 0.3) == bool(y) for i, _, y in rows if i % 3 == 0]
    assert np.mean(apart) > 0.98


def test_stem_of_common_syllables(spark):
    """A stem that one ordinary text in three also holds, and that toxic texts repeat."""
    rnd = random.Random(4)
    syllables = [a + b for a in "mstrlknv" for b in "aio"][:20]
    rows = []
    for i in range(1200):
        # Made-up words for the test; in toxic texts 'misota' begins several of them.
        words = ["".join(rnd.choice(syllables) for _ in range(4)) for _ in range(150)]
        for k in range(6 if i % 8 == 0 else 0):
            words[rnd.randrange(150)] = "misota" + rnd.choice(syllables)
        rows.append((i, " ".join(words), int(i % 8 == 0)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3], "doc_id long, toxic int")
    got = {r.doc_id: r.toxicity for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert np.mean([got[i] >= 0.3 for i, _, y in rows if i % 3 == 0 and y]) > 0.9
    assert np.mean([got[i] >= 0.3 for i, _, y in rows if i % 3 == 0 and not y]) < 0.05


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert score_toxicity(docs, model).first().toxicity < 0.01
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_ratios_equal_a_plain_count(spark):
    rnd = random.Random(3)
    rows = [(" ".join(rnd.choice("abé") * rnd.randrange(1, 3) + rnd.choice(["", "xyz", "w" * 14]) for _ in range(9)), i % 4) for i in range(40)]
    counts = {}
    for text, part in rows:
        for word in set(re.findall(r"\w+", text)):
            for k in [0, *range(1, min(STEM + 1, len(word)))]:
                counts.setdefault((k, word[:k] if k else word), [0] * 4)[part] += 1
    want = {}
    for (k, gram), c in counts.items():
        level = [v for (j, _), v in counts.items() if j == k]
        both = [(c[1] + c[3], [v[1] + v[3] for v in level]), (c[0] + c[2], [v[0] + v[2] for v in level])]
        shared = sum(c) / sum(map(sum, level))
        p = [(max(own - DISCOUNT, 0) + (DISCOUNT * sum(v > 0 for v in all_) + SHARED * sum(all_)) * shared) / sum(all_) for own, all_ in both]
        want[k, gram] = math.log(p[0] / p[1])
    docs = spark.createDataFrame(rows, "text string, part int")
    names = spark.createDataFrame(list(want), "length int, gram string").withColumn("expression", F.xxhash64("length", "gram"))
    got = {(r.length, r.gram): r.by_all for r in log_ratios(count_expressions(docs)).join(names, ["length", "expression"]).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[g], want[g], abs_tol=1e-9) for g in want)


def test_scripts_score_alike(spark):
    """One made-up corpus, in Latin, Cyrillic and Chinese characters."""
    rnd = random.Random(6)
    latin = [(i, invented(rnd, i % 8 == 0), int(i % 8 == 0)) for i in range(800)]
    for first, same in ((0x61, True), (0x430, True), (0x4E00, False)):
        move = {97 + k: first + k for k in range(26)}
        docs = spark.createDataFrame([(i, t.translate(move)) for i, t, _ in latin], "doc_id long, text string")
        labels = spark.createDataFrame([(i, y) for i, _, y in latin if i % 3], "doc_id long, toxic int")
        got = {r.doc_id: r.toxicity for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
        assert np.mean([(got[i] >= 0.3) == bool(y) for i, _, y in latin if i % 3 == 0]) > 0.98
        if same:
            expected = got if first == 0x61 else expected
            assert all(math.isclose(got[i], expected[i], abs_tol=1e-9) for i in got)


def test_words(spark):
    texts = ["Été x9, a_b", "東京abc", None, "..", "z" * 100_000]
    got = [r.w for r in spark.createDataFrame([(t,) for t in texts], "text string").select(words().alias("w")).collect()]
    assert got == [["été", "x9", "a", "b"], ["abc", "東京", "京"], [], [], ["z" * 100_000]]


def test_unspaced_scripts_are_told_by_any_character(spark):
    """Also by the rarest: their numbers are compared before their scripts."""
    scripts = "|".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
    every = spark.createDataFrame([(chr(i),) for i in range(1, 0x32000) if not 0xD800 <= i < 0xE000], "c string")
    texts = every.select("c", F.concat(F.lit("a"), "c", F.lit("b "), "c").alias("text")).where(F.col("c").rlike(scripts))
    assert texts.count() > 90_000
    assert texts.where(~F.array_contains(words(), F.col("c"))).count() == 0


def test_words_are_found_about_as_fast_as_letters(spark):
    text = spark.range(1).select(F.repeat(F.lit("some words of latin letters "), 100_000).alias("text")).localCheckpoint()

    def seconds(found):
        taken = []
        for _ in range(4):
            start = time.perf_counter()
            text.select(F.size(found)).collect()
            taken.append(time.perf_counter() - start)
        return min(taken)

    assert seconds(words()) < 3 * seconds(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))


def test_held_out_labels_are_not_read(spark, tmp_path):
    rnd = random.Random(8)
    rows = [(i, invented(rnd, i % 8 == 0), int(i % 8 == 0)) for i in range(400)] + [(400, None, 0), (400, None, 0)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:400]], "doc_id long, toxic int")
    hidden = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = []
    for name, told in (("a", labels), ("b", labels.withColumn("toxic", F.when(hidden, 1 - F.col("toxic")).otherwise(F.col("toxic"))))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        told.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        found.append(sorted(map(tuple, toxicity_scores(spark, f"{tmp_path}/{name}").collect())))
    assert found[0] == found[1] and len(found[0]) == 402
    assert all(p == int(s >= 0.3) for _, _, s, p in found[0]) and 0 < sum(h for _, h, _, _ in found[0]) < 200
