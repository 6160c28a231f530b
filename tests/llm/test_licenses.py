"""Exact phrases equal a word-by-word search; misspelt ones are found within their edits."""

from __future__ import annotations

import random
import re

from panelcast.llm.licenses import NOTICES, license_notices, scan_notices

BASE = {n.phrase: n.label for n in NOTICES if n.base}


def by_words(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (k, label) for phrase, label in BASE.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()
    ]
    return len(words), places


def test_base_phrases(spark, tmp_path):
    rnd = random.Random(4)
    parts = [*BASE, "MIT", "License", "the", "Apache-\x00License", "cc", "by", "ccby", "CC BY CC BY", "é", "ß_7", "gnu general", "\n", "İ"]
    texts = [" ".join(rnd.choice(parts) for _ in range(rnd.randrange(30))) for _ in range(300)] + [None, "", "...", "mit license " * 5000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in license_notices(spark, str(tmp_path)).collect():
        n, places = by_words(texts[r.doc_id])
        starts = [k for k, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n, len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_other_words_before_license(spark):
    texts = ["emit license", "fit license", "cache license", "mint license", "bad license", "the apachi license", "GNU Lessr General Public License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [s.label for s in r.spans] for r in scan_notices(docs).collect()}
    assert got == {0: [], 1: [], 2: [], 3: [], 4: [], 5: ["apache"], 6: ["lgpl"]}


def test_spans_are_within_their_edits(spark):
    """Each misspelt place is at most its edits away from the phrase, counted letter by letter."""
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rnd, texts = random.Random(9), []
    phrases = {n.phrase: n for n in NOTICES if n.edits}
    for k in range(200):
        phrase = rnd.choice(list(phrases))
        at = rnd.choice([i for i, c in enumerate(phrase) if c != " " and i > phrase.find(" ") and phrase[i - 1] != " "])
        texts.append((k, f"some words {phrase[:at]}{rnd.choice(['', 'q', 'qq'])}{phrase[at + 1:]} follow", phrase))
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in scan_notices(docs).collect()}
    for k, text, phrase in texts:
        read = lambda s: " ".join(text.split()[s.first_word : s.first_word + s.words])
        for s in spans[k]:
            assert min(distance(read(s), p) - s.edits for p, n in phrases.items() if n.label == s.label) <= 0
        typed = distance(" ".join(text.split()[2:-1]), phrase)
        if typed <= 1 and not phrases[phrase].name in phrase.split()[1:]:
            assert phrases[phrase].label in {s.label for s in spans[k]}


def test_misspelt_notices(spark):
    texts = {
        1: "under the MIT licence, as is", 2: "see the GNU Genral Public Lisence v2", 3: "an Apache licence applies",
        4: "submit licenses to the clerk", 5: "Permission is herby granted, free of charge, to any persons obtaining a copy", 6: "no rights",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: [(s.label, s.first_word, s.words, s.edits) for s in r.spans] for r in scan_notices(docs).collect()}
    assert got == {
        1: [("mit", 2, 2, 1)], 2: [("gpl", 2, 4, 3)], 3: [("apache", 1, 2, 1)], 4: [], 5: [("mit", 0, 13, 2)], 6: [],
    }
    assert scan_notices(docs.limit(0)).count() == 0
