"""Near-duplicate groups equal those of comparing every two documents."""

from __future__ import annotations

import random
import re

from panelcast.llm.near_duplicates import near_duplicates
from panelcast.llm.sketching import bin_bounds, sketch
from panelcast.llm.shingles import WordHashes, shingle_hashes


def brute(rows):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    ids = sorted(sets)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                inter = len(sets[a] & sets[b])
                if inter and 100 * inter >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in ids}


def test_equals_comparing_all_pairs(spark):
    rnd = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "ONE two"), (6, "one"), (7, " one")]
    for base in range(12):
        words = [f"w{rnd.randrange(4000)}" for _ in range(rnd.choice([8, 60, 400]))]
        for copy in range(12):
            w = list(words)
            for _ in range(rnd.randrange(4)):
                w[rnd.randrange(len(w))] = f"x{rnd.randrange(99)}"
            rows.append((100 + base * 20 + copy, " ".join(w)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == brute(rows)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    docs = spark.createDataFrame([(9, "a b c d e f"), (9, "a b c d e f"), (8, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == [(8, 2, 8, True), (9, 2, 8, False), (9, 2, 8, False)]


def test_sketches_fill_and_estimate():
    words, bounds = WordHashes(), bin_bounds(100)
    text = " ".join(f"t{i}" for i in range(1000))
    a = sketch(shingle_hashes(text, words), bounds)
    b = sketch(shingle_hashes(" ".join(f"t{i}" for i in range(100, 1100)), words), bounds)
    assert abs((a == b).mean() - 892 / 1096) < 0.15
    assert (sketch(shingle_hashes("alone", words), bounds) > 0).all()
