"""Every repeated block goes from the later document, and one copy always stays."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

from panelcast.llm.repeated_lines import patience_matches, repeated_places, without_repeated_lines


def test_alignment():
    assert patience_matches(list("abcdef"), list("xbcyef")) == [(1, 1), (2, 2), (4, 4), (5, 5)]
    rnd = random.Random(2)
    for _ in range(200):
        a, b = ([rnd.randrange(9) for _ in range(rnd.randrange(15))] for _ in range(2))
        m = patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in m)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(m, m[1:]))
        assert bool(m) == any(x.size for x in SequenceMatcher(None, a, b, False).get_matching_blocks())
    # Moved and repeated blocks.
    assert repeated_places([1, 2, 8, 3, 4], [5] * 5, [3, 4, 7, 1, 2], [5] * 5, 10) == [0, 1, 3, 4]
    assert repeated_places([6] * 5, [20] * 5, [5, 6], [20] * 2, 10) == [0, 1, 2, 3, 4]


def blocks(lines, min_words):
    """All shortest runs of lines with enough words."""
    for i in range(len(lines)):
        for j in range(i + 1, len(lines) + 1):
            if sum(len(x.split()) for x in lines[i:j]) >= min_words:
                yield tuple(lines[i:j])
                break


def test_no_block_is_left_twice_or_lost(spark):
    rnd = random.Random(7)
    pool = [" ".join(f"w{rnd.randrange(500)}" for _ in range(rnd.randrange(1, 15))) for _ in range(60)]
    texts = {i: "\n".join(rnd.choice(pool) for _ in range(rnd.randrange(1, 12))) for i in range(150)}
    texts |= {200: None, 201: "", 202: "\n \n", 203: texts[3], 204: "only here"}
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, gone int")
    out = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert len(out) == len(texts)
    assert (out[200].text, out[201].text, out[202].text, out[204].text) == (None, "", "\n \n", "only here")
    assert out[203].text == "" or len(out[203].text.split()) < 10 * 12
    seen, before = set(), set()
    for i in sorted(texts):
        lines = [x for x in (texts[i] or "").split("\n") if x.strip()]
        left = (out[i].text or "").split("\n")
        whole = list(blocks(lines, 10))
        repeated = [b for b in whole if b in before]
        covered = {x for b in repeated for x in b}
        # What was cut stood in an earlier document; long lines that did are gone.
        assert set(lines) - set(left) <= covered
        assert not [x for x in left if len(x.split()) >= 10 and (x,) in before]
        before |= set(whole)
        seen |= set(left)
    assert {x for t in texts.values() for x in (t or "").split("\n") if x.strip()} <= seen


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
