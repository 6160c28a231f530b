"""Find short license notices in texts, also misspelt ones.

A notice may differ from its phrase by a few edits. Cut into one piece more than
edits allowed, at least one piece of the phrase must stand unchanged in the text:
the pieces are searched as plain bytes, and only around their places does bounded-
error matching verify the notice and report its span, in whole words. The search
runs on the text's words, lower-cased in A-Z and joined by single spaces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """A phrase of a license; ``base`` phrases also count where they stand exactly.

    Of all ``edits``, the word that names the license may take one for every five of
    its letters, so that neither "emit license" nor "cache license" is a notice.
    """

    phrase: str
    label: str
    edits: int
    base: bool = False
    name: str = ""


NOTICES = (
    Notice("gnu general public license", "gpl", 3, base=True, name="gnu"),
    Notice("apache license", "apache", 2, base=True, name="apache"),
    Notice("cc by", "cc-by", 0, base=True),
    Notice("mit license", "mit", 1, base=True, name="mit"),
    Notice("gnu lesser general public license", "lgpl", 3, name="lesser"),
    Notice("gnu affero general public license", "agpl", 3, name="affero"),
    Notice("mozilla public license", "mpl", 2, name="mozilla"),
    Notice("bsd license", "bsd", 1, name="bsd"),
    Notice("creative commons attribution", "cc-by", 3, name="commons"),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    Notice("redistribution and use in source and binary forms", "bsd", 5),
)

# Words are digits, letters a-z and everything beyond ASCII; the rest separates them.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


class _Search:
    def __init__(self, notice: Notice):
        self.notice, phrase, n = notice, notice.phrase.encode(), notice.edits + 1
        cuts = [len(phrase) * k // n for k in range(n + 1)]
        self.phrase = phrase
        self.seeds = [(phrase[a:b], a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        self.fuzzy = self._within(phrase, notice.edits)
        self.name = self._within(notice.name.encode(), len(notice.name) // 5) if notice.name else None

    @staticmethod
    def _within(phrase: bytes, edits: int) -> regex.Pattern:
        return regex.compile(b"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(phrase, literal_spaces=True), edits))

    def spans(self, words: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and edits of each place, in bytes of the joined words."""
        tried, found, slack = set(), set(), self.notice.edits + 1
        for seed, offset in self.seeds:
            at = words.find(seed)
            while at >= 0:
                start = at - offset
                if start not in tried:
                    tried.add(start)
                    end = start + len(self.phrase)
                    if start > 0 and words.startswith(b" " + self.phrase + b" ", start - 1):
                        span = (start, end, 0)
                    else:
                        m = self.notice.edits and self.fuzzy.search(words, max(0, start - slack), min(len(words), end + slack))
                        named = m and (not self.name or self.name.search(words, m.start() - 1, m.end() + 1))
                        span = named and (m.start(), m.end(), sum(m.fuzzy_counts))
                    if span:
                        found.add(span)
                at = words.find(seed, at + 1)
        # Of misspelt readings that overlap, the one with the fewest edits stays.
        exact = [s for s in found if not s[2]]
        yield from exact
        for a, b, edits in sorted((s for s in found if s[2]), key=lambda s: (s[2], s[0])):
            if not any(a < y and x < b for x, y, _ in exact):
                exact.append((a, b, edits))
                yield a, b, edits


def scan_notices(docs: DataFrame, notices: Iterable[Notice] = NOTICES) -> DataFrame:
    """doc_id, n_words and ``spans`` of every row of ``docs`` (doc_id, text).

    A span names the label, the first word's place (from 0), the number of words, the
    edits, its likeness to the phrase (1 if exact) and whether it is a base phrase
    standing exactly. Null and empty texts have no words and no spans.
    """
    searches = [_Search(n) for n in notices]

    def read(text: str | None) -> tuple[int, list[tuple]]:
        words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
        line, spans = b" " + b" ".join(words) + b" ", []
        for s in searches:
            if any(seed in line for seed, _ in s.seeds):
                for a, b, edits in s.spans(line):
                    spans.append((
                        s.notice.label, line.count(b" ", 0, a) - 1, line.count(b" ", a, b) + 1, edits,
                        1 - edits / len(s.phrase), s.notice.base and edits == 0,
                    ))
        return len(words), sorted(spans, key=lambda x: x[1:3] + x[:1])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("label", "first_word", "words", "edits", "likeness", "base")
        for batch in batches:
            out = [read(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_words": [n for n, _ in out],
                "spans": [[dict(zip(names, s, strict=True)) for s in spans] for _, spans in out],
            })

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(
        run,
        "doc_id long, n_words long, spans array<struct<label string, first_word long, words long, "
        "edits int, likeness double, base boolean>>",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the places of the exact base phrases."""
    base = F.filter("spans", lambda s: s["base"])
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["first_word"])
    return scan_notices(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names(base).alias("base_labels"), names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["likeness"])), F.lit(0.0)).alias("score"), "spans",
    )
