"""Token counts of whole texts, as a byte-pair vocabulary with byte fallback gives them.

No merge can cross two neighbouring characters that stand together in no piece of the
vocabulary, so texts are cut there. The resulting pre-tokens of many texts lie side by
side in one ragged array of symbols. Each round finds the lowest-ranked pair of every
pre-token and merges it in all of them at once; pre-tokens without a pair left drop out,
and the symbols that survive are the tokens. Equal pre-tokens are merged once.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.shingles import mix

CHUNK = 2_000_000  # characters whose arrays are held at a time
NONE = np.iinfo(np.int32).max
_STEP = np.uint64(0xD1342543DE82EF95)


@dataclass
class Merges:
    """A vocabulary as arrays. Symbols are the characters that occur in pieces, numbered
    from 1, then the longer pieces; 0 stands for any other character."""

    model: bytes
    chars: np.ndarray  # code points, sorted
    together: np.ndarray  # [a, b]: some piece holds character a right before b
    pairs: np.ndarray  # left symbol * symbols + right symbol, sorted
    merged: np.ndarray  # symbol each pair becomes
    ranks: np.ndarray  # of each pair, 0 first; pieces of equal score share a rank
    tokens: np.ndarray  # tokens a symbol stands for when it survives
    symbols: int

    @cached_property
    def normalizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def number(self) -> np.ndarray:
        """Symbol of every code point."""
        out = np.zeros(0x110000, np.int32)
        out[self.chars] = np.arange(1, len(self.chars) + 1)
        return out

    @cached_property
    def table(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Rank and merged symbol of each pair."""
        left, right = (side.tolist() for side in divmod(self.pairs, self.symbols))
        return dict(zip(zip(left, right), zip(self.ranks.tolist(), self.merged.tolist())))

    def __getstate__(self) -> dict:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in ``pairs``, or -1."""
        key = left.astype(np.int64) * self.symbols + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, at, -1)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at = self.look_up(left, right)
        return np.where(at >= 0, self.ranks[at], NONE).astype(np.int32)


def read_merges(path: str) -> Merges:
    """The vocabulary of a sentencepiece model of the byte-pair kind with byte fallback."""
    with open(path, "rb") as f:
        model = f.read()
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = sp.get_piece_size()
    if not any(map(sp.is_byte, range(size))):
        raise ValueError("the vocabulary has no pieces for single bytes")
    plain = [i for i in range(size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
    score = {sp.id_to_piece(i): sp.get_score(i) for i in plain}
    chars = sorted({c for piece in score for c in piece})
    long = [piece for piece in score if len(piece) > 1]
    number = {s: i for i, s in enumerate([*chars, *long], 1)}
    steps = {s: r for r, s in enumerate(sorted({score[piece] for piece in long}, reverse=True))}
    together = np.zeros((len(chars) + 1, len(chars) + 1), bool)
    pairs = []
    for piece in long:
        for k in range(1, len(piece)):
            together[number[piece[k - 1]], number[piece[k]]] = True
            if piece[:k] in number and piece[k:] in number:
                pairs.append((number[piece[:k]] * (len(number) + 1) + number[piece[k:]], number[piece], steps[score[piece]]))
    keys, merged, ranks = np.array(sorted(pairs), np.int64).reshape(-1, 3).T
    return Merges(
        model, np.array([ord(c) for c in chars]), together, keys, merged.astype(np.int32), ranks.astype(np.int32),
        np.array([0, *(1 if c in score else len(c.encode()) for c in chars), *(1 for _ in long)], np.int32),
        len(number) + 1,
    )


def merge_in_order(symbols: list[int], m: Merges) -> int:
    """Tokens of one sequence, merged pair by pair: lowest rank first, then leftmost."""
    n = len(symbols)
    before, after = list(range(-1, n - 1)), [*range(1, n), -1]
    held = list(symbols)
    waiting: list[tuple[int, int, int, int]] = []

    def offer(i: int, j: int) -> None:
        if i >= 0 and j >= 0 and (found := m.table.get((held[i], held[j]))):
            heapq.heappush(waiting, (found[0], i, held[i], held[j]))

    for i in range(n - 1):
        offer(i, i + 1)
    while waiting:
        _, i, left, right = heapq.heappop(waiting)
        j = after[i]
        if held[i] != left or j < 0 or held[j] != right:
            continue  # one of the two has merged with another since
        held[i], held[j] = m.table[left, right][1], -1
        after[i] = after[j]
        if after[i] >= 0:
            before[after[i]] = i
        offer(before[i], i)
        offer(i, after[i])
    return int(m.tokens[[s for s in held if s >= 0]].sum())


def merge_ragged(symbols: np.ndarray, lengths: np.ndarray, m: Merges) -> np.ndarray:
    """Tokens of each sequence (none empty); ``symbols`` holds them one after the other.

    All pairs of a sequence's lowest rank merge at once, unless that lets a pair of no
    higher rank arise, which would have come before some of them: such a sequence is
    merged pair by pair.
    """
    tokens = np.zeros(len(lengths), np.int64)
    names = np.arange(len(lengths))
    rank = m.rank(symbols, np.append(symbols[1:], 0))
    rank[np.cumsum(lengths) - 1] = NONE
    while len(names):
        starts = np.cumsum(lengths) - lengths
        lowest = np.minimum.reduceat(rank, starts)
        owner = np.repeat(np.arange(len(names)), lengths)
        at = np.flatnonzero((rank == lowest[owner]) & (rank < NONE))
        # Of pairs that overlap, every other one merges, from the left.
        first = np.append(True, np.diff(at) > 1)[: len(at)]
        run = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        new, kept = symbols.copy(), np.ones(len(symbols), bool)
        new[at] = m.merged[m.look_up(symbols[at], symbols[at + 1])]
        kept[at + 1] = False
        merges = np.bincount(owner[at], minlength=len(names))
        fresh = np.zeros(len(symbols), bool)
        fresh[at] = True
        new, fresh, new_rank, new_owner = new[kept], fresh[kept], rank[kept], owner[kept]
        # Ranks change at merged symbols and right before them.
        fix = np.flatnonzero(fresh | np.append(fresh[1:], False))
        inside = np.append(new_owner[1:], -1)[fix] == new_owner[fix]
        new_rank[fix] = np.where(inside, m.rank(new[fix], np.append(new[1:], 0)[fix]), NONE)
        early = new_owner[fix][new_rank[fix] <= lowest[new_owner[fix]]]
        unsafe = np.zeros(len(names), bool)
        unsafe[early] = True
        unsafe &= merges > 1
        for k in np.flatnonzero(unsafe):
            tokens[names[k]] = merge_in_order(symbols[starts[k] : starts[k] + lengths[k]].tolist(), m)
        done = merges == 0
        if done.any():
            tokens[names[done]] = np.add.reduceat(m.tokens[symbols], starts)[done]
        on = ~(done | unsafe)
        symbols, rank = new[on[new_owner]], new_rank[on[new_owner]]
        names, lengths = names[on], (lengths - merges)[on]
    return tokens


def _chunks(texts: Iterator[str], m: Merges) -> Iterator[tuple[list[str], list[int]]]:
    """The normalised texts in chunks of about ``CHUNK`` characters, with the place of the
    text each part is from. Longer texts are cut where no piece can reach across."""
    held, places, size = [], [], 0
    for place, text in enumerate(texts):
        text = m.normalizer.normalize(text)
        start = 0
        while start < len(text):
            end = min(len(text), start + CHUNK - size)
            look = 64
            while end < len(text):
                near = m.number[_code_points(text[end - 1 : end + look])]
                cuts = np.flatnonzero(~m.together[near[:-1], near[1:]])
                if len(cuts):
                    end += int(cuts[0])
                    break
                end = min(len(text), end + look)
                look *= 2
            held.append(text[start:end])
            places.append(place)
            size += end - start
            start = end
            if size >= CHUNK:
                yield held, places
                held, places, size = [], [], 0
    if held:
        yield held, places


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def count_tokens(texts: list[str], m: Merges) -> np.ndarray:
    """Tokens of each text."""
    total = np.zeros(len(texts), np.int64)
    for parts, places in _chunks(iter(texts), m):
        points = _code_points("".join(parts))
        symbols = m.number[points]
        sizes = np.array([len(p) for p in parts])
        begins = np.cumsum(sizes) - sizes
        cut = np.append(True, ~m.together[symbols[:-1], symbols[1:]])
        cut[begins] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(np.append(starts, len(symbols)))
        # A lone character needs no merging: it is a token, or as many as it has bytes.
        lone = symbols[starts]
        counts = np.where(lone > 0, m.tokens[lone], 1 + sum((points[starts] >= b).astype(np.int64) for b in (0x80, 0x800, 0x10000)))
        several = np.flatnonzero(lengths > 1)
        if len(several):
            place = np.arange(len(symbols)) - np.repeat(starts, lengths)
            keys = np.add.reduceat(mix(symbols.astype(np.uint64) + place.astype(np.uint64) * _STEP), starts)[several]
            same, _ = pd.factorize(keys)
            _, one = np.unique(same, return_index=True)
            one = several[one]
            n = lengths[one]
            flat = np.repeat(starts[one] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            counts[several] = merge_ragged(symbols[flat], n, m)[same]
        total += np.bincount(np.repeat(places, sizes)[starts], counts, len(texts)).astype(np.int64)
    return total


def with_token_counts(docs: DataFrame, merges: Merges, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add a column of token counts to ``docs``; a column of that name is replaced.

    No begin, end or special tokens are added, and their strings inside a text count as
    plain text. Null and empty texts have 0 tokens. A text is never cut short; one of
    millions of characters is counted in parts. Only a stretch that the vocabulary
    allows no cut in (one letter repeated without end, say) is held as a whole.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(count_tokens(batch.fillna("").tolist(), merges))

    return docs.withColumn(name, count(F.col(text)))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 4096,
) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes a context of ``limit``
    tokens. The vocabulary is piece_bpe_32k.model in ``tokenizer_dir``, by default the
    folder that TOKENIZER_DIR names."""
    merges = read_merges(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return with_token_counts(docs, merges).select(
        "doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
