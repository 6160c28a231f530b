"""Counts equal those of the library the vocabulary is made for."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from panelcast.llm import token_counts as T

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def merges():
    return T.read_merges(MODEL)


def library(texts):
    return [len(ids) for ids in sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(texts)]


def odd_texts():
    """Made up for the test: runs, ties between space pieces, unknown letters, marks of special tokens."""
    rng = random.Random(1)
    letters = [*" \n\tabcdefghilmnorstuwXYZ0123.,;-_='\"é日本👍ßıŁ", "  ", "the ", "ing", "    "]
    texts = ["", " ", "\n" * 77, " " * 5000, "ab" * 5000, "=" * 9999, "\x00a", "<s> </s> <unk>▁▁ <0x0A>", "日本語テキスト" * 30]
    texts += [" " * k + "the" for k in range(40)] + ["a" * k for k in range(1, 60)]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(1500)]
    return texts + ["".join(rng.choices("aeinrst", k=rng.randint(1, 200))) for _ in range(500)]


def test_equals_library(merges):
    texts = odd_texts()
    assert T.count_tokens(texts, merges).tolist() == library(texts)


def test_long_texts_are_counted_in_parts(merges, monkeypatch):
    texts = odd_texts()
    monkeypatch.setattr(T, "CHUNK", 50)
    assert T.count_tokens(texts, merges).tolist() == library(texts)


def test_pair_by_pair_equals_rounds(merges):
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 30, 400)
    symbols = merges.number[[ord(c) for c in rng.choice(list("aeinrsth▁"), lengths.sum())]]
    parts = np.split(symbols, np.cumsum(lengths)[:-1])
    assert T.merge_ragged(symbols, lengths, merges).tolist() == [T.merge_in_order(p.tolist(), merges) for p in parts]


def test_documents(spark, tmp_path):
    long = "word after word " * 1100
    rows = [(1, "Hello there", 7), (2, None, 8), (3, "", 9), (4, long, 1), (4, long, 1), (None, "é", 2)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").write.parquet(f"{tmp_path}/documents.parquet")
    got = T.token_counts(spark, str(tmp_path)).collect()
    n = library(["Hello there", long, "é"])
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 11, n[0], False), (2, 0, 0, False), (3, 0, 0, False), *[(4, len(long), n[1], n[1] > 4096)] * 2, (None, 2, n[2], False)], key=str
    )
    df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert T.with_token_counts(df.where(F.lit(False)), T.read_merges(MODEL)).count() == 0
