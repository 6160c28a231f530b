"""Toxicity scores from class-conditional Kneser-Ney models of words and their beginnings.

The expressions of a text are its words, whole, and their first 1 to 12 characters, so
that a stem speaks for forms not seen before. Scripts written without spaces give the
eight characters from every place on. All characters count as they are, in any script.

For every expression, the labelled documents that hold it are counted, toxic and
ordinary apart. Each class discounts its own counts and gives the freed mass to the
counts of both together, so a rare expression that one class never showed counts as
neither. A word's log-ratio of the two models is that of its most telling expression;
what exceeds a margin is evidence. A logistic curve turns the evidence per word and the
evidence in all into a probability.

Counts, ratios and evidence are Spark tables that grow with the corpus. Only the few
numbers of the curve are fitted outside, on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import join_narrow, stage

DISCOUNT, SHARED, MARGIN = 0.95, 0.2, 2.5
STEM, UNSPACED = 12, 8
# All of these scripts start at U+0E00 or later. Comparing numbers first spares most characters the slow look-up of their script.
_UNSPACED = r"[\x{E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"
# Documents of one half are judged by counts of the other; new ones by all counts.
JUDGES = {"by_all": ((1, 3), (0, 2)), "by_second": ((3,), (2,)), "by_first": ((1,), (0,))}


def words(text: str = "text") -> Column:
    """Lower-cased runs of letters, marks and digits, and windows of unspaced scripts."""
    low = F.lower(F.coalesce(F.col(text), F.lit("")))
    spaced = F.regexp_extract_all(low, F.lit(rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]+"), F.lit(0))
    windows = F.regexp_extract_all(low, F.lit(rf"(?=([{_UNSPACED}]{{1,{UNSPACED}}}))"), F.lit(1))
    return F.when(low.rlike(f"[{_UNSPACED}]"), F.concat(spaced, windows)).otherwise(spaced)


def expressions(word: str = "word") -> Column:
    """Length (0 for the whole word) and hash of every expression of a word."""
    stems = F.filter(F.array(*map(F.lit, range(1, STEM + 1))), lambda k: k < F.char_length(word))
    return F.transform(F.concat(F.array(F.lit(0)), stems), lambda k: F.struct(
        k.alias("length"),
        F.xxhash64(k, F.when(k == 0, F.col(word)).otherwise(F.substring(F.col(word), F.lit(1), k))).alias("expression"),
    ))


def count_expressions(labelled: DataFrame) -> DataFrame:
    """length, expression and c0 to c3: the documents of each ``part`` that hold it in
    a word, once for each such word."""
    return (
        labelled.select("part", F.explode(F.array_distinct(words())).alias("word"))
        .groupBy("word").agg(*[F.count_if(F.col("part") == k).alias(f"c{k}") for k in range(4)])
        .select(F.inline(expressions()), *[f"c{k}" for k in range(4)])
        .groupBy("length", "expression").agg(*[F.sum(f"c{k}").alias(f"c{k}") for k in range(4)])
    )


def log_ratios(counts: DataFrame) -> DataFrame:
    """Log-likelihood of each expression under the toxic model less that under the
    ordinary one, by the counts each judge may see; null where it saw nothing."""
    columns = {
        f"{judge}_{side}": sum(F.col(f"c{k}") for k in parts)
        for judge, sides in JUDGES.items() for side, parts in zip("to", sides, strict=True)
    }
    counts = counts.select("length", "expression", *[c.alias(name) for name, c in columns.items()])
    # One row per length of expression.
    totals = counts.groupBy("length").agg(
        *[F.sum(c).alias(f"n_{c}") for c in columns], *[F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in columns],
    )

    def ratio(judge: str) -> Column:
        t, o = f"{judge}_t", f"{judge}_o"
        together = (F.col(t) + F.col(o)) / (F.col(f"n_{t}") + F.col(f"n_{o}"))
        share = lambda c: (
            F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + (DISCOUNT * F.col(f"kinds_{c}") + SHARED * F.col(f"n_{c}")) * together
        ) / F.col(f"n_{c}")
        known = (F.col(t) + F.col(o) > 0) & (F.col(f"n_{t}") > 0) & (F.col(f"n_{o}") > 0)
        return F.when(known, F.log(share(t) / share(o)))

    return counts.join(F.broadcast(totals), "length").select("length", "expression", *[ratio(j).alias(j) for j in JUDGES])


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def evidence(docs: DataFrame, telling: DataFrame, judges: Sequence[str]) -> DataFrame:
    """Per document (its ``key``), the words' surplus over the margin in all and
    ``n_words``, by each of ``judges``.

    The distinct words are judged first; then each document's words meet the few that
    tell something. Rows repeated whole share a key and are averaged.
    """
    surplus = [F.greatest(F.max(j) - MARGIN, F.lit(0.0)).alias(j) for j in judges]
    vocabulary = docs.select(F.explode(F.array_distinct(words())).alias("word")).distinct()
    known = join_narrow(
        vocabulary.select(F.xxhash64("word").alias("word_id"), F.inline(expressions())).drop("length"), telling, "expression",
    )
    judged = stage(known.groupBy("word_id").agg(*surplus), "telling-words")
    read = docs.select(_key().alias("key"), words().alias("words")).select(
        "key", F.size("words").alias("n"), F.explode(F.concat(F.array(F.lit("")), "words")).alias("word"),
    )
    # The empty word stands once in every row, which counts the rows of a key.
    rows = F.count_if(F.col("first"))
    every = docs.sparkSession.range(1).select(F.xxhash64(F.lit("")).alias("word_id"), *[F.lit(0.0).alias(j) for j in judges])
    read = read.select("key", "n", (F.col("word") == "").alias("first"), F.xxhash64("word").alias("word_id"))
    return (
        join_narrow(read, judged.union(every), "word_id")
        .groupBy("key").agg(F.max("n").alias("n_words"), *[(F.sum(j) / rows).alias(j) for j in judges])
    )


def features(judge: Column) -> list[Column]:
    """Evidence per word and in all, on a logarithmic scale."""
    return [F.log1p(100 * judge / F.greatest("n_words", F.lit(1))), F.log1p(judge)]


@dataclass(frozen=True)
class ToxicityModel:
    """``telling`` holds the expressions whose ratio exceeds the margin."""

    telling: DataFrame
    slopes: tuple[float, float]
    intercept: float


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Logistic curve by Newton steps, with a weak penalty on the slopes, none below 0."""
    rows = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(rows.shape[1])
    w[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    penalty = np.diag([0.01] * (len(w) - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, rows.T @ (p - y) + penalty @ w)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(np.maximum(w[:-1], 0).tolist()), float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Counts cover every labelled document; the logistic curve is fitted on about
    ``sample`` of them, each judged by counts of the other half. Null labels are
    ignored; a document labelled twice is toxic if one label says so. Without both
    classes the model gives everything the share of toxic labels.
    """
    known = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .withColumn("part", (2 * F.pmod(F.xxhash64("doc_id"), F.lit(2)) + F.col("toxic")).cast("int"))
    )
    labelled = join_narrow(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), known, "doc_id")
    ratios = log_ratios(stage(count_expressions(labelled), "expression-counts"))
    telling = stage(ratios.where(F.greatest(*JUDGES) > MARGIN).drop("length"), "telling-expressions")

    share = min(1.0, sample / max(known.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < int(share * 1_000_000))
    # The draw is bounded by ``sample``, so it is small beside the corpus.
    chosen = stage(chosen.select("doc_id", "text", "part"), "labelled-sample")
    other = F.when(F.col("part") < 2, F.col("by_second")).otherwise(F.col("by_first"))
    seen = (
        chosen.select(_key().alias("key"), "part").join(evidence(chosen, telling, ("by_second", "by_first")), "key")
        .select(*[c.alias(f"x{k}") for k, c in enumerate(features(other))], (F.col("part") % 2).alias("y")).toArrow()
    )
    x, y = np.column_stack([seen[c].to_numpy() for c in ("x0", "x1")]), seen["y"].to_numpy()
    slopes, intercept = fit_curve(x, y) if len(y) else ((0.0, 0.0), -30.0)
    return ToxicityModel(telling, slopes, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` (doc_id, text) with ``column``, from 0 to 1, which replaces one of that
    name; null and empty texts hold no evidence and get the score of a text without any."""
    found = stage(evidence(docs.select("doc_id", "text"), model.telling, ("by_all",)), "toxicity-evidence")
    curve = sum((F.lit(w) * x for w, x in zip(model.slopes, features(F.col("by_all")), strict=True)), F.lit(model.intercept))
    scores = found.select(F.col("key").alias("_key"), (1 / (1 + F.exp(-curve))).alias("_score"))
    rest = [F.col(f"`{c}`") for c in docs.columns if c != column]
    return join_narrow(docs.withColumn("_key", _key()), scores, "_key").select(*rest, F.col("_score").alias(column))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out quarter;
    0.3 and more counts as toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )
