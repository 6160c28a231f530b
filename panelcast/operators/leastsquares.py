"""Exact linear fits from one pass over the rows, for any set of row blocks.

Each task reduces the rows of a block to the triangular factor of [1, features, label], a
square matrix as wide as the features. Factors of blocks merge into the factor of all
their rows, so one pass serves every fold that is made of whole blocks, any ridge
penalty, and the errors of any linear model on any block. Unlike sums of products, the
factors keep full precision for features that are nearly collinear; where features are
collinear, the fit with the smallest coefficients is taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    features: tuple[str, ...]
    coefficients: np.ndarray
    intercept: float

    def predict(self) -> Column:
        terms = (F.col(f"`{f}`").cast("double") * F.lit(float(c)) for f, c in zip(self.features, self.coefficients, strict=True))
        return sum(terms, F.lit(float(self.intercept)))

    def transformer(self, out: str = "prediction") -> SQLTransformer:
        """A pipeline stage that adds the prediction, and is saved with its coefficients."""
        terms = [f"CAST(`{f}` AS DOUBLE) * ({float(c)!r}D)" for f, c in zip(self.features, self.coefficients, strict=True)]
        return SQLTransformer(statement=f"SELECT *, {' + '.join([f'({float(self.intercept)!r}D)', *terms])} AS `{out}` FROM __THIS__")


@dataclass(frozen=True)
class Factor:
    """What linear fits need to know of a set of rows: ``r`` has the products of
    [1, features, label] as its own (r.T @ r)."""

    features: tuple[str, ...]
    n: int
    r: np.ndarray

    def fits(self, penalties: Sequence[float] = (0.0,), least_deviation: float | None = None) -> list[LinearModel]:
        """For each penalty p the minimum of the squared errors plus p times the squared
        coefficients; the intercept is free.

        With ``least_deviation`` the penalty is on the coefficients of the features divided
        by their deviation, and features that deviate less, which is rounding, have none.
        """
        p = len(self.features)
        # Below the first row stand the features and the label less their means.
        x, y = self.r[1:, 1 : p + 1], self.r[1:, p + 1]
        scale = np.ones(p)
        if least_deviation is not None:
            scale = np.sqrt((x**2).sum(axis=0) / self.n)
            rounding = 1e-9 * np.abs(self.r[0, 1 : p + 1]) / self.n**0.5  # of the mean
            scale[scale <= np.maximum(least_deviation, rounding)] = np.inf
            x = x / scale
        u, s, vt = np.linalg.svd(x, full_matrices=False)
        kept = s > (s[0] if len(s) else 0.0) * np.finfo(float).eps * max(self.n, p)
        out = []
        for penalty in penalties:
            shrink = np.divide(s, s * s + penalty, out=np.zeros_like(s), where=kept)
            b = vt.T @ (shrink * (u.T @ y)) / scale
            out.append(LinearModel(self.features, b, float((self.r[0, p + 1] - self.r[0, 1 : p + 1] @ b) / self.r[0, 0])))
        return out

    def squared_error(self, model: LinearModel) -> float:
        return float(np.sum((self.r @ np.concatenate(([model.intercept], model.coefficients, [-1.0]))) ** 2))

    def scores(self, model: LinearModel) -> dict[str, float | None]:
        """rmse and r2 of ``model`` on the rows, r2 with the guards the reports use."""
        error, spread = self.squared_error(model), float(np.sum(self.r[1:, -1] ** 2))
        if self.n < 2:
            r2 = None
        elif spread == 0:
            r2 = 1.0 if error == 0 else 0.0
        else:
            r2 = 1 - error / spread
        return {"rmse": (error / self.n) ** 0.5 if self.n else None, "r2": r2}


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The square triangular factor of ``rows``."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack((r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))))


def merge(factors: Iterable[Factor]) -> Factor:
    """The factor of all rows of ``factors`` together."""
    held = list(factors)
    return Factor(held[0].features, sum(f.n for f in held), _triangle(np.vstack([f.r for f in held])))


def _reduce(parts: Iterator[tuple[int, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """One row per block: its rows are folded in as they come, so memory stays bounded."""
    held: dict[int, tuple[int, np.ndarray]] = {}
    for block, n, rows in parts:
        before = held.get(block)
        held[block] = (n, _triangle(rows)) if before is None else (before[0] + n, _triangle(np.vstack((before[1], rows))))
    yield pa.RecordBatch.from_pydict({
        "block": pa.array(list(held), pa.int32()), "n": pa.array([n for n, _ in held.values()], pa.int64()),
        "r": pa.array([r.tobytes() for _, r in held.values()], pa.binary()),
    })


def _columns(df: DataFrame, block: Column, names: Sequence[str]) -> DataFrame:
    columns = [F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(names)]
    return df.select(block.cast("int").alias("block"), *columns).where("block is not null")


def _values(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of a batch's rows, and its other columns as a matrix."""
    blocks, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
    return blocks, np.column_stack(columns)


def block_factors(df: DataFrame, features: Sequence[str], label: str, block: Column) -> dict[int, Factor]:
    """The factor of the rows of each ``block`` (a small whole number; null rows are left
    out). Features and label must not be null."""
    width = len(features) + 2

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                blocks, x = _values(batch)
                for b in np.unique(blocks):
                    own = x[blocks == b]
                    yield int(b), len(own), np.column_stack((np.ones(len(own)), own))

        return _reduce(parts())

    def factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduce(
            (row["block"], row["n"], np.frombuffer(row["r"]).reshape(width, width)) for batch in batches for row in batch.to_pylist()
        )

    schema = "block int, n long, r binary"
    partial = _columns(df, block, [*features, label]).mapInArrow(rows, schema)
    # Factors of one block merge in one task, a batch at a time; only one per block comes back.
    merged = partial.repartition("block").mapInArrow(factors, schema).collect()
    return {m["block"]: Factor(tuple(features), m["n"], np.frombuffer(m["r"]).reshape(width, width)) for m in merged}


def block_predictions(df: DataFrame, label: str, block: Column, models: dict[str, dict[int, LinearModel]]) -> DataFrame:
    """model, block, y_true and y_pred of every row in a block that a model has a fit for:
    ``models`` names the fit of each model and block. All have the same features."""
    features = next(fit.features for fits in models.values() for fit in fits.values())
    weights = {
        (name, b): np.append(fit.coefficients, fit.intercept) for name, fits in models.items() for b, fit in fits.items()
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, x = _values(batch)
            for (name, b), w in weights.items():
                own = x[blocks == b]
                yield pa.RecordBatch.from_pydict({
                    "model": pa.array([name] * len(own), pa.string()), "block": pa.array([b] * len(own), pa.int32()),
                    "y_true": own[:, -1], "y_pred": own[:, :-1] @ w[:-1] + w[-1],
                })

    return _columns(df, block, [*features, label]).mapInArrow(run, "model string, block int, y_true double, y_pred double")
