"""Ridge regression with out-of-fold predictions.

A single pass computes the Gram matrix of the features and label for each fold. The model for any
subset of folds can be solved from these small matrices, so five-fold scoring needs no more scans
than a single fit. Predictions are native column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.operators.grouped import ship_library

NUM_FOLDS = 5


@dataclass(frozen=True)
class Ridge:
    """A linear model of ``label`` on ``features``, all SQL expressions with finite values.

    Features are standardized, so ``penalty`` acts as a count of zero-effect pseudo-observations.
    """

    label: str
    features: Sequence[str]
    penalty: float = 10.0

    def fit(self, train_df: DataFrame) -> Column:
        """Fit the model on all rows of ``train_df`` and return its prediction column."""
        (gram,) = self._cross_products(train_df, "0", 1)
        return self._prediction([f"{weight!r}D" for weight in self._solve(gram)])

    def cross_fit(self, df: DataFrame, unit: str, num_folds: int = NUM_FOLDS) -> Column:
        """Return out-of-fold predictions, each from a model trained without the row's ``unit``."""
        fold_expr = f"int(pmod(xxhash64({unit}), {num_folds}))"
        fold_grams = self._cross_products(df, fold_expr, num_folds)
        models = [
            self._solve(np.delete(fold_grams, held_out, axis=0).sum(axis=0))
            for held_out in range(num_folds)
        ]
        weight_literals = (
            ", ".join(f"{weight!r}D" for weight in weights) for weights in zip(*models)
        )
        return self._prediction(
            [f"array({literals})[{fold_expr}]" for literals in weight_literals]
        )

    def _prediction(self, weights: Sequence[str]) -> Column:
        terms = zip(weights, ["1", *self.features])
        return F.expr(
            " + ".join(f"{weight} * double({feature})" for weight, feature in terms)
        )

    def _cross_products(
        self, df: DataFrame, fold_expr: str, num_folds: int
    ) -> np.ndarray:
        """Compute the Gram matrix of (1, features, label) for each fold."""
        terms = ["1", *self.features, self.label]
        shape = (num_folds, len(terms), len(terms))
        design = df.selectExpr(
            fold_expr, *(f"double({term}) AS x{i}" for i, term in enumerate(terms))
        )
        ship_library()
        partial_sums = design.mapInArrow(
            partial(_sum_products, shape=shape), "cell long, total double"
        )
        fold_grams = np.zeros(shape)
        for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
            fold_grams.flat[flat_index] = total
        return fold_grams

    def _solve(self, gram: np.ndarray) -> list[float]:
        """Solve for the intercept and feature weights. All are 0 if there are no training rows."""
        num_rows = max(gram[0, 0], 1)
        means = gram[0, 1:] / num_rows
        scatter = gram[1:, 1:] - num_rows * np.outer(means, means)
        variances = np.diag(scatter)[:-1] / num_rows
        nonconstant = np.flatnonzero(variances > 1e-12 * (1 + means[:-1] ** 2))
        system = scatter[np.ix_(nonconstant, nonconstant)] + self.penalty * np.diag(
            variances[nonconstant]
        )
        weights = np.zeros(len(self.features))
        weights[nonconstant] = np.linalg.solve(system, scatter[nonconstant, -1])
        return [float(means[-1] - weights @ means[:-1]), *weights.tolist()]


def _sum_products(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]
) -> Iterator[pa.RecordBatch]:
    fold_grams = np.zeros(shape)
    for batch in batches:
        fold_ids, *terms = (column.to_numpy() for column in batch.columns)
        design = np.column_stack(terms)
        for fold in np.unique(fold_ids):
            fold_rows = design[fold_ids == fold]
            fold_grams[fold] += fold_rows.T @ fold_rows
    yield pa.record_batch(
        {"cell": np.arange(fold_grams.size), "total": fold_grams.ravel()}
    )
