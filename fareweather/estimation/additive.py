"""Additive models of curves and categorical effects, fitted by ridge regression.

Curves and calendar levels have few coefficients and are solved jointly in one pass. Categories
such as district have unbounded cardinality, so their effects are stored in tables and joined to
the input. Each component is fitted in turn to the residuals of the others (backfitting).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from fareweather.estimation.features import Features
from fareweather.functions.numeric import doubles
from fareweather.operators.joins import equi_join
from fareweather.sources.scratch import materialize

# Floating-point sums depend on row order, so coefficients are rounded for reproducibility.
_DIGITS = 6
# Ridge penalty: shrinks each coefficient toward zero as if this many extra rows showed no effect.
_PRIOR_ROWS = 2.0


@dataclass(frozen=True)
class CurveCoefficients:
    """The fixed-size coefficients of a model, whose number depends only on the feature set."""

    intercept: float
    slopes: dict[str, float]
    effects: dict[str, list[float]]

    def value(self) -> Column:
        terms = [
            f"{self.intercept!r}D",
            *(f"{c!r}D * {name}" for name, c in self.slopes.items()),
        ]
        effects = (doubles(values)[col(name)] for name, values in self.effects.items())
        return sum(effects, start=expr(" + ".join(terms)))


@dataclass(frozen=True)
class AdditiveModel:
    """A model with ``curves`` per target and one effect table per category covering all targets."""

    features: Features
    curves: dict[str, CurveCoefficients]
    tables: dict[str, DataFrame]

    @classmethod
    def untrained(cls, features: Features, **intercepts: float) -> "AdditiveModel":
        """Create an unfitted model that predicts a constant for each target."""
        return cls(
            features,
            {
                name: CurveCoefficients(intercept, {}, {})
                for name, intercept in intercepts.items()
            },
            {},
        )

    def with_effects(self, df: DataFrame) -> DataFrame:
        """Join the effect tables to feature rows, as ``prediction`` and ``residual`` require."""
        for category, table in self.tables.items():
            # Spark broadcasts a small materialized table, and otherwise splits skewed partitions.
            df = equi_join(df, table, [category], "left", nulls_match=True)
        return df

    def _effects(self, target: str, exclude: str | None = None) -> Column:
        included = (category for category in self.tables if category != exclude)
        return sum(
            (zeroifnull(f"{category}_on_{target}") for category in included), lit(0.0)
        )

    def prediction(self, target: str) -> Column:
        """Return the prediction as a column expression. Unseen category values contribute zero."""
        return self.curves[target].value() + self._effects(target)

    def residual(self, target: str) -> Column:
        return col(target) - self.prediction(target)

    def improved(self, df: DataFrame, weight: Column | None = None) -> "AdditiveModel":
        """Return the model after one backfitting pass. ``weight`` may use the current residuals."""
        weight = lit(1.0) if weight is None else weight
        weighted_df = self.with_effects(df).select(*df.columns, weight.alias("_weight"))
        model = self._with_new_curves(weighted_df)
        for category in self.features.categories:
            model = model._with_new_table(weighted_df, category)
        return model

    def _with_new_table(self, df: DataFrame, category: str) -> "AdditiveModel":
        def estimate_effect(target: str) -> Column:
            partial_residual = (
                col(target)
                - self.curves[target].value()
                - self._effects(target, category)
            )
            mean = F.sum(col("_weight") * partial_residual) / (
                F.sum("_weight") + _PRIOR_ROWS
            )
            return F.round(mean, _DIGITS).alias(f"{category}_on_{target}")

        table = (
            self.with_effects(df)
            .groupBy(category)
            .agg(*map(estimate_effect, self.curves))
        )
        return replace(self, tables=self.tables | {category: materialize(table)})

    def _with_new_curves(self, df: DataFrame) -> "AdditiveModel":
        numeric_features = self.features.numbers
        level_sizes = self.features.sizes
        n_targets = len(self.curves)
        partial_residuals = [
            col(target) - self._effects(target) for target in self.curves
        ]
        columns = [*partial_residuals, lit(1), *map(col, numeric_features)]
        products = _compute_gram_matrix(
            self.with_effects(df), columns, level_sizes, col("_weight")
        )
        gram = products[n_targets:, n_targets:]
        moments = products[n_targets:, :n_targets]
        if gram[0, 0] == 0:
            return self

        penalty = np.diag([0.0] + [_PRIOR_ROWS] * (len(gram) - 1))
        split_indices = list(
            accumulate([1, len(numeric_features), *level_sizes.values()])
        )[:-1]
        solutions = np.linalg.solve(gram + penalty, moments).round(_DIGITS).T
        curves = {}
        for target, solution in zip(self.curves, solutions, strict=True):
            (intercept,), slopes, *effects = (
                part.tolist() for part in np.split(solution, split_indices)
            )
            curves[target] = CurveCoefficients(
                intercept,
                dict(zip(numeric_features, slopes, strict=True)),
                dict(zip(level_sizes, effects, strict=True)),
            )
        return replace(self, curves=curves)


def _compute_gram_matrix(
    df: DataFrame,
    numeric_cols: list[Column],
    level_sizes: dict[str, int],
    weight: Column,
) -> np.ndarray:
    """Compute the weighted Gram matrix of ``numeric_cols`` followed by one-hot encoded levels.

    Each task aggregates its own partition, counting levels without materializing the one-hot
    columns. Spark then sums the partial matrices element-wise.
    """
    n_dense = len(numeric_cols)
    *offsets, size = accumulate([n_dense, *level_sizes.values()])

    # Nested so it is serialized with the task and executors don't need the package installed.
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        upper = np.zeros((size, size))
        for batch in batches:
            weights, *columns = (column.to_numpy() for column in batch.columns)
            values = np.array(columns[:n_dense])
            weighted = values * weights
            upper[:n_dense, :n_dense] += np.einsum("ir,jr->ij", weighted, values)
            level_indices = [
                code + offset
                for code, offset in zip(columns[n_dense:], offsets, strict=True)
            ]
            for position, col_indices in enumerate(level_indices):
                upper[:n_dense] += [
                    np.bincount(col_indices, weighted_col, size)
                    for weighted_col in weighted
                ]
                for row_indices in level_indices[: position + 1]:
                    np.add.at(
                        upper.reshape(-1), row_indices * size + col_indices, weights
                    )
        nonzero_indices = np.flatnonzero(np.triu(upper))
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": upper.flat[nonzero_indices]}
        )

    inputs = [
        value.cast("double").alias(f"x{i}")
        for i, value in enumerate([weight, *numeric_cols])
    ]
    totals = (
        df.select(*inputs, *level_sizes)
        .mapInArrow(aggregate_partition, "cell bigint, amount double")
        .groupBy("cell")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
    )
    matrix = np.zeros((size, size))
    matrix.flat[totals["cell"].to_numpy()] = totals["amount"].to_numpy()
    return matrix + np.triu(matrix, 1).T
