"""Per-group least squares regression using Gram matrices.

The sums are partially aggregated before the shuffle, reducing any group to one small matrix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    lit,
    sequence,
    transform,
    when,
    zip_with,
)

# A term is collinear if earlier terms leave less than this share of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def gram_matrix(columns: Sequence[str], weight: str = "1") -> Column:
    """Return an aggregate for the weighted Gram matrix of ``columns``, as an array of rows."""

    def entry_sql(i: int, j: int) -> str:
        return f"sum({weight} * {columns[min(i, j)]} * {columns[max(i, j)]})"

    indices = range(len(columns))
    row_exprs = (
        f"array({', '.join(entry_sql(i, j) for j in indices)})" for i in indices
    )
    return expr(f"array({', '.join(row_exprs)})")


def _gauss_jordan_eliminate(gram: Column, term_count: int) -> Column:
    """Run Gauss-Jordan elimination on the first ``term_count`` columns; null if collinear."""

    def pivot_on(matrix: Column, k: Column) -> Column:
        pivot_row, pivot = matrix[k], matrix[k][k]

        def reduce_row(row: Column, i: Column) -> Column:
            return zip_with(
                row,
                pivot_row,
                lambda entry, pivot_row_entry: when(i == k, entry / pivot).otherwise(
                    entry - row[k] * pivot_row_entry / pivot
                ),
            )

        return when(
            pivot > _COLLINEARITY_TOLERANCE * gram[k][k], transform(matrix, reduce_row)
        )

    return aggregate(sequence(lit(0), lit(term_count - 1)), gram, pivot_on)


def least_squares(
    df: DataFrame,
    group_cols: Sequence[str],
    terms: Sequence[str],
    target: str,
    weight: str = "1",
    ridge: float = 0.0,
) -> DataFrame:
    """Return ``row_count``, the ``coefficients`` of ``terms`` and ``residual_squares`` per group.

    The last two are null if the terms are linearly dependent. There is no intercept unless a term
    is constant. ``ridge`` is the L2 penalty, scaled by the group's total weight.
    """
    term_count = len(terms)
    sums = df.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        gram_matrix([*terms, target], weight)
        .cast("array<array<double>>")
        .alias("gram"),
        (expr(f"sum({weight})") * ridge).alias("penalty"),
    )
    regularized_gram = expr(
        f"""transform(gram, (cells, i) ->
            transform(cells, (cell, j) -> if(i = j AND i < {term_count}, cell + penalty, cell)))"""
    )
    systems = sums.withColumn("gram", regularized_gram)
    return systems.withColumn(
        "solved", _gauss_jordan_eliminate(col("gram"), term_count)
    ).selectExpr(
        *group_cols,
        "row_count",
        f"transform(slice(solved, 1, {term_count}), cells -> cells[{term_count}]) AS coefficients",
        f"abs(solved[{term_count}][{term_count}]) AS residual_squares",
    )
