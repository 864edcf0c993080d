"""Exact column statistics in one pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnan, lit, when


def profile_columns(df: DataFrame, group_expr: Column, group_name: str) -> DataFrame:
    """Return row, null, NaN and exact non-null distinct counts for each group and column.

    Columns are unpivoted into one value column per data type, so values are compared without
    casting to string. Value counts are partially aggregated before the shuffle.
    """
    dtypes = sorted({dtype for _, dtype in df.dtypes} | {"double"})
    value_cols = [f"value_{index}" for index in range(len(dtypes))]

    def stack_row_sql(position: int, name: str, column_type: str) -> str:
        values = (
            name if dtype == column_type else f"cast(NULL AS {dtype})"
            for dtype in dtypes
        )
        return f"{position}, {', '.join(values)}"

    stack_args = ", ".join(
        stack_row_sql(position, *column) for position, column in enumerate(df.dtypes)
    )
    stacked = expr(f"stack({len(df.columns)}, {stack_args})").alias(
        "position", *value_cols
    )
    by_value = df.select(group_expr.alias(group_name), stacked).groupBy(
        group_name, "position", *value_cols
    )

    is_null = expr(" AND ".join(f"{value_col} IS NULL" for value_col in value_cols))
    is_nan = isnan(value_cols[dtypes.index("double")])
    column_name = lit(df.columns)[col("position")]
    return (
        by_value.count()
        .groupBy(group_name, column_name.alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
            F.sum(when(is_nan, col("count")).otherwise(0)).alias("nan_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )
