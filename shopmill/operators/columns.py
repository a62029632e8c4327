"""Helpers for adding columns and literals while keeping query plans efficient."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    With a plain projection, predicate pushdown would duplicate the expression in the filter.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `expr` once and pass the result to `func`.

    The optimizer may inline a named column into a lambda, where it is re-evaluated for every
    element at quadratic cost. Lambda variables are never inlined.
    """
    return F.transform(F.array(expr), lambda x: func(x))[0]


def attach_scalar(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of `single_row_df` to every row. Fails if it has more than one row."""
    scalar_subquery = single_row_df.select(F.struct("*")).scalar()
    return df.withColumn("_scalar", scalar_subquery).select(*df.columns, "_scalar.*")


def array_constant(values: Sequence, element_type: str) -> Column:
    """Send an array literal to Spark in one call; `lit` makes several calls per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def with_placeholder_rows(
    df: DataFrame, column: str, values: Sequence[str | None]
) -> DataFrame:
    """Append a row per value with all other columns null, so empty groups still appear."""
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(array_constant(values, "string")).alias(column)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def to_sql_select_list(df: DataFrame, *aliased_exprs: Column) -> str:
    """Resolve aliased expressions against `df` and render them as a SQL select list."""
    resolved = df.select(*aliased_exprs)._jdf.queryExecution().analyzed().projectList()
    return ", ".join(resolved.apply(index).sql() for index in range(len(aliased_exprs)))
