"""Column expression helpers for array operations that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total(
    values: Column, term: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Sum the integer expression `term` over the elements of an array."""
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda acc, value: acc + term(value)
    )


def map_adjacent_pairs(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply `combine` to each pair of adjacent array elements."""
    num_pairs = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), combine
    )


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most `value`, using binary search."""
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(length.bit_length() or 1)))
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
