"""Helpers for evaluating an expensive expression once and reusing the result."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches.
    """
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream transformations.

    Predicate pushdown through ``withColumn`` inlines the column's expression at every reference,
    which compounds across parsing stages. Spark cannot push such a filter below a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))
