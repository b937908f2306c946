"""Array helpers that Spark does not provide."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def last(items: Column) -> Column:
    """Return the last element, or null if the array is empty."""
    return F.try_element_at(items, F.lit(-1))


def first_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element matching ``predicate``, or null."""
    return F.get(F.filter(items, predicate), 0)


def last_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the last element matching ``predicate``, or null."""
    return last(F.filter(items, predicate))


def flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each element and concatenate the resulting arrays."""
    return F.flatten(F.transform(items, func))


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so a fold would take quadratic time. This uses a Hillis-Steele scan
    instead, doubling the offset on each pass.
    """

    def scan_step(sums: Column, iteration: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), iteration)
        return F.transform(
            sums, lambda total, index: total + F.zeroifnull(F.get(sums, index - offset))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int")),
        numbers,
        scan_step,
    )
