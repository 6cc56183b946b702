"""Expressions over the hourly arrays of a sales record.

All of them stay in the JVM as higher-order functions; nothing is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NULL where a double is NaN, else the value."""
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_to_null_array(c: Column) -> Column:
    """Replace NaN elements of a double array by NULL; a NULL array stays NULL.

    The element-wise rewrite runs only on arrays that hold a NaN (in Spark SQL
    NaN equals NaN, so ``array_contains`` finds it); other arrays pass as they are.
    """
    return F.when(F.array_contains(c, F.lit(float("nan"))), F.transform(c, nan_to_null)).otherwise(c)


def _present(c: Column) -> Column:
    return F.filter(c, lambda x: x.isNotNull())


def hours_len(c: Column) -> Column:
    """Number of elements, NULL elements included; NULL for a NULL array."""
    return F.array_size(c).cast("int")


def hours_sum(c: Column) -> Column:
    """Sum of the non-NULL elements; 0 when there are none; NULL for a NULL array."""
    return F.aggregate(_present(c), F.lit(0.0), lambda acc, x: acc + x)


def hours_mean(c: Column) -> Column:
    """Mean of the non-NULL elements; NULL when there are none."""
    return F.try_divide(hours_sum(c), F.array_size(_present(c)))


def hours_max(c: Column) -> Column:
    """Largest non-NULL element; NULL when there are none."""
    return F.array_max(_present(c))


def instock_fraction(c: Column, in_stock=lambda x: x > 0) -> Column:
    """Share of hours flagged in stock.

    The numerator counts elements for which ``in_stock`` holds; the denominator
    counts every element, NULL ones included.  NULL or empty arrays give NULL.
    """
    return F.try_divide(
        F.array_size(F.filter(c, in_stock)).cast("double"), F.array_size(c)
    )
