"""Prevent Spark from evaluating an expensive expression multiple times per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate ``expr``.

    Spark pushes a filter below a projection by inlining the expression at every reference to the
    column. It does not inline generator output, so ``expr`` is wrapped in a single-row generator.
    """
    return F.explode(F.array(expr))
