"""Expressions on ``array<double>`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unrolling more terms would make the generated method too large for the JVM's JIT compiler.
MAX_UNROLLED_TERMS = 32


def dot(left: str, right: str, dim: int) -> Column:
    """Return the dot product of two ``dim``-dimensional vectors, or null if either is null.

    Short sums are unrolled because Spark generates code for them but interprets lambda functions.
    """
    if dim <= MAX_UNROLLED_TERMS:
        terms = " + ".join(f"get({left}, {i}) * get({right}, {i})" for i in range(dim))
    else:
        terms = f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (sum, x) -> sum + x)"
    return F.expr(f"""
        CASE WHEN {left} IS NULL OR {right} IS NULL THEN NULL
             WHEN size({left}) = {dim} AND size({right}) = {dim} THEN 0D + {terms}
             ELSE raise_error('expected vectors of {dim} numbers')
        END""")


def length(vector: str) -> Column:
    return F.expr(f"aggregate({vector}, 0D, (total, x) -> hypot(total, x))")
