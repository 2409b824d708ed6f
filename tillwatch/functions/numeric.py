"""General-purpose numeric SQL expressions."""

from collections.abc import Callable

from tillwatch.functions.sql import Sql, array


def is_finite(value: Sql) -> Sql:
    """Check that a value is not infinite or NaN (Spark sorts NaN above inf). Null stays null."""
    return f"abs({value}) < double('inf')"


def finite_or_zero(value: Sql) -> Sql:
    """Replace null, NaN and infinite values with 0."""
    return f"IF({is_finite(value)}, {value}, 0)"


def ratio_or_zero(numerator: Sql, denominator: Sql) -> Sql:
    """Divide two expressions, returning 0 if either is null or the denominator is 0."""
    return f"zeroifnull(try_divide({numerator}, {denominator}))"


def hashed_uniform(*exprs: Sql) -> Sql:
    """Hash ``exprs`` to a deterministic pseudo-random number in [0, 1).

    Unlike ``rand()``, the result is stable across task retries and repartitioning.
    """
    return f"(shiftrightunsigned(xxhash64({', '.join(exprs)}), 11) / pow(2, 53))"


def array_mean(values: Sql) -> Sql:
    """Return the mean of an array of doubles, or null if it is empty."""
    return (
        f"try_divide(aggregate({values}, 0D, (total, x) -> total + x), size({values}))"
    )


def bucket_index(n_boundaries: int, reaches_boundary: Callable[[Sql], Sql]) -> Sql:
    """Count the ascending boundaries that a row meets or exceeds, using binary search.

    ``reaches_boundary(index)`` builds the predicate for the boundary at a zero-based index.
    """
    strides = array(
        str(2**power) for power in reversed(range(max(n_boundaries.bit_length(), 1)))
    )
    can_advance = f"found + stride <= {n_boundaries} AND {reaches_boundary('(found + stride - 1)')}"
    return f"aggregate({strides}, 0, (found, stride) -> IF({can_advance}, found + stride, found))"
