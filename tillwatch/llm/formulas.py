"""Spark SQL expression builders shared by the corpus operators."""

from tillwatch.functions.sql import Sql, struct


def let(body: Sql, **bindings: Sql) -> Sql:
    """Bind named values for use in ``body``. Each binding may reference earlier ones.

    Each value is evaluated once per row. With a plain column, the optimizer could inline the
    expression into a lambda, where it would be re-evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def complement_spans(spans: Sql, length: Sql) -> Sql:
    """Return SQL for the gaps in ``[0, length)`` around sorted, disjoint (start, stop) spans."""
    gap = struct(
        start=f"coalesce(get({spans}, gap_no - 1).stop, 0)",
        stop=f"coalesce(get({spans}, gap_no).start, {length})",
    )
    return f"transform(sequence(0, size({spans})), gap_no -> {gap})"


def total_span_length(spans: Sql) -> Sql:
    """Return SQL for the total length of disjoint spans."""
    return f"aggregate({spans}, 0L, (total, span) -> total + span.stop - span.start)"


def hash_to_unit_interval(hash_expr: Sql) -> Sql:
    """Return SQL that maps a 64-bit hash to a uniformly distributed double in ``[0, 1)``."""
    return f"(shiftrightunsigned({hash_expr}, 11) / {2**53}D)"
