"""Helpers for building Spark SQL expressions and converting them to columns.

A SQL expression reads like the formula it implements and needs only one JVM call. ``Column``
operators take about twenty calls each, so using them to build a plan over all features takes
seconds.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Spark SQL expression string. Caller-supplied names and values must be escaped with
# ``quoted``, ``column_list`` or ``literal`` before interpolation.
Sql = str

# Escape the brace because Spark substitutes ${name} with a config value, even inside quotes.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "{": "\\{"})


def quoted(name: str) -> Sql:
    """Backtick-quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> Sql:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def literal(value: str | float) -> Sql:
    """Format text as an escaped string literal, or a number as a double literal."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    return f"{float(value)!r}D"


def to_column_map(**expressions: Sql) -> dict[str, Column]:
    """Convert named expressions to a column mapping for ``withColumns``."""
    return {name: F.expr(expr) for name, expr in expressions.items()}


def to_aliased_columns(**expressions: Sql) -> list[Column]:
    """Convert named expressions to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def struct(**fields: Sql) -> Sql:
    """Build a struct from named expressions."""
    return (
        "struct("
        + ", ".join(f"{expr} AS {quoted(name)}" for name, expr in fields.items())
        + ")"
    )


def array(elements: Iterable[Sql]) -> Sql:
    """Build an array from expressions."""
    return "array(" + ", ".join(elements) + ")"


def names_where(**conditions: Sql) -> Sql:
    """Build a sorted array of the names whose condition is true."""
    names = (
        f"IF({conditions[name]}, {literal(name)}, NULL)" for name in sorted(conditions)
    )
    return f"array_compact({array(names)})"
