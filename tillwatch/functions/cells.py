"""SQL expressions that parse raw text cells. Invalid values become null instead of raising."""

from tillwatch.functions.sql import Sql, literal

# Null markers written by spreadsheets, databases and pandas. Matching is exact.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts also accept "2024", "12d" and "0x1p3", so validate the format before casting.
_TIME = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_TIMEZONE_SUFFIX = r"(?<!-\d\d)(?:Z|[+-]\d\d:\d\d)"
_ISO_TIMESTAMP = (
    rf"\A *((?!0000)\d{{4}}-\d\d-\d\d(?:{_TIME})?)(?:{_TIMEZONE_SUFFIX})? *\z"
)
_DECIMAL = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def with_pushdown_barrier(expr: Sql) -> Sql:
    """Wrap an expression in a single-row generator to block predicate pushdown.

    Otherwise the optimizer inlines the expression into each downstream filter and re-evaluates it.
    """
    return f"explode(array({expr}))"


def null_if_missing(cell: Sql) -> Sql:
    """Return null if the cell is a missing-value marker, otherwise the cell unchanged."""
    return f"IF({cell} IN ({', '.join(map(literal, MISSING_MARKERS))}), NULL, {cell})"


def parse_timestamp(cell: Sql, date_format: str | None = None) -> Sql:
    """Parse an ISO 8601 cell as TIMESTAMP_NTZ. Any time zone offset is dropped, not applied.

    Pass a Spark datetime pattern as ``date_format`` to parse a different format.
    """
    if date_format is None:
        without_timezone = (
            f"nullif(regexp_extract({cell}, {literal(_ISO_TIMESTAMP)}, 1), '')"
        )
        return f"try_cast({without_timezone} AS TIMESTAMP_NTZ)"
    parse_args = f"trim({cell}), {literal(date_format)}"
    return f"IF(try_to_timestamp({parse_args}) IS NULL, NULL, to_timestamp_ntz({parse_args}))"


def parse_number(cell: Sql) -> Sql:
    """Parse a cell as a finite double. The sign, decimal point and exponent are optional."""
    number = f"try_cast(IF({cell} RLIKE {literal(_DECIMAL)}, {cell}, NULL) AS DOUBLE)"
    return f"nullif(nullif({number}, double('inf')), double('-inf'))"


def parse_label(cell: Sql) -> Sql:
    """Parse a cell as a 32-bit integer, truncating toward zero. Return null on overflow."""
    return f"try_cast({parse_number(cell)} AS INT)"
