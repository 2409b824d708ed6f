"""Profile table schemas and row counts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tillwatch.functions.sql import array, literal, struct


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column, with its position, data type and the table's row count."""
    if not tables:
        raise ValueError("There are no tables to profile")
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    column_metadata = array(
        struct(
            column_name=literal(name),
            position=str(position),
            data_type=literal(data_type),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    table_stats = df.selectExpr(
        f"{literal(table_name)} AS table_name", "count(*) AS row_count"
    )
    return table_stats.selectExpr(
        "table_name", f"inline({column_metadata})", "row_count"
    )
