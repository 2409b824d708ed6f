"""Validation, type casting and deduplication of raw transactions, with data quality reports.

``raw_df`` always holds the ten transaction columns as strings, plus ``ingest_seq``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tillwatch.functions.cells import (
    null_if_missing,
    parse_label,
    parse_number,
    parse_timestamp,
    with_pushdown_barrier,
)
from tillwatch.functions.sql import (
    Sql,
    array,
    to_column_map,
    column_list,
    literal,
    to_aliased_columns,
    names_where,
    struct,
)
from tillwatch.schema import (
    DETAIL_COLUMNS,
    NON_NULL_COLUMNS,
    ID_COLUMNS,
    TRANSACTION_COLUMNS,
)
from tillwatch.skew.windows import SlicedWindow, GroupAggregate

# A row is valid if its ID, date, account and amount are all non-null after casting.
IS_VALID = " AND ".join(f"{name} IS NOT NULL" for name in NON_NULL_COLUMNS)

# Rejection reason for a null in each required column, in the order they are checked.
_REJECT_REASONS = {
    "transaction_id": "missing_id",
    "transaction_date": "bad_date",
    "account_id": "missing_account",
    "amount": "bad_amount",
}


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


class DuplicateIdError(ValueError):
    """Raised when a load contains duplicate transaction IDs."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lowercase the column names, keeping the first column when names collide."""
    names = [name.strip().lower() for name in df.columns]
    new_names = [
        name if names.index(name) == index else "_repeat"
        for index, name in enumerate(names)
    ]
    return df.toDF(*new_names).drop("_repeat")


def require_columns(
    df: DataFrame, required: Iterable[str] = TRANSACTION_COLUMNS
) -> DataFrame:
    """Return ``df`` unchanged, or fail fast with an error listing the missing columns."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"The input has no column {', '.join(missing)}")
    return df


def cast_columns(raw_df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Cast the ten columns. Missing and unparseable values become null, or 0 for the label."""
    cast_exprs = _cast_expressions(date_format)
    cast_exprs["is_anomaly"] = f"zeroifnull({cast_exprs['is_anomaly']})"
    for name in ("transaction_date", "amount"):
        raw_df = raw_df.withColumns(
            to_column_map(**{name: with_pushdown_barrier(cast_exprs.pop(name))})
        )
    return raw_df.withColumns(to_column_map(**cast_exprs))


def get_valid_rows(
    raw_df: DataFrame,
    order_by: Sequence[str] = ("ingest_seq",),
    date_format: str | None = None,
) -> DataFrame:
    """Return the typed, valid rows with their ``order_by`` columns, without deduplicating."""
    columns = [*TRANSACTION_COLUMNS, *order_by]
    selected_df = require_columns(normalize_columns(raw_df), columns).select(*columns)
    return cast_columns(selected_df, date_format).filter(IS_VALID)


def get_first_records(
    df: DataFrame, order_by: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Return the first record for each transaction ID."""
    return deduplicate_by_id(df, "min_by", f"struct({column_list(order_by)})")


def get_latest_records(
    df: DataFrame, order_by: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Return the latest record for each transaction ID."""
    return deduplicate_by_id(df, "max_by", f"struct({column_list(order_by)})")


def deduplicate_by_id(
    df: DataFrame, pick: str, order_expr: Sql, having: Sql = "true"
) -> DataFrame:
    """Keep the row selected by ``pick`` (min_by or max_by) for each ID that satisfies ``having``.

    Partial aggregation reduces a heavily duplicated ID to one row per task before the shuffle.
    """
    value_cols = column_list(name for name in df.columns if name not in ID_COLUMNS)
    aggregates = to_aliased_columns(
        version=f"{pick}(struct({value_cols}), {order_expr})", is_wanted=having
    )
    # Lead with a hash: the aggregate sorts by a prefix of its first key, and IDs often share one.
    deduped_df = df.groupBy(
        *to_aliased_columns(id_hash="xxhash64(transaction_id)"), *ID_COLUMNS
    ).agg(*aggregates)
    return deduped_df.filter("is_wanted").select(*ID_COLUMNS, "version.*")


def clean(
    raw_df: DataFrame,
    order_by: Sequence[str] = ("ingest_seq",),
    date_format: str | None = None,
) -> DataFrame:
    """Return the first valid row per ID, so that an invalid row never masks a valid resend."""
    return get_first_records(get_valid_rows(raw_df, order_by, date_format), order_by)


def require_unique_ids(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise if it contains duplicate transaction IDs."""
    duplicates_df = df.groupBy(*ID_COLUMNS).count().filter("count > 1")
    [(id_count, example)] = duplicates_df.selectExpr(
        "count(*)", "min(transaction_id)"
    ).collect()
    if id_count:
        raise DuplicateIdError(
            f"{id_count} transaction id(s) are repeated, such as {example!r}"
        )
    return df


def rejected_rows(raw_df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Return the raw rows that ``clean`` drops, with the ``reason`` and their ID's ``kept_seq``."""
    raw_df = require_columns(
        normalize_columns(raw_df), [*TRANSACTION_COLUMNS, "ingest_seq"]
    )
    cast_exprs = _cast_expressions(date_format)
    when_clauses = [
        f"WHEN {cast_exprs[name]} IS NULL THEN '{reason}'"
        for name, reason in _REJECT_REASONS.items()
    ]
    flagged_df = raw_df.withColumns(
        to_column_map(reason=f"CASE {' '.join(when_clauses)} END")
    )
    kept_seq = GroupAggregate(
        "kept_seq", "IF(reason IS NULL, ingest_seq, NULL)", aggregate="min"
    )
    return (
        SlicedWindow(ID_COLUMNS, ["ingest_seq"], [kept_seq])
        .apply(flagged_df)
        .filter("ingest_seq IS DISTINCT FROM kept_seq")
        .fillna({"reason": "duplicate"})
    )


def profile_column_quality(
    raw_df: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Count the missing, unparseable and usable values in each transaction column."""
    raw_df = require_columns(normalize_columns(raw_df))

    def build_profile(name: str, cast_expr: Sql) -> Sql:
        present_count = f"count({null_if_missing(_text(name))})"
        usable_count = f"count({cast_expr})"
        return struct(
            column_name=literal(name),
            row_count="count(*)",
            missing_cells=f"count(*) - {present_count}",
            unreadable_cells=f"{present_count} - {usable_count}",
            usable_cells=usable_count,
        )

    profiles = array(
        build_profile(name, cast_expr)
        for name, cast_expr in _cast_expressions(date_format).items()
    )
    return raw_df.selectExpr(f"{profiles} AS columns").selectExpr("inline(columns)")


def id_conflicts(raw_df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Report the version count and differing columns for each ID with multiple valid rows."""
    version_aggregates = to_aliased_columns(
        copies="count(*)", first_seq="min(ingest_seq)", last_seq="max(ingest_seq)"
    )
    valid_df = get_valid_rows(raw_df, date_format=date_format)
    versions_df = valid_df.groupBy(*TRANSACTION_COLUMNS).agg(*version_aggregates)

    def has_conflict(name: str) -> Sql:
        partly_null = f"count({name}) > 0 AND count({name}) < count(*)"
        return f"({partly_null}) OR min({name}) != max({name})"

    id_aggregates = to_aliased_columns(
        n_rows="sum(copies)",
        n_versions="count(*)",
        kept_seq="min(first_seq)",
        last_seq="max(last_seq)",
        differing_columns=names_where(
            **{name: has_conflict(name) for name in DETAIL_COLUMNS}
        ),
    )
    return versions_df.groupBy(*ID_COLUMNS).agg(*id_aggregates).filter("n_rows > 1")


def _text(name: str) -> Sql:
    return f"string({name})"


def _cast_expressions(date_format: str | None) -> dict[str, Sql]:
    return {
        **{name: null_if_missing(_text(name)) for name in TRANSACTION_COLUMNS},
        "transaction_date": parse_timestamp(_text("transaction_date"), date_format),
        "amount": parse_number(_text("amount")),
        "is_anomaly": parse_label(_text("is_anomaly")),
    }
