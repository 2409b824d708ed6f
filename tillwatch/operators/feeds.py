"""Validate and deduplicate typed transaction feeds, and reconcile them with the stored table."""

from pyspark.sql import DataFrame

from tillwatch.functions.numeric import is_finite
from tillwatch.functions.sql import (
    to_column_map,
    column_list,
    to_aliased_columns,
    names_where,
)
from tillwatch.operators.cleaning import (
    IS_VALID,
    get_first_records,
    get_latest_records,
    require_columns,
)
from tillwatch.schema import DETAIL_COLUMNS, ID_COLUMNS, TRANSACTIONS
from tillwatch.scratch import materialize
from tillwatch.skew.joins import semi_join_batch, filter_new_rows


def filter_valid_messages(feed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the messages that are valid transactions, filling null labels with 0."""
    columns = [*TRANSACTIONS.names, *extra_columns]
    messages = require_columns(feed, columns).select(*columns)
    return messages.filter(f"{IS_VALID} AND {is_finite('amount')}").fillna(
        {"is_anomaly": 0}
    )


def get_first_versions(feed: DataFrame) -> DataFrame:
    """Return the first valid version of each transaction in a feed."""
    return get_first_records(filter_valid_messages(feed))


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest valid version of each transaction in a feed."""
    return get_latest_records(filter_valid_messages(feed))


def get_new_transactions(feed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first valid version of each transaction that is not in ``existing``."""
    return filter_new_rows(
        materialize(get_first_versions(feed), "originals"), existing, ID_COLUMNS
    )


def reconcile(feed: DataFrame, existing: DataFrame) -> DataFrame:
    """Classify each feed transaction as ``new``, ``same`` or ``changed``, listing changed columns."""
    incoming = materialize(get_latest_versions(feed), "corrections")
    stored_struct = to_aliased_columns(stored=f"struct({column_list(DETAIL_COLUMNS)})")
    matched = semi_join_batch(existing, incoming, ID_COLUMNS).select(
        *ID_COLUMNS, *stored_struct
    )
    change_conditions = {
        name: f"{name} IS DISTINCT FROM stored.{name}" for name in DETAIL_COLUMNS
    }
    changed_columns = to_column_map(
        changed_columns=f"IF(stored IS NULL, array(), {names_where(**change_conditions)})"
    )
    status = """CASE
        WHEN stored IS NULL THEN 'new'
        WHEN size(changed_columns) = 0 THEN 'same'
        ELSE 'changed' END AS status"""
    return (
        incoming.join(matched, ID_COLUMNS, "left")
        .withColumns(changed_columns)
        .selectExpr(
            *ID_COLUMNS,
            status,
            "changed_columns",
            "amount - stored.amount AS amount_change",
        )
    )
