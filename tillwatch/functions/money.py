"""Aggregates of transaction amounts. Cash-flow direction comes from the type, not the sign."""

from tillwatch.functions.sql import Sql, literal

# Transaction types for inflows and outflows. Matching is exact.
CREDIT = "credit"
DEBIT = "debit"


def has_type(*transaction_types: str) -> Sql:
    """Check whether the transaction type exactly matches any of the given types."""
    return f"transaction_type IN ({', '.join(map(literal, transaction_types))})"


def sum_amount_if(condition: Sql) -> Sql:
    """Sum ``amount`` over the rows that match a condition, returning 0 if none match."""
    return f"zeroifnull(sum(amount) FILTER (WHERE {condition}))"


REVENUE = sum_amount_if(has_type(CREDIT))
EXPENSE = sum_amount_if(has_type(DEBIT))
NET_CASH_FLOW = f"({REVENUE} - {EXPENSE})"
