"""DuckDB SQL fragments shared by multiple queries."""

from tillwatch.functions.cells import MISSING_MARKERS
from tillwatch.schema import TRANSACTION_COLUMNS

TRANSACTION_SELECT_LIST = ", ".join(TRANSACTION_COLUMNS)
MISSING_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)

REVENUE = "coalesce(sum(amount) FILTER (transaction_type = 'credit'), 0)"
EXPENSE = "coalesce(sum(amount) FILTER (transaction_type = 'debit'), 0)"
NET_CASH_FLOW = f"{REVENUE} - {EXPENSE}"
KPIS = f"""
    {REVENUE} AS total_revenue, {EXPENSE} AS total_expense,
    avg(amount) AS avg_transaction_value, sum(is_anomaly)::BIGINT AS anomaly_count"""

IS_VALID = """
    transaction_id IS NOT NULL AND transaction_date IS NOT NULL
    AND account_id IS NOT NULL AND amount IS NOT NULL"""

RATES = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

CONFUSION = """
    count(*) FILTER (is_anomaly = 0 AND anomaly_score < threshold) AS tn,
    count(*) FILTER (is_anomaly = 0 AND anomaly_score >= threshold) AS fp,
    count(*) FILTER (is_anomaly = 1 AND anomaly_score < threshold) AS fn,
    count(*) FILTER (is_anomaly = 1 AND anomaly_score >= threshold) AS tp"""

_TIME_PATTERN = r"[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def _parse_number_sql(column: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END"""


# Cast expression for each raw column; missing or unparseable values become null.
TYPED_CELLS = {
    **{
        name: f"if({name} IN ({MISSING_MARKER_LIST}), NULL, {name})"
        for name in TRANSACTION_COLUMNS
    },
    "transaction_date": rf"""CASE
        WHEN regexp_full_match(transaction_date, ' *\d{{4}}-\d\d-\d\d({_TIME_PATTERN}{_TIMEZONE_PATTERN}?)? *')
            AND trim(transaction_date) NOT LIKE '0000%'
        THEN try_cast(regexp_replace(trim(transaction_date), '{_TIMEZONE_PATTERN}$', '') AS TIMESTAMP) END""",
    "amount": _parse_number_sql("amount"),
    "is_anomaly": f"try_cast(trunc({_parse_number_sql('is_anomaly')}) AS INTEGER)",
}


def typed(source: str) -> str:
    """Build a subquery that casts the ten transaction columns of ``source``."""
    cast_exprs = {
        **TYPED_CELLS,
        "is_anomaly": f"coalesce({TYPED_CELLS['is_anomaly']}, 0)",
    }
    replace_list = ", ".join(f"{expr} AS {name}" for name, expr in cast_exprs.items())
    return f"(SELECT * REPLACE ({replace_list}) FROM {source})"


def clean_rows(source: str) -> str:
    """Build a subquery that selects the first valid row per transaction ID from ``source``."""
    return f"""(
    SELECT * FROM {typed(source)} WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) = 1)"""


def _deduplicate_feed_sql(sort_direction: str) -> str:
    return f"""(
    SELECT * REPLACE (coalesce(is_anomaly, 0) AS is_anomaly) FROM txn_feed
    WHERE {IS_VALID} AND isfinite(amount)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq {sort_direction}) = 1)"""


FEED_FIRST_VERSIONS = _deduplicate_feed_sql("ASC")
FEED_LATEST_VERSIONS = _deduplicate_feed_sql("DESC")

# The ledger plus feed transactions with new IDs, which are flagged with is_new.
LEDGER_WITH_NEW_ROWS = f"""(
    SELECT {TRANSACTION_SELECT_LIST}, ingest_seq, false AS is_new FROM txn_ledger
    UNION ALL
    SELECT {TRANSACTION_SELECT_LIST}, ingest_seq, true FROM {FEED_FIRST_VERSIONS}
    WHERE transaction_id NOT IN (SELECT transaction_id FROM txn_ledger))"""

# The ledger after upserting the feed's latest versions, which are flagged with was_sent.
CORRECTED_LEDGER = f"""(
    SELECT {TRANSACTION_SELECT_LIST}, ingest_seq, true AS was_sent FROM {FEED_LATEST_VERSIONS}
    UNION ALL
    SELECT {TRANSACTION_SELECT_LIST}, ingest_seq, false FROM txn_ledger
    WHERE transaction_id NOT IN (SELECT transaction_id FROM {FEED_LATEST_VERSIONS}))"""


def with_features(
    source: str, order_by: str = "ingest_seq", past_only: bool = False
) -> str:
    """Build a subquery that adds all row-level and account-level features to ``source``."""
    order_clause = f"ORDER BY {order_by}" if past_only else ""
    return f"""(
    SELECT *,
        CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount,
        hour(transaction_date)::INTEGER AS hour_of_day,
        (isodow(transaction_date) - 1)::INTEGER AS day_of_week,
        sin(2 * pi() * hour_of_day / 24) AS hour_sin,
        cos(2 * pi() * hour_of_day / 24) AS hour_cos,
        sin(2 * pi() * day_of_week / 7) AS day_of_week_sin,
        cos(2 * pi() * day_of_week / 7) AS day_of_week_cos,
        amount / nullif(mean_account_amount + 1e-6, 0) AS amount_ratio,
        coalesce((amount - rolling_mean) / nullif(rolling_std, 0), 0) AS rolling_zscore
    FROM (
        SELECT *,
            count(*) OVER (PARTITION BY account_id {order_clause}) AS txn_count,
            avg(amount) OVER (PARTITION BY account_id {order_clause}) AS mean_account_amount,
            count(*) OVER (PARTITION BY account_id, transaction_date::DATE {order_clause}) AS txn_per_day,
            nullif(count(merchant) OVER (PARTITION BY account_id, merchant {order_clause}), 0)
                AS merchant_freq,
            nullif(count(category) OVER (PARTITION BY account_id, category {order_clause}), 0)
                AS category_freq,
            avg(amount) OVER last_ten AS rolling_mean,
            stddev_samp(amount) OVER last_ten
                * sign(max(amount) OVER last_ten - min(amount) OVER last_ten) AS rolling_std
        FROM {source}
        WINDOW last_ten AS (PARTITION BY account_id ORDER BY {order_by} ROWS 9 PRECEDING)))"""
