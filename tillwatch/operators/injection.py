"""Inject synthetic anomalies to tune and test a detector when real labels are unavailable."""

from pyspark.sql import DataFrame

from tillwatch.functions.numeric import hashed_uniform
from tillwatch.functions.sql import to_column_map, literal


def inject_anomalies(
    transactions: DataFrame,
    rate: float = 0.02,
    min_factor: int = 5,
    max_factor: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Multiply a sample of the amounts by an integer ``factor`` and label those rows as anomalies.

    Sampling and factor depend only on the seed and the transaction id, so they are stable across
    reruns and as the table grows. Adds ``original_amount``, ``factor`` and ``is_planted``.
    """
    sample_draw = hashed_uniform(f"{seed:d}", "'pick'", "transaction_id")
    factor_draw = hashed_uniform(f"{seed:d}", "'factor'", "transaction_id")
    is_sampled = f"{sample_draw} < {literal(rate)}"
    factor = f"IF({is_sampled}, {min_factor:d} + int({factor_draw} * {max_factor - min_factor + 1}), 1)"
    return transactions.withColumns(
        to_column_map(
            original_amount="amount",
            factor=factor,
            is_planted=f"int({is_sampled})",
            amount=f"amount * {factor}",
            is_anomaly=f"IF({is_sampled}, 1, is_anomaly)",
        )
    )
