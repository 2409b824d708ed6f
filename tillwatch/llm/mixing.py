"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is the mean number of copies per document needed to reach its target
weight. Each document's copy count is drawn from a Poisson distribution with that mean, using a hash
of its id. No source needs to be collected or ranked, and retried tasks produce the same rows.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillwatch.functions.sql import (
    Sql,
    to_column_map,
    literal,
    to_aliased_columns,
    struct,
)
from tillwatch.llm.formulas import let, hash_to_unit_interval
from tillwatch.llm.frames import pack_row, materialize, unpack_row
from tillwatch.session import get_parallelism
from tillwatch.skew.joins import lookup

TEXT_BYTES = "octet_length(text)"

# Replication is split across tasks for documents with more copies than this.
_COPIES_PER_TASK = 1024


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Sql = TEXT_BYTES,
) -> DataFrame:
    """Compute the ``size``, target ``weight`` and sampling ``rate`` of each ``source``.

    Weights are fractions of the output size, which is ``epochs`` times the total input ``size``.
    They are normalized to sum to 1 over non-empty sources; sources missing from ``weights`` get 0.
    Without ``weights``, each source is weighted by ``size ** exponent``, which upsamples small ones.
    Null is treated as a regular source, and null texts have size 0.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("Weights and epochs must be finite and not negative")
    raw_weight = (
        f"pow(size, {literal(exponent)})"
        if weights is None
        else _source_weight_expr(weights)
    )
    sizes = docs.groupBy("source").agg(
        *to_aliased_columns(size=f"zeroifnull(sum({size}))")
    )
    sizes = materialize(
        sizes.withColumns(to_column_map(wanted=f"IF(size > 0, {raw_weight}, 0D)")),
        "sources",
    )
    totals = sizes.select(
        *to_aliased_columns(all_sizes="sum(size)", all_wanted="sum(wanted)")
    )
    weight = "zeroifnull(try_divide(wanted, all_wanted))"
    rate = f"zeroifnull(try_divide({weight} * {literal(epochs)} * all_sizes, size))"
    return lookup(sizes, totals).select(
        "source", "size", *to_aliased_columns(weight=weight, rate=rate)
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, annotate: bool = True
) -> DataFrame:
    """Resample each document at its source's ``rate`` and globally shuffle the result.

    ``rates`` has one row per ``source``, as returned by ``compute_source_rates``; other sources are
    dropped. ``annotate`` adds ``copy``, the zero-based copy index, and ``position``, the sort key
    in ``[0, 1)`` across and within partitions. Each copy gets its own position.

    Rows with the same id share a random draw, and rows with a null id are hashed by text instead.
    Null and empty texts are replicated like any other. Empty input gives empty output.
    """
    spark = docs.sparkSession
    rates = materialize(rates.select("source", "rate"), "rates")
    doc_hash = f"xxhash64({seed:d}L, bigint(doc_id), IF(doc_id IS NULL, text, NULL))"
    n_copies = poisson_quantile(hash_to_unit_interval("draw"), "zeroifnull(rate)")
    range_starts = f"sequence(0L, greatest(copies - 1, 0), {_COPIES_PER_TASK})"
    copy_ranges = (
        lookup(pack_row(docs, source="source", draw=doc_hash), rates, ["source"])
        .withColumns(to_column_map(copies=n_copies))
        .withColumns(to_column_map(first_copy=f"explode({range_starts})"))
        .filter("first_copy < copies")
    )
    n_partitions = get_parallelism(spark)
    if not rates.filter(f"rate > {_COPIES_PER_TASK}").isEmpty():
        copy_ranges = copy_ranges.repartition(n_partitions, "draw", "first_copy")
    last_copy = f"least(first_copy + {_COPIES_PER_TASK}, copies) - 1"
    replicated = copy_ranges.withColumns(
        to_column_map(copy=f"explode(sequence(first_copy, {last_copy}))")
    )
    with_position = replicated.withColumns(
        to_column_map(position=hash_to_unit_interval("xxhash64(draw, copy)"))
    )
    # Positions are uniform, so equal-width ranges balance the partitions without a sampling pass.
    partition_id = (with_position["position"] * n_partitions).cast("int")
    shuffled = with_position.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("position")
    return (
        unpack_row(shuffled, copy="copy", position="position")
        if annotate
        else unpack_row(shuffled)
    )


def poisson_quantile(probability: Sql, mean: Sql) -> Sql:
    """Return SQL for the smallest count at which the Poisson CDF exceeds ``probability``.

    Only counts within about ten standard deviations of the mean are summed; the rest are negligible
    in double precision. Probability masses are computed relative to the first count, because
    ``exp(-mean)`` underflows to 0 for a mean above 745.
    """

    def sum_pmf_until(stop_condition: Sql) -> Sql:
        mass = "at.mass * poisson_mean / k"
        next_state = struct(k="k", mass=mass, total=f"at.total + {mass}")
        initial_state = struct(k="least_k", mass="1D", total="1D")
        return f"aggregate(later_ks, {initial_state}, (at, k) -> IF({stop_condition}, at, {next_state}))"

    half_width = "(10 * sqrt(poisson_mean) + 10)"
    return let(
        f"{sum_pmf_until('at.total > goal')}.k",
        poisson_mean=f"double({mean})",
        least_k=f"greatest(floor(poisson_mean - {half_width}), 0)",
        later_ks=f"sequence(least_k + 1, ceil(poisson_mean + {half_width}))",
        goal=f"{probability} * {sum_pmf_until('false')}.total",
    )


def _source_weight_expr(weights: Mapping[str | None, float]) -> Sql:
    when_clauses = "".join(
        f" WHEN source = {literal(source)} THEN {literal(weight)}"
        for source, weight in weights.items()
        if source is not None
    )
    return f"CASE WHEN source IS NULL THEN {literal(weights.get(None, 0))}{when_clauses} ELSE 0D END"
