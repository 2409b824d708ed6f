"""Detect skewed groups that are too large for one task and split them into range slices.

Sampling only affects partitioning. Results do not depend on the slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillwatch.functions.sql import (
    Sql,
    to_column_map,
    literal,
    to_aliased_columns,
    quoted,
    struct,
)
from tillwatch.session import get_min_task_rows, compute_task_count

# Columns added by ``Layout.sliced``: the slice index, and a flag that is false for replicated rows.
SLICE, IS_OWN = "_slice", "_is_own"

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32

# When slices overlap, about one row in this many is replicated.
_ROWS_PER_COPY = 16

# Cap the number of boundaries and the sample size regardless of table size.
_MAX_SLICES = 32_768
_MAX_SAMPLES = 2_000_000

# Preserve microseconds; Spark writes only milliseconds by default.
_JSON_OPTIONS_SQL = (
    f"""map('timestampNTZFormat', {literal("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")})"""
)


@dataclass(frozen=True)
class Layout:
    """A partitioning plan that distributes a table's groups evenly across ``tasks``.

    A hot group holds more than half of one task's share of the rows and is split into slices of
    consecutive rows. Boundaries are literals in the query plan, so they are identical across
    stages and retries.
    """

    keys: Sequence[str]
    order: Sequence[str]
    tasks: int

    hot_groups: Sequence[int] = ()
    """Key hashes of the hot groups."""

    cuts: Sequence[str] = ()
    """Slice boundaries: each slice's last sort key as JSON, sorted by group, then ``order``."""

    overlaps: bool = False
    """Whether each boundary is preceded by one marking where overlap with the next slice starts."""

    @property
    def is_hot(self) -> Sql:
        """SQL predicate matching rows in hot groups."""
        return f"{group_hash(self.keys)} IN ({', '.join(f'{key_hash}L' for key_hash in self.hot_groups)})"

    @property
    def task(self) -> Sql:
        """SQL expression for a sliced row's task. A group's slices are assigned round-robin."""
        return f"int((pmod({group_hash(self.keys)}, {self.tasks}) + {SLICE}) % {self.tasks})"

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE`` (non-decreasing in each hot group's sort order) and ``IS_OWN``."""
        if not self.hot_groups:
            return df.withColumns(to_column_map(**{SLICE: "0", IS_OWN: "true"}))
        df = self._with_cuts_passed(df)
        if not self.overlaps:
            return df.withColumnRenamed("_passed", SLICE).withColumn(IS_OWN, lit(True))
        # Boundaries come in pairs, so a row preceded by an odd number of them is in an overlap.
        replicate_expr = "explode(IF(_passed % 2 = 1, array(true, false), array(true)))"
        return (
            df.withColumn(IS_OWN, expr(replicate_expr))
            .withColumn(SLICE, expr(f"int(_passed DIV 2) + IF({IS_OWN}, 0, 1)"))
            .drop("_passed")
        )

    def _with_cuts_passed(self, df: DataFrame) -> DataFrame:
        """Add ``_passed``, the number of boundaries before each hot row, using binary search.

        Each search step is a separate projection, which keeps the search in generated code. A step
        embeds only the boundaries it can test, so each boundary appears once in the query plan.
        """
        dtypes = dict(df.dtypes)
        fields = [
            "_group BIGINT",
            *(f"{quoted(name)} {dtypes[name]}" for name in self.order),
        ]
        sort_key_type = f"STRUCT<{', '.join(fields)}>"
        sort_key = f"CAST({_sort_key(self.keys, self.order)} AS {sort_key_type})"
        bounds_type = literal(f"ARRAY<{sort_key_type}>")

        initial_cols = to_column_map(
            _position=f"IF({self.is_hot}, {sort_key}, NULL)", _passed="0"
        )
        df = df.withColumns(initial_cols)
        for stride in (
            2**power for power in reversed(range(len(self.cuts).bit_length()))
        ):
            bounds_json = literal(f"[{','.join(self.cuts[stride - 1 :: 2 * stride])}]")
            bound = f"get(from_json({bounds_json}, {bounds_type}, {_JSON_OPTIONS_SQL}), _passed)"
            df = df.withColumns(
                to_column_map(_passed=f"2 * _passed + IF(_position > {bound}, 1, 0)")
            )
        return df.drop("_position")


def group_hash(keys: Sequence[str]) -> Sql:
    """Return a SQL hash of the group keys, which is faster to compare than the keys themselves."""
    # Spark's hash skips nulls, so null flags are needed to distinguish (x, null) from (null, x).
    hash_args = ", ".join(f"{key}, {key} IS NULL" for key in map(quoted, keys))
    return f"xxhash64({hash_args})" if keys else "0L"


def estimate_row_bytes(df: DataFrame) -> int:
    """Estimate the in-memory row size: 24 bytes per string column and 8 per other column."""
    return sum(24 if dtype == "string" else 8 for _, dtype in df.dtypes)


def plan_layout(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (), overlap: int = 0
) -> Layout:
    """Count the rows, sample the key and sort columns, and pick evenly spaced slice boundaries.

    Replication starts ``overlap`` samples before each boundary. Each sample is a row, so at least
    that many rows are replicated. Without keys, all rows form one group, split regardless of size.
    """
    spark, row_count = df.sparkSession, df.count()
    num_tasks = max(
        compute_task_count(spark, row_count, estimate_row_bytes(df)), 1 if keys else 2
    )
    if num_tasks == 1 or row_count == 0:
        return Layout(keys, order_by, num_tasks)

    num_slices = min(_SLICES_PER_TASK * num_tasks, _MAX_SLICES, row_count)
    rows_per_slice = row_count / num_slices
    skew_threshold = (
        max(rows_per_slice * _SLICES_PER_TASK / 2, get_min_task_rows(spark))
        if keys
        else 0
    )
    # A slice spans ``spacing`` samples, which must exceed the number of samples in its overlap.
    target_spacing = max(_SAMPLES_PER_SLICE, _ROWS_PER_COPY * overlap)
    spacing = max(
        min(target_spacing, min(row_count, _MAX_SAMPLES) // num_slices), overlap + 1
    )
    fraction = min(spacing / rows_per_slice, 1.0)

    hot_groups = sorted(
        df.select(*keys, *order_by)
        .sample(fraction, seed=0)
        .groupBy(*to_aliased_columns(_group=group_hash(keys)))
        .agg(
            *to_aliased_columns(
                samples=f"sort_array(collect_list({_sort_key(keys, order_by)}))"
            )
        )
        .filter(f"size(samples) >= {max(int(skew_threshold * fraction) + 1, spacing)}")
        .selectExpr("_group", _slice_boundaries_json("samples", spacing, overlap))
        .collect()
    )
    bounds = [bound for _, group_bounds in hot_groups for bound in group_bounds]
    return Layout(
        keys,
        order_by,
        num_tasks,
        [key_hash for key_hash, _ in hot_groups],
        bounds,
        overlap > 0,
    )


def _slice_boundaries_json(samples: Sql, spacing: int, overlap: int) -> Sql:
    """Select, as JSON, a group's sorted samples that end a full slice or precede its overlap."""
    in_full_slice = f"i < size({samples}) - size({samples}) % {spacing}"
    is_bound = f"(i + 1) % {spacing} IN (0, {spacing - overlap})"
    bounds = f"filter({samples}, (_, i) -> {in_full_slice} AND {is_bound})"
    return f"transform({bounds}, cut -> to_json(cut, {_JSON_OPTIONS_SQL}))"


def _sort_key(keys: Sequence[str], order_by: Sequence[str]) -> Sql:
    return struct(_group=group_hash(keys), **{name: quoted(name) for name in order_by})
