"""Tables stored as plain Parquet directories, with crash-safe writes and no special reader needed.

Transaction tables are partitioned by month. Corrections are copy-on-write: the files containing
their keys are rewritten once, at write time, so reading is always a plain scan.
"""

import posixpath
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import StructType

from tillwatch.filesystem import exists, is_file, list_names_descending
from tillwatch.functions.dates import month_key
from tillwatch.functions.sql import Sql, to_column_map, column_list, quoted
from tillwatch.scratch import materialize
from tillwatch.skew.joins import fits_broadcast, semi_join_batch, anti_join_batch
from tillwatch.sources.folders import OutputFolder

# The partition column used in subdirectory names; for transactions it is a month, e.g. 202403.
PARTITION_COLUMN = "partition_key"

# Streaming jobs compact a table's small files after this many writes.
COMPACT_EVERY = 32
SMALL_FILE_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Table:
    """A write handle for the table in one directory. Concurrent writers are not supported.

    Writes are atomic: an interrupted write is first completed or rolled back. A write whose
    ``label`` is already committed is skipped, so retrying a stage or batch is idempotent.
    """

    spark: SparkSession
    path: str

    partition: Sql | None = None
    """An integer partition expression; defaults to the month of ``transaction_date``."""

    order: Sequence[str] = ("transaction_date",)
    """Columns to sort each file by, if present, so that filters can skip Parquet pages."""

    def neighbour(self, name: str) -> "Table":
        """Return the table with the given name in the same parent directory."""
        return Table(
            self.spark, posixpath.join(posixpath.dirname(self.path.rstrip("/")), name)
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._folder.write_count() > 0

    def has_label(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return label is not None and self._folder.write_count(label) > 0

    def write_count(self) -> int:
        """Return the number of committed writes."""
        return self._folder.write_count()

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(_empty_dataframe(self.spark, schema))

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the table or selected partitions. A later write may remove the underlying files."""
        self._require()
        df = self.spark.read.parquet(self.path)
        if partitions is not None:
            df = df.filter(col(PARTITION_COLUMN).isin(sorted(set(partitions))))
        return df.drop(PARTITION_COLUMN)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        if self.has_label(label):
            return self.read_labelled(label)
        self._write(rows, self._folder.names(), label)
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self.path)
            .drop(PARTITION_COLUMN)
        )

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows, which must match the table's schema."""
        if not self.has_label(label):
            rows = self._conform(rows, self.read()) if self.exists() else rows
            self._write(self._clustered(rows), [], label)

    def upsert(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        label: str | None = None,
        delete: DataFrame | None = None,
        partitions: Iterable[int] | None = None,
    ) -> None:
        """Upsert ``rows`` (one per key) and delete any other keys listed in ``delete``.

        Scans the key columns and rewrites only files with a matching key. Pass ``partitions`` to
        prune the scan if the keys cannot occur elsewhere. Key matching is null-safe.
        ``rows`` and ``delete`` are read several times, so they should be stored or materialized.
        """
        if self.has_label(label):
            return
        self.create(rows.schema)
        target_df = self.read(partitions)
        rows = self._conform(rows, target_df)
        composite_key = to_column_map(_key=f"struct({column_list(key_cols)})")
        keys_df = (
            rows.select(*key_cols)
            if delete is None
            else rows.select(*key_cols).union(delete.select(*key_cols))
        )
        keys_df = keys_df.withColumns(composite_key)
        target_df = target_df.withColumns(composite_key | self._file_name(rows))
        files = _list_input_files(
            semi_join_batch(target_df.select("_key", "_file"), keys_df, ["_key"])
        )
        unchanged_df = self._read_files(files, rows.schema).withColumns(composite_key)
        unchanged_df = anti_join_batch(unchanged_df, keys_df, ["_key"]).drop("_key")
        self._write(unchanged_df.union(self._clustered(rows)), files, label)

    def replace_groups(self, rows: DataFrame, groups_df: DataFrame) -> None:
        """Replace all existing rows of the given groups, such as accounts, with ``rows``.

        ``groups_df`` must be materialized and hold distinct keys, including every key in ``rows``.
        ``rows`` is read once and written without a shuffle. If the groups are too large to
        broadcast, a key-only join finds the groups to retain, so replaced rows are not shuffled.
        """
        self.create(rows.schema)
        target_df = self.read()
        rows = self._conform(rows, target_df)
        composite_key = to_column_map(_key=f"struct({column_list(groups_df.columns)})")
        keys_df = groups_df.withColumns(composite_key).select("_key")
        target_keys_df = target_df.withColumns(
            composite_key | self._file_name(rows)
        ).select("_key", "_file")
        if can_broadcast := fits_broadcast(keys_df):
            keys_df = broadcast(keys_df)
        else:
            target_keys_df = materialize(target_keys_df.distinct(), "groups")
        files = _list_input_files(target_keys_df.join(keys_df, "_key", "left_semi"))
        unchanged_df = self._read_files(files, rows.schema).withColumns(composite_key)
        if can_broadcast:
            unchanged_df = unchanged_df.join(keys_df, "_key", "left_anti")
        else:
            retained_keys_df = materialize(
                target_keys_df.select("_key").join(keys_df, "_key", "left_anti"),
                "staying",
            )
            unchanged_df = semi_join_batch(unchanged_df, retained_keys_df, ["_key"])
        self._write(unchanged_df.drop("_key").union(rows), files, None)

    def compact(
        self, merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact small files, applying ``merge_fn`` to their rows. Large files are untouched."""
        table_df = self.read()
        files_df = self.spark.read.format("binaryFile").load(self.path)
        small_files_df = files_df.filter(f"length < {SMALL_FILE_BYTES}")
        files = _list_input_files(small_files_df.withColumns(self._file_name(table_df)))
        merged_df = merge_fn(self._read_files(files, table_df.schema)).select(
            *map(quoted, table_df.columns)
        )
        self._write(self._clustered(merged_df), files, None)

    def compact_if_due(
        self, merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact every ``COMPACT_EVERY`` writes. Streaming jobs call this after each write."""
        if self.write_count() % COMPACT_EVERY == 0:
            self.compact(merge_fn)

    def latest_label(self) -> str:
        """Return the label of the latest committed write."""
        self._require()
        return self._folder.last_label()

    def read_labelled(self, label: str) -> DataFrame:
        """Read the snapshot written with ``label``. Valid only for overwrite-only tables."""
        version = self._folder.write_count(label)
        if not version:
            raise FileNotFoundError(f"No write labelled {label} at {self.path}")
        path = self._folder.replaced_by(version + 1) or self.path
        return self.spark.read.parquet(path).drop(PARTITION_COLUMN)

    @property
    def _folder(self) -> OutputFolder:
        return OutputFolder(self.spark, self.path)

    def _require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"No table at {self.path}")

    def _conform(self, rows: DataFrame, target_df: DataFrame) -> DataFrame:
        mismatched_cols = sorted(
            {name for name, _ in set(target_df.dtypes) ^ set(rows.dtypes)}
        )
        if mismatched_cols:
            raise ValueError(
                f"The rows differ from {self.path} in {', '.join(mismatched_cols)}"
            )
        return rows.select(*map(quoted, target_df.columns))

    def _partition_of(self, rows: DataFrame) -> Sql | None:
        has_date = dict(rows.dtypes).get("transaction_date") == "timestamp_ntz"
        return self.partition or (month_key("transaction_date") if has_date else None)

    def _clustered(self, batch_df: DataFrame) -> DataFrame:
        """Rebalance a batch so that tasks write few, full files. Spark splits skewed partitions."""
        partition_expr = self._partition_of(batch_df)
        if partition_expr is None:
            return batch_df.hint("rebalance")
        keyed_df = batch_df.withColumn(PARTITION_COLUMN, expr(partition_expr))
        return keyed_df.hint("rebalance", PARTITION_COLUMN).drop(PARTITION_COLUMN)

    def _file_name(self, rows: DataFrame) -> dict[str, Column]:
        depth = 1 if self._partition_of(rows) is None else 2
        return to_column_map(
            _file=f"substring_index(_metadata.file_path, '/', -{depth})"
        )

    def _read_files(self, files: Sequence[str], schema: StructType) -> DataFrame:
        if not files:
            return _empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in files)
        )

    def _write(
        self, rows: DataFrame, replacing: Sequence[str], label: str | None
    ) -> None:
        partition_expr = self._partition_of(rows)
        sort_cols = [c for c in self.order if c in rows.columns]
        may_be_empty = bool(replacing) or not self.exists()

        def write_staged(staging_dir: str) -> None:
            if partition_expr is None:
                rows.write.parquet(staging_dir)
                return
            keyed_df = rows.withColumn(
                PARTITION_COLUMN, expr(f"zeroifnull({partition_expr})")
            )
            sorted_df = keyed_df.sortWithinPartitions(PARTITION_COLUMN, *sort_cols)
            sorted_df.write.partitionBy(PARTITION_COLUMN).parquet(staging_dir)
            # An empty write creates no partitions, so add one for readers to infer the schema from.
            if may_be_empty and not exists(
                self.spark, staging_dir, f"{PARTITION_COLUMN}=*"
            ):
                _empty_dataframe(self.spark, rows.schema).write.parquet(
                    f"{staging_dir}/{PARTITION_COLUMN}=0"
                )

        self._folder.write(write_staged, replacing, label)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet file or directory, raising if a ``Table`` write is partially applied."""
    OutputFolder(spark, path).require_settled()
    return spark.read.parquet(path).drop(PARTITION_COLUMN)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or the files arriving in a directory, oldest first."""
    if is_file(spark, path):
        # The file source accepts only directories and globs, so match a single file with a glob.
        parent_dir, slash, name = path.rpartition("/")
        path = f"{parent_dir}{slash}{{{name}}}"
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit)
        .parquet(path)
        .drop(PARTITION_COLUMN)
    )


def list_tables(spark: SparkSession, warehouse_dir: str) -> dict[str, str]:
    """Map the name of each table in ``warehouse_dir`` to its path."""
    names = sorted(list_names_descending(spark, warehouse_dir))
    return {name.removesuffix(".parquet"): f"{warehouse_dir}/{name}" for name in names}


def create_views(spark: SparkSession, warehouse_dir: str) -> None:
    """Register each table's current snapshot as a temporary view named after the table."""
    for name, path in list_tables(spark, warehouse_dir).items():
        read_table(spark, path).createOrReplaceTempView(quoted(name))


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def _list_input_files(rows: DataFrame) -> list[str]:
    """Collect the distinct input file names. The result is bounded by the scan's file listing."""
    return [name for (name,) in rows.select("_file").distinct().collect()]
