"""Read text files as a DataFrame of lines. Large files are read in parallel splits.

A task reads each split sequentially, so a row's number is its position in the split plus the row
count of earlier splits, and only one row per split is shuffled. Positions are materialized first,
because another scan might split the files differently.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.filesystem import get_enclosing_dir
from tillwatch.functions.sql import Sql, to_column_map, literal, to_aliased_columns
from tillwatch.operators.quoted_lines import LINE_WITHOUT_CR, merge_multiline_records
from tillwatch.scratch import materialize
from tillwatch.skew.joins import lookup
from tillwatch.sources.folders import OutputFolder

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

# Identify a split by two integers so that the offsets of a million splits can still be broadcast.
_SPLIT_KEY = ["task", "split"]
_POSITION_EXPRS = {
    "task": "spark_partition_id()",
    "split": "xxhash64(file_name, split_start)",
    "place": "monotonically_increasing_id()",
}


def read_lines(spark: SparkSession, source: str, multiline: bool = False) -> DataFrame:
    """Read a file or directory tree as ``file_name``, ``line_no`` and ``line_text``.

    With ``multiline``, a quoted line break does not end a line; see ``merge_multiline_records``.
    """
    return number_lines(_scan_text(spark, source), multiline)


def stream_text(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files arriving under a directory. Each batch can be passed to ``number_lines``."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return _with_split_metadata(
        spark.readStream.options(**_TEXT_OPTIONS, **rate_limit).text(source_dir),
        source_dir,
    )


def number_lines(scanned: DataFrame, multiline: bool = False) -> DataFrame:
    """Assign line numbers, starting at 1 in each file."""
    indexed_df = materialize(
        scanned.withColumns(to_column_map(**_POSITION_EXPRS)), "lines"
    )
    offset_cols = to_aliased_columns(
        shift="sum(size) OVER (PARTITION BY file_name ORDER BY split_start) - last_place"
    )
    offsets_df = materialize(
        _summarize_splits(indexed_df).select(*_SPLIT_KEY, *offset_cols), "splits"
    )
    lines_df = lookup(indexed_df, offsets_df, _SPLIT_KEY).selectExpr(
        "file_name", "place + shift AS line_no", "line_text"
    )
    if multiline:
        return merge_multiline_records(lines_df)
    return lines_df.withColumns(to_column_map(line_text=LINE_WITHOUT_CR))


def scan_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read ``file_name``, ``split_start`` and ``line_text`` in order, without line numbers."""
    return _scan_text(spark, source).withColumns(
        to_column_map(line_text=LINE_WITHOUT_CR)
    )


def extract_headers(scanned: DataFrame) -> DataFrame:
    """Return the first line of each scanned file as ``header``."""
    first_splits_df = scanned.filter("split_start = 0").withColumns(
        to_column_map(place=_POSITION_EXPRS["place"])
    )
    return first_splits_df.groupBy("file_name").agg(
        *to_aliased_columns(header="min_by(line_text, place)")
    )


def assign_ingest_seq(records_df: DataFrame) -> tuple[DataFrame, int]:
    """Add ``ingest_seq`` and return the records with their count.

    Records must still be in their original input splits. Where ``header_is_record`` is true, the
    first record of a file is its header and is dropped.
    """
    indexed_df = materialize(
        records_df.withColumns(to_column_map(**_POSITION_EXPRS)), "records"
    )
    splits_df = _summarize_splits(
        indexed_df, size="count(*) - int(split_start = 0 AND bool_or(header_is_record))"
    )
    # This unpartitioned window has one row per split, no more than the scan's own split list.
    running_count = to_column_map(
        so_far="sum(size) OVER (ORDER BY file_name, split_start)"
    )
    offset_cols = to_aliased_columns(
        shift="so_far - last_place", before_first="last_place - size"
    )
    offsets_df = materialize(
        splits_df.withColumns(running_count).select(
            *_SPLIT_KEY, "so_far", *offset_cols
        ),
        "splits",
    )
    numbered_df = lookup(indexed_df, offsets_df, _SPLIT_KEY).filter(
        "place > before_first"
    )
    data_cols = records_df.drop("split_start", "header_is_record").columns
    [(record_count,)] = offsets_df.selectExpr("zeroifnull(max(so_far))").collect()
    return (
        numbered_df.selectExpr(*data_cols, "place + shift AS ingest_seq"),
        record_count,
    )


def _summarize_splits(indexed_df: DataFrame, size: Sql = "count(*)") -> DataFrame:
    splits = indexed_df.groupBy(*_SPLIT_KEY, "file_name", "split_start")
    return splits.agg(*to_aliased_columns(size=size, last_place="max(place)"))


def _scan_text(spark: SparkSession, source: str) -> DataFrame:
    OutputFolder(spark, source).require_settled()
    return _with_split_metadata(
        spark.read.options(**_TEXT_OPTIONS).text(source), source
    )


def _with_split_metadata(text_df: DataFrame, source: str) -> DataFrame:
    """Return each line with its split's start offset and its file name relative to ``source``."""
    file_name = _relative_name(
        "_metadata.file_path", get_enclosing_dir(text_df.sparkSession, source)
    )
    return text_df.select(
        *to_aliased_columns(
            file_name=file_name,
            split_start="_metadata.file_block_start",
            line_text="value",
        )
    )


def _relative_name(uri: Sql, base_dir: str) -> Sql:
    """Return the file path relative to ``base_dir``, or the full URI if the source was a glob."""
    # In a URI, "+" is a literal plus sign, and the scheme may be followed by one slash or three.
    path = f"IF(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"
    prefix = literal(base_dir.partition(":")[2].strip("/") + "/")
    start = f"nullif(locate({prefix}, {path}), 0) + length({prefix})"
    return f"substr({path}, coalesce({start}, 1))"
