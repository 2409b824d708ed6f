"""Helpers for listing and moving files on any Hadoop-compatible file system."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and the fully qualified Path for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def exists(spark: SparkSession, path: str, pattern: str | None = None) -> bool:
    """Return whether the path exists or, given a glob pattern, whether anything under it matches."""
    filesystem, hadoop_path = resolve_path(
        spark, path if pattern is None else f"{path}/{pattern}"
    )
    return (
        filesystem.exists(hadoop_path)
        if pattern is None
        else bool(filesystem.globStatus(hadoop_path))
    )


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents. Do nothing if it already exists."""
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a target path, which must not already exist."""
    filesystem, target_path = resolve_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    _rename(filesystem, resolve_path(spark, source)[1], target_path)


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory's non-hidden entries into another, merging same-named subdirectories."""
    filesystem, target_dir = resolve_path(spark, target)
    source_dir = resolve_path(spark, source)[1]
    for name in list(list_names_descending(spark, source)):
        destination = target_dir.suffix(f"/{name}")
        if filesystem.isDirectory(destination):
            move_contents(spark, f"{source}/{name}", f"{target}/{name}")
        else:
            _rename(filesystem, source_dir.suffix(f"/{name}"), destination)


def get_enclosing_dir(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of a directory, or of a file's parent directory."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return (
        hadoop_path.getParent() if filesystem.isFile(hadoop_path) else hadoop_path
    ).toString()


def list_names_descending(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> Iterator[str]:
    """Yield the names in a directory that match a glob pattern, in descending order.

    Skips names that Spark treats as hidden, and yields nothing if the directory does not exist.
    Names are fetched from the JVM lazily, so stopping early avoids transferring a long listing.
    """
    filesystem, glob_path = resolve_path(spark, f"{folder}/{pattern}")
    for status in reversed(filesystem.globStatus(glob_path) or []):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def _rename(filesystem: JavaObject, source: JavaObject, target: JavaObject) -> None:
    if not filesystem.rename(source, target):
        raise OSError(f"Could not move {source} to {target}")
