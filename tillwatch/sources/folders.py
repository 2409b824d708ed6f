"""A commit protocol for output directories that prevents data loss when a job is interrupted.

Overwriting in place deletes the old files before the new ones exist. Instead, Spark writes to a
staging directory, then the replaced files are moved out and the new ones moved in. All non-current
data lives under underscore-prefixed paths, which Spark, Arrow and pandas ignore:

    _pending/<write>/    the write in progress, with its ``new`` and ``replaced`` files
    _history/<write>/    a completed write, retaining the files it ``replaced``
"""

import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillwatch import filesystem as fs

_VERSION_DIGITS = 10


@dataclass(frozen=True)
class OutputFolder:
    """A single-writer output directory. Writes are named ``<version>.<label>``."""

    spark: SparkSession
    path: str

    def write(
        self,
        write_fn: Callable[[str], None],
        replacing: Iterable[str],
        label: str | None = None,
    ) -> None:
        """Stage and commit the output of ``write_fn``, replacing the given files or directories."""
        if not re.fullmatch(r"[\w.-]*", label or ""):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label}"
            )
        version = self.write_count() + 1
        if version == 1 and (unmanaged_files := self.names()):
            raise ValueError(
                f"Not writing to {self.path}, which holds other data: {unmanaged_files[0]}"
            )
        pending_dir = (
            f"{self.path}/_pending/{version:0{_VERSION_DIGITS}}.{label or 'unlabelled'}"
        )
        write_fn(f"{pending_dir}/staged")
        for name in replacing:
            fs.move(self.spark, f"{self.path}/{name}", f"{pending_dir}/replaced/{name}")
        # This rename is the commit point.
        fs.move(self.spark, f"{pending_dir}/staged", f"{pending_dir}/new")
        self.settle()

    def settle(self) -> None:
        """Complete a pending write if it was committed; otherwise roll it back."""
        for name in list(fs.list_names_descending(self.spark, f"{self.path}/_pending")):
            pending_dir = f"{self.path}/_pending/{name}"
            is_committed = fs.exists(self.spark, f"{pending_dir}/new")
            fs.move_contents(
                self.spark,
                f"{pending_dir}/{'new' if is_committed else 'replaced'}",
                self.path,
            )
            archive_name = name if is_committed else f"_abandoned-{uuid.uuid4().hex}"
            fs.move(self.spark, pending_dir, f"{self.path}/_history/{archive_name}")

    def require_settled(self) -> None:
        """Raise if a write is partially applied. For readers, which must not call ``settle``."""
        if fs.exists(self.spark, f"{self.path}/_pending", "*/{replaced,new}"):
            raise BlockingIOError(
                f"{self.path} is being written; if its job stopped, run it again"
            )

    def names(self) -> list[str]:
        """List the current files and subdirectories."""
        self.settle()
        return list(fs.list_names_descending(self.spark, self.path))

    def write_count(self, label: str | None = None) -> int:
        """Return the latest committed version, optionally filtered by ``label``, or 0 if none."""
        name = self._last_write("?" * _VERSION_DIGITS + f".{label or '*'}")
        return int(name[:_VERSION_DIGITS] or 0)

    def last_label(self) -> str:
        """Return the label of the latest committed write."""
        return self._last_write("*")[_VERSION_DIGITS + 1 :]

    def replaced_by(self, version: int) -> str | None:
        """Return the directory of files replaced by ``version``, or None for an unknown version."""
        name = self._last_write(f"{version:0{_VERSION_DIGITS}}.*")
        return f"{self.path}/_history/{name}/replaced" if name else None

    def _last_write(self, pattern: str) -> str:
        self.settle()
        return next(
            fs.list_names_descending(self.spark, f"{self.path}/_history", pattern), ""
        )
