"""Versioned output locations with atomic commits.

Each run or micro-batch writes ordinary Parquet tables to a new numbered directory, followed by an
empty commit marker that makes them visible atomically::

    silver/
        00000000-5f0c1d2e/loans/ ...      superseded
        00000001-9b7a44c0/loans/ ...      current
        00000002-c31e07aa/loans/ ...      orphaned by an interrupted run; never read
        _commits/00000000/00000000-5f0c1d2e
        _commits/00000001/00000001-9b7a44c0

Readers therefore never see partial output, even on object stores, and replacing a table deletes
nothing. Each commit number has a fixed marker path, so only one concurrent writer can claim it (on
file systems with atomic directory renames), and commits are found without listing the history.
"""

import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources import folders

_COMMIT_MARKER_DIR = "_commits"
_SOURCE_SEPARATOR = "-from-"
_COMMIT_CACHE_SIZE = 256

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """One version of a store. ``source`` names the upstream store's commit it was built from."""

    store: "Store"
    name: str
    source: str = ""

    @property
    def number(self) -> int:
        """The commit's zero-based sequence number in its store."""
        return int(self.name.partition("-")[0])

    @property
    def previous(self) -> "Commit | None":
        """The previous commit, or None if this is the first."""
        return self.store.numbered(self.number - 1) if self.number else None

    def path(self, table: str) -> str:
        """Return the path of the named table or model in this commit."""
        return folders.join(self.store.location, self.name, table)

    def write(self, **tables: DataFrame) -> None:
        """Write each table as Parquet under its name."""
        for name, df in tables.items():
            df.write.parquet(self.path(name))

    def read(self, table: str) -> DataFrame:
        """Read the rows that this commit wrote to the table."""
        return self.store.spark.read.parquet(self.path(table))


class Store:
    """A versioned output location. It caches known commits, so streams reuse one instance."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, location
        self._known_commits = 0
        self.numbered = lru_cache(_COMMIT_CACHE_SIZE)(self._numbered)

    def exists(self) -> bool:
        """Return whether the location contains any commits. Plain files do not count."""
        if self._known_commits:
            return True
        return (
            not folders.is_file(self.spark, self.location) and self.commit_count() > 0
        )

    def commit_count(self) -> int:
        """Count completed commits using exponential search from the last known commit."""

        def is_uncommitted(number: int) -> bool:
            return not folders.exists(self.spark, self._marker_folder(number))

        low, step = self._known_commits, 1
        while not is_uncommitted(low + step - 1):
            low, step = low + step, 2 * step
        self._known_commits = low + bisect_left(
            range(low, low + step - 1), True, key=is_uncommitted
        )
        return self._known_commits

    def commits(self) -> list[Commit]:
        """Return the full commit history, oldest first. No job depends on this."""
        return [self.numbered(number) for number in range(self.commit_count())]

    def latest(self) -> Commit:
        """Return the latest completed commit."""
        if not (count := self.commit_count()):
            raise FileNotFoundError(f"Nothing has been written to {self.location} yet.")
        return self.numbered(count - 1)

    def is_built_from(self, source: "Store") -> bool:
        """Return whether the latest commit was built from the latest commit of ``source``."""
        return self.exists() and self.latest().source == source.latest().name

    @contextmanager
    def commit(self, source: Commit | None = None) -> Iterator[Commit]:
        """Open the next commit. It becomes visible only if the block exits without an error."""
        number = self.commit_count()
        commit = Commit(
            self, f"{number:08d}-{uuid.uuid4().hex[:8]}", source.name if source else ""
        )
        yield commit
        marker = _SOURCE_SEPARATOR.join(filter(None, [commit.name, commit.source]))
        no_conflict = self.commit_count() == number
        if not (
            no_conflict
            and folders.claim(self.spark, self._marker_folder(number), marker)
        ):
            raise RuntimeError(f"Another job wrote to {self.location} in the meantime.")
        self._known_commits = number + 1
        _log.info("Committed %s", folders.join(self.location, commit.name))

    def replace(self, **tables: DataFrame) -> Commit:
        """Replace the store's current contents with these tables in a new commit."""
        with self.commit() as commit:
            commit.write(**tables)
        return commit

    def read(self, table: str) -> DataFrame:
        """Read the table from the latest commit."""
        return self.latest().read(table)

    def _marker_folder(self, number: int) -> str:
        return folders.join(self.location, _COMMIT_MARKER_DIR, f"{number:08d}")

    def _numbered(self, number: int) -> Commit:
        """Load the completed commit with the given sequence number."""
        marker = folders.get_folder_owner(self.spark, self._marker_folder(number))
        return Commit(self, *marker.split(_SOURCE_SEPARATOR))
