"""Incremental tables that are appended to or updated by each commit of a store.

A commit writes only its delta. To limit read amplification, every 8th commit also compacts the
previous 7, every 64th the previous 63, and so on. Both the number of commits scanned per read and
the number of times a row is rewritten therefore grow logarithmically.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.sizing import measure_table
from creditloom.sources.store import Commit, Store

Merge = Callable[[DataFrame], DataFrame]
"""Reduces new and previously merged rows to one row per key, independent of batch boundaries."""

FAN_IN = 8


def _compaction_span(commit_number: int, fan_in: int) -> int:
    """Return how many commits the given commit covers after compaction, including itself."""
    span = 1
    while (commit_number + 1) % (span * fan_in) == 0:
        span *= fan_in
    return span


def _get_live_commits_in_range(
    store: Store, first: int, last: int, fan_in: int
) -> list[Commit]:
    """Return commits in [first, last] not compacted by a later one in that range, newest first."""
    live_commits = []
    while last >= first:
        live_commits.append(store.numbered(last))
        last -= _compaction_span(last, fan_in)
    return live_commits


def get_live_commits(as_of: Commit, fan_in: int = FAN_IN) -> list[Commit]:
    """Return only the commits needed to read the full table at ``as_of``, newest first."""
    return _get_live_commits_in_range(as_of.store, 0, as_of.number, fan_in)


def get_commits_to_compact(commit: Commit, fan_in: int = FAN_IN) -> list[Commit]:
    """Return the earlier commits whose rows must be compacted into this commit."""
    first = commit.number + 1 - _compaction_span(commit.number, fan_in)
    return _get_live_commits_in_range(commit.store, first, commit.number - 1, fan_in)


def read_from_commits(commits: Sequence[Commit], table: str) -> DataFrame:
    """Read the rows that the given commits wrote to a table."""
    return commits[0].store.spark.read.parquet(
        *(commit.path(table) for commit in commits)
    )


def _union_with_stored(
    rows: DataFrame, commits: Sequence[Commit], table: str
) -> DataFrame:
    if not commits:
        return rows
    return rows.unionByName(read_from_commits(commits, table), allowMissingColumns=True)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table."""

    name: str

    def write(self, commit: Commit, rows: DataFrame) -> None:
        """Append the rows."""
        commit.write(
            **{
                self.name: _union_with_stored(
                    rows, get_commits_to_compact(commit), self.name
                )
            }
        )

    def read(self, store: Store) -> DataFrame:
        """Read all rows appended so far."""
        return read_from_commits(get_live_commits(store.latest()), self.name)


@dataclass(frozen=True)
class SummaryTable:
    """An aggregate table, such as an hourly rollup, that is fully rewritten on every commit."""

    name: str
    merge: Merge

    def write(self, commit: Commit, rows: DataFrame) -> None:
        """Merge the rows into the table."""
        previous = [commit.previous] if commit.previous else []
        commit.write(
            **{self.name: self.merge(_union_with_stored(rows, previous, self.name))}
        )

    def read(self, store: Store) -> DataFrame:
        """Read the current aggregates."""
        return store.read(self.name)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with non-null ``keys``, for data too large to rewrite on every batch.

    Each commit writes only the changed keys, and reads merge the stored versions.
    """

    name: str
    keys: tuple[str, ...]
    merge: Merge
    fan_in: int = FAN_IN

    def write(self, commit: Commit, rows: DataFrame) -> None:
        """Upsert the rows."""
        to_compact = get_commits_to_compact(commit, self.fan_in)
        commit.write(
            **{self.name: self.merge(_union_with_stored(rows, to_compact, self.name))}
        )

    def read(self, store: Store) -> DataFrame:
        """Read the current row per key. Unchanged rows skip the shuffle if few keys changed."""
        *delta_commits, base_commit = get_live_commits(store.latest(), self.fan_in)
        base_df = base_commit.read(self.name)
        keys = list(self.keys)
        if not delta_commits:
            return base_df
        changes_df = read_from_commits(delta_commits, self.name)
        changed_keys = measure_table(changes_df.select(keys))
        if not changed_keys.fits_broadcast():
            return self.merge(base_df.unionByName(changes_df))
        changed_keys_df = F.broadcast(changed_keys.frame)
        merged_df = self.merge(
            base_df.join(changed_keys_df, keys, "semi").unionByName(changes_df)
        )
        return merged_df.unionByName(base_df.join(changed_keys_df, keys, "anti"))

    def read_where(self, store: Store, key_condition: Column) -> DataFrame:
        """Read the current rows for matching keys, pushing the predicate down to Parquet."""
        stored_df = read_from_commits(
            get_live_commits(store.latest(), self.fan_in), self.name
        )
        return self.merge(stored_df.filter(key_condition))


IncrementalTable = AppendTable | SummaryTable | UpsertTable
