"""A store that exposes only the rows from the latest upload of each file name.

Rows are written by the commit that ingests their upload. Replacing a file only updates a small
catalog that tracks the current upload per file name. Commits are compacted as in ``incremental``,
and rows from superseded uploads are dropped during compaction.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.sizing import measure_table, materialize_and_measure
from creditloom.operators.uploads import (
    UPLOAD_KEY,
    join_file_metadata,
    get_latest_uploads,
)
from creditloom.sources.incremental import (
    get_commits_to_compact,
    get_live_commits,
    read_from_commits,
)
from creditloom.sources.store import Commit, Store


@dataclass(frozen=True)
class UploadStore:
    """A wrapper for a ``store`` whose tables all have ``file_name`` and ``uploaded_at`` columns."""

    store: Store

    def unseen(self, uploads: DataFrame) -> DataFrame:
        """Return the latest upload per file name, if it is new or newer than the stored one."""
        latest_df = get_latest_uploads(uploads)
        if not self.store.exists():
            return latest_df
        catalog_df = self.store.read("catalog").withColumnRenamed(
            "uploaded_at", "_stored_at"
        )
        is_newer = F.isnull("_stored_at") | (F.col("uploaded_at") > F.col("_stored_at"))
        return (
            latest_df.join(catalog_df, "file_name", "left")
            .filter(is_newer)
            .select(*UPLOAD_KEY)
        )

    def accept(
        self,
        lines: DataFrame,
        transform: Callable[[DataFrame], Mapping[str, DataFrame]],
        uploads: DataFrame | None = None,
    ) -> int:
        """Commit the tables that ``transform`` builds from new uploads and return the upload count.

        Pass ``uploads`` explicitly to include empty files, which have no rows in ``lines``.
        Duplicate and stale uploads are ignored.
        """
        new_uploads = materialize_and_measure(
            self.unseen(lines if uploads is None else uploads), "uploads"
        )
        if self.store.exists() and not new_uploads.rows:
            return 0

        with self.store.commit() as commit:
            catalog_df = new_uploads.frame
            if commit.previous:
                unchanged_df = commit.previous.read("catalog").join(
                    catalog_df, "file_name", "anti"
                )
                catalog_df = catalog_df.unionByName(unchanged_df)
            commit.write(catalog=catalog_df)
            for table, df in transform(join_file_metadata(lines, new_uploads)).items():
                if to_compact := get_commits_to_compact(commit):
                    df = df.unionByName(
                        _filter_current_uploads(
                            read_from_commits(to_compact, table), commit
                        )
                    )
                commit.write(**{table: df})
        return new_uploads.rows

    def read(self, table: str, as_of: Commit | None = None) -> DataFrame:
        """Read the table's rows from the uploads current at ``as_of`` (default: latest commit)."""
        commit = as_of or self.store.latest()
        live_commits = get_live_commits(commit)
        return (
            commit.read(table)
            if live_commits == [commit]
            else _filter_current_uploads(read_from_commits(live_commits, table), commit)
        )


def _filter_current_uploads(df: DataFrame, commit: Commit) -> DataFrame:
    return join_file_metadata(df, measure_table(commit.read("catalog")))
