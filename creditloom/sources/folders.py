"""File system operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so they work on any location that Spark can read.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def join(location: str, *names: str) -> str:
    """Append path segments to a base path or URI."""
    return "/".join([str(location).rstrip("/"), *names])


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return (
        (name.startswith("_") and "=" not in name)
        or name[0] == "."
        or "._COPYING_" in name
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files at or under the location."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the location's absolute path, without the URI scheme and host."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().getPath()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    entries = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    # Build one string in the JVM to avoid several Py4J round trips per entry.
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(entries).mkString("\n")
    )
    return sorted(entry.rpartition("/")[2] for entry in listing.splitlines())


class ListedFile(NamedTuple):
    """Metadata for a listed file. ``is_hidden`` is also true for files inside a hidden folder."""

    location: str
    uri: str
    modified_millis: int
    size: int
    is_hidden: bool


def list_files_recursive(spark: SparkSession, pattern: str) -> list[ListedFile]:
    """Recursively list the files at a path or glob pattern, including hidden files."""
    file_system, path = _get_filesystem_and_path(spark, pattern)

    def walk(
        entries: Iterable[JavaObject], is_root: bool, parent_hidden: bool
    ) -> Iterator[ListedFile]:
        for entry in entries:
            path = entry.getPath()
            location = path.toString()
            entry_hidden = parent_hidden or is_hidden(location.rpartition("/")[2])
            if entry.isDirectory():
                yield from walk(
                    file_system.listStatus(path), False, entry_hidden and not is_root
                )
            else:
                metadata = (
                    path.toUri().toString(),
                    entry.getModificationTime(),
                    entry.getLen(),
                )
                yield ListedFile(location, *metadata, entry_hidden)

    if not (matches := file_system.globStatus(path)):
        raise AnalysisException(f"[PATH_NOT_FOUND] Path does not exist: {pattern}.")
    return list(walk(matches, True, False))


def read_decompressed_prefix(
    spark: SparkSession, location: str, size: int
) -> bytes | None:
    """Return the first ``size`` decompressed bytes of a file, or None if it isn't compressed."""
    file_system, path = _get_filesystem_and_path(spark, location)
    codec_factory = _get_java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    if not (codec := codec_factory(file_system.getConf()).getCodec(path)):
        return None
    stream = codec.createInputStream(file_system.open(path))
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def claim(spark: SparkSession, folder: str, name: str) -> bool:
    """Try to create ``folder`` with an empty marker file ``name``; return whether ``name`` owns it.

    A staging folder is renamed to the target. If the target already exists, the rename either fails
    or leaves a hidden subfolder in it, so only one writer's marker is ever visible.
    """
    parent = folder.rpartition("/")[0]
    staging_folder = join(parent, f"_claim-{uuid.uuid4().hex}")
    write_new_file(spark, join(staging_folder, name), b"")
    file_system, path = _get_filesystem_and_path(spark, staging_folder)
    file_system.rename(path, _get_filesystem_and_path(spark, folder)[1])
    return get_folder_owner(spark, folder) == name


def get_folder_owner(spark: SparkSession, folder: str) -> str | None:
    """Return the name of the folder's marker file, or None if the folder is unclaimed."""
    return next((name for name in names_in(spark, folder) if not is_hidden(name)), None)


def write_new_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, creating parent folders as needed. Fail if the file already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted on JVM exit."""
    location = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


@contextmanager
def scratch(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named temporary folder in ``parent`` and delete it on context exit."""
    location = join(parent, f"scratch-{uuid.uuid4().hex}")
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)
    try:
        yield location
    finally:
        file_system.delete(path, True)
