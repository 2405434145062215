"""Distribute this package's Python source to Spark executors."""

import io
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from creditloom.sources import folders
from creditloom.workspace import run_folder

_shipped_to: set[SparkContext] = set()


@cache
def _build_library_archive() -> bytes:
    package_dir = Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Make the package importable on executors, even where it isn't installed."""
    if spark.sparkContext in _shipped_to:
        return
    archive_path = folders.join(
        run_folder(spark), f"library-{uuid.uuid4().hex[:12]}.zip"
    )
    folders.write_new_file(spark, archive_path, _build_library_archive())
    spark.sparkContext.addPyFile(archive_path)
    _shipped_to.add(spark.sparkContext)
