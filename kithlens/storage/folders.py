"""Folder operations and output publishing on any file system that Spark can write to.

Output is written to a hidden staging folder, renamed into place and only then marked with
``_SUCCESS``. The marker is written last because renames are not atomic on object stores, where a
partially copied folder could otherwise appear complete.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _raise_if_exists(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def _rename(spark: SparkSession, source: str, target: str) -> None:
    _raise_if_exists(spark, target)
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def change_extension(spark: SparkSession, draft: str, old: str, new: str) -> None:
    """Change the extension of staged files, for formats that cannot be specified on Spark's writer."""
    for name in list_child_names(spark, draft):
        if name.endswith(old):
            _rename(spark, f"{draft}/{name}", f"{draft}/{name.removesuffix(old)}{new}")


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Mark a folder as complete by creating its ``_SUCCESS`` marker."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.createNewFile(marker_path)


def quarantine_unfinished(spark: SparkSession, folder: str) -> None:
    """Rename an incomplete folder left by an interrupted run, freeing its path and keeping its files for inspection."""
    if exists(spark, folder) and not is_finished(spark, folder):
        parent, name = qualify_path(spark, folder).rsplit("/", 1)
        _rename(spark, folder, f"{parent}/.unfinished-{uuid.uuid4().hex}-{name}")


class ManagedFolder:
    """A folder with a unique random name. These are the only folders that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``folder`` on success and deleted on failure.

    Raises ``FileExistsError`` before any work is done if ``folder`` already exists.
    """
    _raise_if_exists(spark, folder)
    staging_folder = ManagedFolder(
        spark, qualify_path(spark, folder).rsplit("/", 1)[0], "_staging"
    )
    staging_path = f"{staging_folder.path}/draft"
    try:
        yield staging_path
        fs, staged_marker_path = _get_fs_and_path(
            spark, f"{staging_path}/{SUCCESS_MARKER}"
        )
        fs.delete(staged_marker_path, False)
        _rename(spark, staging_path, folder)
        mark_finished(spark, folder)
    finally:
        staging_folder.remove()
