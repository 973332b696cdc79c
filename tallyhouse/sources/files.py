"""File utilities for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_path(spark, location)
    return file_system.isFile(path)


def is_empty(spark: SparkSession, folder: str) -> bool:
    file_system, path = resolve_path(spark, folder)
    return len(file_system.listStatus(path)) == 0


def list_child_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a directory's direct children, or an empty set if it does not exist."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.exists(path):
        return set()
    return {child.getPath().getName() for child in file_system.listStatus(path)}


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file. It has no content, so readers cannot observe a partial write."""
    file_system, path = resolve_path(spark, location)
    file_system.create(path, True).close()


class FlagFile:
    """A flag that is set when its file is non-empty. An interrupted update leaves it cleared or unchanged."""

    def __init__(self, spark: SparkSession, location: str):
        self._file_system, self._path = resolve_path(spark, location)

    def is_set(self) -> bool:
        return (
            self._file_system.exists(self._path)
            and self._file_system.getFileStatus(self._path).getLen() > 0
        )

    def set(self) -> None:
        with closing(self._file_system.create(self._path, True)) as file:
            file.writeByte(1)

    def clear(self) -> None:
        self._file_system.create(self._path, True).close()
