"""Stream archive files within Spark tasks, on any file system that Arrow supports.

Spark's ``binaryFile`` source loads an entire file into one row. Opening files inside the task keeps
one record in memory at a time and allows per-record handling without shuffling file contents.
"""

import gzip
import io
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.tasks import CHUNK_BYTES, ship_library
from tallyhouse.sources import files

_GZIP_MAGIC = b"\x1f\x8b"
_ROW_OVERHEAD = 200


class ArchiveError(ValueError):
    """Raised when an archive is malformed and the next record boundary cannot be determined."""


def list_archives(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` of each file under ``folder`` that matches a glob such as ``*.arc.gz``."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select("path")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including scheme and host, as resolved by Spark."""
    file_system, path = files.resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


@contextmanager
def reading(location: str) -> Iterator[BinaryIO]:
    """Open a file for reading, decompressing it if it is gzipped."""
    file_system, path = _resolve_filesystem(location)
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None), CHUNK_BYTES
    ) as file:
        yield (
            gzip.GzipFile(fileobj=file)
            if file.peek(2).startswith(_GZIP_MAGIC)
            else file
        )


@contextmanager
def writing(location: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so failed or duplicate task attempts are safe."""
    file_system, path = _resolve_filesystem(location)
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as file:
        yield file
    file_system.move(temp_path, path)


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so that a corrupt length cannot force a huge upfront allocation."""
    chunks = []
    while length > 0:
        if not (chunk := stream.read(min(length, CHUNK_BYTES))):
            raise ArchiveError(
                f"the file ends {length} bytes before its last record does"
            )
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def map_files(
    files_df: DataFrame, process_file: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Distribute ``files_df`` across tasks and call ``process_file`` with each row's columns as keyword arguments."""
    spark = files_df.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    ship_library(spark)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_row in (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        ):
            for row in process_file(**file_row):
                rows.append(row)
                buffered_bytes += _ROW_OVERHEAD + len(row.get("payload") or b"")
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # The file list is small, so Spark would coalesce it into one task. It does so even with an explicit
    # partition count if the list was just shuffled on the same key, so partition by a hash of the path.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files_df.repartition(num_partitions, F.xxhash64("path")).mapInArrow(
        process_batches, schema
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        location if location.startswith("/") else quote(location, safe=":/@")
    )
