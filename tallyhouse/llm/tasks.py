"""Run vectorized code inside Spark tasks in size-bounded batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_scratch_path

# Bytes of text processed per chunk. The derived arrays are about 30 times as large.
CHUNK_BYTES = 1 << 20
# Spark's default Arrow batch limit is 64 MB, and each task holds several copies of a batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it even if it is installed only on the driver."""
    sc = spark.sparkContext
    with _ship_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        file_system, path = files.resolve_path(
            spark, f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
        )
        with closing(file_system.create(path)) as file:
            file.write(buffer.getvalue())
        sc.addPyFile(file_system.makeQualified(path).toString())


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow arrays of the ``inputs``.

    The first input must be text or a numeric array. ``compute`` receives about ``chunk_bytes`` of it per
    call, in whole rows. The other columns of ``df`` stay in the JVM, and nothing is shuffled.

    If the session has no explicit Arrow batch byte limit, this sets one and does not restore it.
    """
    ship_library(df.sparkSession)
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for chunk in _slice_by_bytes(arrays[0], chunk_bytes):
                yield _to_record_batch(
                    compute(*(array[chunk] for array in arrays)), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    udf = F.arrow_udf(process_chunks, spark_schema).asNondeterministic()
    temp_col = f"_{uuid.uuid4().hex}"
    result_df = df.withColumn(temp_col, udf(*inputs))
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in spark_schema.names}
    ).drop(temp_col)


def map_groups(
    df: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *sort_cols: str,
) -> DataFrame:
    """Apply ``compute`` to batches of complete groups, sorted by the integer ``key`` and ``sort_cols``.

    Unlike ``applyInArrow``, this passes thousands of small groups in one call. The caller must
    bound the group size.
    """
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            yield _to_record_batch(compute(batch), arrow_schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *sort_cols)
        .mapInArrow(process_partition, schema)
    )


def _slice_by_bytes(values: pa.Array, limit: int) -> list[slice]:
    """Return consecutive slices of at most ``limit`` bytes each, not counting the last value in a slice."""
    if pa.types.is_list(values.type):
        sizes = (
            pc.list_value_length(values).fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*pending, batch]) if pending else batch
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            pending = [batch.take(np.arange(last_group_start, batch.num_rows))]
            if last_group_start:
                yield batch[:last_group_start]
    yield from pending


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )
