"""Helpers for running vectorized code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import contextvars
import ctypes
import gc
import io
import sys
import weakref
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.arrays import split_by_size, run_offsets
from footfall.storage import filesystem
from footfall.storage.scratch import (
    is_file_backed,
    materialize,
    new_scratch_path,
    temporary_scratch,
)

MEGABYTE = 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * MEGABYTE
# Estimated row size excluding strings and lists; this also caps the number of rows per chunk.
_ROW_BYTES = 128

# Output columns in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence[Any]
Batches = Iterator[pa.RecordBatch]

_initialized_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


class _WorkerCache:
    """Per-worker cache for one expensive object, such as a tokenizer, evicted when unused."""

    def __init__(self) -> None:
        self._objects: dict[Hashable, Any] = {}
        self._is_used = False

    def get(self, key: Hashable, factory: Callable[[], Any]) -> Any:
        """Return the object for `key`. On a miss, evict the current entry and call `factory`."""
        self._is_used = True
        if key not in self._objects:
            self._objects.clear()
            self._objects[key] = factory()
        return self._objects[key]

    def begin_task(self) -> None:
        self._is_used = False

    def drop_if_unused(self) -> None:
        if self._objects and not self._is_used:
            self._objects.clear()
            # A tokenizer and its cache form a reference cycle.
            gc.collect()
            _release_unused_memory()


worker_cache = _WorkerCache()


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
    chunk_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply `func` to each partition, passed as non-empty chunks of about `chunk_bytes`.

    Spark strings can contain arbitrary bytes. Invalid UTF-8 is replaced with U+FFFD.

    Python workers are reused across jobs, so each task releases unused memory to the OS. It also
    evicts any object cached by earlier tasks unless it has requested it before its first output.
    """
    initialize_workers(df.sparkSession)
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def run_task(batches: Batches) -> Batches:
        yield from _process_partition(batches, func, arrow_schema, chunk_bytes)
        _release_unused_memory()

    return df.mapInArrow(run_task, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    chunk_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply `func` to each chunk of rows and return the results as a DataFrame."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema, chunk_bytes)


def with_computed_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = MEGABYTE,
) -> DataFrame:
    """Append the columns computed by `func`, replacing existing columns with the same name."""
    added_schema = StructType.fromDDL(schema)
    keep_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in added_schema.names
    ]
    output_schema = StructType(
        [df.schema[i] for i in keep_indices] + added_schema.fields
    )
    return map_chunks(
        df,
        lambda chunk: [*chunk.select(keep_indices).columns, *func(chunk)],
        output_schema,
        chunk_bytes,
    )


def align_chunks_to_groups(chunks: Batches, key: str) -> Batches:
    """Rechunk input sorted by `key` so that no group spans more than one chunk."""
    pending: list[pa.RecordBatch] = []
    for chunk in chunks:
        last_group_start = run_offsets(chunk[key].to_numpy(zero_copy_only=False))[-2]
        if last_group_start or (pending and pending[-1][key][-1] != chunk[key][0]):
            yield pa.concat_batches([*pending, chunk[:last_group_start]])
            pending = []
        pending.append(chunk[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def materialize_if_derived(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it is file-backed, so all passes and retries read the same data."""
    return df if is_file_backed(df) else materialize(df)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate scratch and shuffle files.

    Spark would otherwise keep shuffle files until garbage collection triggers their cleanup.
    """
    outer_context = contextvars.copy_context()
    conf = spark.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_scratch():
            return outer_context.run(materialize, build_df())
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_num_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _process_partition(
    batches: Batches,
    func: Callable[[Batches], Iterable[Columns]],
    schema: pa.Schema,
    chunk_bytes: int,
) -> Batches:
    worker_cache.begin_task()
    sanitized = map(_replace_invalid_utf8, batches)
    chunks = (
        batch[span]
        for batch in sanitized
        for span in split_by_size(_estimate_row_bytes(batch), chunk_bytes)
    )
    for columns in func(chunks):
        worker_cache.drop_if_unused()
        arrays = [
            _to_arrow_array(*pair) for pair in zip(columns, schema.types, strict=True)
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def _release_unused_memory() -> None:
    """Release freed memory to the OS, since Arrow and libc cannot reuse each other's pools."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def _replace_invalid_utf8(batch: pa.RecordBatch) -> pa.RecordBatch:
    for i, column in enumerate(batch.columns):
        if column.type != pa.string():
            continue
        try:
            column.validate(full=True)
        except pa.ArrowInvalid:
            raw = column.cast(pa.binary()).to_pylist()
            decoded = [
                None if text is None else text.decode(errors="replace") for text in raw
            ]
            batch = batch.set_column(i, batch.field(i), pa.array(decoded, pa.string()))
    return batch


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), _ROW_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            sizes += 4 * column.value_lengths().fill_null(0).to_numpy()
    return sizes


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    if not isinstance(values, pa.Array):
        return pa.array(values, data_type)
    return values if values.type == data_type else values.cast(data_type)


def initialize_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and ship this package to the workers."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(_BATCH_BYTES))
    if spark.sparkContext in _initialized_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        _add_sources(archive, resources.files("footfall"), "footfall")
    path = filesystem.full_uri(spark, f"{new_scratch_path(spark, 'library')}.zip")
    filesystem.write_bytes(spark, path, zip_buffer.getvalue())
    filesystem.delete_on_exit(spark, path)
    spark.sparkContext.addPyFile(path)
    _initialized_contexts.add(spark.sparkContext)


def _add_sources(
    archive: zipfile.ZipFile, entry: Traversable, archive_path: str
) -> None:
    if entry.is_dir():
        for child in entry.iterdir():
            _add_sources(archive, child, f"{archive_path}/{child.name}")
    elif archive_path.endswith(".py"):
        archive.writestr(archive_path, entry.read_bytes())
