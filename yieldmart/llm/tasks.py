"""Helpers for running vectorized Arrow and NumPy code on size-bounded batches in Spark tasks."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

import yieldmart
from yieldmart import filesystem
from yieldmart.functions.columns import named
from yieldmart.session import get_checkpoint_dir, with_setting
from yieldmart.sinks.scratch import ScratchSpace

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[object]

# Intermediate arrays can take up to 20 times the size of the input text batch.
BATCH_BYTES = 4 * 2**20

# Number of rows converted to Python objects at a time.
_PYTHON_BATCH_ROWS = 256
_SHIPPED_TO: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on all executors, including replacements for lost executors."""
    context = spark.sparkContext
    package_dir = Path(yieldmart.__file__).parent
    # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
    if context in _SHIPPED_TO or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    staging_dir = filesystem.ManagedDirectory(
        spark, get_checkpoint_dir(spark), "library"
    )
    path = f"{staging_dir.path}/yieldmart-{uuid.uuid4().hex}.zip"
    filesystem.write_bytes(spark, path, zip_buffer.getvalue())
    staging_dir.remove_at_exit()
    context.addPyFile(filesystem.qualify_path(spark, path))
    _SHIPPED_TO.add(context)


@contextmanager
def staged(spark: SparkSession, label: str) -> Iterator[ScratchSpace]:
    """Provide scratch tables for one operator, deleting each step's shuffle files once its table is written."""
    shuffle_cleanup = with_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
    # A batch includes the row that exceeds this limit, so leave headroom to avoid splitting most batches again.
    batch_size_limit = with_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES * 15 // 16
    )
    with shuffle_cleanup, batch_size_limit, ScratchSpace(spark, label) as scratch:
        yield scratch


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, given in ``schema`` order."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition. It takes Arrow batches and yields lists of columns matching ``schema``."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        yield from (to_record_batch(columns, arrow_schema) for columns in func(batches))
        # Python workers are reused across tasks and would otherwise retain their peak memory in later stages.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def with_mapped_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Columns],
    result_ddl: str,
    drop: Sequence[str] = (),
    slice_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the ``result_ddl`` columns that ``func`` computes from ``inputs``, and remove the columns in ``drop``.

    ``func`` receives one Arrow array per input, batched to about ``slice_bytes`` of the first input, and must
    return one row per input row. Existing columns with the same name as a result column are replaced.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_schema = df.drop(*result_schema.names, *drop).schema
    fields = [*passthrough_schema, *result_schema]
    selected_cols = [*inputs, *map(named, passthrough_schema.names)]
    input_count = len(inputs)

    def append_results(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, slice_bytes):
            yield [*batch.columns[input_count:], *func(*batch.columns[:input_count])]

    # Use positional aliases because the caller's column names may contain arbitrary characters.
    aliased = df.select(
        *[column.alias(f"c{index}") for index, column in enumerate(selected_cols)]
    )
    schema = StructType(
        [StructField(f"c{index}", field.dataType) for index, field in enumerate(fields)]
    )
    return map_batches(aliased, append_results, schema).toDF(
        *[field.name for field in fields]
    )


def split_batches(batches: Batches, max_bytes: int = BATCH_BYTES) -> Batches:
    """Split batches at row boundaries so each slice holds about ``max_bytes`` in its first column."""
    for batch in batches:
        first_col = batch.column(0)
        sizes = (
            pc.multiply(pc.list_value_length(first_col), 4)
            if pa.types.is_list(first_col.type)
            else pc.binary_length(first_col)
        )
        for start, stop in balanced_ranges(sizes.fill_null(0).to_numpy(), max_bytes):
            yield batch.slice(start, stop - start)


def balanced_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges of similar total size. A range exceeds ``max_size`` by at most its last item."""
    total = int(sizes.sum()) + 1
    target_size = total / -(-total // max_size)
    starts = np.flatnonzero(
        run_starts(sizes_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)], strict=False)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and wherever a value differs from the previous one."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of a text array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``data`` and byte ``offsets``. Inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _PYTHON_BATCH_ROWS):
            yield from zip(
                *[
                    column.slice(start, _PYTHON_BATCH_ROWS).to_pylist()
                    for column in batch.columns
                ],
                strict=True,
            )


def to_column_batches(
    rows: Iterable[tuple], size_of: Callable[[tuple], int] = lambda row: 0
) -> Iterator[Columns]:
    """Convert rows to columnar batches of at most 10,000 rows or about :data:`BATCH_BYTES` each."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += size_of(row)
        if batch_bytes >= BATCH_BYTES or len(batch) == 10_000:
            yield list(zip(*batch, strict=True))
            batch, batch_bytes = [], 0
    if batch:
        yield list(zip(*batch, strict=True))
