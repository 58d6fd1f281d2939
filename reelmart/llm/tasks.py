"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded blocks of rows."""

import ctypes
import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import reelmart
from reelmart.runtime.files import Folder
from reelmart.runtime.scratch import create_scratch_folder

# Arrays derived from a block use roughly 20 times the block's size in memory.
BLOCK_BYTES = 2 * 2**20
SOURCE_ARCHIVE_NAME = "reelmart-sources.zip"
_SHIP_PACKAGE_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors, which may not have it installed. Runs once per context."""
    context = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if not any(path.endswith(SOURCE_ARCHIVE_NAME) for path in context.listFiles):
            folder = Folder(spark, create_scratch_folder(spark, "sources"))
            folder.write_bytes(SOURCE_ARCHIVE_NAME, _zip_sources())
            context.addPyFile(folder.path(SOURCE_ARCHIVE_NAME))


def map_blocks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of every partition, as split by :func:`iter_text_blocks`."""
    ship_package(docs.sparkSession)
    return docs.mapInArrow(
        lambda batches: map(func, iter_text_blocks(batches, block_bytes)), schema
    )


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's input into blocks of whole rows with about ``block_bytes`` of ``text``."""
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in _iter_block_slices(batch["text"], block_bytes)
    )
    _release_memory()


def make_block_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps a string or binary block to one value per row.

    The function is broadcast along with any model it holds, so each worker loads it only once.
    """
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in arrays:
            for row_slice in _iter_block_slices(values, block_bytes):
                yield broadcast_func.value(values[row_slice])
        _release_memory()

    ship_package(spark)
    return F.arrow_udf(apply, return_type)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values)


def to_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary array."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, values.offset * 4)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_binary_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying the bytes. Inverse of :func:`to_binary_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _release_memory() -> None:
    """Return freed memory to the OS, since a reused worker would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def _zip_sources() -> bytes:
    root = Path(reelmart.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in root.rglob("*.py"):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def _iter_block_slices(values: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Yield row slices of similar byte size, each exceeding the limit by at most one value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    total_bytes = int(sizes.sum(dtype=np.int64))
    split_offsets = np.linspace(0, total_bytes, total_bytes // block_bytes + 2)[1:-1]
    bounds = sorted(
        {0, *np.searchsorted(end_offsets, split_offsets).tolist(), len(values)}
    )
    return (slice(start, end) for start, end in pairwise(bounds))
