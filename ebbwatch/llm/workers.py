"""Run this package's NumPy kernels in Spark's Python workers with bounded memory usage."""

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import ebbwatch
from ebbwatch.sources import files
from ebbwatch.sources.workspace import create_scratch_folder

# Kernels use tens of bytes of memory per byte of text, so Arrow batches are processed in slices.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES
_ARCHIVE_NAME = "ebbwatch-source.zip"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package source to the executors once, so they do not need it installed.

    Also lowers the Arrow batch size limit unless the session already sets one, because the JVM
    and the worker each hold several copies of a batch. The setting is not restored afterwards,
    since results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    sc = spark.sparkContext
    if any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
        return
    package_dir = Path(ebbwatch.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    archive_path = f"{create_scratch_folder(spark, 'code')}/{_ARCHIVE_NAME}"
    files.write_bytes_atomic(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)


def make_arrow_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap an array-to-array kernel as an Arrow UDF over a string or binary column."""
    prepare_workers(spark)

    @F.arrow_udf(return_type)
    def apply_kernel(values: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [kernel(values[chunk]) for chunk in _slice_by_bytes(values)]
        )
        _release_memory()
        return results

    return apply_kernel


def map_text_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply a kernel to record batches with a `text` column. It may emit any number of rows."""
    prepare_workers(df.sparkSession)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slice_by_bytes(batch["text"]):
                yield from kernel(batch[chunk])
        _release_memory()

    return df.mapInArrow(apply_kernel, schema)


def _release_memory() -> None:
    """Release freed memory to the operating system.

    Spark keeps idle workers for reuse, often more than the executor has cores. Without this, the
    allocators would keep each worker at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if platform.system() == "Linux" and hasattr(
        libc := ctypes.CDLL(None), "malloc_trim"
    ):
        libc.malloc_trim(0)


def _slice_by_bytes(values: pa.Array) -> list[slice]:
    """Return contiguous slices of the array, each within `SLICE_BYTES` excluding its last value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return [slice(start, end) for start, end in pairwise(boundaries)]
