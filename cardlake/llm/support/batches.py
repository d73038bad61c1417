"""Utilities for running Python code on executors in size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import cardlake
from cardlake.sources import folders, scratch

# Small enough for the arrays derived from a slice of text to fit in the CPU cache.
SLICE_SIZE = 2**20

# The JVM and Python hold several copies of each batch, so Spark's 64 MB default uses a lot of memory.
BATCH_SIZE = 4 * 2**20
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, without requiring this library to be installed on the executors.

    Sets the session's Arrow batch size limit to ``BATCH_SIZE`` unless one is already configured.
    """
    spark = df.sparkSession
    _ship_library(spark)
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, BATCH_SIZE)
    return df.mapInArrow(partial(_run_with_memory_cleanup, function), schema)


def with_derived_columns(
    df: DataFrame,
    source_column: str,
    derive: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    derived_ddl: str,
    keep_source: bool = True,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns declared in ``derived_ddl``, computed by applying ``derive`` to ``source_column``.

    Existing columns with the same names are replaced; others pass through. No shuffle is required.
    """
    derived_schema = StructType.fromDDL(derived_ddl)
    passthrough_schema = df.drop(
        *derived_schema.names, *([] if keep_source else [source_column])
    ).schema
    # Reference columns by position, because ``mapInArrow`` treats a dot in a name as nested field access.
    source_index = df.columns.index(source_column)
    passthrough_indices = list(map(df.columns.index, passthrough_schema.names))

    def append_columns(batches: Batches) -> Batches:
        for batch in slice_batches(batches, source_index, slice_size):
            yield pa.record_batch(
                [
                    *batch.select(passthrough_indices).columns,
                    *derive(batch[source_index]),
                ],
                passthrough_schema.names + derived_schema.names,
            )

    renamed_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    return map_batches(
        renamed_df, append_columns, StructType([*passthrough_schema, *derived_schema])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, size: int = SLICE_SIZE
) -> Batches:
    """Split batches at row boundaries into slices with roughly ``size`` bytes or list elements in ``column``."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        for start, stop in chunk_ranges(
            lengths_to_offsets(length_fn(batch[column]).fill_null(0).to_numpy()), size
        ):
            yield batch.slice(start, stop - start)


def chunk_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` index ranges of consecutive items whose total length is roughly ``size``."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the words in order, with the index of each word's source text."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.dictionary_encode().filter(is_word),
        parts.value_parent_indices().to_numpy()[is_word],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte offsets, without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def numpy_to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])
    )


def list_array_to_numpy(list_array: pa.ListArray) -> list[np.ndarray]:
    values = list_array.values.to_numpy()
    return [
        values[start:stop]
        for start, stop in pairwise(list_array.offsets.to_numpy().tolist())
    ]


def _run_with_memory_cleanup(
    function: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Use the system allocator so Arrow and NumPy share freed memory, and release it before the worker idles."""
    pa.set_memory_pool(pa.system_memory_pool())
    yield from function(batches)
    pa.system_memory_pool().release_unused()


@lru_cache(maxsize=1)
def _ship_library(spark: SparkSession) -> None:
    """Zip this library and add it to the executors' import path, unless it was already loaded from an archive."""
    package_dir = Path(cardlake.__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    fs, zip_path = folders.resolve_hadoop_path(
        spark, f"{scratch.get_checkpoint_folder(spark)}/cardlake-{uuid.uuid4().hex}.zip"
    )
    stream = fs.create(zip_path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    fs.deleteOnExit(zip_path)
    spark.sparkContext.addPyFile(fs.makeQualified(zip_path).toString())
