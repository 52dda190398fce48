"""Apply NumPy and Arrow kernels to a DataFrame in size-bounded blocks."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import lengths_to_offsets, split_rows_by_size
from tallyhouse.session import configure_session

BLOCK_BYTES = 4 << 20

# Plain aliases: a ``type`` statement is pickled by reference, so executors would need this package to load a kernel.
Columns = Mapping[str, pa.Array | np.ndarray | list]
Kernel = Callable[[pa.RecordBatch], Iterable[Columns]]


def block_spans(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> list[tuple[int, int]]:
    """Return row ranges with at most ``block_bytes`` of text each. An oversized text gets its own range."""
    return split_rows_by_size(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), block_bytes
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    arrays = [
        pa.array(columns.get(field.name, pa.nulls(num_rows, field.type)), field.type)
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns by name. Missing columns are filled with nulls."""
    configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_blocks(
    df: DataFrame, kernel: Kernel, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply a kernel to blocks of whole rows, sized by the ``text`` column, which must not contain nulls."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, stop in block_spans(batch["text"], block_bytes):
                yield from kernel(batch[start:stop])

    return map_batches(df, process_partition, schema)


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array, which must not contain nulls."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def build_list_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build a list array; the inverse of ``flatten_list_array``. Without offsets, each matrix row becomes a list."""
    offsets = (
        np.arange(len(values) + 1) * values.shape[1] if offsets is None else offsets
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.ravel())
