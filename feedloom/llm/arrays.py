"""Helpers for applying NumPy and Arrow functions to a Spark column in size-bounded slices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from types import MethodType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_size`` string bytes or list elements, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = counts_to_offsets(length_func(values).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + slice_size, "right") - 1,
        )
        yield values[start:end]
        start = end


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array],
    column: Column | str,
    result_type: str,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF, slicing each batch so memory use is independent of batch size.

    Spark keeps several off-heap copies of each batch, so this sets the session's Arrow batch limit to 4 MB if unset.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, str(_BATCH_BYTES))

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_size))

    # Catalyst would inline a deterministic UDF into every filter on its result and evaluate it twice.
    return arrow_udf(apply_to_slices, result_type).asNondeterministic()(column)


def apply_model_udf(
    df: DataFrame,
    method: MethodType,
    column: Column | str,
    result_type: str,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Apply a model's bound method with :func:`apply_arrow_udf`. The model must be of bounded size.

    The model is broadcast, so each Python worker loads it once and reuses it, along with its caches, across tasks.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(_PickleByValue(method.__self__))
    method_name = method.__name__
    return apply_arrow_udf(
        lambda batch: getattr(broadcast.value, method_name)(batch),
        column,
        result_type,
        slice_size,
    )


class _PickleByValue:
    """Wrapper that uses cloudpickle to unpickle as the wrapped object, even where its class can't be imported."""

    def __init__(self, content: object) -> None:
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._content),)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    _, offset_buffer, data = texts.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
