"""Run vectorized Arrow and NumPy code over a column inside Spark tasks, in bounded chunks."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from careledger.session import set_defaults

CHUNK_SIZE = 1 << 20
MAX_CACHE_BYTES = 3 << 20

# Each batch is copied several times on its way to Python, so use less than Spark's 64 MB default.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

Kernel = Callable[[pa.Array], Sequence]
"""Maps a chunk of values to result columns, each with one entry per input value."""


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Append the named struct fields as columns, replacing any input columns with the same names."""
    temp_name = temp_column_name()
    with_struct_df = df.select("*", struct_col.alias(temp_name)).drop(*names)
    return with_struct_df.select(
        "*", *(F.col(temp_name)[name].alias(name) for name in names)
    ).drop(temp_name)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size."""
    set_defaults(spark, _SMALL_BATCH_CONF)


def release_unused_memory() -> None:
    """Return unused Arrow memory to the OS. Workers outlive their tasks and would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_kernel_columns(
    df: DataFrame,
    values: Column,
    kernel_factory: Callable[[], Kernel],
    schema_ddl: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Append the columns in ``schema_ddl``, computed by a kernel from ``values``, without a shuffle.

    Each task calls ``kernel_factory`` once to create its kernel. Only ``values`` leaves the JVM,
    in batches of 4 MB unless the session sets another size.
    """
    use_small_batches(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for chunk in chunks(batch, chunk_size):
                results = zip(kernel(batch[chunk]), fields, strict=True)
                arrays = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Marked nondeterministic only to stop Spark from inlining the UDF into a downstream filter
    # and evaluating it twice.
    return with_struct_fields(df, compute.asNondeterministic()(values), schema.names)


def chunks(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Return slices of about ``size`` bytes (strings) or elements (lists), never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(offsets // size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Segments may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return to_list_array(
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


class MemoizedKernel:
    """Memoizes a single function over string arrays, computing each distinct value only once.

    The first ``max_bytes`` of distinct values are cached across calls, since frequent values tend
    to appear early.
    """

    def __init__(self, max_bytes: int = MAX_CACHE_BYTES):
        self._max_bytes = max_bytes
        self._known = pa.array([], pa.string())
        self._results: list[pa.Array] = []

    def apply(
        self, compute: Callable[[pa.Array], pa.Array], values: pa.Array
    ) -> pa.Array:
        n_cached = len(self._known)
        encoded = pa.concat_arrays(
            [self._known, values.cast(pa.string())]
        ).dictionary_encode()
        cache_misses = pa.concat_arrays([encoded.dictionary[n_cached:]])
        results = pa.concat_arrays([*self._results, compute(cache_misses)])
        cumulative_bytes = np.cumsum(pc.binary_length(encoded.dictionary).to_numpy())
        n_to_cache = np.count_nonzero(cumulative_bytes <= self._max_bytes)
        self._known, self._results = encoded.dictionary[:n_to_cache], [
            results[:n_to_cache]
        ]
        return results.take(encoded.indices[n_cached:])


def concat_list_segments(
    lists: pa.ListArray, offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate each segment ``lists[offsets[i] : offsets[i + 1]]`` into one list, without copying values."""
    return to_list_array(lists.values, lists.offsets.take(offsets))
