"""Vectorized text processing within a task, using Arrow and NumPy arrays of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Bytes of text a task processes at a time, small enough for its arrays to fit in the CPU cache.
SLICE_BYTES = 512 << 10

TextFunction = Callable[[pa.Array], pa.Array]


class Terms(NamedTuple):
    """Flattened terms of a batch, in order. Text ``i`` has ``values[bounds[i] : bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each term belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def clean_text(text: str | Column = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    text = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def map_texts(
    setup: Callable[[], TextFunction], result_type: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Compute a column by applying the function returned by ``setup`` to slices of whole texts.

    ``setup`` runs once per non-empty task.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = None
        for texts in batches:
            function = function or setup()
            for rows in iter_text_slices(texts, slice_bytes):
                yield function(texts[rows])

    return arrow_udf(compute, result_type)(clean_text())


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Batch non-null texts into slices of about ``slice_bytes``. A longer text gets its own."""
    return iter_bounded_slices(flatten_bytes(texts)[1], slice_bytes)


def iter_bounded_slices(bounds: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of items with a total size up to ``limit``. An oversized item gets its own."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings or binaries, and their offsets."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array that shares memory with ``data``. The inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def split_words(texts: pa.Array) -> Terms:
    """Split texts on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    return select_terms(parts, pc.binary_length(parts.flatten()).to_numpy() > 0)


def select_terms(term_lists: pa.Array, mask: np.ndarray) -> Terms:
    """Filter per-text term lists with a boolean ``mask`` over the flattened terms."""
    sizes = segment_sum(
        mask, sizes_to_bounds(pc.list_value_length(term_lists).to_numpy())
    )
    return Terms(term_lists.flatten().filter(pa.array(mask)), sizes_to_bounds(sizes))


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return integer codes and the distinct values they index, in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def sizes_to_bounds(sizes: Iterable[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` independently of the others. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return sums


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
