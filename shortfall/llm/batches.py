"""Helpers for processing Arrow batches in Python workers, a few megabytes at a time."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 1 << 22

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices, each totaling less than ``target_size`` excluding its last item."""
    batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return starmap(
        slice,
        pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(sizes)]
        ),
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def iter_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield sub-batches of about ``BATCH_BYTES``, each with its ``text`` values as UTF-8 bytes (empty for null)."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
        for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), BATCH_BYTES):
            yield batch[row_slice], texts[row_slice].to_pylist()


def map_texts(
    text: Column | str, batch_fn: Callable[[list[bytes]], Sequence], result_type: str
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF. It takes a list of UTF-8 byte strings and returns one value for each."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, texts in iter_text_batches(
            pa.record_batch({"text": array}) for array in arrays
        ):
            yield pa.array(batch_fn(texts), arrow_type)

    return map_batches(text)


class Words:
    """UTF-8 text split on ASCII whitespace, indexed by offset to avoid allocating an object per word."""

    def __init__(self, text: bytes):
        self._joined = re.sub(
            b"  +", b" ", text.translate(_WHITESPACE_TO_SPACE).strip()
        )
        space_offsets = np.flatnonzero(
            np.frombuffer(self._joined, np.uint8) == ord(" ")
        )
        self._gaps = np.concatenate(([-1], space_offsets, [len(self._joined)]))

    def __len__(self) -> int:
        return len(self._gaps) - 1 if self._joined else 0

    def runs(self, starts: np.ndarray, length: np.ndarray | int) -> Iterator[bytes]:
        """Return the n-gram of ``length`` words at each start index, joined by single spaces."""
        spans = map(
            slice,
            memoryview(self._gaps[starts] + 1),
            memoryview(self._gaps[starts + length]),
        )
        return map(self._joined.__getitem__, spans)

    def shingles(self, length: int) -> Iterator[bytes]:
        """Return all shingles of ``length`` words. Shorter text yields one shingle, or none if it has no words."""
        length = max(1, min(length, len(self)))
        return self.runs(np.arange(len(self) - length + 1), length)
