"""Deduplicate passages across the corpus using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences take every value modulo a period.
For any two positions, some common offset smaller than the period shifts both into the cover. Two
identical windows therefore contain the same anchor at the same offset, even though anchors start
only at cover positions (4 in every 13 for 20-word windows). Only windows that contain a duplicated
anchor are compared. No stage enumerates pairs of occurrences.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count
from math import isqrt
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    isnull,
    min_by,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_digest, xxh3_128_digest

from shortfall.llm.batches import Words, iter_text_batches
from shortfall.operators.ranking import get_top_n_per_group

_LONGEST_SEARCHED_PERIOD = 31
_RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "text": pa.binary(),
    }
)


def difference_cover(period: int) -> list[int]:
    """Return a difference cover: minimal for short periods, otherwise about ``2 * sqrt(period)`` residues."""
    if period > _LONGEST_SEARCHED_PERIOD:
        root = isqrt(period)
        return sorted(
            {
                *range(root),
                *(multiple % period for multiple in range(0, period + root, root)),
            }
        )
    candidates = (
        [0, *rest] for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


@dataclass(frozen=True)
class _Anchoring:
    window: int
    anchor: int
    in_cover: np.ndarray

    @classmethod
    def of(cls, window_size: int, anchor_size: int) -> Self:
        if not 1 <= anchor_size <= window_size:
            raise ValueError(
                "An anchor must have from one word up to those of a window"
            )
        period = window_size - anchor_size + 1
        return cls(
            window_size,
            anchor_size,
            np.isin(np.arange(period), difference_cover(period)),
        )

    def anchor_starts(self, n_words: int) -> np.ndarray:
        cover_mask = np.tile(self.in_cover, n_words // len(self.in_cover) + 1)
        return np.flatnonzero(cover_mask[: max(n_words - self.anchor + 1, 0)])

    def around(self, anchors: np.ndarray, n_words: int) -> np.ndarray:
        """Return a boolean mask of the windows in a text that contain any of the anchors."""
        max_offset = self.window - self.anchor
        return _coverage_mask(anchors, max_offset + 1, n_words + max_offset)[
            max_offset:
        ][: max(n_words - self.window + 1, 0)]


def remove_repeated_passages(
    docs: DataFrame, window_size: int = 20, anchor_size: int = 8
) -> DataFrame:
    """Remove every window of ``window_size`` words that also occurs earlier, ordered by ``doc_id`` and position.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words joined by spaces).
    Windows are evaluated on the original input and compared by a 128-bit hash. ``anchor_size`` is
    the anchor length in words and affects only performance. The texts are shuffled once.

    Texts are never truncated, and null text is treated as empty. Rows are deduplicated by ID,
    keeping the text that sorts last. Rows with null IDs cannot be ordered, so they keep all their
    words and cause no removals in other rows. Other columns are ignored.
    """
    anchoring = _Anchoring.of(window_size, anchor_size)
    rows = docs.select(col("doc_id").cast("bigint"), "text")
    texts = _flag_exact_duplicates(
        get_top_n_per_group(
            rows.where("doc_id IS NOT NULL"), ["doc_id"], [desc("text")], 1, "rank"
        )
    )

    anchors = texts.mapInArrow(
        partial(_hash_anchors, anchoring), "hash bigint, start int, doc_id bigint"
    )
    anchor_counts = anchors.withColumn(
        "times", F.count("*").over(Window.partitionBy("hash"))
    )
    with_anchors = texts.join(
        _starts_by_document(anchor_counts.where("times > 1"), "anchors"),
        "doc_id",
        "left",
    )

    windows = with_anchors.mapInArrow(
        partial(_hash_windows, anchoring),
        "high bigint, low bigint, start int, doc_id bigint",
    )
    first_occurrences = windows.groupBy("high", "low").agg(
        min_by("start", "doc_id").alias("start"), F.min("doc_id").alias("doc_id")
    )
    with_originals = with_anchors.join(
        _starts_by_document(first_occurrences, "originals"), "doc_id", "left"
    )

    # Keep the shuffled texts in the second branch: Spark retains aliases in a union's first, preventing exchange reuse.
    all_docs = rows.where("doc_id IS NULL").unionByName(
        with_originals, allowMissingColumns=True
    )
    deduplicated = all_docs.mapInArrow(
        partial(_remove_repeated_windows, anchoring), from_arrow_schema(_RESULT)
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _flag_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Flag exact duplicates of earlier documents as ``is_copy``. All their windows repeat, so they need no anchors."""
    first_ids = (
        texts.groupBy(unhex(sha2("text", 256)))
        .agg(F.min("doc_id").alias("first_id"))
        .select("first_id")
    )
    joined = texts.join(first_ids, expr("doc_id = first_id"), "left")
    return joined.select("doc_id", "text", isnull("first_id").alias("is_copy"))


def _starts_by_document(positions: DataFrame, output_col: str) -> DataFrame:
    # Positions arrive in hash order, so partial aggregation before the shuffle would barely reduce the data.
    shuffled = positions.select("start", "doc_id").repartition("doc_id")
    return shuffled.groupBy("doc_id").agg(collect_list("start").alias(output_col))


def _hash_anchors(
    anchoring: _Anchoring, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash the anchors, emitting each unsalted hash at most once per batch to avoid skew from hot keys.

    Anchors duplicated within a batch are matched to each other using a hash with a per-batch salt.
    The input is sorted by ID, so a retried task produces the same batches.
    """
    for rows, texts in iter_text_batches(
        batch.filter(pc.invert(batch["is_copy"])) for batch in batches
    ):
        words = [Words(text) for text in texts]
        starts = [anchoring.anchor_starts(len(doc_words)) for doc_words in words]
        digests = (
            b"".join(map(xxh3_64_digest, doc_words.runs(doc_starts, anchoring.anchor)))
            for doc_words, doc_starts in zip(words, starts)
        )
        hashes = np.frombuffer(b"".join(digests), np.int64)
        positions = _build_position_batch(rows, starts)
        _, first_indices, inverse, counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        unique_indices = np.sort(first_indices)
        duplicate_indices = np.flatnonzero(counts[inverse] > 1)
        salt = np.frombuffer(xxh3_64_digest(str(rows["doc_id"][0]).encode()), np.int64)
        yield positions.take(unique_indices).add_column(
            0, "hash", pa.array(hashes[unique_indices])
        )
        yield positions.take(duplicate_indices).add_column(
            0, "hash", pa.array(hashes[duplicate_indices] ^ salt)
        )


def _hash_windows(
    anchoring: _Anchoring, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash the windows that contain a duplicated anchor, keeping each window's first occurrence per document."""
    for rows, texts in iter_text_batches(
        batch.filter(batch["anchors"].is_valid()) for batch in batches
    ):
        digests, starts = [], []
        for text, anchors in zip(texts, _to_numpy_arrays(rows["anchors"])):
            words = Words(text)
            starts_desc = np.flatnonzero(anchoring.around(anchors, len(words)))[::-1]
            first_start_by_hash = dict(
                zip(
                    map(xxh3_128_digest, words.runs(starts_desc, anchoring.window)),
                    starts_desc.tolist(),
                )
            )
            digests.append(b"".join(first_start_by_hash))
            starts.append(np.fromiter(first_start_by_hash.values(), np.int64))
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        yield _build_position_batch(rows, starts).add_column(
            0, "high", pa.array(high)
        ).add_column(1, "low", pa.array(low))


def _remove_repeated_windows(
    anchoring: _Anchoring, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Remove every candidate window that is not a first occurrence."""
    for rows, texts in iter_text_batches(batches):
        results = []
        doc_metadata = zip(
            rows["is_copy"].to_pylist(),
            _to_numpy_arrays(rows["anchors"]),
            _to_numpy_arrays(rows["originals"]),
        )
        for text, (is_copy, anchors, originals) in zip(texts, doc_metadata):
            words = Words(text)
            is_repeat = anchoring.around(anchors, len(words)) | bool(is_copy)
            is_repeat[originals] = False
            is_removed = _coverage_mask(
                np.flatnonzero(is_repeat), anchoring.window, len(words)
            )
            starts, ends = (
                np.flatnonzero(np.diff(is_removed, prepend=True, append=True))
                .reshape(-1, 2)
                .T
            )
            results.append(
                (
                    len(words),
                    np.count_nonzero(is_removed),
                    b" ".join(words.runs(starts, ends - starts)),
                )
            )
        yield pa.record_batch([rows["doc_id"], *zip(*results)], _RESULT)


def _coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a boolean mask over ``size`` positions marking those in any ``[start, start + length)`` interval."""
    ends = np.zeros(size, np.int64)
    ends[starts] = starts + length
    return np.maximum.accumulate(ends) > np.arange(size)


def _build_position_batch(
    rows: pa.RecordBatch, starts: list[np.ndarray]
) -> pa.RecordBatch:
    doc_ids = np.repeat(
        rows["doc_id"].to_numpy(), [len(doc_starts) for doc_starts in starts]
    )
    return pa.record_batch(
        {"start": np.concatenate(starts).astype(np.int32), "doc_id": doc_ids}
    )


def _to_numpy_arrays(column: pa.ListArray) -> list[np.ndarray]:
    """Convert a list column to one NumPy array per row, treating null as empty."""
    return np.split(
        column.flatten().to_numpy(),
        np.cumsum(column.value_lengths().fill_null(0).to_numpy())[:-1],
    )
