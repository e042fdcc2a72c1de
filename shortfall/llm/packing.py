"""Pack documents into training sequences using best-fit decreasing bin packing.

Pieces of equal length are interchangeable under best fit, and lengths are bounded by the capacity.
A global packing is therefore planned from the length histogram, and each piece is joined to the
plan by its rank among pieces of the same length. The plan size depends only on the capacity.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from shortfall.llm.batches import concat_ranges, iter_text_batches
from shortfall.llm.byte_bpe import ID_BYTES, ByteBpe
from shortfall.llm.frames import get_shuffle_partitions
from shortfall.runtime import materialize, create_small_df

SALTS_PER_PARTITION = 4


class PlacementRun(NamedTuple):
    """Assignment of equal-length pieces ranked in ``[first_rank, end_rank)`` to consecutive bins, ``per_bin`` each."""

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start`` (the token offset in the document), ``length`` and
    ``ids`` (little-endian 32-bit integers). Every piece except a document's first is full, so the
    end of the document always has context. Null text is treated as empty and yields only ``end_id``.
    Rows with null or duplicate IDs are processed like any other. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenize_batches = partial(
        _tokenize_and_split,
        ByteBpe(docs.sparkSession, tokenizer_path),
        capacity,
        end_id,
    )
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a zero-based ``sequence_id`` and ``offset``.

    The result matches best-fit decreasing over all pieces, regardless of input partitioning. Ties
    in length are broken by a hash. All rows and columns are preserved, including duplicate rows;
    existing ``sequence_id`` and ``offset`` columns are overwritten. Raises ``ValueError`` if a
    length is null or outside the range 1 to ``capacity``.
    """
    salt = pmod(
        xxhash64("doc_id", "piece"),
        lit(SALTS_PER_PARTITION * get_shuffle_partitions(pieces)),
    )
    salted = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), "length", salt.alias("salt")
    )
    materialized = materialize(salted)
    bucket_counts = materialize(materialized.groupBy("length", "salt").count())
    runs = plan_best_fit(
        dict(bucket_counts.groupBy("length").sum("count").collect()), capacity
    )
    plan = create_small_df(
        pieces.sparkSession,
        runs,
        ", ".join(f"{name} bigint" for name in PlacementRun._fields),
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked = materialized.join(
        bucket_counts.withColumn("earlier", bucket_offset), ["length", "salt"]
    )
    ranked = ranked.withColumn("rank", col("earlier") + rank_in_bucket)
    assigned = ranked.join(broadcast(plan), "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "row",
        "first_bin + (rank - first_rank) DIV per_bin AS sequence_id",
        "first_offset + (rank - first_rank) % per_bin * length AS offset",
    ).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    columns = {
        "doc_ids": col("parts.doc_id"),
        "lengths": col("parts.length"),
        "ids": concatenated_ids,
    }
    return sequences.withColumns(columns).drop("parts")


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Plan a best-fit decreasing packing from a histogram of piece lengths.

    A bin that receives a piece remains the best fit for that length until no more fit. Bins with equal
    free space therefore fill identically and are processed as a group, which each length splits at most twice.
    """
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    bins, runs = _OpenBins(capacity), []
    bins.put(capacity, range(sum(histogram.values())))
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < n_pieces:
            free_space, group = bins.take_tightest(length)
            per_bin = free_space // length
            run_size = min(n_pieces - n_placed, per_bin * len(group))
            runs.append(
                PlacementRun(
                    length,
                    n_placed,
                    n_placed + run_size,
                    group.start,
                    per_bin,
                    capacity - free_space,
                )
            )
            n_full_bins, remainder = divmod(run_size, per_bin)
            n_used_bins = n_full_bins + bool(remainder)
            bins.put(free_space - per_bin * length, group[:n_full_bins])
            bins.put(free_space - remainder * length, group[n_full_bins:n_used_bins])
            bins.put(free_space, group[n_used_bins:])
            n_placed += run_size
    return runs


class _OpenBins:
    """Bin groups indexed by free space, using a segment tree that stores the maximum free space per subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._groups: dict[int, list[range]] = defaultdict(list)

    def put(self, free_space: int, group: range) -> None:
        if group:
            self._groups[free_space].append(group)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        group = self._groups[free_space].pop()
        self._refresh(free_space)
        return free_space, group

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._groups[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _tokenize_and_split(
    tokenizer: ByteBpe, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_batches(batches):
        encoding = tokenizer.encode(texts)
        token_offsets = encoding.token_edges()
        n_full_pieces, remainder = np.divmod(np.diff(token_offsets), capacity)
        doc_indices = np.repeat(np.arange(len(texts)), n_full_pieces + 1)
        piece_indices = concat_ranges(np.zeros(len(texts), np.int64), n_full_pieces + 1)
        end = remainder[doc_indices] + 1 + piece_indices * capacity
        start = np.maximum(end - capacity, 0)
        byte_offsets = np.append(0, np.cumsum(end - start)) * ID_BYTES
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.insert(encoding.ids, token_offsets[1:], end_id)),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(piece_indices), buffers
                ).cast(pa.binary()),
            }
        )
