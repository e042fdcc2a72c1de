"""Range-partition documents into shards balanced by byte size, using sampled splitters."""

from collections import Counter
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from shortfall.llm.frames import get_shuffle_partitions, text_or_empty
from shortfall.runtime import materialize, create_small_df

SAMPLES_PER_RANGE = 8
OVERFULL_FACTOR = 4

_LAYOUT_SCHEMA = "range int, task int, shard int, first bigint"
_INT64_MIN = -(1 << 63)
_KEY = np.dtype([("text_hash", np.int64), ("id", np.int64)])

type Key = tuple[int, int]


def stored_size() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one separator byte."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def assign_shards(docs: DataFrame, n_shards: int, tolerance: float = 0.02) -> DataFrame:
    """Range-partition documents, adding a zero-based ``shard`` and ``slot`` (position within the shard).

    The sort key is the text hash followed by ``doc_id``, which mixes sources and keeps duplicates
    adjacent. Splitters are quantiles of a size-weighted key sample. Range sizes are computed
    exactly, and oversized ranges are resampled and split, even within a large group of duplicates.
    Each shard consists of consecutive ranges, so its size deviates by at most ``tolerance`` times
    the mean or by one document, whichever is larger. The sample and the range table scale with the
    number of shards and shuffle partitions, not with the row count.

    All rows and columns are preserved; existing ``shard`` and ``slot`` columns are overwritten.
    Null text is treated as empty, and null IDs sort first. Rows with the same ID and text get
    adjacent slots in the same shard. Documents are never split, so some shards may be empty when
    documents are few or very long.
    """
    if n_shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    keyed = docs.drop("shard", "slot").select(
        struct("*").alias("row"),
        xxhash64(text_or_empty()).alias("text_hash"),
        coalesce(col("doc_id").cast("bigint"), lit(_INT64_MIN)).alias("id"),
        stored_size().alias("size"),
    )
    n_partitions = get_shuffle_partitions(docs)
    target_ranges = OVERFULL_FACTOR * max(n_shards / tolerance, n_partitions)
    splitters, ranges = _compute_balanced_ranges(
        materialize(keyed.drop("row")), target_ranges
    )

    layout = create_small_df(
        docs.sparkSession,
        _assign_ranges(ranges, n_shards, n_partitions),
        _LAYOUT_SCHEMA,
    )
    assigned = keyed.withColumn("range", _range_id(splitters)).join(
        broadcast(layout), "range"
    )
    rank = row_number().over(
        Window.partitionBy("task", "range").orderBy("text_hash", "id")
    )
    return assigned.repartitionById(n_partitions, "task").select(
        "row.*", "shard", (col("first") + rank - 1).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard. The path must not already exist."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_balanced_ranges(
    keys: DataFrame, target_ranges: float
) -> tuple[set[Key], list[Row]]:
    """Return splitters for approximately ``target_ranges`` ranges, and the exact size of each non-empty range."""
    target_bytes = (keys.agg(F.sum("size")).first()[0] or 1) / target_ranges
    splitters = _quantile_splitters(
        _weighted_sample(keys, target_bytes, seed=0), target_bytes, divided=set()
    )
    for seed in count(1):
        keys_with_range = keys.withColumn("range", _range_id(splitters))
        ranges = _collect_range_sizes(keys_with_range)
        oversized = [
            stats
            for stats in ranges
            if stats.size > OVERFULL_FACTOR * target_bytes and stats.low != stats.high
        ]
        if not oversized:
            return splitters, ranges
        hashes_to_split = {
            stats.low.text_hash
            for stats in oversized
            if stats.low.text_hash == stats.high.text_hash
        }
        sample = _weighted_sample(
            keys_with_range.where(
                col("range").isin([stats.range for stats in oversized])
            ),
            target_bytes,
            seed,
        )
        splitters |= _quantile_splitters(sample, target_bytes, hashes_to_split)
        # Split at the maximum key so that each oversized range shrinks regardless of the sample.
        splitters |= {_splitter(*stats.high, hashes_to_split) for stats in oversized}


def _weighted_sample(keys: DataFrame, target_bytes: float, seed: int) -> list[Row]:
    """Sample keys with probability proportional to size, and return them sorted with their weights in bytes."""
    bytes_per_sample = target_bytes / SAMPLES_PER_RANGE
    uniform = xxhash64(lit(seed), "text_hash", "id") / 2.0**64 + 0.5
    sampled = keys.where(uniform * bytes_per_sample <= col("size"))
    weights = sampled.groupBy("text_hash", "id").agg(
        F.sum(greatest("size", lit(bytes_per_sample)))
    )
    return sorted(weights.collect())


def _quantile_splitters(
    sample: list[Row], target_bytes: float, divided: set[int]
) -> set[Key]:
    """Choose a splitter every ``target_bytes`` bytes. A text that spans several intervals gets its own range."""
    splitters = set()
    crossings_by_hash = Counter()
    cumulative_bytes = 0.0
    for text_hash, doc_id, weight in sample:
        if (
            n_crossings := (cumulative_bytes + weight) // target_bytes
            - cumulative_bytes // target_bytes
        ):
            splitters.add(_splitter(text_hash, doc_id, divided))
            crossings_by_hash[text_hash] += n_crossings
        cumulative_bytes += weight
    return splitters | {
        (text_hash + 1, _INT64_MIN)
        for text_hash, n_crossings in crossings_by_hash.items()
        if n_crossings > 1
    }


def _splitter(text_hash: int, doc_id: int, divided: set[int]) -> Key:
    """Return a splitter before all duplicates of a text, or at ``doc_id`` if the text hash is in ``divided``."""
    return text_hash, doc_id if text_hash in divided else _INT64_MIN


def _range_id(splitters: set[Key]) -> Column:
    bounds = np.array(sorted(splitters), _KEY)

    @arrow_udf("int")
    def find_range(text_hashes: pa.Array, ids: pa.Array) -> pa.Array:
        keys = np.rec.fromarrays([text_hashes.to_numpy(), ids.to_numpy()], dtype=_KEY)
        return pa.array(np.searchsorted(bounds, keys, side="right"), pa.int32())

    return find_range("text_hash", "id")


def _collect_range_sizes(keys_with_range: DataFrame) -> list[Row]:
    key = struct("text_hash", "id")
    sizes = keys_with_range.groupBy("range").agg(
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
        F.min(key).alias("low"),
        F.max(key).alias("high"),
    )
    return sorted(sizes.collect())


def _assign_ranges(
    ranges: list[Row], n_shards: int, n_partitions: int
) -> list[tuple[int, int, int, int]]:
    """Assign each range to the partition and shard containing its byte midpoint, and compute its first slot."""
    total_bytes = sum(stats.size for stats in ranges)
    byte_offset = 0
    rows_per_shard = Counter()
    layout = []
    for stats in ranges:
        midpoint = byte_offset + stats.size // 2
        shard = midpoint * n_shards // total_bytes
        layout.append(
            (
                stats.range,
                midpoint * n_partitions // total_bytes,
                shard,
                rows_per_shard[shard],
            )
        )
        rows_per_shard[shard] += stats.rows
        byte_offset += stats.size
    return layout
