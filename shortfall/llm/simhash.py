"""Detect near duplicates using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` differ in at most ``d`` of their eight bytes. They are
therefore indexed by (position, byte), and the exact distance is computed only for pairs that
co-occur in at least ``8 - d`` posting lists.

A single global index would have only 2,048 posting lists, each holding a fixed fraction of all
rows, so the index is partitioned into blocks keyed by the first bytes a pair shares. The k-th shared
byte is among the first ``k + d`` bytes, so a few blocks per fingerprint guarantee full recall.
Oversized blocks are split further on the next shared byte.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from shortfall.llm.batches import Words, slice_by_size, map_texts, concat_ranges
from shortfall.llm.frames import broadcast_if_small, row_key
from shortfall.operators.components import connected_components
from shortfall.operators.grouping import union_all
from shortfall.operators.joins import lookup
from shortfall.operators.ranking import get_top_n_per_group
from shortfall.runtime import materialize

HASH_SEED = 42
FINGERPRINT_BYTES = 8

_INITIAL_DEPTH = 2
_HASH_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 21
_BLOCK_KEYS = ["mask", "shared"]


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the ASCII-lowercased word shingles, or 0 if the text is null or has no words."""
    return map_texts(
        text,
        lambda texts: [_simhash(doc_text, shingle_words) for doc_text in texts],
        "bigint",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts are never
    truncated, and all texts without words form one group. There is one output row per input row,
    including duplicates. Rows with null IDs are connected like any other, but ``component_id`` is
    null only if every ID in the group is null. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "component"
    )
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(members, component_ids, ["component"]).drop("component")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest ID is kept. Null IDs sort last, and ties are broken by a row hash.
    """
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(min_key.alias("key"))
    )
    keyed = docs.select(struct("*").alias("row"), row_key().alias("key"))
    deduplicated = get_top_n_per_group(
        keyed,
        ["key"],
        [xxhash64(col("row").dropFields("text").cast("string"))],
        1,
        "copy",
    )
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, max_block_size: int = 1024
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all ``fingerprint`` pairs within ``max_distance``.

    Blocks larger than ``max_block_size`` are split while at least two more shared bytes are guaranteed.
    After that, block size is bounded by the possible values of the ``max_distance + 1`` unconstrained bytes.
    """
    min_shared_bytes = FINGERPRINT_BYTES - max_distance
    if not _INITIAL_DEPTH < min_shared_bytes <= FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BYTES - _INITIAL_DEPTH - 1}"
        )
    entries = (
        fingerprints.select("fingerprint")
        .distinct()
        .selectExpr("*", "0L AS mask", "-1 AS position")
    )
    for depth in range(_INITIAL_DEPTH):
        entries = _split_blocks(entries, depth + max_distance)
    finalized = []
    for depth in range(_INITIAL_DEPTH, min_shared_bytes - 1):
        oversized = broadcast_if_small(
            entries.groupBy(*_BLOCK_KEYS).count().where(col("count") > max_block_size)
        )
        if oversized.isEmpty():
            break
        finalized.append(lookup(entries, oversized, _BLOCK_KEYS, "left_anti"))
        entries = materialize(
            _split_blocks(
                lookup(entries, oversized, _BLOCK_KEYS, "left_semi"),
                depth + max_distance,
            )
        )
    blocks = (
        union_all([*finalized, entries])
        .repartition(*_BLOCK_KEYS)
        .sortWithinPartitions(*_BLOCK_KEYS, "fingerprint")
    )
    return blocks.mapInArrow(
        partial(_link_blocks, max_distance=max_distance), "a bigint, b bigint"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(
        docs.select(
            row_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    components = connected_components(
        link_fingerprints(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    return lookup(fingerprints, components, ["fingerprint"]).withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    hashes = np.fromiter(
        map(
            xxh64_intdigest,
            Words(text.lower()).shingles(shingle_words),
            repeat(HASH_SEED),
        ),
        ">u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _split_blocks(entries: DataFrame, last_position: int) -> DataFrame:
    """Explode each entry into one block per possible position of its next shared byte."""
    exploded = entries.withColumn(
        "position", expr(f"explode(sequence(position + 1, {last_position}))")
    )
    masked = exploded.withColumn("mask", expr("mask | shiftleft(255L, 8 * position)"))
    return masked.withColumn("shared", expr("fingerprint & mask"))


def _link_blocks(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify the candidate pairs in each block, and emit only a spanning forest of the matches."""
    for entries in _rebatch_by_block(batches):
        fingerprints = entries["fingerprint"].to_numpy()
        roots = np.arange(len(fingerprints))
        for left, right in _count_filter(entries, FINGERPRINT_BYTES - max_distance):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_sets(roots, left[is_match], right[is_match])
        has_edge = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[has_edge], "b": fingerprints[roots[has_edge]]}
        )


def _rebatch_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no block spans multiple batches."""
    pending = []
    for batch in batches:
        entries = pa.concat_batches([*pending, batch])
        last_block_start = int(np.argmax(_block_numbers(entries)))
        pending = [entries[last_block_start:]]
        if last_block_start:
            yield entries[:last_block_start]
    yield from pending


def _block_numbers(entries: pa.RecordBatch) -> np.ndarray:
    masks, shared = (entries[name].to_numpy() for name in _BLOCK_KEYS)
    return np.cumsum(
        np.append(False, (masks[1:] != masks[:-1]) | (shared[1:] != shared[:-1]))
    )


def _count_filter(
    entries: pa.RecordBatch, min_shared_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs that share at least ``min_shared_bytes`` bytes in the block key and later positions."""
    n_rows = len(entries)
    rows, positions = np.nonzero(
        np.arange(FINGERPRINT_BYTES) > entries["position"].to_numpy()[:, None]
    )
    byte_values = entries["fingerprint"].to_numpy()[rows] >> 8 * positions & 255
    posting_keys = (
        _block_numbers(entries)[rows] * FINGERPRINT_BYTES + positions
    ) * 256 + byte_values
    order = np.argsort(posting_keys, kind="stable")
    postings = rows[order]
    match_starts = np.argsort(order) + 1
    n_matches = (
        np.searchsorted(posting_keys[order], posting_keys, side="right") - match_starts
    )

    n_key_bytes = np.bitwise_count(entries["mask"].to_numpy().view(np.uint64)) // 8
    for probes in slice_by_size(
        np.bincount(rows, n_matches, n_rows).astype(np.int64), _PAIR_BATCH_SIZE
    ):
        chunk = slice(*np.searchsorted(rows, [probes.start, probes.stop]))
        pair_keys = (
            np.repeat(rows[chunk], n_matches[chunk]) * n_rows
            + postings[concat_ranges(match_starts[chunk], n_matches[chunk])]
        )
        pairs, pair_counts = np.unique(pair_keys, return_counts=True)
        yield np.divmod(
            pairs[n_key_bytes[pairs // n_rows] + pair_counts >= min_shared_bytes],
            n_rows,
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets using union-find. ``roots`` maps each row to the smallest row index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
