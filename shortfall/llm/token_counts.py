"""Exact token counting, with large documents split into overlapping chunks and encoded in parallel."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    transform,
)

from shortfall.llm.batches import map_texts, iter_text_batches
from shortfall.llm.byte_bpe import ByteBpe
from shortfall.llm.frames import broadcast_if_small, let, text_or_empty
from shortfall.operators.grouping import union_all
from shortfall.operators.joins import lookup
from shortfall.runtime import materialize

WIDENING_FACTOR = 16

# Whether a boundary is stable depends on the two bytes before it.
_MIN_OVERLAP = 2


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = 1 << 16, overlap: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, as if its text were encoded whole.

    Texts longer than ``chunk_bytes`` are split into chunks that extend ``overlap`` bytes into the
    adjacent chunks and are encoded with offsets. Adjacent chunks are spliced at the first stable
    boundary at or after their split offset (``seam``), where both provably match the full-text
    encoding (see ``byte_bpe``). A chunk with no stable boundary in its overlap is retried with a
    wider one, so tokenizer input is bounded by one chunk or one span without a stable boundary.

    Null text is treated as empty. Each input row produces one output row, even if its ID is null or
    duplicated. Other columns are ignored.
    """
    if chunk_bytes < 1 or overlap < _MIN_OVERLAP:
        raise ValueError(
            f"chunk_bytes must be positive, and overlap at least {_MIN_OVERLAP}"
        )
    tokenizer = ByteBpe(docs.sparkSession, tokenizer_path)
    sized_docs = docs.select(
        "doc_id", octet_length(text_or_empty()).cast("bigint").alias("n_bytes"), "text"
    )
    token_count = map_texts(
        "text", lambda texts: np.diff(tokenizer.encode(texts).token_edges()), "bigint"
    )
    small_docs = sized_docs.where(col("n_bytes") <= chunk_bytes).select(
        "doc_id", "n_bytes", token_count.alias("n_tokens")
    )

    large_docs = sized_docs.where(col("n_bytes") > chunk_bytes).withColumn(
        "digest", sha2("text", 256)
    )
    chunk_counts = _count_chunk_tokens(large_docs, tokenizer, chunk_bytes, overlap)
    text_counts = chunk_counts.groupBy("digest").agg(F.sum("tokens").alias("n_tokens"))
    return small_docs.unionByName(
        lookup(large_docs, text_counts, ["digest"]).select(*small_docs.columns)
    )


def _count_chunk_tokens(
    large_docs: DataFrame, tokenizer: ByteBpe, chunk_bytes: int, overlap: int
) -> DataFrame:
    """Count the ``tokens`` between splice points for each chunk of each distinct text."""
    count_partition = partial(_count_tokens_between_splices, tokenizer, chunk_bytes)
    pending = large_docs.withColumn(
        "seams", sequence(lit(0), col("n_bytes") - 1, lit(chunk_bytes))
    )
    lookahead, results = overlap, []
    while True:
        chunks = pending.select(
            "digest", inline(_slice_chunks(overlap, chunk_bytes + lookahead))
        )
        distinct_chunks = chunks.dropDuplicates(["digest", "seam"])
        chunk_counts = materialize(
            distinct_chunks.mapInArrow(
                count_partition, "digest string, seam bigint, tokens bigint"
            )
        )
        results.append(chunk_counts)
        failed = chunk_counts.where("tokens IS NULL")
        if failed.isEmpty():
            return union_all(results)
        retry_docs = lookup(
            large_docs,
            broadcast_if_small(failed.select("digest")),
            ["digest"],
            "left_semi",
        )
        pending = lookup(
            retry_docs,
            failed.groupBy("digest").agg(collect_list("seam").alias("seams")),
            ["digest"],
        )
        lookahead *= WIDENING_FACTOR


def _slice_chunks(bytes_before: int, bytes_after: int) -> Column:
    """Slice the byte range around each offset in ``seams``, flagging chunks that reach the end of the text."""

    def build_chunk(data: Column, offset: Column) -> Column:
        start = greatest(offset - bytes_before, lit(0))
        end = least(offset + bytes_after, "n_bytes")
        return struct(
            offset.alias("seam"),
            (offset - start).alias("lead"),
            (end == col("n_bytes")).alias("is_last"),
            substring(data, (start + 1).cast("int"), (end - start).cast("int")).alias(
                "text"
            ),
        )

    return let(
        col("text").cast("binary"),
        lambda data: transform("seams", lambda offset: build_chunk(data, offset)),
    )


def _count_tokens_between_splices(
    tokenizer: ByteBpe, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count tokens from each chunk's splice point to the next, or yield null if the next is beyond the overlap.

    A chunk with no stable boundary before the next split offset counts zero tokens, because an
    earlier chunk is widened to cover it.
    """
    for batch, texts in iter_text_batches(batches):
        encoding = tokenizer.encode(texts)
        offsets = encoding.text_edges[:-1] + batch["lead"].to_numpy()
        ends = encoding.text_edges[1:]
        first, last = np.searchsorted(
            encoding.bounds, [offsets, np.minimum(offsets + chunk_bytes, ends)]
        )
        is_aligned = (
            (encoding.bounds[last] < ends)
            | (first == last)
            | batch["is_last"].to_numpy(zero_copy_only=False)
        )
        token_counts = pa.array(
            encoding.tokens_before[last] - encoding.tokens_before[first],
            mask=~is_aligned,
        )
        yield batch.select(["digest", "seam"]).append_column("tokens", token_counts)
