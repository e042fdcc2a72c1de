"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from shortfall.llm.decontamination import flag_contamination
from shortfall.llm.frames import text_or_empty
from shortfall.llm.line_quality import assess_quality
from shortfall.llm.packing import tokenize_into_pieces, pack_pieces
from shortfall.llm.secret_scan import find_secrets
from shortfall.llm.sharding import assign_shards, stored_size
from shortfall.llm.simhash import near_duplicate_groups
from shortfall.llm.substrings import remove_repeated_passages
from shortfall.llm.token_counts import count_tokens
from shortfall.llm.toxicity import score_toxicity
from shortfall.sources.schemas import Table
from shortfall.sources.tables import read_table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    optional=("lang", "source", "n_chars"),
)
LABELS = Table("labels", {"doc_id": "bigint", "toxic": "int"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})

SHARDS = 8
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
TOXICITY_THRESHOLD = 0.3
PASSAGE_WORDS = 20
BASE_SECRET_KINDS = ("assign", "access", "hex")
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = SHARDS
) -> DataFrame:
    """Assign documents to shards balanced by byte size, and return each document's position, size and checksum."""
    return assign_shards(
        read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text"), n_shards
    ).select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest ID in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, DOCUMENTS), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A deterministic 25% of IDs is held out, and their labels are never used."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    train_labels = read_table(spark, data_dir, LABELS).where(~is_held_out)
    return score_toxicity(read_table(spark, data_dir, DOCUMENTS), train_labels).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        to_json("evidence").alias("evidence"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether enough text remains after per-source boilerplate removal."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdict_cols = ("base_failed", "kept", "n_removed_lines", "n_removed_words")
    return assess_quality(read_table(spark, data_dir, DOCUMENTS)).select(
        "row.doc_id", *metric_cols, *verdict_cols
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, either verbatim or with substituted values."""
    return flag_contamination(
        read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by passage deduplication, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, DOCUMENTS), PASSAGE_WORDS
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the sequence length."""
    counts = count_tokens(
        read_table(spark, data_dir, DOCUMENTS), tokenizer_path(tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest for the three base kinds.

    Spans of the base kinds cover the full match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return find_secrets(
        read_table(spark, data_dir, DOCUMENTS), with_context=BASE_SECRET_KINDS
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences, and return each piece's position and a checksum of its token IDs."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(tokenizer_dir), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
