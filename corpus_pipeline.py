"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the data directory. All but the last
return only the columns in the ``documents`` schema. Empty input produces empty output. Handling of nulls,
duplicates and ties is summarized on each stage and documented in full on the underlying operator.
"""

import argparse
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from shortfall.llm.decontamination import drop_contaminated
from shortfall.llm.line_quality import filter_by_quality
from shortfall.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from shortfall.llm.queries import (
    BENCHMARK,
    DOCUMENTS,
    EOS_TOKEN_ID,
    MAX_BIT_DISTANCE,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    tokenizer_path,
)
from shortfall.llm.secret_scan import redact_secrets
from shortfall.llm.simhash import drop_near_duplicates
from shortfall.runtime import new_run_path, session_builder
from shortfall.sources import folders
from shortfall.sources.tables import conform_to_schema, read_table

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 1 << 20
INPUT_FILES = "{documents,benchmark}.*"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, because Python workers retain their peak memory across stages."""
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop null, short, repetitive or boilerplate-heavy documents."""
    return filter_by_quality(conform_to_schema(docs, DOCUMENTS))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID in each cluster. Null IDs sort last."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(
        conform_to_schema(docs, DOCUMENTS), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose own text contains an item from the benchmark table. Rows with null text are kept."""
    return drop_contaminated(
        conform_to_schema(docs, DOCUMENTS), read_table(spark, sf_dir, BENCHMARK)
    )


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No rows are dropped, and null text stays null."""
    _limit_arrow_batch_size(spark)
    return redact_secrets(conform_to_schema(docs, DOCUMENTS))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row (null text as empty) and return each piece with its token IDs and sequence position."""
    _limit_arrow_batch_size(spark)
    pieces = tokenize_into_pieces(docs, tokenizer_path(), SEQUENCE_TOKENS, EOS_TOKEN_ID)
    return pack_pieces(pieces, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output under the shared directory.

    If ``work_dir`` is set, checkpoints are written there instead, and a rerun on the same input files
    resumes after the last completed stage. The session configuration is restored on exit.
    """
    folder = (
        f"{work_dir}/{folders.fingerprint_files(spark, sf_dir, INPUT_FILES)}"
        if work_dir
        else new_run_path(spark)
    )
    docs = read_table(spark, sf_dir, DOCUMENTS)
    original_batch_bytes = spark.conf.get(ARROW_BATCH_SETTING)
    try:
        for name, stage in STAGES:
            docs = _load_or_build_stage(
                spark, f"{folder}/{name}", partial(stage, spark, docs, sf_dir)
            )
    finally:
        spark.conf.set(ARROW_BATCH_SETTING, original_batch_bytes)
    return docs


def _load_or_build_stage(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed checkpoint or build a new one. Each attempt uses a unique path, so nothing is overwritten."""
    if success_markers := folders.glob(spark, folder, "*/_SUCCESS"):
        path = success_markers[0].removesuffix("/_SUCCESS")
    else:
        path = f"{folder}/{uuid.uuid4().hex}.parquet"
        build().write.parquet(path)
    return spark.read.parquet(folders.escape_glob(path))


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turns raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents and benchmark"
    )
    parser.add_argument("result", help="new folder for the sequences, as Parquet")
    parser.add_argument(
        "--work-dir",
        help="folder for each stage's result, from which a stopped run goes on",
    )
    options = parser.parse_args(arguments)
    spark = session_builder("shortfall corpus").getOrCreate()
    if folders.exists(spark, options.result):
        parser.error(f"{options.result} exists already")
    assemble_sequences(run(spark, options.data_dir, options.work_dir)).write.parquet(
        options.result
    )


if __name__ == "__main__":
    main()
