"""Runs streaming queries that write to versioned tables with exactly-once semantics."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shortfall.runtime import new_run_path
from shortfall.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

INITIAL_VERSION = 0


class StreamRun:
    """Manages a streaming job's output directory, which holds its tables and checkpoint.

    Micro-batch ``n`` reads version ``n`` of the tables and writes version ``n + 1``. Replaying a batch
    after a restart is therefore idempotent: it reads the same state and rewrites the same version.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        poll_seconds: int | None = None,
    ):
        self.spark = spark
        self.folder = output_dir or new_run_path(spark)
        self.trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )

    def table(
        self,
        name: str,
        schema_df: DataFrame,
        keys: Sequence[str],
        cluster_by: str | None = None,
    ) -> VersionedTable:
        """Open the named table in the job's output directory, using the schema of ``schema_df``."""
        return VersionedTable(
            self.spark,
            f"{self.folder}/{name}",
            dict(schema_df.dtypes),
            keys,
            cluster_by=cluster_by,
        )

    def consume(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch(batch, version)`` until the input is exhausted or, when polling, until stopped."""
        log.info("Keeping the tables in %s up to date", self.folder)
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch, batch_id: process_batch(
                    batch, INITIAL_VERSION + batch_id + 1
                )
            )
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**self.trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
