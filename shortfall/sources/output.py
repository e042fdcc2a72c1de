"""Output directory management for jobs."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from shortfall.runtime import new_run_path
from shortfall.sources import folders
from shortfall.sources.csv_files import write_csv

log = logging.getLogger(__name__)


class JobOutput:
    """Write a job's tables to one directory, logging and tracking their row counts.

    Defaults to a new directory under the session's checkpoint directory. Paths follow the
    ``read_table`` naming convention, so one job's output can be the next job's input. Only paths
    from an earlier run, tracked by marker files in ``_outputs``, can be overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_run_path(spark)
        self.saved_rows: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save_csv(self, name: str, df: DataFrame) -> str:
        """Overwrite the ``<name>.csv`` directory and return its path."""
        path = self._claim(f"{name}.csv")
        self._save(
            name,
            df,
            path,
            lambda observed_df: write_csv(observed_df, path, overwrite=True),
        )
        return path

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the ``<name>.parquet`` directory and return a DataFrame read back from it."""
        path = self._claim(f"{name}.parquet")
        self._save(
            name,
            df,
            path,
            lambda observed_df: observed_df.write.parquet(path, mode="overwrite"),
        )
        return self.spark.read.schema(df.schema).parquet(folders.escape_glob(path))

    def resume_table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Reuse the stored table if it has a ``_SUCCESS`` marker; otherwise build and save it."""
        path = self.path(f"{name}.parquet")
        if not folders.exists(self.spark, f"{path}/_SUCCESS"):
            return self.save_table(name, build_fn())
        existing_df = self.spark.read.parquet(folders.escape_glob(path))
        self.saved_rows[name] = existing_df.count()
        log.info("Kept %d rows in %s", self.saved_rows[name], path)
        return existing_df

    def _claim(self, name: str) -> str:
        path = self.path(name)
        marker_path = self.path(f"_outputs/{name}")
        if not folders.exists(self.spark, marker_path):
            if folders.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} is not the output of an earlier run, so it will not be replaced"
                )
            folders.touch(self.spark, marker_path)
        return path

    def _save(
        self, name: str, df: DataFrame, path: str, write_fn: Callable[[DataFrame], None]
    ) -> None:
        observation = Observation()
        write_fn(df.observe(observation, expr("count(*) AS rows")))
        self.saved_rows[name] = observation.get.get("rows", 0)
        log.info("Saved %d rows to %s", self.saved_rows[name], path)
