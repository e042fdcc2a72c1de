"""Input tables shared across jobs."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shortfall.model.risk_model import RiskModel
from shortfall.operators.catalog import build_dimension
from shortfall.operators.features import DrugHistories, FeatureSet, Period
from shortfall.sources import folders, schemas
from shortfall.sources.response_files import read_page_files, read_payload_files
from shortfall.sources.tables import read_table
from shortfall.sources.versioned import open_score_table


class Inputs:
    """Tables in a data directory, lazily loaded and validated on first access.

    A table is stored as ``<name>.parquet`` or ``<name>.csv``. A directory without an extension holds
    either raw JSON responses or the versioned score table maintained by a refresh or streaming job.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def reports(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, schemas.REPORTS)

    @cached_property
    def report_updates(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, schemas.REPORT_UPDATES)

    @cached_property
    def report_filings(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, schemas.REPORT_FILINGS)

    @cached_property
    def market_periods(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, schemas.MARKET_PERIODS)

    @cached_property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, schemas.PRODUCTS)

    @cached_property
    def ingredients(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, schemas.INGREDIENTS)

    @cached_property
    def report_pages(self) -> DataFrame:
        if directory := self._plain_folder(schemas.REPORT_PAGES):
            return read_page_files(self.spark, directory)
        return read_table(self.spark, self.data_dir, schemas.REPORT_PAGES)

    @cached_property
    def catalog_payloads(self) -> DataFrame:
        if directory := self._plain_folder(schemas.CATALOG_PAYLOADS):
            return read_payload_files(self.spark, directory)
        return read_table(self.spark, self.data_dir, schemas.CATALOG_PAYLOADS)

    @cached_property
    def report_files(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, schemas.REPORT_FILES)

    @cached_property
    def published_scores(self) -> DataFrame:
        if self._plain_folder(schemas.PUBLISHED_SCORES):
            return open_score_table(self.spark, self.data_dir).read()
        return read_table(self.spark, self.data_dir, schemas.PUBLISHED_SCORES)

    @cached_property
    def dashboard_filters(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, schemas.DASHBOARD_FILTERS)

    @cached_property
    def saved_model(self) -> RiskModel:
        return RiskModel.from_table(
            read_table(self.spark, self.data_dir, schemas.SAVED_MODEL)
        )

    @cached_property
    def dimension(self) -> DataFrame:
        return build_dimension(self.products, self.ingredients)

    def if_present(self, table: schemas.Table) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it is missing."""
        return read_table(self.spark, self.data_dir, table, missing_ok=True)

    def training(self, cutoff: datetime, with_names: bool = False) -> FeatureSet:
        return DrugHistories(
            self.reports, self.dimension, [Period(cutoff)], with_names=with_names
        ).training()

    def whole_histories(self) -> DrugHistories:
        return DrugHistories(
            self.reports, self.dimension, periods=(), with_current=True
        )

    def training_by_year(
        self, years: Sequence[int], label_years: int
    ) -> dict[int, DataFrame]:
        periods = [
            Period(
                datetime(year, 1, 1, tzinfo=UTC),
                datetime(year + label_years, 1, 1, tzinfo=UTC),
            )
            for year in years
        ]
        training_sets = DrugHistories(
            self.reports, self.dimension, periods
        ).all_training()
        return {
            year: training_set.rows
            for year, training_set in zip(years, training_sets, strict=True)
        }

    def _plain_folder(self, table: schemas.Table) -> str | None:
        path = f"{self.data_dir}/{table.name}"
        return path if folders.exists(self.spark, path) else None
