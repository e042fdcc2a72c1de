"""Incremental maintenance of the current reports and per-drug history."""

from functools import partial

from pyspark.sql import DataFrame

from shortfall.operators.features import HISTORY_INPUTS, drug_history
from shortfall.operators.reports import parse_reports
from shortfall.operators.versions import (
    VERSION_ORDER,
    get_affected_dins,
    as_base_versions,
    rebuild_affected_drugs,
    get_effective_updates,
)
from shortfall.runtime import run_concurrently, materialize
from shortfall.streaming.runner import INITIAL_VERSION, StreamRun


def select_history_columns(report_versions: DataFrame) -> DataFrame:
    """Parse raw report versions into the typed columns that ``LiveHistory`` stores."""
    return parse_reports(report_versions, "id", *VERSION_ORDER, *HISTORY_INPUTS)


class LiveHistory:
    """Maintains the latest version of each report in ``reports`` and the history per DIN in ``drugs``.

    Each micro-batch writes only the changed reports and the drugs for their old and new DINs.
    It looks these up in the narrow ``index`` table, clustered by id, then makes a single scan of
    ``reports``, clustered by DIN. A small batch skips most files in both tables.
    """

    def __init__(self, run: StreamRun, report_versions: DataFrame):
        self.index = run.table(
            "report_index",
            report_versions.select("id", *VERSION_ORDER, "din"),
            ["id"],
            cluster_by="id",
        )
        self.reports = run.table("reports", report_versions, ["id"], cluster_by="din")
        self.drugs = run.table("drug_history", drug_history(report_versions), ["din"])

    def load(self, reports: DataFrame) -> None:
        """Bootstrap the tables from a full snapshot of the reports."""
        self.reports.replace(
            select_history_columns(as_base_versions(reports)).distinct(),
            INITIAL_VERSION,
        )
        snapshot = self.reports.read(INITIAL_VERSION)
        self.index.replace(snapshot, INITIAL_VERSION)
        self.drugs.replace(drug_history(snapshot), INITIAL_VERSION)

    def apply(self, batch: DataFrame, version: int) -> None:
        """Merge a micro-batch of parsed report versions into the tables."""
        effective_updates = materialize(
            get_effective_updates(
                batch, self.index.read(version - 1, around=batch), "din"
            )
        )
        merge_tasks = [
            partial(table.merge, effective_updates, version)
            for table in (self.index, self.reports)
        ]
        run_concurrently(batch.sparkSession, merge_tasks)
        candidate_reports = self.reports.read(
            version, around=get_affected_dins(effective_updates)
        )
        self.drugs.merge(
            rebuild_affected_drugs(effective_updates, candidate_reports, drug_history),
            version,
        )
