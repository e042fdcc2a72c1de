"""Report versioning: latest-version resolution, incremental changes and state history."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from shortfall.operators.grouping import last_per_key
from shortfall.operators.joins import lookup
from shortfall.operators.ordered import OrderedGroups
from shortfall.operators.reports import IS_DISCONTINUATION, IS_SHORTAGE, parse_reports

# The latest update wins, with ties broken by delivery order. Nulls sort first; base rows have no update_id.
VERSION_ORDER = ("updated_at", "update_id")

TRACKED_COLUMNS = (
    "din",
    "report_type",
    "status",
    "resolved",
    "tier_3",
    "start_time",
    "end_time",
)

DRUG_COUNTS = {
    "report_count": "count(*)",
    "shortage_count": f"count_if({IS_SHORTAGE})",
    "discontinuation_count": f"count_if({IS_DISCONTINUATION})",
    "tier3_count": "count_if(tier_3)",
    "resolved_count": "count_if(resolved)",
}


def as_base_versions(reports: DataFrame) -> DataFrame:
    """Convert downloaded reports to base versions by adding a null ``update_id``."""
    return reports.withColumn("update_id", expr("bigint(NULL)"))


def union_report_versions(
    reports: DataFrame, updates: DataFrame, *columns: str
) -> DataFrame:
    """Parse and union stored reports and updates, selecting ``id``, ``VERSION_ORDER`` and the given columns."""
    projection = ("id", *VERSION_ORDER, *columns)
    return parse_reports(as_base_versions(reports), *projection).unionByName(
        parse_reports(updates, *projection)
    )


def get_effective_updates(
    updates: DataFrame, stored: DataFrame, *stored_columns: str
) -> DataFrame:
    """Return each report's latest update if it is newer than the stored row, dropping replayed and stale updates.

    ``previous`` holds the version and requested columns of the replaced row, and is null for a new
    report. No other stored columns are read, and the stored table is not shuffled for a small batch.
    """
    matched = stored.join(updates.select("id").distinct(), "id", "left_semi")
    previous = matched.select(
        "id", struct(*VERSION_ORDER, *stored_columns).alias("previous")
    )
    is_newer = "previous IS NULL OR (updated_at, update_id) > (previous.updated_at, previous.update_id)"
    return (
        last_per_key(updates, ["id"], VERSION_ORDER)
        .join(previous, "id", "left")
        .where(is_newer)
    )


def get_affected_dins(updates: DataFrame) -> DataFrame:
    """Return the distinct new and previous DINs of the given effective updates."""
    return updates.selectExpr(
        "explode(if(previous IS NULL, array(din), array(din, previous.din))) AS din"
    ).distinct()


def rebuild_affected_drugs(
    updates: DataFrame, reports: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Recompute the summaries of drugs affected by the given effective updates.

    ``reports`` is the state with the updates applied. A drug with no remaining reports is marked
    ``deleted``. Metrics are recomputed, not adjusted, because a max date cannot be retracted.
    """
    affected_dins = get_affected_dins(updates)
    summaries = summarize(
        lookup(reports, affected_dins, ["din"], "left_semi", match_nulls=True)
    )
    rebuilt = lookup(
        affected_dins,
        summaries.withColumn("deleted", lit(False)),
        ["din"],
        match_nulls=True,
    )
    return rebuilt.fillna({"deleted": True})


def drug_figures(typed: DataFrame) -> DataFrame:
    """Compute report counts by category and the latest start time for each DIN."""
    return (
        typed.where("din IS NOT NULL")
        .groupBy("din")
        .agg(
            *(
                expr(f"{count_sql} AS {name}")
                for name, count_sql in DRUG_COUNTS.items()
            ),
            expr("max(start_time) AS most_recent_date"),
        )
    )


def compute_drug_metric_changes(
    metrics: DataFrame, reports: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the ``drug_figures`` rows that effective updates add, change or remove, with their ``change_kind``.

    ``metrics`` is the state before the updates, and ``reports`` the state after them.
    """
    rebuilt = rebuild_affected_drugs(updates, reports, drug_figures).where(
        "din IS NOT NULL"
    )
    metrics_struct = f"struct({', '.join(DRUG_COUNTS)}, most_recent_date)"
    joined = rebuilt.join(
        metrics.selectExpr("din", f"{metrics_struct} AS before"), "din", "left"
    )
    return joined.where(f"NOT before <=> {metrics_struct}").selectExpr(
        "din",
        "CASE WHEN deleted THEN 'removed' WHEN before IS NULL THEN 'added' ELSE 'changed' END AS change_kind",
        *(f"coalesce({name}, 0) AS {name}" for name in DRUG_COUNTS),
        "most_recent_date",
        "deleted",
    )


def build_state_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per report state change and its validity period."""
    state_struct = f"struct({', '.join(TRACKED_COLUMNS)})"
    timestamped = versions.where("updated_at IS NOT NULL").selectExpr(
        "id", *VERSION_ORDER, f"{state_struct} AS state"
    )
    deduplicated = last_per_key(timestamped, ["id", "updated_at"], ["update_id"]).drop(
        "update_id"
    )
    return (
        OrderedGroups.of(deduplicated, ["id"], ["updated_at"])
        .preceding(max={"before": "struct(updated_at, state)"})
        .where("NOT before.state <=> state")
        .preceding(sum={"states_before": "1"})
        .following(min={"valid_to": "updated_at"})
        .rows()
        .selectExpr(
            "id",
            "int(states_before + 1) AS version_no",
            "updated_at AS valid_from",
            "valid_to",
            "state.*",
        )
    )
