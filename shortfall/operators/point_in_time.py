"""Point-in-time training sets, with features built from what was known at the cutoff.

Splitting a downloaded snapshot by start date still causes data leakage: a shortage that was open at
the cutoff appears resolved, reports filed later count as history, and the current catalog includes
manufacturers that entered the market afterwards.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from shortfall.operators.catalog import build_dimension
from shortfall.operators.features import (
    HISTORY_INPUTS,
    FeatureSet,
    Period,
    drug_history,
    history_features,
    top_class_names,
    with_manufacturers,
)
from shortfall.operators.grouping import union_all
from shortfall.operators.market import with_market_status
from shortfall.operators.reports import (
    label_later_reports,
    split_by_time,
    parse_reports,
)
from shortfall.runtime import materialize
from shortfall.sources.schemas import SchemaError

# Version sources in ascending precedence, used to break ties between versions with the same timestamp.
_ARCHIVED, _STORED, _DELIVERED = range(3)


def build_report_states(
    reports: DataFrame,
    updates: DataFrame,
    archive: DataFrame,
    filings: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Return each report's ``earliest``, ``latest`` and ``known`` (as of the cutoff) versions, with filing metadata.

    ``known`` is null if no pre-cutoff version was retained. ``latest`` is null if the report was withdrawn.
    """
    columns = (*HISTORY_INPUTS, "end_time")

    def parse_versions(
        df: DataFrame,
        origin: int,
        entry_sql: str,
        received_sql: str = "timestamp(NULL)",
    ) -> DataFrame:
        tagged = df.withColumns(
            {
                "origin": lit(origin),
                "entry": expr(entry_sql),
                "received": expr(received_sql),
            }
        )
        return parse_reports(
            tagged, "id", "updated_at", "origin", "entry", "received", *columns
        )

    all_versions = union_all(
        [
            parse_versions(archive, _ARCHIVED, "archive_id"),
            parse_versions(reports, _STORED, "0L"),
            parse_versions(updates, _DELIVERED, "update_id", "received_at"),
        ]
    )
    state = struct(*columns)
    sort_key = struct("updated_at", "origin", "entry")
    origin = col("origin")
    states = all_versions.groupBy("id").agg(
        max_by(state, when(col("updated_at") < cutoff, sort_key)).alias("known"),
        min_by(state, sort_key).alias("earliest"),
        max_by(struct("din", "start_time"), when(origin != _ARCHIVED, sort_key)).alias(
            "latest"
        ),
        bool_or(origin != _DELIVERED).alias("was_downloaded"),
        F.min(
            when(origin == _STORED, col("updated_at")).otherwise(col("received"))
        ).alias("first_seen"),
    )
    return states.join(filings, "id", "left")


def reports_as_of(states: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the reports filed before the cutoff, in their state at that time.

    The register's ``filed_at`` is authoritative. If it is missing, a report counts as filed if it was seen
    before the cutoff, or if it was downloaded and a higher id was filed, since ids increase in filing order.
    The ``updated_at`` of delivered and archived versions is never used for this, as it can be backdated.

    Excluding reports whose pre-cutoff version is lost would drop exactly the shortages that were still
    ongoing, so these fall back to their earliest version, marked resolved only if it ended before the
    cutoff. Severity has no timestamp and is left as is, so that a later update does not change it.
    """
    was_registered = col("filed_at") < cutoff
    was_seen = col("first_seen") < cutoff
    max_ids = (
        F.max(when(condition, col("id"))) for condition in (was_registered, was_seen)
    )
    report_count, known_count, max_filed_id = states.agg(
        count("*"), count("known"), coalesce(*max_ids)
    ).first()
    if report_count and (not known_count or max_filed_id is None):
        raise SchemaError(
            f"The state at {cutoff} cannot be recovered without reports whose updated_at is earlier"
        )
    is_filing_inferred = was_seen | (
        col("was_downloaded") & (col("id") <= lit(max_filed_id))
    )
    had_ended = coalesce(col("earliest.end_time") < cutoff, lit(False))
    state = coalesce("known", col("earliest").withField("resolved", had_ended))
    filed_reports = states.where(coalesce(was_registered, is_filing_inferred))
    return (
        filed_reports.withColumn("state", state)
        .select("id", "state.*")
        .drop("end_time")
    )


def dimension_as_of(
    products: DataFrame, ingredients: DataFrame, periods: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build the dimension of drugs launched by the cutoff, counting only manufacturers active at that time."""
    launched = materialize(
        with_market_status(products, periods, cutoff).where("has_entered")
    )
    return build_dimension(launched, ingredients, supplying=launched.where("on_market"))


def build_training_set_as_of(
    states: DataFrame, dimension: DataFrame, cutoff: datetime
) -> FeatureSet:
    """Build the standard training set, with features as of the cutoff and labels from the latest state."""
    states = materialize(states)
    past_reports, _ = split_by_time(reports_as_of(states, cutoff), cutoff)
    [classes] = top_class_names(past_reports, [Period(cutoff)])
    history = with_manufacturers(drug_history(past_reports), dimension)
    labelled = materialize(
        label_later_reports(history, states.select("latest.*"), cutoff)
    )
    return FeatureSet(history_features(labelled, classes, cutoff), classes)
