"""Jobs that analyze shortage duration, spillover and remaining supply."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shortfall.operators import spells
from shortfall.operators.catalog import get_primary_ingredients, deduplicate_products
from shortfall.operators.joins import lookup
from shortfall.operators.market import (
    makers_at_start,
    compute_market_concentration,
    build_supply_timeline,
)
from shortfall.operators.reports import get_shortage_reports
from shortfall.operators.supply import summarize_substitutes, compute_supply_exposure
from shortfall.operators.timeline import SPILLOVER_DAYS, count_prior_related_shortages
from shortfall.plans.inputs import Inputs

DEFAULT_AS_OF = datetime(2025, 7, 1, tzinfo=UTC)


def shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each drug's overlapping shortage intervals into continuous episodes."""
    return spells.merge_spells(
        spells.get_shortage_spells(Inputs(spark, data_dir).reports)
    )


def daily_drugs_in_shortage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open reports and drugs in shortage at the start of each day."""
    return spells.compute_daily_counts(
        spells.get_shortage_spells(Inputs(spark, data_dir).reports, "tier_3")
    )


def shortage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics for ended shortages, by therapeutic class and by reason."""
    dimensions = {"class": "atc_description", "reason": "shortage_reason_label"}
    shortage_spells = spells.get_shortage_spells(
        Inputs(spark, data_dir).reports, *dimensions.values()
    )
    return spells.compute_duration_statistics(shortage_spells, dimensions)


def time_to_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for shortage duration, treating ongoing shortages as right-censored."""
    return spells.estimate_survival_curves(
        spells.get_shortage_spells(Inputs(spark, data_dir).reports, "tier_3")
    )


def ingredient_supply_exposure(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the manufacturers still able to supply each ingredient affected by a shortage as of ``moment``."""
    inputs = Inputs(spark, data_dir)
    return compute_supply_exposure(
        inputs.products,
        inputs.ingredients,
        spells.get_drugs_in_shortage_at(inputs.reports, moment),
    )


def ingredient_supply_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ingredient's timeline of active manufacturer counts, with one row per constant-count interval."""
    inputs = Inputs(spark, data_dir)
    return build_supply_timeline(
        inputs.products, inputs.ingredients, inputs.market_periods
    )


def ingredient_concentration(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the manufacturer concentration of each ingredient's marketed products as of ``moment``.

    A manufacturer count alone does not reveal dependence on one dominant manufacturer.
    """
    inputs = Inputs(spark, data_dir)
    return compute_market_concentration(
        inputs.products, inputs.ingredients, inputs.market_periods, moment
    )


def makers_at_shortage_start(
    spark: SparkSession, data_dir: str, lookback_days: int = 365
) -> DataFrame:
    """Enrich each shortage with its ingredient's manufacturer counts to detect supplier exits.

    Counts are taken at the shortage start and ``lookback_days`` earlier.
    """
    inputs = Inputs(spark, data_dir)
    timeline = build_supply_timeline(
        inputs.products, inputs.ingredients, inputs.market_periods
    )
    return makers_at_start(
        _get_shortages_with_ingredient(inputs), timeline, lookback_days
    )


def substitute_products(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find available substitutes with the same active ingredients for each drug in shortage as of ``moment``."""
    inputs = Inputs(spark, data_dir)
    return summarize_substitutes(
        inputs.products,
        inputs.ingredients,
        spells.get_drugs_in_shortage_at(inputs.reports, moment),
    )


def shortage_spillover(
    spark: SparkSession, data_dir: str, days: int = SPILLOVER_DAYS
) -> DataFrame:
    """For each shortage, count recent shortages of other drugs with the same primary ingredient."""
    return count_prior_related_shortages(
        _get_shortages_with_ingredient(Inputs(spark, data_dir)), days
    )


def _get_shortages_with_ingredient(inputs: Inputs) -> DataFrame:
    """Return shortages with a non-null start time, inner-joined to their drug's primary ingredient."""
    drugs = deduplicate_products(inputs.products).join(
        get_primary_ingredients(inputs.ingredients), "drug_code"
    )
    shortages = get_shortage_reports(inputs.reports, "din", "start_time").where(
        "start_time IS NOT NULL"
    )
    return lookup(
        shortages, drugs.select("din", "primary_ingredient"), ["din"], "inner"
    )
