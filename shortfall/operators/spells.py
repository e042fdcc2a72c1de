"""Shortage spells (intervals in which a drug was reported in shortage) and the metrics derived from them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, product, unix_micros

from shortfall.functions.times import MICROS_PER_DAY, days_between, floor_days
from shortfall.operators.ordered import OrderedGroups
from shortfall.operators.reports import IS_SHORTAGE, parse_reports
from shortfall.operators.statistics import compute_exact_quantiles
from shortfall.runtime import materialize


def _select_spell_rows(reports: DataFrame, *columns: str) -> DataFrame:
    not_avoided = reports.where("avoided IS NOT TRUE")
    parsed = parse_reports(
        not_avoided, "report_type", "din", "start_time", "end_time", *columns
    )
    is_valid_spell = "din IS NOT NULL AND start_time IS NOT NULL AND (end_time IS NULL OR end_time > start_time)"
    return parsed.where(f"{IS_SHORTAGE} AND {is_valid_spell}").drop("report_type")


def get_shortage_spells(reports: DataFrame, *columns: str) -> DataFrame:
    """Return ``id``, ``din``, ``start_time``, ``end_time`` and ``columns`` for each distinct shortage that occurred.

    A spell is the half-open interval ``[start_time, end_time)``. A null end means it is open-ended.
    """
    return _select_spell_rows(reports, "id", *columns).distinct()


def get_drugs_in_shortage_at(reports: DataFrame, as_of: datetime) -> DataFrame:
    """Return the distinct DINs with an active spell at ``as_of``."""
    is_active = (col("start_time") <= as_of) & (
        isnull("end_time") | (col("end_time") > as_of)
    )
    return _select_spell_rows(reports).where(is_active).select("din").distinct()


def merge_spells(spells: DataFrame) -> DataFrame:
    """Merge each drug's overlapping or adjacent spells into numbered episodes."""
    is_episode_start = (
        "(covered_until IS NULL OR start_time > covered_until) AND open_before = 0"
    )
    return (
        OrderedGroups.of(spells, ["din"], ["start_time", "id"])
        .preceding(
            max={"covered_until": "end_time"},
            sum={"open_before": "int(end_time IS NULL)"},
        )
        .preceding(sum={"episodes_before": f"int({is_episode_start})"})
        .rows()
        .groupBy(
            "din", expr(f"int(episodes_before + int({is_episode_start})) AS episode_no")
        )
        .agg(
            expr("min(start_time) AS episode_start"),
            expr("if(count(end_time) = count(*), max(end_time), NULL) AS episode_end"),
            expr("count(*) AS report_count"),
        )
    )


def compute_daily_counts(spells: DataFrame) -> DataFrame:
    """Count open spells, drugs in shortage and Tier 3 drugs at each midnight from the first start date to the last.

    Instead of being exploded into days, each spell emits +1 at its start and -1 at its end. These deltas
    are summed per drug and day and then per day, so window size is bounded by the number of calendar days.
    """

    def ceil_to_epoch_day(time_col: str) -> Column:
        return floor_days(unix_micros(time_col) + (MICROS_PER_DAY - 1))

    day_bounds = spells.withColumns(
        {
            "start_day": floor_days(unix_micros("start_time")),
            "opens": ceil_to_epoch_day("start_time"),
            "closes": ceil_to_epoch_day("end_time"),
        }
    )
    drug_deltas = (
        day_bounds.selectExpr(
            "din",
            "tier_3",
            "start_day",
            "stack(2, opens, 1, closes, -1) AS (day, step)",
        )
        .where("day IS NOT NULL")
        .groupBy("din", "day")
        .agg(
            expr("sum(step) AS step"),
            expr("sum(if(tier_3, step, 0)) AS severe_step"),
            expr("min(start_day) AS first_day"),
            expr("max(start_day) AS last_day"),
        )
        .selectExpr(
            "*",
            "sum(step) OVER (PARTITION BY din ORDER BY day) AS open",
            "sum(severe_step) OVER (PARTITION BY din ORDER BY day) AS severe",
        )
    )
    daily_deltas = drug_deltas.groupBy("day").agg(
        expr("sum(step) AS report_step"),
        expr("sum(int(open > 0) - int(open > step)) AS drug_step"),
        expr("sum(int(severe > 0) - int(severe > severe_step)) AS severe_step"),
        expr("min(first_day) AS first_day"),
        expr("max(last_day) AS last_day"),
    )
    # The earliest start may fall on the day before the first delta, so pad that day with a zero delta.
    padded_deltas = daily_deltas.selectExpr(
        "first_day",
        "last_day",
        """stack(2, day, report_step, drug_step, severe_step, day - 1, 0L, 0L, 0L)
           AS (day, report_step, drug_step, severe_step)""",
    )
    running_totals = padded_deltas.selectExpr(
        "greatest(day, min(first_day) OVER ()) AS from_day",
        "least(lead(day) OVER (ORDER BY day) - 1, max(last_day) OVER ()) AS to_day",
        "sum(report_step) OVER (ORDER BY day) AS open_reports",
        "sum(drug_step) OVER (ORDER BY day) AS drugs_in_shortage",
        "sum(severe_step) OVER (ORDER BY day) AS tier3_drugs",
    )
    return (
        running_totals.where("from_day <= to_day")
        .withColumn("day", expr("explode(sequence(from_day, to_day))"))
        .selectExpr(
            "date_from_unix_date(int(day)) AS calendar_date",
            "open_reports",
            "drugs_in_shortage",
            "tier3_drugs",
        )
    )


def compute_duration_statistics(
    spells: DataFrame, dimensions: dict[str, str]
) -> DataFrame:
    """Compute the count, mean, median and 90th percentile of closed spell durations for each dimension value."""
    stack_args = ", ".join(f"'{name}', {column}" for name, column in dimensions.items())
    durations = spells.where("end_time IS NOT NULL").selectExpr(
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, dimension_value)",
        f"(unix_micros(end_time) - unix_micros(start_time)) / {MICROS_PER_DAY} AS days",
    )
    statistics = compute_exact_quantiles(
        durations.where("dimension_value IS NOT NULL"),
        ["dimension", "dimension_value"],
        "days",
        {"median_days": 0.5, "p90_days": 0.9},
    )
    return statistics.withColumnsRenamed(
        {"size": "shortage_count", "mean": "mean_days"}
    )


def estimate_survival_curves(spells: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for severe (Tier 3) and non-severe spells.

    Open spells are right-censored at the latest timestamp in the data. The cumulative product runs
    over one row per severity and whole elapsed day.
    """
    durations = spells.withColumns(
        {
            "severe": expr("tier_3 IS TRUE"),
            "closed_days": days_between("start_time", "end_time"),
            "open_since": expr("if(end_time IS NULL, start_time, NULL)"),
        }
    )
    counts = materialize(
        durations.groupBy("severe", "closed_days", "open_since").agg(
            expr("count(*) AS spells"),
            expr("max(coalesce(end_time, start_time)) AS latest"),
        )
    )
    counts_by_duration = (
        counts.withColumn("horizon", counts.agg(F.max("latest")).scalar())
        .withColumn(
            "elapsed_days",
            coalesce("closed_days", days_between("open_since", "horizon")),
        )
        .groupBy("severe", "elapsed_days")
        .agg(
            expr("sum(spells) AS spells"),
            expr("sum(if(open_since IS NULL, spells, 0)) AS ended"),
        )
    )
    return (
        counts_by_duration.withColumn(
            "at_risk",
            expr("sum(spells) OVER (PARTITION BY severe ORDER BY elapsed_days DESC)"),
        )
        .where("ended > 0")
        .select(
            "severe",
            "elapsed_days",
            "at_risk",
            "ended",
            product(expr("1 - ended / at_risk"))
            .over(Window.partitionBy("severe").orderBy("elapsed_days"))
            .alias("still_short"),
        )
    )
