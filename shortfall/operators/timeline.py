"""Prior history for each report. Both operators use running aggregates instead of a self-join.

Each report emits two kinds of event: a probe, which reads the running aggregates, and an entry,
which updates them. Probes sort first at equal timestamps, so a report sees only strictly earlier
reports. The report id breaks remaining ties, so even skewed timestamps can be range-partitioned.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_micros

from shortfall.functions.times import MICROS_PER_DAY, days_between, floor_days
from shortfall.operators.ordered import OrderedGroups
from shortfall.operators.reports import IS_DISCONTINUATION, IS_SHORTAGE

SPILLOVER_DAYS = 90


def compute_prior_history(reports: DataFrame) -> DataFrame:
    """For each report with a DIN and start time, aggregate the same drug's reports that started earlier.

    Expects parsed, deduplicated reports.
    """
    count_conditions = {
        "prior_shortage_count": IS_SHORTAGE,
        "prior_discontinuation_count": IS_DISCONTINUATION,
        "prior_tier3_count": "tier_3",
    }
    events = reports.where("din IS NOT NULL AND start_time IS NOT NULL").selectExpr(
        "id",
        "din",
        "start_time",
        *(
            f"({condition}) IS TRUE AS adds_{name}"
            for name, condition in count_conditions.items()
        ),
        "explode(array(false, true)) AS is_entry",
    )
    running_aggs = OrderedGroups.of(
        events, ["din"], ["start_time", "is_entry", "id"]
    ).preceding(
        sum={name: f"int(is_entry AND adds_{name})" for name in count_conditions},
        max={"previous_start": "if(is_entry, start_time, NULL)"},
    )
    gap_days = days_between("previous_start", "start_time").alias("days_since_previous")
    return (
        running_aggs.where("NOT is_entry")
        .rows()
        .select("id", "din", "start_time", *count_conditions, gap_days)
    )


def count_prior_related_shortages(
    shortages: DataFrame, lookback_days: int = SPILLOVER_DAYS
) -> DataFrame:
    """For each shortage, count other drugs' shortages with the same ``primary_ingredient`` in the lookback window.

    Each shortage adds 1 at its start and subtracts 1 when it leaves the window. The count is the
    ingredient's running total minus the drug's own. The latest related shortage is the ingredient's
    last entry or, if that belongs to the same drug, the entry before the most recent change of DIN.
    """
    events = shortages.withColumn("started", unix_micros("start_time")).selectExpr(
        "id",
        "din",
        "primary_ingredient",
        f"""stack(3, started, false, 0, started, true, 1, started + {lookback_days * MICROS_PER_DAY}L, true, -1)
            AS (moment, is_entry, step)""",
    )
    sort_keys = ["moment", "is_entry", "id", "step"]
    per_drug = (
        OrderedGroups.of(events, ["din"], sort_keys)
        .preceding(sum={"own": "step"})
        .rows()
    )
    running_aggs = (
        OrderedGroups.of(per_drug, ["primary_ingredient"], sort_keys)
        .preceding(
            sum={"recent": "step"},
            max={"last_entry": "if(step = 1, (moment, id, din), NULL)"},
        )
        .where("step >= 0")
        .preceding(
            max={
                "before_change": "if(step = 1 AND last_entry.din != din, last_entry.moment, NULL)"
            }
        )
        .where("NOT is_entry")
        .rows()
    )
    gap_micros = expr(
        "if(recent > own, moment - if(last_entry.din = din, before_change, last_entry.moment), NULL)"
    )
    return running_aggs.select(
        "id",
        "din",
        "primary_ingredient",
        expr("recent - own AS forerunner_count"),
        floor_days(gap_micros).alias("days_since_forerunner"),
    )
