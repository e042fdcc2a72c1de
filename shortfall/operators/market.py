"""Product market status and manufacturer counts per ingredient over time.

A market period is the half-open interval ``[entered_at, left_at)``, where a null bound means
unbounded. A product without any period is treated as always on the market.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, isnull

from shortfall.operators.catalog import named_ingredients
from shortfall.operators.joins import lookup
from shortfall.operators.ordered import OrderedGroups
from shortfall.runtime import materialize

# Sentinel for an unbounded start, in epoch microseconds.
_MIN_LONG_SQL = f"{-(2**63)}L"
_IS_NONEMPTY_PERIOD = "(left_at <= entered_at) IS NOT TRUE"
_MICROS_PER_DAY = 86_400_000_000


def with_market_status(
    products: DataFrame, periods: DataFrame, as_of: datetime
) -> DataFrame:
    """Add ``has_entered`` and ``on_market`` flags to each product as of the given time."""
    has_started = expr(_IS_NONEMPTY_PERIOD) & (
        isnull("entered_at") | (col("entered_at") <= as_of)
    )
    is_active = has_started & (isnull("left_at") | (col("left_at") > as_of))
    status = periods.groupBy("drug_code").agg(
        bool_or(has_started).alias("has_entered"), bool_or(is_active).alias("on_market")
    )
    return products.join(status, "drug_code", "left").fillna(
        True, ["has_entered", "on_market"]
    )


def build_supply_timeline(
    products: DataFrame, ingredients: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return the intervals over which each ingredient's manufacturer count is constant.

    Each period emits +1 at its start and -1 at its end. Running sums of these deltas show when a company
    starts or stops supplying an ingredient, and running sums of those changes give the count.
    """
    product_ingredients = named_ingredients(ingredients).distinct()
    company_deltas = (
        lookup(
            product_ingredients,
            _compute_market_deltas(products, periods),
            ["drug_code"],
            "inner",
        )
        .groupBy("ingredient_name", "company_name", "micros")
        .agg(expr("sum(step) AS step"))
    )
    count_changes = (
        OrderedGroups.of(
            company_deltas, ["ingredient_name", "company_name"], ["micros"]
        )
        .preceding(sum={"open_before": "step"})
        .rows()
        .selectExpr(
            "ingredient_name",
            "micros",
            "int(open_before + step > 0) - int(open_before > 0) AS change",
        )
        .union(product_ingredients.selectExpr("ingredient_name", _MIN_LONG_SQL, "0"))
        .groupBy("ingredient_name", "micros")
        .agg(expr("sum(change) AS change"))
        .where(f"change != 0 OR micros = {_MIN_LONG_SQL}")
    )
    return (
        OrderedGroups.of(count_changes, ["ingredient_name"], ["micros"])
        .preceding(sum={"makers_before": "change", "stretches_before": "1"})
        .following(min={"next_micros": "micros"})
        .rows()
        .selectExpr(
            "ingredient_name",
            "int(stretches_before + 1) AS stretch_no",
            f"timestamp_micros(nullif(micros, {_MIN_LONG_SQL})) AS valid_from",
            "timestamp_micros(next_micros) AS valid_to",
            "makers_before + change AS manufacturer_count",
        )
    )


def makers_at_start(
    events: DataFrame, timeline: DataFrame, lookback_days: int
) -> DataFrame:
    """Add the manufacturer count at each event's start and ``lookback_days`` 24-hour days earlier.

    ``events`` has one row per ``id``, with ``din``, ``primary_ingredient`` and ``start_time``, and
    ``timeline`` comes from ``build_supply_timeline``. The as-of join unions and sorts the two, then
    forward-fills the count, which avoids joining each event to every interval of its ingredient.
    """
    if lookback_days < 0:
        raise ValueError("lookback_days must not be negative")
    start_sql = "unix_micros(start_time)"
    lookup_times = events.selectExpr(
        "primary_ingredient AS ingredient_name",
        f"stack(2, {start_sql}, false, {start_sql} - {lookback_days * _MICROS_PER_DAY}L, true) AS (micros, is_earlier)",
        "id",
        "din",
        "start_time",
    )
    intervals = timeline.selectExpr(
        "ingredient_name",
        f"coalesce(unix_micros(valid_from), {_MIN_LONG_SQL}) AS micros",
        "manufacturer_count AS makers",
    )
    combined = materialize(
        lookup_times.unionByName(intervals, allowMissingColumns=True)
    )
    # Interval rows have a null id, so they sort before events with the same timestamp.
    return (
        OrderedGroups.of(combined, ["ingredient_name"], ["micros", "id", "is_earlier"])
        .preceding(max={"stretch": "if(id IS NULL, struct(micros, makers), NULL)"})
        .rows()
        .where("id IS NOT NULL")
        .groupBy(
            "id",
            "din",
            col("ingredient_name").alias("primary_ingredient"),
            "start_time",
        )
        .agg(
            expr("min_by(stretch.makers, is_earlier) AS makers_at_start"),
            expr("max_by(stretch.makers, is_earlier) AS makers_before"),
        )
    )


def compute_market_concentration(
    products: DataFrame, ingredients: DataFrame, periods: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute manufacturer concentration for each ingredient on the market at ``as_of``.

    ``concentration`` is the Herfindahl index, the sum of the manufacturers' squared product shares: 1 for
    a sole supplier, and 1/n for n equal ones. Products without a company are excluded.
    ``leading_company`` is the manufacturer with the most products, with ties going to the first by name.
    """
    marketed = with_market_status(products, periods, as_of).where(
        "on_market AND company_name IS NOT NULL"
    )
    product_ingredients = named_ingredients(ingredients).distinct()
    return (
        lookup(
            product_ingredients,
            marketed.select("drug_code", "company_name"),
            ["drug_code"],
            "inner",
        )
        .groupBy("ingredient_name", "company_name")
        .agg(expr("count(*) AS offers"))
        .groupBy("ingredient_name")
        .agg(
            expr("sum(offers) AS product_count"),
            expr("count(*) AS manufacturer_count"),
            expr("min(struct(-offers, company_name)).company_name AS leading_company"),
            expr("max(offers) / sum(offers) AS leading_share"),
            expr("sum(pow(offers, 2)) / pow(sum(offers), 2) AS concentration"),
        )
    )


def _compute_market_deltas(products: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute the net change in active periods at each timestamp, for each product with a manufacturer."""
    # Empty periods yield a delta of 0, which distinguishes their products from those with no periods.
    deltas = (
        periods.selectExpr("*", f"int({_IS_NONEMPTY_PERIOD}) AS weight")
        .selectExpr(
            "drug_code",
            f"""stack(2, coalesce(unix_micros(entered_at), {_MIN_LONG_SQL}), weight, unix_micros(left_at), -weight)
                AS (micros, step)""",
        )
        .where("micros IS NOT NULL")
        .groupBy("drug_code", "micros")
        .agg(expr("sum(step) AS step"))
    )
    manufacturers = products.where("company_name IS NOT NULL").select(
        "drug_code", "company_name"
    )
    without_periods = manufacturers.join(
        periods.select("drug_code").distinct(), "drug_code", "left_anti"
    )
    always_on_market = without_periods.selectExpr(
        "*", f"{_MIN_LONG_SQL} AS micros", "1L AS step"
    )
    return lookup(deltas, manufacturers, ["drug_code"], "inner").unionByName(
        always_on_market
    )
