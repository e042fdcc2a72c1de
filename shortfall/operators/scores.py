"""Risk score ranking, filtering and summaries that match the dashboard's behavior."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, desc_nulls_last, expr, try_sum

from shortfall.functions.numbers import (
    format_mean_percent,
    is_high_risk,
    nan_to_null,
    risk_percent,
    risk_tenths,
)
from shortfall.functions.sql_text import double_sql, text_sql
from shortfall.operators.joins import salted_lookup
from shortfall.operators.ranking import with_global_row_number
from shortfall.operators.reports import label_later_reports, parse_reports

ANY_CLASS = "All"
TOP_COUNT = 15

# Use Unicode-aware case-insensitive matching, so accented letters match in either case.
_SEARCH_FLAGS = "(?iU)"

# Maps result columns to their dashboard headers.
DISPLAY_TITLES = {
    "drug": "Drug",
    "therapeutic_class": "Therapeutic Class",
    "past_shortages": "Past Shortages",
    "manufacturers": "# Manufacturers",
    "days_since_last_shortage": "Days Since Last Shortage",
    "risk_percent": "Risk Score (%)",
}


def risk_sort_order() -> list[Column]:
    """Return the sort order: unrounded score descending, missing scores last, ties broken by DIN."""
    return [desc_nulls_last(nan_to_null("risk_score")), col("din")]


def rank_by_risk(scores: DataFrame, output_col: str) -> DataFrame:
    """Sort drugs by descending risk and add a 1-based rank."""
    return with_global_row_number(scores, risk_sort_order(), output_col)


def with_risk_percent(scores: DataFrame) -> DataFrame:
    """Drop drugs with a null or NaN score and add ``risk_percent``."""
    scored = scores.where("risk_score IS NOT NULL AND NOT isnan(risk_score)")
    return scored.withColumn("risk_percent", risk_percent("risk_score"))


def _filter_predicate_sql(search: str, therapeutic_class: str, min_risk: str) -> str:
    """Build the predicate for the three dashboard filters, each given as SQL. Cheap conditions come first."""
    return f"""risk_percent >= {min_risk}
        AND ({therapeutic_class} = '{ANY_CLASS}' OR atc_description = {therapeutic_class})
        AND ({search} = '' OR brand_name RLIKE '{_SEARCH_FLAGS}' || {search})"""


def _is_valid_regex_sql(search: str) -> str:
    """Whether a search is a valid regular expression. Spark has no ``try_rlike``, so Java is asked directly."""
    return f"try_reflect('java.util.regex.Pattern', 'compile', '{_SEARCH_FLAGS}' || {search}) IS NOT NULL"


def filter_scores(
    scores: DataFrame,
    search: str = "",
    therapeutic_class: str = ANY_CLASS,
    min_risk: float = 0,
) -> DataFrame:
    """Filter drugs by brand name (unanchored Java regex), therapeutic class and minimum risk percentage."""
    if (
        search
        and not scores.sparkSession.sql(
            f"SELECT {_is_valid_regex_sql(text_sql(search))}"
        ).first()[0]
    ):
        raise ValueError(f"The search {search!r} is not a valid regular expression")
    return with_risk_percent(scores).where(
        _filter_predicate_sql(
            text_sql(search), text_sql(therapeutic_class), double_sql(min_risk)
        )
    )


def join_filter_settings(scores: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the drugs matching each row of ``settings``, with its ``filter_id``. Invalid regexes match nothing.

    Each drug joins on both its own class and ``ANY_CLASS``. The latter is a hot key, so the join is salted.
    """
    scored = with_risk_percent(scores)
    valid_settings = settings.selectExpr(
        "filter_id",
        "coalesce(search_text, '') AS search_text",
        f"coalesce(selected_class, '{ANY_CLASS}') AS selected_class",
        "coalesce(min_risk, 0) AS min_risk",
    ).where(_is_valid_regex_sql("search_text"))

    exploded_scores = scored.withColumn(
        "selected_class",
        expr(f"explode(array_distinct(array('{ANY_CLASS}', atc_description)))"),
    )
    candidates = salted_lookup(
        exploded_scores, valid_settings, ["selected_class"], by="din", how="inner"
    )
    return candidates.where(
        _filter_predicate_sql("search_text", "selected_class", "min_risk")
    ).select("filter_id", *scored.columns)


def summarize_filter_settings(scores: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute the drug count, mean risk and high-risk count for every filter, including those with no matches."""
    matches = join_filter_settings(scores, settings).select(
        "filter_id", "risk_score", "risk_percent"
    )
    padded_matches = matches.unionByName(
        settings.select("filter_id"), allowMissingColumns=True
    )
    return compute_summary_metrics(padded_matches, "filter_id")


def compute_summary_metrics(filtered_scores: DataFrame, *keys: str) -> DataFrame:
    """Compute the drug count, mean risk and high-risk count for each group of filtered scores."""
    totals = filtered_scores.groupBy(*keys).agg(
        expr("count(risk_score) AS drugs_shown"),
        expr("avg(risk_percent) AS average_risk"),
        try_sum(risk_tenths("risk_score").try_cast("bigint")).alias("total_tenths"),
        count_if(is_high_risk("risk_score")).alias("high_risk"),
    )
    average_text = format_mean_percent(col("total_tenths"), col("drugs_shown")).alias(
        "average_text"
    )
    return totals.select(
        *keys, "drugs_shown", "average_risk", average_text, "high_risk"
    )


def get_class_options(scores: DataFrame) -> DataFrame:
    """Return the class filter options: ``ANY_CLASS`` at position 0, then every class in sorted order."""
    # Always add a null class, which sorts first and acts as the placeholder for ANY_CLASS.
    null_class = scores.sparkSession.sql("SELECT string(NULL) AS atc_description")
    classes = with_global_row_number(
        scores.select("atc_description").union(null_class).distinct(),
        ["atc_description"],
        "place",
    )
    return classes.selectExpr(
        "int(place - 1) AS position",
        f"coalesce(atc_description, '{ANY_CLASS}') AS class_option",
    )


def with_outcome(scores: DataFrame, reports: DataFrame, cutoff: datetime) -> DataFrame:
    """Return scored drugs with ``label`` set to 1 if any of their reports starts at or after the cutoff, else 0."""
    return label_later_reports(
        with_risk_percent(scores), parse_reports(reports, "din", "start_time"), cutoff
    )


def compare_scores(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return each drug's old and new score, and whether it was added, dropped or crossed the high-risk threshold."""
    joined = old_scores.selectExpr(
        "din", "risk_score AS old_score", "true AS was_listed"
    ).join(
        new_scores.selectExpr("din", "risk_score AS new_score", "true AS is_listed"),
        "din",
        "full",
    )
    flagged = joined.withColumns(
        {"was_high": is_high_risk("old_score"), "is_high": is_high_risk("new_score")}
    )
    return flagged.selectExpr(
        "din",
        "old_score",
        "new_score",
        "new_score - old_score AS score_change",
        """CASE WHEN was_listed IS NULL THEN 'new'
                WHEN is_listed IS NULL THEN 'dropped'
                WHEN is_high AND NOT was_high THEN 'became_high'
                WHEN was_high AND NOT is_high THEN 'left_high'
                ELSE 'steady' END AS movement""",
    )
