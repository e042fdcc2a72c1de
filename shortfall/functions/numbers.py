"""Expressions for numeric parsing, drug identification numbers and risk percentages."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, format_string, lit, pmod, when

from shortfall.functions.sql_text import matches_sql, text_sql

HIGH_RISK_PERCENT = 70
MISSING_VALUE_TEXT = "—"

_INTEGER_PATTERN = r"^ *[+-]?\d+(?:\.0*)? *\z"
_DECIMAL_PATTERN = r"^ *([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d{1,4}))? *\z"


def parse_integer(column: str) -> Column:
    """Parse a numeric string (``0101``, ``101.0``, ``1.01e2``) as an exact 64-bit integer, or return null.

    Values are validated by regex before casting, because Spark throws and catches an
    exception for every row that fails a cast.
    """
    pattern = text_sql(_DECIMAL_PATTERN)
    sign, int_part, fraction, exponent = (
        f"regexp_extract({column}, {pattern}, {group})" for group in range(1, 5)
    )
    # Apply the exponent by shifting digits, since casting to decimal would round away very small fractions.
    digits = f"trim(TRAILING '0' FROM {int_part} || {fraction})"
    n_zeros = f"length({int_part}) + int(coalesce(nullif({exponent}, ''), '0')) - length({digits})"
    return expr(
        f"""CASE WHEN {matches_sql(column, _INTEGER_PATTERN)}
                     THEN try_cast(substring_index({column}, '.', 1) AS bigint)
                 WHEN {matches_sql(column, _DECIMAL_PATTERN)} AND ({digits} = '' OR {n_zeros} >= 0)
                     THEN try_cast({sign} || '0' || {digits} || repeat('0', {n_zeros}) AS bigint) END"""
    )


def normalize_din(column: str) -> Column:
    """Normalize a drug identification number (DIN) to a canonical integer string for use as a join key.

    Invalid values such as ``pending`` or ``12.5`` become null.
    """
    return parse_integer(column).cast("string")


def nan_to_null(column: str) -> Column:
    """Replace NaN with null."""
    return expr(f"nanvl({column}, NULL)")


def risk_tenths(score: str) -> Column:
    """Convert a score to whole tenths of a percent, rounding half to even. NaN becomes null.

    The two multiplications are intentionally separate: due to floating-point error,
    ``score * 1000`` rounds some near-tie scores differently from their percentage.
    """
    return expr(f"rint(nanvl({score}, NULL) * 100D * 10D)")


def risk_percent(score: str) -> Column:
    """Convert a score to its display percentage, rounded to one decimal place."""
    return risk_tenths(score) / 10


def is_high_risk(score: str) -> Column:
    """Return whether the display percentage exceeds the high-risk threshold. False for missing scores."""
    return coalesce(risk_percent(score) > HIGH_RISK_PERCENT, lit(False))


def format_mean_percent(total_tenths: Column, count: Column) -> Column:
    """Format the mean of ``count`` percentages as a string such as ``42.0%``, or a dash if there are none.

    ``total_tenths`` is their exact sum in tenths of a percent. The mean is rounded half to even,
    with ties detected from the remainder to avoid floating-point error.
    """
    remainder = pmod(total_tenths, count)
    quotient = (total_tenths - remainder) / count
    should_round_up = (remainder * 2 > count) | (
        (remainder * 2 == count) & (pmod(quotient, 2) == 1)
    )
    percent = (quotient + should_round_up.cast("int")).cast("double") / 10
    return when(count > 0, format_string("%.1f%%", percent)).otherwise(
        MISSING_VALUE_TEXT
    )
