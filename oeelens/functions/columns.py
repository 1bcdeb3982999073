"""Column expressions shared by every job: ratios, rounding, bands, means and parsers.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so it runs
inside whole-stage code generation on the executors; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five daily measures of a tester, in contract order.
MEASURES = (
    "avg_test_time_sec",
    "units_tested",
    "units_out",
    "planned_prod_min",
    "unplanned_downtime_min",
)

# Columns of the daily fact as stored.
FACT_COLUMNS = ("date", "tester_id", "device", *MEASURES, "loaded_at")

# The eight fields a landed CSV file must carry, in header-contract order.
LANDING_FIELDS = ("date", "tester_id", "device", *MEASURES)

# Measures that hold whole unit counts; the other three are real numbers.
COUNT_MEASURES = ("units_tested", "units_out")

# Text a CSV reader treats as missing by default (the 19 default NA tokens of pandas'
# read_csv): the empty string, NA, N/A, n/a, <NA>, #NA, #N/A, #N/A N/A, NULL, null,
# None, NaN, nan, -NaN, -nan, 1.#IND, -1.#IND, 1.#QNAN, -1.#QNAN.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Row labels.
OK = "OK"
MISSING_DATA = "MISSING_DATA"
BAD_DATA = "BAD_DATA"

# OEE bands, from the rounded percentage.
GREEN, YELLOW, RED, NO_DATA = "GREEN", "YELLOW", "RED", "NO_DATA"
GREEN_FROM_PCT = 85.0
YELLOW_FROM_PCT = 70.0

# Performance is capped: a tester may beat its target time by at most 20 %.
PERFORMANCE_CAP = 1.2

# A plain decimal number: sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number: sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# An ISO calendar date.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Fixed-point scale of the exact mean (see ``exact_mean``): a power of ten, so that short
# decimals such as 0.7 or 0.00125 are whole numbers of steps and ties stay ties.
FIXED_POINT_SCALE = 1e12
# Scaled values up to here fit a bigint.
_BIGINT_STEPS = 9e18


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator where the denominator is strictly positive, else null."""
    num, den = col(numerator), col(denominator)
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def availability(
    planned: str | Column = "planned_prod_min",
    downtime: str | Column = "unplanned_downtime_min",
) -> Column:
    """Share of planned time not lost to unplanned downtime; deliberately unclipped."""
    return safe_divide(col(planned) - col(downtime), planned)


def performance(
    target: str | Column = "test_time_sec_target",
    actual: str | Column = "avg_test_time_sec",
    cap: float = PERFORMANCE_CAP,
) -> Column:
    """Target over actual test time, floored at 0 and capped at ``cap``; null stays null."""
    ratio = safe_divide(target, actual)
    return F.when(ratio < 0, F.lit(0.0)).when(ratio > cap, F.lit(float(cap))).otherwise(ratio)


def unit_yield(
    units_out: str | Column = "units_out", units_tested: str | Column = "units_tested"
) -> Column:
    """Share of tested units that passed."""
    return safe_divide(units_out, units_tested)


def round_half_even_2(x: str | Column) -> Column:
    """Round to two decimals, exact halves to the even digit (0.125 -> 0.12)."""
    return F.rint(col(x) * 100) / 100


def as_percent(mean: str | Column) -> Column:
    """A mean ratio as a percentage rounded half-to-even to two places."""
    return round_half_even_2(col(mean) * 100)


def oee_band(pct: str | Column) -> Column:
    """Traffic-light band of a rounded OEE percentage; null or NaN is NO_DATA."""
    p = col(pct)
    return (
        F.when(p.isNull() | F.isnan(p), F.lit(NO_DATA))
        .when(p >= GREEN_FROM_PCT, F.lit(GREEN))
        .when(p >= YELLOW_FROM_PCT, F.lit(YELLOW))
        .otherwise(F.lit(RED))
    )


def fixed_point(x: str | Column) -> Column:
    """A number as a whole count of 1e-12 steps (DECIMAL, for magnitudes up to 1e25)."""
    steps = col(x) * F.lit(FIXED_POINT_SCALE)
    return F.when(
        F.abs(steps) < F.lit(_BIGINT_STEPS), F.floor(steps + F.lit(0.5)).cast("decimal(38,0)")
    ).otherwise(steps.cast("decimal(38,0)"))


def exact_sum(x: str | Column) -> Column:
    """Sum of ``fixed_point(x)``; integer addition, so any partitioning gives the same bits."""
    return F.sum(fixed_point(x))


def mean_from_exact_sum(total: str | Column, count: str | Column) -> Column:
    """Turn an ``exact_sum`` and a count back into a mean; null when the count is 0."""
    return F.try_divide(col(total).cast("double"), col(count).cast("double")) / F.lit(
        FIXED_POINT_SCALE
    )


def exact_mean(x: str | Column) -> Column:
    """Order-independent mean, exact for decimals of up to twelve places.

    A floating-point ``avg`` depends on the order rows meet in the shuffle, so ranks and
    threshold tests could flip between runs. Summing fixed-point integers is exact; the
    mean differs from the true one by under 1e-12.
    """
    return mean_from_exact_sum(exact_sum(x), F.count(col(x)))


def null_token_to_null(field: str | Column) -> Column:
    """Null when the whole text is one of ``NULL_TOKENS`` (case and spaces matter)."""
    c = col(field)
    return F.when(~c.isin(*NULL_TOKENS), c)


# White space removed from both ends of a landed field: space, tab, line breaks, form feed
# and vertical tab.
OUTER_SPACE = " \t\n\r\f\u000b"


def strip_outer_space(field: str | Column) -> Column:
    """Remove leading and trailing white space (a plain character trim, no regex)."""
    return F.btrim(col(field), F.lit(OUTER_SPACE))


def clean_field(field: str | Column) -> Column:
    """Stripped text, or null for a null token."""
    return null_token_to_null(strip_outer_space(field))


def decimal_text(clean: str | Column) -> Column:
    """Cleaned text as a double when it is a plain decimal number (may be infinite)."""
    c = col(clean)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def finite(number: str | Column) -> Column:
    """The number unless it is infinite or NaN."""
    n = col(number)
    return F.when(F.abs(n) < F.lit(float("inf")), n)


def integer_text(clean: str | Column) -> Column:
    """Cleaned text as a bigint when it is a whole number in range."""
    c = col(clean)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def iso_date_text(clean: str | Column) -> Column:
    """Cleaned text as a date when it is exactly yyyy-mm-dd and a real day."""
    c = col(clean)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_decimal(field: str | Column) -> Column:
    """A raw field as a finite double; text that is not a plain number gives null."""
    return finite(decimal_text(clean_field(field)))


def parse_integer(field: str | Column) -> Column:
    """A raw field as a bigint; anything but a whole number in range gives null."""
    return integer_text(clean_field(field))


def parse_iso_date(field: str | Column) -> Column:
    """A raw field as a date when it is exactly yyyy-mm-dd and a real day, else null."""
    return iso_date_text(clean_field(field))


def week_start(date: str | Column = "date") -> Column:
    """Monday of the date's week."""
    return F.date_trunc("week", col(date)).cast("date")


def day_number(date: str | Column = "date") -> Column:
    """Days since 1970-01-01, for range frames over calendar days."""
    return F.unix_date(col(date).cast("date"))
