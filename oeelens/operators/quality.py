"""Row-level data quality: mean fill, missing flag, row labels and quarantine.

The whole-table mean is a one-row aggregate turned into a scalar subquery, so the fill
stays one lazy plan: Spark computes the mean once and substitutes it into the projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oeelens.functions.columns import BAD_DATA, MEASURES, MISSING_DATA, OK

MISSING_RULE = "missing_measure"


def row_rules() -> tuple[tuple[str, Column], ...]:
    """Range rules in the order they are tested: (rule name, condition that breaks it)."""
    return (
        ("units_tested_not_positive", F.col("units_tested") <= 0),
        ("units_out_negative", F.col("units_out") < 0),
        ("units_out_above_tested", F.col("units_out") > F.col("units_tested")),
        ("test_time_not_positive", F.col("avg_test_time_sec") <= 0),
        ("planned_not_positive", F.col("planned_prod_min") <= 0),
        ("downtime_negative", F.col("unplanned_downtime_min") < 0),
        ("downtime_above_planned", F.col("unplanned_downtime_min") > F.col("planned_prod_min")),
    )


def mean_impute(
    df: DataFrame,
    columns: Sequence[str] = ("avg_test_time_sec",),
    flag: str | None = None,
) -> DataFrame:
    """Fill nulls of each listed, present column with that column's whole-table mean.

    The mean counts every non-null value, bad and repeated rows included. A column with
    no values stays null. With ``flag``, a boolean column marks rows where any listed
    column was filled.

    The means are one global aggregate (partial per task, one row per task to the final
    step), broadcast back as a single row: the broadcast holds exactly one row whatever
    the data size, and the fact itself is never shuffled.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df.withColumn(flag, F.lit(False)) if flag else df
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_mean_{c}") for c in present])
    joined = df.crossJoin(F.broadcast(means))
    filled = {c: F.coalesce(F.col(c), F.col(f"_mean_{c}")) for c in present}
    out = joined
    if flag:
        was_null = F.lit(False)
        for c in present:
            was_null = was_null | (F.col(c).isNull() & F.col(f"_mean_{c}").isNotNull())
        out = out.withColumn(flag, was_null)
    out = out.withColumns({c: expr.cast(df.schema[c].dataType) for c, expr in filled.items()})
    return out.drop(*[f"_mean_{c}" for c in present])


def any_null(columns: Sequence[str]) -> Column:
    """True when any of the columns is null; never null itself."""
    result = F.lit(False)
    for c in columns:
        result = result | F.col(c).isNull()
    return result


def add_missing_flag(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Add ``missing_flag``: any listed column that exists in ``df`` is null."""
    return df.withColumn("missing_flag", any_null([c for c in columns if c in df.columns]))


UNPARSABLE_RULE = "unparsable_value"


def first_broken_rule(
    measures: Sequence[str] = MEASURES,
    parse_errors: bool = False,
    mean_filled: Sequence[str] = ("avg_test_time_sec",),
) -> Column:
    """Name of the first row rule a row breaks, or null for a clean row.

    With ``parse_errors`` (tables typed from text), a measure that held text but failed
    to parse is not missing: the row breaks ``unparsable_value`` instead, and only that
    row is affected. A mean-filled measure is the exception: unparsable text there is
    filled like a missing value.
    """
    if parse_errors:
        checked = [m for m in measures if m not in mean_filled]
        truly_missing = F.lit(False)
        for m in measures:
            junk = F.array_contains(F.col("parse_errors"), m)
            truly_missing = truly_missing | (F.col(m).isNull() & ~junk)
        unparsable = F.lit(False)
        for m in checked:
            unparsable = unparsable | F.array_contains(F.col("parse_errors"), m)
        expr = F.when(truly_missing, F.lit(MISSING_RULE)).when(unparsable, F.lit(UNPARSABLE_RULE))
    else:
        expr = F.when(any_null(measures), F.lit(MISSING_RULE))
    for name, broken in row_rules():
        expr = expr.when(broken, F.lit(name))
    return expr


def quality_label(
    measures: Sequence[str] = MEASURES,
    parse_errors: bool = False,
    mean_filled: Sequence[str] = ("avg_test_time_sec",),
) -> Column:
    """OK, MISSING_DATA or BAD_DATA; the first matching rule wins."""
    rule = first_broken_rule(measures, parse_errors, mean_filled)
    return (
        F.when(rule.isNull(), F.lit(OK))
        .when(rule == MISSING_RULE, F.lit(MISSING_DATA))
        .otherwise(F.lit(BAD_DATA))
    )


def classify(df: DataFrame, mean_filled: Sequence[str] = ("avg_test_time_sec",)) -> DataFrame:
    """Mean fill, then ``missing_flag`` and ``quality_flag`` for every row."""
    filled = mean_impute(df, mean_filled)
    label = quality_label(parse_errors="parse_errors" in df.columns, mean_filled=mean_filled)
    return add_missing_flag(filled).withColumn("quality_flag", label)


def trusted_condition(measures: Sequence[str] = MEASURES) -> Column:
    """True exactly for rows labelled OK, written as a conjunction of simple comparisons.

    Equal to ``quality_label() == 'OK'`` (Spark orders NaN above every number, so each
    negated rule is the opposite comparison), but unlike the label's CASE chain, the
    null checks and the range tests on stored columns reach the Parquet scan as pushed
    filters, so row groups that hold no trusted row can be skipped.
    """
    cond = F.lit(True)
    for c in measures:
        cond = cond & F.col(c).isNotNull()
    return (
        cond
        & (F.col("units_tested") > 0)
        & (F.col("units_out") >= 0)
        & (F.col("units_out") <= F.col("units_tested"))
        & (F.col("avg_test_time_sec") > 0)
        & (F.col("planned_prod_min") > 0)
        & (F.col("unplanned_downtime_min") >= 0)
        & (F.col("unplanned_downtime_min") <= F.col("planned_prod_min"))
    )


def trusted_rows(classified: DataFrame) -> DataFrame:
    """Rows labelled OK."""
    return classified.where(trusted_condition())


def quarantine_rows(df: DataFrame, mean_filled: Sequence[str] = ("avg_test_time_sec",)) -> DataFrame:
    """Rows that break a rule, with their label and the first rule they break."""
    filled = mean_impute(df, mean_filled)
    rule = first_broken_rule()
    return (
        filled.withColumn("rule", rule)
        .where(F.col("rule").isNotNull())
        .withColumn(
            "quality_flag",
            F.when(F.col("rule") == MISSING_RULE, F.lit(MISSING_DATA)).otherwise(F.lit(BAD_DATA)),
        )
        .select(*df.columns, "quality_flag", "rule")
    )
