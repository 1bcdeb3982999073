"""Every version of the monthly KPI tables, as later loads revised them.

A fact row counts from the report of the month it was loaded in until a later load restates it. So
the sums of a KPI change from one report to the next by the rows that came and went, and one pass
over the fact gives the KPIs of all reports. Rows without a test time take the mean of all rows that
count in a report; only these few are measured once for each report.

Each report stores what it changed in ``report=<month>`` and nothing else, so earlier reports stay as
they are, and a report that is finished is never made again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oeelens.functions.columns import as_percent, fixed_point, mean_from_exact_sum
from oeelens.operators import metrics, quality
from oeelens.operators.history import FACT_KEY, RESTATEMENT_TIEBREAK
from oeelens.operators.kpis import DEVICE, LEVEL_KEYS, TESTER
from oeelens.plans.outputs import finished_slices, read_finished_slices, write_table
from oeelens.session import materialize

REPORT_KEY = ("month", "level", "key")
FIGURES = ("total_units_tested", "oee_samples", "avg_oee_pct", "avg_yield_pct")


def counting_spans(fact: DataFrame) -> DataFrame:
    """Fact rows with ``since`` and ``until``: the first report that shows them, and the first that no longer does."""
    report = F.trunc(F.col("loaded_at").cast("timestamp_ntz"), "month")
    versions = Window.partitionBy(*FACT_KEY).orderBy("loaded_at", *RESTATEMENT_TIEBREAK)
    spans = fact.withColumn("since", report).withColumn("until", F.lead("since").over(versions))
    return spans.where(F.col("until").isNull() | (F.col("until") > F.col("since")))


def _changes(rows: DataFrame) -> DataFrame:
    """Each row once where it comes (``sign`` 1) and, if it does, once where it goes (-1), by ``report``."""
    comes, goes = (F.struct(F.col(c).alias("report"), F.lit(sign).alias("sign")) for c, sign in (("since", 1), ("until", -1)))
    turns = F.when(F.col("until").isNull(), F.array(comes)).otherwise(F.array(comes, goes))
    return rows.withColumn("_turn", F.explode(turns)).select("*", "_turn.report", "_turn.sign").drop("_turn", "since", "until")


def _total(value: Column) -> Column:
    return F.sum(F.col("sign") * value)


def report_means(spans: DataFrame, measure: str) -> DataFrame:
    """For every month from the first load to the last: the ``mean`` of ``measure`` in its report, and the ``following`` report."""
    changes = _changes(spans.select(measure, "since", "until")).groupBy("report").agg(
        _total(fixed_point(measure)).alias("total"), _total(F.col(measure).isNotNull().cast("int")).alias("count")
    )
    months = spans.agg(F.min("since").alias("first"), F.max("since").alias("last")).where("first is not null")
    months = months.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("report"))
    so_far = Window.orderBy("report")  # one row per calendar month
    mean = mean_from_exact_sum(F.sum("total").over(so_far), F.sum("count").over(so_far))
    return months.join(changes, "report", "left").select("report", F.lead("report").over(so_far).alias("following"), mean.alias("mean"))


def report_changes(fact: DataFrame, devices: DataFrame, measure: str = "avg_test_time_sec") -> tuple[DataFrame, DataFrame]:
    """The figures of each month, level and key in the reports that changed them, and all reports.

    Figures are null where a key has no eligible rows left.
    """
    spans = materialize(counting_spans(metrics.drop_stale_target(fact)))
    means = materialize(report_means(spans, measure))
    one_report = {"since": F.col("report"), "until": F.col("following"), measure: F.col("mean")}
    counts = (F.col("report") >= F.col("since")) & (F.col("until").isNull() | (F.col("report") < F.col("until")))
    filled = spans.where(F.col(measure).isNull()).join(F.broadcast(means), counts)  # one row per calendar month
    rows = spans.where(F.col(measure).isNotNull()).unionByName(filled.withColumns(one_report).select(*spans.columns))
    measured = metrics.with_oee_factors(metrics.device_target_join(quality.trusted_rows(rows), devices))
    keys = [F.struct(F.lit(level).alias("level"), F.col(LEVEL_KEYS[level]).alias("key")) for level in (TESTER, DEVICE)]
    eligible = metrics.kpi_eligible_rows(measured).withColumn("month", F.trunc("date", "month")).withColumn("_key", F.explode(F.array(*keys)))
    sums = _changes(eligible.select("month", "_key.*", "oee", "yield", "units_tested", "since", "until")).groupBy(*REPORT_KEY, "report").agg(
        _total(fixed_point("oee")).alias("oee"),
        _total(fixed_point("yield")).alias("yield"),
        _total(F.col("units_tested")).alias("units"),
        _total(F.lit(1)).alias("samples"),
    )
    in_order = Window.partitionBy(*REPORT_KEY).orderBy("report")
    so_far = {c: F.sum(c).over(in_order) for c in ("oee", "yield", "units", "samples")}
    known = sums.select(*REPORT_KEY, "report", *(total.alias(c) for c, total in so_far.items()))
    shown = F.struct(
        F.col("units").cast("long").alias(FIGURES[0]),
        F.col("samples").cast("long").alias(FIGURES[1]),
        as_percent(mean_from_exact_sum("oee", "samples")).alias(FIGURES[2]),
        as_percent(mean_from_exact_sum("yield", "samples")).alias(FIGURES[3]),
    )
    states = known.withColumn("shown", F.when(F.col("samples") > 0, shown))
    changed = states.withColumn("before", F.lag("shown").over(in_order)).where(~F.col("shown").eqNullSafe(F.col("before")))
    return changed.select(*REPORT_KEY, "report", "shown.*"), means.select("report")


def write_report_versions(fact: DataFrame, devices: DataFrame, path: str) -> DataFrame:
    """Make the reports that ``path`` lacks, up to the last load; returns all versions.

    A version is a run of successive reports with the same figures for one ``month``, ``level`` and
    ``key``, bounded by ``first_report`` and ``last_report``. Those in which a report R falls are
    exactly what R showed.
    """
    spark = fact.sparkSession
    changes, reports = report_changes(fact, devices)
    changes = materialize(changes)
    finished = {slice_path.rpartition("=")[2] for slice_path in finished_slices(spark, path)}
    for month in sorted(str(row["report"]) for row in reports.collect()):  # calendar months
        if month not in finished:
            write_table(changes.where(F.col("report") == month).drop("report"), f"{path}/report={month}")
            finished.add(month)
    stored = read_finished_slices(spark, path)
    if stored is None:
        stored = changes
    newest = F.lit(max(finished, default=None)).cast("date")
    following = F.lead("report").over(Window.partitionBy(*REPORT_KEY).orderBy("report"))
    versions = stored.withColumn("report", F.col("report").cast("date")).withColumn("last_report", F.coalesce(F.add_months(following, -1), newest))
    return versions.where(F.col("oee_samples").isNotNull()).select(
        *REPORT_KEY, F.col("report").alias("first_report"), "last_report", *FIGURES, (F.col("last_report") == newest).alias("current")
    )
