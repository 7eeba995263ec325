"""The department pay report, kept current while loads change the staff table.

The report has the state after every load day.  A staff row counts from the day it came until the day another
row replaced it.  Counting each row once per day would multiply the table by the days, and sums that
are only added to and taken from cannot tell the least salary once it has left.  So the days of a
load form a binary tree of periods: each row is counted in the few periods that make up its
stay, and a day's figures come from the periods around it, one per level.

The staff table and the report are published together, some days at a time.  After a stop the next
run goes on with the first day that is not in the report.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import DEFAULT_LOAD_TIME, drop_scratch, scratch_path
from scrubline.operators.reports import register_report_views
from scrubline.plans.merge import clean_with_arrival, upsert_staff_in_turn
from scrubline.sources.published import PublishedTables
from scrubline.sources.tables import staff_raw, staff_table

# Days of a backlog that are published together.
DAYS_PER_COMMIT = 128
FIGURES = ["department", "salary", "tenure_years"]


def _stays(rows: DataFrame, first: int, after: int) -> DataFrame:
    """FIGURES of the ``rows`` that are there on days from ``first`` up to ``after``, with their stay in days from ``first``."""
    there = rows.where((F.col("start") < after) & (F.col("end") > first))
    return there.select((F.greatest("start", F.lit(first)) - first).alias("start"), (F.least("end", F.lit(after)) - first).alias("end"), *FIGURES)


def _figures_per_day(stays: DataFrame, days: int) -> DataFrame:
    """The report of each ``day`` number, from the periods that make up the stays."""
    levels = range(days.bit_length())
    periods = []
    for k in levels:
        # the stay in periods of 2^k days, without the parts that shorter periods cover
        first, last = F.expr(f"(start + {2**k - 1}) div {2**k}"), F.expr(f"end div {2**k}")
        for period, odd in ((first, first), (last - 1, last)):
            periods.append(F.when((first < last) & (odd % 2 == 1), F.struct(F.lit(k).alias("level"), period.alias("period"))))
    placed = stays.select(*FIGURES, F.inline(F.array_compact(F.array(*periods))))
    parts = placed.groupBy("level", "period", "department").agg(
        F.count(F.lit(1)).alias("n"), F.min("salary").alias("least"), F.max("salary").alias("most"),
        *(f(c).alias(f"{name}_{c}") for c in FIGURES[1:] for name, f in (("sum", F.sum), ("count", F.count))))
    around = parts.sparkSession.range(days).select(
        F.col("id").cast("int").alias("day"), F.inline(F.array(*(F.struct(F.lit(k).alias("level"), F.expr(f"id div {2**k}").alias("period"))
                                                                   for k in levels))))
    mean = lambda c, scale: F.round(F.sum(f"sum_{c}").cast("decimal(20,2)") / F.nullif(F.sum(f"count_{c}"), F.lit(0)).cast("decimal(20,0)"), scale)
    return around.join(parts, ["level", "period"]).groupBy("day", "department").agg(
        F.sum("n").alias("headcount"), mean("salary", 2).cast("decimal(11,2)").alias("avg_salary"),
        F.min("least").alias("min_salary"), F.max("most").alias("max_salary"),
        mean("tenure_years", 1).cast("decimal(4,1)").alias("avg_tenure_years"))


def maintain_department_report(
    raw: DataFrame, tables: PublishedTables, loaded_at: _dt.datetime = DEFAULT_LOAD_TIME, days_per_commit: int = DAYS_PER_COMMIT
) -> list[_dt.date]:
    """Merge the arrival days that the ``report`` lacks into ``staff``, bring both up to date, and return those days.

    ``tables`` must hold the ``staff`` table.  The views ``dept_salary_summary`` and
    ``salary_band_distribution`` then show it as it is now.
    """
    report = tables.read("report")
    done = report.agg(F.max("load_day")).first()[0] if report is not None else None
    day = F.to_date("received_at")
    arrived = [r[0] for r in raw.select(day.alias("d")).distinct().orderBy("d").collect()]  # one row per day
    days = [d for d in arrived if done is None or d > done]
    if days:
        numbers = raw.sparkSession.createDataFrame(list(enumerate(days)), "run int, load_day date")
        clean = clean_with_arrival(raw).withColumn("load_day", day).join(F.broadcast(numbers), "load_day")
        rows, places = upsert_staff_in_turn(tables.read("staff"), clean, len(days), loaded_at)
        for first in range(0, len(days), days_per_commit):
            after = min(first + days_per_commit, len(days))
            dates = numbers.select((F.col("run") - first).alias("day"), "load_day")
            new = _figures_per_day(_stays(rows, first, after), after - first).join(F.broadcast(dates), "day").drop("day")
            report = tables.read("report")
            both = new.select("load_day", *[c for c in new.columns if c != "load_day"])
            tables.publish({"staff": rows.where((F.col("start") < after) & (F.col("end") >= after)).drop("start", "end"),
                            "report": both if report is None else report.unionByName(both)})
        for place in places:
            drop_scratch(raw.sparkSession, place)
    register_report_views(tables.read("staff"))
    return days


def maintained_department_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """The department report after each arrival day of staff_raw, starting from the staff table in ``folder``."""
    tables = PublishedTables(spark, scratch_path(spark, "department-report"))
    tables.publish({"staff": staff_table(spark, folder)})
    maintain_department_report(staff_raw(spark, folder), tables)
    return tables.read("report")
