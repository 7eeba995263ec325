"""Profiles of any arrival period from one stored summary per day.

A day's summary holds its number of rows and three sketches: of the employee ids, of the emails and of
the salaries.  Sketches of several days merge into that of the period, so distinct counts and
medians of any range of days come from a few small rows, never from the raw rows.  A new
day adds its summary and changes no other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import scratch_path
from scrubline.functions.parse import parse_money
from scrubline.functions.text import normalize_email
from scrubline.sources.tables import read_existing, staff_raw

# 2^14 registers: distinct counts are within 5% but for a chance of one in a billion.
REGISTERS = 14
# Items per level of the salary sketch: ranks are off by well under 1%.
ITEMS = 1000
DAYS = 30


def daily_summaries(raw: DataFrame) -> DataFrame:
    """One row per arrival day: ``day``, ``rows`` and the sketches of ids, emails and salaries in cents."""
    filled = lambda text: F.when(text != "", text)
    cents = (parse_money("salary") * 100).cast("long")
    rows = raw.select(F.to_date("received_at").alias("day"), filled(F.trim("employee_id")).alias("id"),
                      filled(normalize_email("email")).alias("email"), cents.alias("cents"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("id", REGISTERS).alias("ids"),
        F.hll_sketch_agg("email", REGISTERS).alias("emails"), F.kll_sketch_agg_bigint("cents", ITEMS).alias("salaries"))


def add_days(raw: DataFrame, path: str) -> int:
    """Store the summaries of the days of ``raw`` that ``path`` lacks, and return how many those are.

    Call it with whole days: a day that has a summary is not looked at again.
    """
    stored, new = read_existing(raw.sparkSession, path), raw
    if stored is not None:
        days = stored.select(F.col("day").alias("_day"))
        new = raw.withColumn("_on", F.to_date("received_at")).join(days, F.col("_on") == F.col("_day"), "left_anti")
    before = 0 if stored is None else stored.count()
    daily_summaries(new).write.mode("append").parquet(path)
    return raw.sparkSession.read.parquet(path).count() - before


def profile(summaries: DataFrame, *period: str) -> DataFrame:
    """Rows, distinct ids and emails and the median salary of each group of daily summaries."""
    merged = summaries.groupBy(*period).agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_ids"),
        F.hll_sketch_estimate(F.hll_union_agg("emails")).alias("approx_emails"), F.kll_merge_agg_bigint("salaries").alias("s"))
    median = F.when(F.kll_sketch_get_n_bigint("s") > 0, F.kll_sketch_get_quantile_bigint("s", F.lit(0.5)))
    return merged.select(*period, "rows", "approx_ids", "approx_emails", (median / 100).cast("decimal(10,2)").alias("median_salary"))


def trailing_periods(summaries: DataFrame, days: int = DAYS) -> DataFrame:
    """The profile of each stored day together with the ``days`` - 1 calendar days before it."""
    ends = summaries.select(F.col("day").alias("period_end"))
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    # the end of a period must be a stored day itself
    spread = summaries.withColumn("later", later).withColumn("period_end", F.expr("date_add(day, later)")).join(ends, "period_end")
    return profile(spread, "period_end")


def period_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of the 30 days up to each arrival day of staff_raw, from summaries stored day by day."""
    path = os.path.join(scratch_path(spark, "daily-summaries"), "days")
    add_days(staff_raw(spark, folder), path)
    return trailing_periods(spark.read.parquet(path))
