"""Comparing the reject log with a rerun of the loads behind it.

The rows that earlier loads read are judged again by today's rules, each load by itself.
Logged and rerun rejects are then matched as bags.  Rejects of the same day, reason and payload are alike, and
each finds one partner at most, so of five logged and three rerun ones three agree.  Only counts
of equal rejects are compared; no reject is ever paired with another.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import RUN_DATE
from scrubline.operators.quarantine import pipe_payload
from scrubline.operators.verdicts import with_verdicts
from scrubline.plans.quality_load import _RECORD, _sql_verdicts
from scrubline.sources.tables import read_table, reject_log, spread


def rerun_rejects(load_rows: DataFrame, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """``(day, reject_reason, raw_data)`` of each row that a rerun of its load rejects.

    ``load_rows`` has a unique ``row_id`` that gives the order of arrival, and a ``load_day``.
    Duplicates are only sought among the rows of one load.
    """
    flagged = with_verdicts(load_rows, ["row_id"], as_of, within=["load_day"])
    return flagged.where(F.col("reason").isNotNull()).select(
        F.col("load_day").alias("day"), F.col("reason").alias("reject_reason"), pipe_payload().alias("raw_data"))


def reconcile_rejects(log: DataFrame, rerun: DataFrame) -> DataFrame:
    """Per reason, how many rejects of ``log`` and ``rerun`` agree and how many stand alone.

    Both have ``day``, ``reject_reason`` and ``raw_data``; repeated rejects need as many partners.
    """
    alike = ["day", "reject_reason", "raw_data"]
    sides = log.select(*alike, F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        rerun.select(*alike, F.lit(0).alias("l"), F.lit(1).alias("r")))
    counts = sides.groupBy(*alike).agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    reasons = counts.groupBy("reject_reason").agg(
        F.sum("l").alias("logged"), F.sum("r").alias("rerun"), F.sum(F.least("l", "r")).alias("agreed"))
    return reasons.withColumns({"only_logged": F.col("logged") - F.col("agreed"), "only_rerun": F.col("rerun") - F.col("agreed")})


def reject_log_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    """How far the reject log can be reproduced from the rows that its loads read, per reason."""
    rows = spread(read_table(spark, folder, "load_rows"), "row_id")
    log = reject_log(spark, folder).withColumn("day", F.to_date("rejected_at"))
    return reconcile_rejects(log, rerun_rejects(rows))


# --- the same result in DuckDB SQL: equal rejects are numbered and matched by number ---

REJECT_LOG_RECONCILIATION_SQL = f"""
WITH rerun AS (
  SELECT load_day AS day, reason AS reject_reason, concat_ws('|', {_RECORD}) AS raw_data
  FROM {_sql_verdicts("load_rows", "row_id", within="load_day, ")} WHERE reason IS NOT NULL),
a AS (SELECT CAST(rejected_at AS DATE) AS day, reject_reason, raw_data,
             row_number() OVER (PARTITION BY CAST(rejected_at AS DATE), reject_reason, raw_data) AS n FROM reject_log),
b AS (SELECT *, row_number() OVER (PARTITION BY day, reject_reason, raw_data) AS n FROM rerun),
m AS (SELECT coalesce(a.reject_reason, b.reject_reason) AS reject_reason, a.n AS l, b.n AS r
      FROM a FULL JOIN b ON a.day = b.day AND a.reject_reason = b.reject_reason AND a.raw_data = b.raw_data AND a.n = b.n)
SELECT reject_reason, count(l) AS logged, count(r) AS rerun, count(l + r) AS agreed,
       count(l) - count(l + r) AS only_logged, count(r) - count(l + r) AS only_rerun
FROM m GROUP BY reject_reason
"""
