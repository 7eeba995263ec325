"""What the withdrawal of an export file would do to the verdicts of all other files.

Without a file, a row of another file can only change from a duplicate to something else, and
only if it then is the first with its id or email.  That is the case for one row per key: the
earliest outside the file that holds the first one.  So the two earliest files of each key
tell all changes, and no file is ever judged by a run of its own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.config import RUN_DATE
from scrubline.functions.parse import parse_date
from scrubline.functions.rules import invalid_email, missing_required, reason_column
from scrubline.functions.text import is_blank, normalize_email
from scrubline.operators.verdicts import STAFF_ARRIVAL
from scrubline.plans.quality_load import _sql_verdicts
from scrubline.sources.tables import staff_raw


def _leaders(raw: DataFrame, key: Column, order: list[str], name: str) -> DataFrame:
    """The arrival columns of the first row of each key, and of the first row from any other file.

    The latter has the file of the former in ``_{name}_behind``: it leads once that file is gone.
    """
    firsts = raw.select(key.alias("_key"), "source_file", F.struct(*order).alias("_at")).where(F.col("_key").isNotNull()).groupBy(
        "_key", "source_file").agg(F.min("_at").alias("_at"))
    by_arrival = Window.partitionBy("_key").orderBy("_at")
    # Spark keeps the two earliest of each task before it shuffles, however many files share a key.
    two = firsts.withColumn("_place", F.row_number().over(by_arrival)).where("_place <= 2")
    return two.withColumn(f"_{name}_behind", F.lag("source_file").over(by_arrival)).select(
        *[F.col("_at")[c].alias(c) for c in order], F.col("_place").alias(f"_{name}_place"), f"_{name}_behind")


def file_withdrawal_impact(raw: DataFrame, order: list[str] | None = None, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """``(source_file, rows, changed, released)`` for each file, withdrawn alone.

    ``changed`` counts rows of other files that would get another verdict, and ``released`` those of
    them that would be clean.  ``order`` names columns that are unique together and define arrival.
    """
    order = order or STAFF_ARRIVAL
    email = normalize_email("email")
    by_id = _leaders(raw, F.when(~is_blank("employee_id"), F.col("employee_id")), order, "id")
    by_email = _leaders(raw, F.when(email != "", email), order, "email")
    judged = raw.where(~missing_required()).join(by_id, order, "left").join(by_email, order, "left")

    again = {k: F.coalesce(F.col(f"_{k}_place") > 1, F.lit(True)) for k in ("id", "email")}
    behind_id, behind_email = F.col("_id_behind"), F.col("_email_behind")
    freed_by = (
        F.when(again["id"] & again["email"], F.when(behind_id == behind_email, behind_id))
        .when(again["id"], behind_id)
        .when(again["email"], behind_email)
    )
    no = F.lit(False)
    then = reason_column(no, no, invalid_email("email"), parse_date("hire_date") > F.lit(as_of))
    moved = judged.select(freed_by.alias("source_file"), then.isNull().alias("_clean")).where(F.col("source_file").isNotNull())
    changes = moved.groupBy("source_file").agg(F.count(F.lit(1)).alias("changed"), F.count_if("_clean").alias("released"))
    sizes = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    return sizes.join(changes, "source_file", "left").na.fill(0, ["changed", "released"])


def file_withdrawal_impact_query(spark: SparkSession, folder: str) -> DataFrame:
    """The impact of withdrawing each export file behind staff_raw."""
    return file_withdrawal_impact(staff_raw(spark, folder))


# Judges all rows anew for each file in turn.
FILE_WITHDRAWAL_IMPACT_SQL = f"""
WITH files AS (SELECT source_file AS gone, count(*) AS n FROM staff_raw GROUP BY ALL),
left_over AS (SELECT gone, staff_raw.* FROM files JOIN staff_raw ON gone <> source_file),
now AS (SELECT rec_id, reason FROM {_sql_verdicts("staff_raw", "received_at, rec_id")}),
anew AS (SELECT gone, rec_id, reason FROM {_sql_verdicts("left_over", "received_at, rec_id", within="gone, ")}),
moved AS (SELECT gone, count(*) AS changed, count(*) FILTER (WHERE anew.reason IS NULL) AS released
          FROM anew JOIN now USING (rec_id) WHERE anew.reason IS DISTINCT FROM now.reason GROUP BY gone)
SELECT gone AS source_file, n AS rows, coalesce(changed, 0) AS changed, coalesce(released, 0) AS released
FROM files LEFT JOIN moved USING (gone)
"""
