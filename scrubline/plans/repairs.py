"""Recovering rejected rows whose email or hire date has one obvious repair.

Doubled at-signs and outer spaces are taken out of emails, and dates written as day/month/year are
read as such.  A repaired row is recovered if it then passes the rules and nobody among
the clean rows, or among rows recovered before it, has its email.  The clean table, the rejected table
and the log of repairs change by one commit.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import RUN_DATE, drop_scratch, scratch_path, stored, stored_columns
from scrubline.functions.parse import parse_date
from scrubline.functions.rules import EMAIL_PATTERN, REASON_INVALID_EMAIL, REASON_UNPARSEABLE, RECORD_FIELDS
from scrubline.operators.standardize import CLEAN_COLUMNS, standardize
from scrubline.operators.verdicts import STAFF_ARRIVAL, with_verdicts
from scrubline.plans.quality_load import STAFF_VERDICTS_SQL, _sql_date
from scrubline.sources.published import PublishedTables
from scrubline.sources.tables import staff_raw

REPAIRABLE = [REASON_INVALID_EMAIL, REASON_UNPARSEABLE]
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def repaired_email(email: Column) -> Column:
    """``email`` without outer spaces, and with one @ for each run of them."""
    return F.regexp_replace(F.trim(email), "@+", "@")


def repaired_date(text: Column) -> Column:
    """``text`` as yyyy-mm-dd if it is a real date written day/month/year; else unchanged."""
    iso = F.regexp_replace(F.trim(text), DAY_FIRST, "$3-$2-$1")
    return F.when(F.trim(text).rlike(DAY_FIRST) & parse_date(iso).isNotNull(), parse_date(iso).cast("string")).otherwise(text)


def recoverable_rows(rejected: DataFrame, clean: DataFrame, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Rows of ``rejected`` to recover, with their ``email`` and ``hire_date`` repaired and the old texts in ``_old``.

    ``rejected`` has the arrival columns, the record fields and ``reason``; ``clean`` needs only ``email``.
    """
    old = F.struct("email", "hire_date").alias("_old")
    tried = rejected.where(F.col("reason").isin(REPAIRABLE)).select("*", old).withColumns(
        {"email": repaired_email(F.col("email")), "hire_date": repaired_date(F.col("hire_date"))})
    passing = tried.where(F.col("email").rlike(EMAIL_PATTERN) & (parse_date("hire_date") <= F.lit(as_of))).withColumn("email", F.lower("email"))
    # One small entry per email is combined within each task, so a shared address stays cheap.
    first = passing.groupBy("email").agg(F.min(F.struct(*STAFF_ARRIVAL)).alias("_first"))
    free = first.join(clean.select(F.lower("email").alias("email")), "email", "left_anti")
    return passing.join(free.select("_first.*"), STAFF_ARRIVAL, "left_semi")


def publish_run(raw: DataFrame, tables: PublishedTables, as_of: _dt.date = RUN_DATE) -> None:
    """Judge ``raw`` and publish its standardised ``clean`` rows, and its ``rejected`` rows as they came."""
    judged, place = stored_columns(with_verdicts(raw, STAFF_ARRIVAL, as_of).select(*STAFF_ARRIVAL, *RECORD_FIELDS, "reason"))
    tables.publish({
        "clean": standardize(judged.where("reason IS NULL"), as_of, keep=["rec_id"]),
        "rejected": judged.where("reason IS NOT NULL"),
    })
    drop_scratch(raw.sparkSession, place)


def repair_rejected_rows(tables: PublishedTables, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Move the repairable rows of ``rejected`` to ``clean`` and return them: ``(rec_id, reason, email, hire_date)``.

    Every changed value is added to the table ``repairs`` with its old text.  A rerun finds
    no row to recover, and then publishes nothing.
    """
    clean, rejected = tables.read("clean"), tables.read("rejected")
    found = stored(recoverable_rows(rejected, clean, as_of))
    if not found.isEmpty():
        changes = found.select("rec_id", F.inline(F.array(*[
            F.struct(F.lit(c).alias("field"), F.col("_old")[c].alias("old_value"), F.col(c).alias("new_value")) for c in ("email", "hire_date")
        ]))).where("old_value <> new_value")
        tables.publish(
            {"rejected": rejected.join(found.select("rec_id"), "rec_id", "left_anti").select(rejected.columns)},
            added={"clean": standardize(found, as_of, keep=["rec_id"]).select("rec_id", *CLEAN_COLUMNS), "repairs": changes},
        )
    return found.select("rec_id", "reason", "email", parse_date("hire_date").alias("hire_date"))


def repair_rejected_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load staff_raw into new tables, then recover what can be repaired."""
    tables = PublishedTables(spark, scratch_path(spark, "repairs"))
    publish_run(staff_raw(spark, folder), tables)
    return repair_rejected_rows(tables)


_PARTS = "regexp_extract(trim(hire_date, ' '), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$'"
_ISO = f"({_PARTS}, 3) || '-' || {_PARTS}, 2) || '-' || {_PARTS}, 1))"

REPAIR_REJECTED_ROWS_SQL = f"""
WITH v AS {STAFF_VERDICTS_SQL},
tried AS (SELECT rec_id, received_at, reason, regexp_replace(trim(email, ' '), '@+', '@', 'g') AS mail, {_ISO} AS iso, hire_date AS text
          FROM v WHERE reason IN ('Invalid email format', 'Unparseable hire date')),
dated AS (SELECT *, coalesce({_sql_date("iso")}, {_sql_date("text")}) AS hire FROM tried),
passing AS (SELECT *, row_number() OVER (PARTITION BY lower(mail) ORDER BY received_at, rec_id) AS n FROM dated
            WHERE regexp_matches(mail, '{EMAIL_PATTERN}') AND hire <= DATE '2025-01-01')
SELECT rec_id, reason, lower(mail) AS email, hire AS hire_date FROM passing
WHERE n = 1 AND lower(mail) NOT IN (SELECT lower(email) FROM v WHERE reason IS NULL)
"""
