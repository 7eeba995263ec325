"""Audits of the raw export rows: id forms, dates, emails, formats, deliveries.

All are single aggregations with map-side partial aggregation; the distinct
counts are planned by Spark as a dedup on (group, value) followed by a count,
so a hot group (the shared intake mailbox) is spread over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import RUN_DATE
from scrubline.functions.aggregates import rows
from scrubline.functions.parse import parse_date, parse_id, parse_money, salary_format
from scrubline.functions.rules import REASONS, RECORD_FIELDS
from scrubline.functions.text import is_blank, normalize_email, proper_case
from scrubline.operators.verdicts import STAFF_ARRIVAL, with_verdicts
from scrubline.sources.tables import staff_raw
from scrubline.plans.quality_load import STAFF_VERDICTS_SQL, _sql_blank, _sql_date, _sql_id, _sql_money, _sql_proper


def id_cast_collisions(raw: DataFrame) -> DataFrame:
    """Integers that several distinct raw id texts convert to."""
    return (
        raw.select("employee_id", parse_id("employee_id").alias("_id"))
        .where(F.col("_id").isNotNull())
        .groupBy(F.col("_id").alias("employee_id"))
        .agg(F.count_distinct("employee_id").alias("raw_forms"), rows().alias("rows"))
        .where(F.col("raw_forms") >= 2)
    )


def unparseable_hire_dates(raw: DataFrame) -> DataFrame:
    """Rows whose hire date is present but is not a date."""
    return raw.where(~is_blank("hire_date") & parse_date("hire_date").isNull()).select("rec_id", "hire_date")


def email_collision_report(raw: DataFrame) -> DataFrame:
    """Normalised emails used with two or more distinct trimmed ids."""
    email = normalize_email("email")
    tid = F.when(~is_blank("employee_id"), F.trim("employee_id"))
    return (
        raw.select(email.alias("email"), tid.alias("_id"))
        .where(F.col("email").isNotNull() & (F.col("email") != ""))
        .groupBy("email")
        .agg(F.count_distinct("_id").alias("ids"), rows().alias("rows"))
        .where(F.col("ids") >= 2)
    )


def _stacked(raw: DataFrame, fields: list[str]) -> DataFrame:
    """Unpivot the record fields to ``(column_name, value)`` rows."""
    pairs = ", ".join(f"'{f}', `{f}`" for f in fields)
    return raw.select(F.expr(f"stack({len(fields)}, {pairs}) AS (column_name, value)"))


def _each_field(profile: DataFrame, fields: list[str]) -> DataFrame:
    """``profile`` with a row for each field, also where the table had no rows to count."""
    names = profile.sparkSession.createDataFrame([(f,) for f in fields], "column_name string")
    counts = [c for c in profile.columns if c not in ("column_name", "max_length")]
    return names.join(profile, "column_name", "left").fillna(0, counts)


def column_profile(raw: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Per record field: NULL rows, blank rows, exact distinct values, longest value.

    Values are first counted per (field, value), so repeated values collapse
    map-side; the per-field totals then read the much smaller distinct set.
    """
    fields = fields or RECORD_FIELDS
    per_value = _stacked(raw, fields).groupBy("column_name", "value").agg(rows().alias("n"))
    v = F.col("value")
    profile = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(v.isNotNull() & (F.trim(v) == ""), F.col("n"))), F.lit(0)).cast("long").alias("blank_rows"),
        F.count(v).alias("distinct_values"),
        F.max(F.char_length(v)).cast("int").alias("max_length"),
    )
    return _each_field(profile, fields)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS column_name, count(*) FILTER (WHERE {f} IS NULL) AS null_rows,
        count(*) FILTER (WHERE {f} IS NOT NULL AND trim({f}, ' ') = '') AS blank_rows,
        count(DISTINCT {f}) AS distinct_values, CAST(max(length({f})) AS INTEGER) AS max_length
        FROM staff_raw"""
    for f in RECORD_FIELDS
)


def approx_column_profile(raw: DataFrame, fields: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """As ``column_profile`` with a HyperLogLog++ estimate of distinct values.

    The sketches merge map-side, so only a few kilobytes per field and task
    cross the shuffle whatever the number of rows.
    """
    fields = fields or RECORD_FIELDS
    v = F.col("value")
    profile = _stacked(raw, fields).groupBy("column_name").agg(
        F.count_if(v.isNull()).alias("null_rows"),
        F.count_if(v.isNotNull() & (F.trim(v) == "")).alias("blank_rows"),
        F.approx_count_distinct(v, rsd).alias("approx_distinct"),
        F.max(F.char_length(v)).cast("int").alias("max_length"),
    )
    return _each_field(profile, fields)


def salary_format_audit(raw: DataFrame) -> DataFrame:
    """Rows per money text format, and how many of each parse."""
    return (
        raw.select(salary_format("salary").alias("salary_format"), parse_money("salary").alias("_m"))
        .groupBy("salary_format")
        .agg(rows().alias("rows"), F.count("_m").alias("parsed_rows"))
    )


def redelivered_file_audit(raw: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Export lines received more than once, and whether all copies agree."""
    fields = fields or RECORD_FIELDS
    record = F.struct(*[F.col(f) for f in fields])
    return (
        raw.groupBy("source_file", "line_no")
        .agg(
            rows().alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.count_distinct(record).alias("_versions"),
        )
        .where(F.col("copies") > 1)
        .select(
            "source_file", "line_no", "copies", "first_received_at", "last_received_at",
            (F.col("_versions") == 1).alias("identical"),
        )
    )


def _lag_micros() -> F.Column:
    return F.expr("timestampdiff(MICROSECOND, extracted_at, received_at)")


LATE_AFTER_MICROS = 24 * 3600 * 1_000_000


def late_extract_audit(raw: DataFrame) -> DataFrame:
    """Per arrival day: rows, rows more than 24 hours after export, and the worst lag."""
    lag = _lag_micros()
    return raw.groupBy(F.to_date("received_at").alias("received_day")).agg(
        rows().alias("rows"),
        F.count_if(lag > F.lit(LATE_AFTER_MICROS)).alias("late_rows"),
        (F.max(lag) / F.lit(3600.0 * 1_000_000)).alias("max_lag_hours"),
    )


LATE_EXTRACT_AUDIT_SQL = """
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('microsecond', extracted_at, received_at) > 86400000000) AS late_rows,
       max(date_diff('microsecond', extracted_at, received_at)) / 3600000000.0 AS max_lag_hours
FROM staff_raw GROUP BY 1
"""

_REASON_COLUMNS = ["missing_rows", "duplicate_rows", "invalid_email_rows", "future_rows", "unparseable_rows"]


def _reason_counts():
    r = F.col("reason")
    return [F.count_if(r == F.lit(reason)).alias(n) for reason, n in zip(REASONS, _REASON_COLUMNS)]


def source_file_scorecard(raw: DataFrame, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Per export file: rows, clean rows, rejects per reason, first and last arrival.

    Verdicts are judged over the whole table before grouping by file.
    """
    flagged = with_verdicts(raw, STAFF_ARRIVAL, as_of)
    return flagged.groupBy("source_file").agg(
        rows().alias("rows"),
        F.count_if(F.col("reason").isNull()).alias("clean_rows"),
        *_reason_counts(),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def department_quality_scorecard(raw: DataFrame, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Share of raw rows passing the rules, per standardised department."""
    flagged = with_verdicts(raw, STAFF_ARRIVAL, as_of)
    return (
        flagged.groupBy(proper_case("department").alias("department"))
        .agg(rows().alias("rows"), F.count_if(F.col("reason").isNull()).alias("clean_rows"))
        .withColumn("pass_rate", F.col("clean_rows").cast("double") / F.col("rows").cast("double"))
    )


# --- query entry points: (session, folder of tables) -> DataFrame ------------

def id_cast_collisions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Id cast collisions over the staff_raw table in ``folder``."""
    return id_cast_collisions(staff_raw(spark, folder))

def unparseable_hire_dates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Unparseable hire dates over the staff_raw table in ``folder``."""
    return unparseable_hire_dates(staff_raw(spark, folder))

def email_collision_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Email collision report over the staff_raw table in ``folder``."""
    return email_collision_report(staff_raw(spark, folder))

def column_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile over the staff_raw table in ``folder``."""
    return column_profile(staff_raw(spark, folder))

def approx_column_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """Approx column profile over the staff_raw table in ``folder``."""
    return approx_column_profile(staff_raw(spark, folder))

def salary_format_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Salary format audit over the staff_raw table in ``folder``."""
    return salary_format_audit(staff_raw(spark, folder))

def redelivered_file_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered file audit over the staff_raw table in ``folder``."""
    return redelivered_file_audit(staff_raw(spark, folder))

def late_extract_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Late extract audit over the staff_raw table in ``folder``."""
    return late_extract_audit(staff_raw(spark, folder))

def source_file_scorecard_query(spark: SparkSession, folder: str) -> DataFrame:
    """Source file scorecard over the staff_raw table in ``folder``."""
    return source_file_scorecard(staff_raw(spark, folder))

def department_quality_scorecard_query(spark: SparkSession, folder: str) -> DataFrame:
    """Department quality scorecard over the staff_raw table in ``folder``."""
    return department_quality_scorecard(staff_raw(spark, folder))


REDELIVERED_FILE_AUDIT_SQL = f"""
SELECT source_file, line_no, count(*) AS copies, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at,
       count(DISTINCT ({", ".join(RECORD_FIELDS)})) = 1 AS identical
FROM staff_raw GROUP BY source_file, line_no HAVING count(*) > 1
"""


# --- the same results in DuckDB SQL over views named after the tables ------------


_REASON_COUNTS_SQL = """
       count(*) FILTER (WHERE reason = 'Missing critical field') AS missing_rows,
       count(*) FILTER (WHERE reason = 'Duplicate employee_id or email') AS duplicate_rows,
       count(*) FILTER (WHERE reason = 'Invalid email format') AS invalid_email_rows,
       count(*) FILTER (WHERE reason = 'Future hire date') AS future_rows,
       count(*) FILTER (WHERE reason = 'Unparseable hire date') AS unparseable_rows"""

SOURCE_FILE_SCORECARD_SQL = f"""
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE reason IS NULL) AS clean_rows, {_REASON_COUNTS_SQL},
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM {STAFF_VERDICTS_SQL} GROUP BY source_file
"""

DEPARTMENT_QUALITY_SCORECARD_SQL = f"""
SELECT {_sql_proper('department')} AS department, count(*) AS rows,
       count(*) FILTER (WHERE reason IS NULL) AS clean_rows,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS DOUBLE) / count(*) AS pass_rate
FROM {STAFF_VERDICTS_SQL} GROUP BY 1
"""

ID_CAST_COLLISIONS_SQL = f"""
SELECT {_sql_id('employee_id')} AS employee_id, count(DISTINCT employee_id) AS raw_forms, count(*) AS rows
FROM staff_raw WHERE {_sql_id('employee_id')} IS NOT NULL GROUP BY 1 HAVING count(DISTINCT employee_id) >= 2
"""

UNPARSEABLE_HIRE_DATES_SQL = f"""
SELECT rec_id, hire_date FROM staff_raw
WHERE NOT {_sql_blank('hire_date')} AND {_sql_date('hire_date')} IS NULL
"""

EMAIL_COLLISION_REPORT_SQL = """
SELECT lower(trim(email, ' ')) AS email,
       count(DISTINCT CASE WHEN trim(employee_id, ' ') <> '' THEN trim(employee_id, ' ') END) AS ids,
       count(*) AS rows
FROM staff_raw WHERE lower(trim(email, ' ')) <> '' GROUP BY 1
HAVING count(DISTINCT CASE WHEN trim(employee_id, ' ') <> '' THEN trim(employee_id, ' ') END) >= 2
"""

SALARY_FORMAT_AUDIT_SQL = f"""
SELECT CASE WHEN {_sql_blank('salary')} THEN 'blank'
            WHEN regexp_full_match(salary, '[0-9]+([.][0-9]{{2}})?') THEN 'plain'
            WHEN regexp_full_match(salary, '[$][0-9]+([.][0-9]{{2}})?') THEN 'dollar'
            WHEN regexp_full_match(salary, '[0-9]{{1,3}}(,[0-9]{{3}})+([.][0-9]{{2}})?') THEN 'grouped'
            WHEN regexp_full_match(salary, '[$][0-9]{{1,3}}(,[0-9]{{3}})+([.][0-9]{{2}})?') THEN 'dollar_grouped'
            ELSE 'other' END AS salary_format,
       count(*) AS rows, count({_sql_money('salary')}) AS parsed_rows
FROM staff_raw GROUP BY 1
"""
