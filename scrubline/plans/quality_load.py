"""The batch quality job: verdicts, clean rows, quarantine, contract check, load.

``staff_raw`` is read once per branch with only the columns each branch needs;
the verdict table is built from two narrow partial aggregations and joined back
on the unique arrival columns, so the wide raw rows are shuffled once.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import DEFAULT_LOAD_TIME, RUN_DATE
from scrubline.functions.rules import REASONS
from scrubline.operators.quarantine import json_payload, quarantine
from scrubline.operators.standardize import CLEAN_COLUMNS, standardize
from scrubline.operators.verdicts import STAFF_ARRIVAL, clean_rows, record_verdicts, verdict_counts, with_verdicts
from scrubline.sources.tables import staff_raw

log = logging.getLogger(__name__)


def clean_records(flagged: DataFrame, as_of: _dt.date = RUN_DATE, keep: list[str] | None = None) -> DataFrame:
    """Standardised clean rows of a verdict table (reason NULL)."""
    return standardize(flagged.where(F.col("reason").isNull()), as_of, keep=keep)


def quality_split(raw: DataFrame, as_of: _dt.date = RUN_DATE, order: list[str] | None = None):
    """``(flagged, clean)``: the raw rows with a ``reason`` and the standardised clean rows."""
    flagged = with_verdicts(raw, order or STAFF_ARRIVAL, as_of)
    return flagged, clean_records(flagged, as_of)


# ---------------------------------------------------------------------------
# Query entry points: each takes a session and the folder holding the tables.
# ---------------------------------------------------------------------------


def record_verdicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every staff_raw row with its reject reason, NULL when clean; writes nothing."""
    return record_verdicts(staff_raw(spark, folder))


def staff_quality_load_query(spark: SparkSession, folder: str) -> DataFrame:
    """The clean, standardised staff rows of one quality run over staff_raw."""
    _, clean = quality_split(staff_raw(spark, folder))
    return clean


def staff_quality_rejects_query(spark: SparkSession, folder: str, loaded_at: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Every rejected staff_raw row with its reason, pipe payload and arrival-ordered id."""
    flagged = with_verdicts(staff_raw(spark, folder))
    return quarantine(flagged, STAFF_ARRIVAL, loaded_at)


def rejects_with_json_payload_query(spark: SparkSession, folder: str, loaded_at: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Rejected rows as in the quarantine, with a lossless JSON payload."""
    flagged = with_verdicts(staff_raw(spark, folder))
    out = quarantine(flagged, STAFF_ARRIVAL, loaded_at, payload=json_payload(), payload_name="raw_json")
    return out.select("reject_id", "raw_json", "reject_reason", "rejected_at")


def run_metrics(verdicts: DataFrame) -> DataFrame:
    """One row of run counts: raw, clean, rejected and rejects per reason."""
    r = F.col("reason")
    names = ["missing_rows", "duplicate_rows", "invalid_email_rows", "future_rows", "unparseable_rows"]
    return verdicts.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(r.isNull()).alias("clean_rows"),
        F.count_if(r.isNotNull()).alias("rejected_rows"),
        *[F.count_if(r == F.lit(reason)).alias(n) for reason, n in zip(REASONS, names)],
    )


def run_metrics_query(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of one quality run over staff_raw."""
    return run_metrics(record_verdicts(staff_raw(spark, folder)))


def verdict_counts_of(raw: DataFrame, order: list[str], as_of: _dt.date = RUN_DATE) -> DataFrame:
    """``(verdict, rows)`` for any raw record table with the given arrival order."""
    return verdict_counts(with_verdicts(raw, order, as_of).select("reason"))


def band_counts_of(raw: DataFrame, order: list[str], as_of: _dt.date = RUN_DATE) -> DataFrame:
    """``(salary_band, employees)`` of the clean rows of any raw record table."""
    return (
        standardize(clean_rows(raw, order, as_of), as_of)
        .groupBy("salary_band")
        .agg(F.count(F.lit(1)).alias("employees"))
    )


__all__ = [
    "CLEAN_COLUMNS",
    "band_counts_of",
    "clean_records",
    "quality_split",
    "record_verdicts_query",
    "rejects_with_json_payload_query",
    "run_metrics",
    "run_metrics_query",
    "staff_quality_load_query",
    "staff_quality_rejects_query",
    "verdict_counts_of",
]


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over a view named ``staff_raw``.
# ---------------------------------------------------------------------------

def _sql_blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


def _sql_date(c: str) -> str:
    pat = "'^ *([0-9]{4})-([0-9]{1,2})-([0-9]+)'"
    y = f"TRY_CAST(nullif(regexp_extract({c}, {pat}, 1), '') AS INTEGER)"
    m = f"TRY_CAST(nullif(regexp_extract({c}, {pat}, 2), '') AS INTEGER)"
    d_txt = f"regexp_extract({c}, {pat}, 3)"
    d = f"(CASE WHEN length({d_txt}) BETWEEN 1 AND 9 THEN CAST({d_txt} AS INTEGER) END)"
    first = f"(CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 THEN make_date({y}, {m}, 1) END)"
    return (
        f"(CASE WHEN {d} BETWEEN 1 AND day(last_day({first})) "
        f"THEN CAST({first} + to_days({d} - 1) AS DATE) END)"
    )


def _sql_proper(c: str) -> str:
    return (
        f"array_to_string(list_transform(string_split(trim({c}, ' '), ' '), "
        f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ')"
    )


def _sql_id(c: str) -> str:
    s = f"trim(regexp_replace({c}, '[.][0-9]* *$', ''), ' ')"
    return f"(CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS INTEGER) END)"


def _sql_money(c: str) -> str:
    return f"TRY_CAST(regexp_replace({c}, '[$,\\s]', '', 'g') AS DECIMAL(10,2))"


_RECORD = (
    "employee_id, first_name, last_name, email, hire_date, job_title, department, salary, "
    "manager_id, address, city, state, zip_code, birth_date, status"
)


def _sql_verdicts(source: str, order: str, as_of: str = "DATE '2025-01-01'", within: str = "") -> str:
    """Rows of ``source`` plus ``reason``, by the rules, with the given arrival order, duplicates sought ``within`` groups."""
    missing = " OR ".join(_sql_blank(c) for c in ["employee_id", "first_name", "last_name", "email", "hire_date"])
    email_ok = "regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$')"
    return f"""
    (SELECT *, CASE
        WHEN {missing} THEN 'Missing critical field'
        WHEN (_idk IS NOT NULL AND _rn_id > 1) OR (_emk IS NOT NULL AND _rn_em > 1) THEN 'Duplicate employee_id or email'
        WHEN NOT {email_ok} THEN 'Invalid email format'
        WHEN {_sql_date('hire_date')} > {as_of} THEN 'Future hire date'
        WHEN {_sql_date('hire_date')} IS NULL THEN 'Unparseable hire date'
      END AS reason
     FROM (SELECT *,
             row_number() OVER (PARTITION BY {within}_idk ORDER BY {order}) AS _rn_id,
             row_number() OVER (PARTITION BY {within}_emk ORDER BY {order}) AS _rn_em
           FROM (SELECT *,
                   CASE WHEN NOT {_sql_blank('employee_id')} THEN employee_id END AS _idk,
                   CASE WHEN lower(trim(email, ' ')) <> '' THEN lower(trim(email, ' ')) END AS _emk
                 FROM {source})))
    """


def _sql_standardized(as_of: str = "DATE '2025-01-01'") -> str:
    email = "lower(trim(email, ' '))"
    hire = _sql_date("hire_date")
    birth = _sql_date("birth_date")
    salary = _sql_money("salary")
    return f"""
      {_sql_id('employee_id')} AS employee_id,
      {_sql_proper('first_name')} AS first_name,
      {_sql_proper('last_name')} AS last_name,
      concat_ws(' ', {_sql_proper('first_name')}, {_sql_proper('last_name')}) AS full_name,
      {email} AS email,
      CASE WHEN instr({email}, '@') > 0 THEN substr({email}, instr({email}, '@') + 1) ELSE '' END AS email_domain,
      {hire} AS hire_date,
      job_title,
      {_sql_proper('department')} AS department,
      {salary} AS salary,
      CASE WHEN {salary} < 50000 THEN 'Junior' WHEN {salary} <= 80000 THEN 'Mid' ELSE 'Senior' END AS salary_band,
      {_sql_id('manager_id')} AS manager_id,
      address, city, state, zip_code,
      {birth} AS birth_date,
      CAST(floor(date_diff('day', {birth}, {as_of}) / 365.25) AS INTEGER) AS age,
      TRY_CAST(round(date_diff('day', {hire}, {as_of}) / 365.25, 1) AS DECIMAL(3,1)) AS tenure_years,
      {_sql_proper('status')} AS status
    """


STAFF_VERDICTS_SQL = _sql_verdicts("staff_raw", "received_at, rec_id")

RECORD_VERDICTS_SQL = f"SELECT rec_id, reason FROM {STAFF_VERDICTS_SQL}"

STAFF_QUALITY_LOAD_SQL = f"SELECT {_sql_standardized()} FROM {STAFF_VERDICTS_SQL} WHERE reason IS NULL"

STAFF_QUALITY_REJECTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY received_at, rec_id) AS BIGINT) AS reject_id,
       concat_ws('|', {_RECORD}) AS raw_data, reason AS reject_reason,
       TIMESTAMP '2025-01-01 02:00:00' AS rejected_at
FROM {STAFF_VERDICTS_SQL} WHERE reason IS NOT NULL
"""

RUN_METRICS_SQL = f"""
SELECT count(*) AS raw_rows, count(*) FILTER (WHERE reason IS NULL) AS clean_rows,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows,
       count(*) FILTER (WHERE reason = 'Missing critical field') AS missing_rows,
       count(*) FILTER (WHERE reason = 'Duplicate employee_id or email') AS duplicate_rows,
       count(*) FILTER (WHERE reason = 'Invalid email format') AS invalid_email_rows,
       count(*) FILTER (WHERE reason = 'Future hire date') AS future_rows,
       count(*) FILTER (WHERE reason = 'Unparseable hire date') AS unparseable_rows
FROM {STAFF_VERDICTS_SQL}
"""


def email_domain_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Clean employees and mean pay per email domain of one quality run over staff_raw."""
    from scrubline.operators.reports import email_domain_summary

    return email_domain_summary(staff_quality_load_query(spark, folder))

_STANDARDIZED = _sql_standardized()

EMAIL_DOMAIN_SUMMARY_SQL = f"""
WITH staff_table AS ({STAFF_QUALITY_LOAD_SQL})
SELECT email_domain, count(*) AS employees,
       CASE WHEN count(salary) > 0 THEN CAST(CAST(sign(sum(CAST(salary * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(salary * 100 AS HUGEINT))) + count(salary)) // (2 * count(salary))) AS DOUBLE) / 100 AS DECIMAL(11,2)) END AS avg_salary
FROM staff_table GROUP BY email_domain
"""



_JSON_FIELDS = ", ".join(
    f"CASE WHEN {c} IS NOT NULL THEN '\"{c}\":' || to_json({c}) END" for c in _RECORD.split(", ")
)

REJECTS_WITH_JSON_PAYLOAD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY received_at, rec_id) AS BIGINT) AS reject_id,
       '{{' || concat_ws(',', {_JSON_FIELDS}) || '}}' AS raw_json, reason AS reject_reason,
       TIMESTAMP '2025-01-01 02:00:00' AS rejected_at
FROM {STAFF_VERDICTS_SQL} WHERE reason IS NOT NULL
"""
