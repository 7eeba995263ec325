"""One best record per employee, merged field by field from everything ever received.

Every field is a partial aggregation that keeps the latest usable value, so an
employee with any number of rows costs no more than one entry per task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import RUN_DATE
from scrubline.functions.rules import EMAIL_PATTERN, RECORD_FIELDS
from scrubline.operators.standardize import standardize
from scrubline.operators.verdicts import STAFF_ARRIVAL
from scrubline.plans.quality_load import _sql_standardized
from scrubline.sources.tables import staff_raw

TYPED = ["hire_date", "salary", "manager_id", "birth_date"]


def golden_staff_record(raw: DataFrame, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """One row per employee id: the latest usable value of each field, and ``source_rows``.

    A value is usable if it is neither NULL nor blank.  A hire date must not lie after
    ``as_of``.  An email must be valid and belong to this employee alone, because a
    shared mailbox identifies nobody.  Rows without a readable employee id are left out.
    """
    rows = standardize(raw, as_of, keep=STAFF_ARRIVAL).where(F.col("employee_id").isNotNull())
    arrival = F.struct(*STAFF_ARRIVAL)

    def latest(field: str) -> Column:
        usable = F.col(field).isNotNull() if field in TYPED else F.trim(field) != ""
        if field == "hire_date":
            usable = F.col(field) <= F.lit(as_of)
        return F.max_by(field, F.when(usable, arrival)).alias(field)

    fields = [f for f in RECORD_FIELDS if f not in ("employee_id", "email")]
    merged = rows.groupBy("employee_id").agg(*[latest(f) for f in fields], F.count(F.lit(1)).alias("source_rows"))
    owners = rows.where(F.col("email").rlike(EMAIL_PATTERN)).groupBy("email").agg(
        F.min("employee_id").alias("employee_id"), F.max("employee_id").alias("_other"), F.max(arrival).alias("_at"))
    own = owners.where(F.col("employee_id") == F.col("_other")).groupBy("employee_id").agg(F.max_by("email", "_at").alias("email"))
    return merged.join(own, "employee_id", "left").select(*RECORD_FIELDS, "source_rows")


def golden_staff_record_query(spark: SparkSession, folder: str) -> DataFrame:
    """The best record of every employee in staff_raw."""
    return golden_staff_record(staff_raw(spark, folder))


def _latest_sql(field: str) -> str:
    usable = f"{field} IS NOT NULL" if field in TYPED else f"trim({field}, ' ') <> ''"
    usable = {"hire_date": "hire_date <= DATE '2025-01-01'", "email": "own_email"}.get(field, usable)
    return f"last({field} ORDER BY received_at, rec_id) FILTER (WHERE {usable}) AS {field}"


GOLDEN_STAFF_RECORD_SQL = f"""
WITH s AS (SELECT received_at, rec_id, {_sql_standardized()} FROM staff_raw),
r AS (
  SELECT *, regexp_matches(email, '{EMAIL_PATTERN}')
            AND min(employee_id) OVER (PARTITION BY email) = max(employee_id) OVER (PARTITION BY email) AS own_email
  FROM s WHERE employee_id IS NOT NULL)
SELECT employee_id, {", ".join(_latest_sql(f) for f in RECORD_FIELDS[1:])}, count(*) AS source_rows
FROM r GROUP BY employee_id
"""
