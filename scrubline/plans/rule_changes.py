"""What a change of the quality rules would do, before it is made.

Both rule sets judge the same rows side by side, so one pass over the raw table
gives the current and the proposed verdict of every row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import RUN_DATE
from scrubline.functions.parse import parse_date
from scrubline.functions.rules import invalid_email, missing_required, reason_column
from scrubline.operators.verdicts import STAFF_ARRIVAL, first_arrival_flags
from scrubline.plans.quality_load import STAFF_VERDICTS_SQL, _sql_date
from scrubline.sources.tables import staff_raw

# The proposed email shape: underscores in domains, and a lower-case last part.
PROPOSED_EMAIL_PATTERN = r"^[A-Za-z0-9_.%+-]+@[A-Za-z0-9_.-]+[.][a-z]{2,}$"


def rule_change_impact(raw: DataFrame, email_pattern: str = PROPOSED_EMAIL_PATTERN, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """``(current_verdict, proposed_verdict, row_count)`` for each pair of verdicts that occurs.

    Under the proposed rules only a repeated raw employee id makes a duplicate, emails no
    longer do, and emails must match ``email_pattern``.  Clean rows have the verdict 'Clean'.
    """
    flagged = first_arrival_flags(raw, STAFF_ARRIVAL)
    missing, late = missing_required(), parse_date("hire_date") > F.lit(as_of)
    current = reason_column(missing, F.col("_dup_id") | F.col("_dup_email"), invalid_email("email"), late)
    proposed = reason_column(missing, F.col("_dup_id"), invalid_email("email", email_pattern), late)
    clean = F.lit("Clean")
    return flagged.groupBy(
        F.coalesce(current, clean).alias("current_verdict"), F.coalesce(proposed, clean).alias("proposed_verdict")
    ).agg(F.count(F.lit(1)).alias("row_count"))


def rule_change_impact_query(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between verdicts that the proposed rules would cause in staff_raw."""
    return rule_change_impact(staff_raw(spark, folder))


RULE_CHANGE_IMPACT_SQL = f"""
WITH v AS (
  SELECT reason, email, {_sql_date('hire_date')} AS hire,
         row_number() OVER (PARTITION BY employee_id ORDER BY received_at, rec_id) > 1 AS again
  FROM {STAFF_VERDICTS_SQL}),
p AS (
  SELECT coalesce(reason, 'Clean') AS current_verdict,
         CASE WHEN reason = 'Missing critical field' THEN reason
              WHEN again THEN 'Duplicate employee_id or email'
              WHEN NOT regexp_matches(email, '{PROPOSED_EMAIL_PATTERN}') THEN 'Invalid email format'
              WHEN hire > DATE '2025-01-01' THEN 'Future hire date'
              WHEN hire IS NULL THEN 'Unparseable hire date' ELSE 'Clean' END AS proposed_verdict
  FROM v)
SELECT current_verdict, proposed_verdict, count(*) AS row_count FROM p GROUP BY ALL
"""
