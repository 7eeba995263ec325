"""Each employee's history of department, title, salary and status over time.

Rows are partitioned by employee id (one person's re-sends, a small group)
and ordered by arrival; a change row is one whose tracked values differ from
the previous row's, and its validity ends where the next change starts.  Both
windows share one partitioning, so the plan has one shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.config import RUN_DATE
from scrubline.functions.rules import REASON_DUPLICATE
from scrubline.operators.standardize import standardize
from scrubline.operators.verdicts import STAFF_ARRIVAL, with_verdicts
from scrubline.sources.tables import staff_raw


def staff_change_history(raw: DataFrame, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """``employee_id, department, job_title, salary, status, valid_from, valid_to, is_current``.

    Uses rows that are clean or only duplicates (re-sends of a known person),
    standardised, with a non-NULL id.  Job titles compare trimmed and without
    case; NULL equals NULL.
    """
    flagged = with_verdicts(raw, STAFF_ARRIVAL, as_of)
    usable = flagged.where(F.col("reason").isNull() | (F.col("reason") == REASON_DUPLICATE))
    rows = standardize(usable, as_of, keep=STAFF_ARRIVAL).where(F.col("employee_id").isNotNull())
    title_key = F.lower(F.trim("job_title"))
    tracked = F.struct(F.col("department"), F.col("salary"), F.col("status"), title_key.alias("t"))
    w = Window.partitionBy("employee_id").orderBy(*STAFF_ARRIVAL)
    prev = F.lag(tracked).over(w)
    marked = rows.select(
        "employee_id", "department", "job_title", "salary", "status", *STAFF_ARRIVAL,
        (prev.isNull() | ~prev.eqNullSafe(tracked)).alias("_change"),
    )
    kept = marked.where("_change")
    nxt = F.lead("received_at").over(w)
    return kept.select(
        "employee_id", "department", "job_title", "salary", "status",
        F.col("received_at").alias("valid_from"),
        nxt.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def monthly_staff_snapshot(history: DataFrame) -> DataFrame:
    """``month, department, headcount, payroll, joined, departed`` at each month's end.

    ``history`` is the result of ``staff_change_history``.  Everyone counts whose
    status is not 'Inactive'.  A history row only adds to the month where it takes effect
    and subtracts where it ends.  These changes are summed per department and month, and the
    running totals are carried over months without a change.  Employees are never
    repeated for each month.
    """
    state = F.struct("counted", "department")
    person = Window.partitionBy("employee_id").orderBy("start")
    # a row that ends in the month of its start is in force at no month's end
    rows = history.select(
        "employee_id", "department", F.coalesce("salary", F.lit(0)).alias("salary"),
        F.coalesce(F.col("status") != "Inactive", F.lit(True)).alias("counted"),
        F.trunc("valid_from", "month").alias("start"), F.trunc("valid_to", "month").alias("end"),
    ).where("end IS NULL OR start < end").withColumns({
        "joined": ~F.lag(state).over(person).eqNullSafe(state),
        "departed": ~F.lead(state).over(person).eqNullSafe(state),
    })
    sign = F.col("counted").cast("int")

    def change(month: str, by: int, joined: Column, departed: Column) -> Column:
        return F.struct(
            F.col(month).alias("month"), (sign * by).alias("people"), (F.col("salary") * sign * by).alias("pay"),
            (sign * joined.cast("int")).alias("joined"), (sign * departed.cast("int")).alias("departed"))

    no = F.lit(False)
    changes = rows.select("department", F.inline(F.array(
        change("start", 1, F.col("joined"), no), change("end", -1, no, F.col("departed")))))
    summed = changes.where(F.col("month").isNotNull()).groupBy("department", "month").agg(
        *[F.sum(c).alias(c) for c in ("people", "pay", "joined", "departed")])
    # from here on there is one row per department and month
    by_month = Window.partitionBy("department").orderBy("month")
    after_last = F.add_months(F.max("month").over(Window.partitionBy()), 1)
    running = summed.select(
        "department", "joined", "departed", F.col("month").alias("since"),
        F.sum("people").over(by_month).alias("headcount"), F.sum("pay").over(by_month).cast("decimal(20,2)").alias("payroll"),
        F.coalesce(F.lead("month").over(by_month), after_last).alias("until"))
    months = running.withColumn("month", F.explode(F.expr("sequence(since, add_months(until, -1), interval 1 month)")))
    here = F.col("month") == F.col("since")
    return months.select(
        "month", "department", "headcount", "payroll",
        F.when(here, F.col("joined")).otherwise(0).alias("joined"), F.when(here, F.col("departed")).otherwise(0).alias("departed"),
    ).where("headcount > 0 OR departed > 0")


def monthly_staff_snapshot_query(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount, payroll and movement per department and month, from the raw exports in ``folder``."""
    return monthly_staff_snapshot(staff_change_history(staff_raw(spark, folder)))


def staff_change_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """Change history of every employee from the raw exports in ``folder``."""
    return staff_change_history(staff_raw(spark, folder))


def _history_sql() -> str:
    from scrubline.plans.quality_load import STAFF_VERDICTS_SQL, _sql_standardized

    rows = (
        f"SELECT received_at, rec_id, {_sql_standardized()} FROM {STAFF_VERDICTS_SQL} "
        "WHERE reason IS NULL OR reason = 'Duplicate employee_id or email'"
    )
    return f"""
WITH r AS (SELECT * FROM ({rows}) WHERE employee_id IS NOT NULL),
m AS (SELECT *, lag((department, salary, status, lower(trim(job_title, ' '))))
             OVER (PARTITION BY employee_id ORDER BY received_at, rec_id) AS _prev,
             row_number() OVER (PARTITION BY employee_id ORDER BY received_at, rec_id) AS _rn
      FROM r),
k AS (SELECT * FROM m WHERE _rn = 1 OR _prev IS DISTINCT FROM (department, salary, status, lower(trim(job_title, ' '))))
SELECT employee_id, department, job_title, salary, status, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY employee_id ORDER BY received_at, rec_id) AS valid_to,
       lead(received_at) OVER (PARTITION BY employee_id ORDER BY received_at, rec_id) IS NULL AS is_current
FROM k
"""


STAFF_CHANGE_HISTORY_SQL = _history_sql()

# Every employee's state at every month's end, compared with the month before.
MONTHLY_STAFF_SNAPSHOT_SQL = f"""
WITH h AS ({STAFF_CHANGE_HISTORY_SQL}),
m AS (SELECT unnest(generate_series(date_trunc('month', min(valid_from))::TIMESTAMP, date_trunc('month', max(valid_from))::TIMESTAMP,
                                    INTERVAL 1 MONTH)) AS month FROM h),
s AS (SELECT month, employee_id, department, salary
      FROM m JOIN h ON valid_from < month + INTERVAL 1 MONTH AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)
      WHERE status IS DISTINCT FROM 'Inactive'),
x AS (SELECT *, 1 AS now, 0 AS before FROM s
      UNION ALL
      SELECT month + INTERVAL 1 MONTH, employee_id, department, NULL, 0, 1 FROM s WHERE month < (SELECT max(month) FROM m)),
p AS (SELECT month, department, employee_id, sum(now) AS now, sum(before) AS before, sum(salary) AS pay FROM x GROUP BY ALL)
SELECT CAST(month AS DATE) AS month, department, CAST(sum(now) AS BIGINT) AS headcount,
       CAST(coalesce(sum(pay), 0) AS DECIMAL(20,2)) AS payroll,
       count(*) FILTER (WHERE now > before) AS joined, count(*) FILTER (WHERE now < before) AS departed
FROM p GROUP BY month, department
"""
