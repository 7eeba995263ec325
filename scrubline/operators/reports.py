"""Reports and audits over the loaded clean staff table.

Each report is one aggregation: Spark runs a partial (map-side) aggregate per
task and merges the partials after the shuffle, so a large department or band
costs no more than a small one.  Windows only ever run over already aggregated
rows (a handful of bands or months), never over raw rows.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; tests compare the two.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.config import RUN_DATE, stored
from scrubline.functions.aggregates import int_mean_half_up, mean_half_up, rows
from scrubline.sources.tables import reject_log, staff_table


def _sql_mean(col: str, factor: int, out_type: str) -> str:
    """DuckDB: half-up mean of a decimal column from its exact sum in units of 1/factor."""
    s = f"sum(CAST({col} * {factor} AS HUGEINT))"
    n = f"count({col})"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DOUBLE)"
        f" / {factor} AS {out_type}) END"
    )


# --- counts --------------------------------------------------------------------

def clean_count(table: DataFrame) -> DataFrame:
    """``total_clean``: every row of the clean table, repeats included."""
    return table.agg(rows().alias("total_clean"))


CLEAN_COUNT_SQL = "SELECT count(*) AS total_clean FROM staff_table"


def rejected_count(log: DataFrame) -> DataFrame:
    """``total_rejected``: the rows of the reject log."""
    return log.agg(rows().alias("total_rejected"))


REJECTED_COUNT_SQL = "SELECT count(*) AS total_rejected FROM reject_log"


def reject_breakdown(log: DataFrame) -> DataFrame:
    """Rejects per reason, largest first, then by reason."""
    return (
        log.groupBy("reject_reason")
        .agg(rows().alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc_nulls_last("reject_reason"))
    )


REJECT_BREAKDOWN_SQL = """
SELECT reject_reason, count(*) AS cnt FROM reject_log
GROUP BY reject_reason ORDER BY cnt DESC, reject_reason ASC NULLS LAST
"""


def daily_reject_trend(log: DataFrame) -> DataFrame:
    """Rejects per calendar day of ``rejected_at`` and reason."""
    return (
        log.groupBy(F.to_date("rejected_at").alias("reject_day"), "reject_reason")
        .agg(rows().alias("rejects"))
    )


DAILY_REJECT_TREND_SQL = """
SELECT CAST(rejected_at AS DATE) AS reject_day, reject_reason, count(*) AS rejects
FROM reject_log GROUP BY 1, 2
"""


# --- pay and headcount ---------------------------------------------------------

def dept_salary_summary(table: DataFrame) -> DataFrame:
    """Headcount and pay per department (NULL its own group), largest first."""
    return (
        table.groupBy("department")
        .agg(
            rows().alias("headcount"),
            mean_half_up("salary", 2, "decimal(11,2)").alias("avg_salary"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
            mean_half_up("tenure_years", 1, "decimal(4,1)").alias("avg_tenure_years"),
        )
        .orderBy(F.desc("headcount"), F.asc_nulls_last("department"))
    )


DEPT_SALARY_SUMMARY_SQL = f"""
SELECT department, count(*) AS headcount,
       {_sql_mean('salary', 100, 'DECIMAL(11,2)')} AS avg_salary,
       min(salary) AS min_salary, max(salary) AS max_salary,
       {_sql_mean('tenure_years', 10, 'DECIMAL(4,1)')} AS avg_tenure_years
FROM staff_table GROUP BY department
ORDER BY headcount DESC, department ASC NULLS LAST
"""


def salary_band_distribution(table: DataFrame) -> DataFrame:
    """Rows and exact percentage of all rows per salary band, ordered by band.

    The share is taken after aggregation, so the window sees one row per band.
    """
    counts = table.groupBy("salary_band").agg(rows().alias("employee_count"))
    total = F.sum("employee_count").over(Window.partitionBy())
    pct = F.round(
        F.col("employee_count").cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)"), 2
    ).cast("decimal(27,2)")
    return counts.withColumn("percentage", pct).orderBy(F.asc_nulls_last("salary_band"))


SALARY_BAND_DISTRIBUTION_SQL = """
WITH c AS (SELECT salary_band, count(*) AS employee_count FROM staff_table GROUP BY salary_band),
t AS (SELECT sum(employee_count) AS total FROM c)
SELECT salary_band, employee_count,
       CAST(((2 * employee_count * 10000 + total) // (2 * total)) / 100.0 AS DECIMAL(27,2)) AS percentage
FROM c, t ORDER BY salary_band ASC NULLS LAST
"""


def headcount_by_status_department(table: DataFrame) -> DataFrame:
    """Rows per (department, status) pair, NULL a value of its own."""
    return table.groupBy("department", "status").agg(rows().alias("headcount"))


HEADCOUNT_BY_STATUS_DEPARTMENT_SQL = """
SELECT department, status, count(*) AS headcount FROM staff_table GROUP BY department, status
"""


def department_band_rollup(table: DataFrame) -> DataFrame:
    """Headcount per (department, band), per department, and in total.

    ``rollup`` expands each row to its three grouping levels before the partial
    aggregate; ``grouping_id`` tells a NULL department apart from a subtotal.
    """
    gid = F.grouping_id("department", "salary_band")
    counts = (
        table.rollup("department", "salary_band")
        .agg(rows().alias("headcount"), gid.alias("_gid"))
        .select(
            F.when(F.col("_gid") == 0, "department_band")
            .when(F.col("_gid") == 1, "department")
            .otherwise("total")
            .alias("level"),
            "department",
            "salary_band",
            "headcount",
        )
    )
    # a table without rows still has a total
    none = table.sparkSession.createDataFrame([("total", None, None, 0)], counts.schema)
    return counts.unionByName(none).groupBy("level", "department", "salary_band").agg(F.sum("headcount").alias("headcount"))


DEPARTMENT_BAND_ROLLUP_SQL = """
SELECT 'department_band' AS level, department, salary_band, count(*) AS headcount
FROM staff_table GROUP BY department, salary_band
UNION ALL
SELECT 'department', department, NULL, count(*) FROM staff_table GROUP BY department
UNION ALL
SELECT 'total', NULL, NULL, count(*) FROM staff_table
"""


def state_summary(table: DataFrame) -> DataFrame:
    """Rows and mean pay per state value."""
    return table.groupBy("state").agg(
        rows().alias("headcount"), mean_half_up("salary", 2, "decimal(11,2)").alias("avg_salary")
    )


STATE_SUMMARY_SQL = f"""
SELECT state, count(*) AS headcount, {_sql_mean('salary', 100, 'DECIMAL(11,2)')} AS avg_salary
FROM staff_table GROUP BY state
"""


def tenure_cohorts(table: DataFrame) -> DataFrame:
    """Per hire year: rows, rows with status exactly 'Active', and mean pay."""
    return (
        table.where(F.col("hire_date").isNotNull())
        .groupBy(F.year("hire_date").alias("hire_year"))
        .agg(
            rows().alias("headcount"),
            F.count_if(F.col("status") == "Active").alias("active"),
            mean_half_up("salary", 2, "decimal(11,2)").alias("avg_salary"),
        )
    )


TENURE_COHORTS_SQL = f"""
SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, count(*) AS headcount,
       count(*) FILTER (WHERE status = 'Active') AS active,
       {_sql_mean('salary', 100, 'DECIMAL(11,2)')} AS avg_salary
FROM staff_table WHERE hire_date IS NOT NULL GROUP BY 1
"""


# Age bands: label and lower bound; the first band has no lower bound.
AGE_BANDS = [("under 25", None), ("25-34", 25), ("35-44", 35), ("45-54", 45), ("55 and over", 55)]


def age_band(age) -> F.Column:
    """The age band of an age, 'unknown' for NULL."""
    a = F.col(age) if isinstance(age, str) else age
    out = F.when(a.isNull(), F.lit("unknown"))
    bounds = [lo for _, lo in AGE_BANDS[1:]] + [None]
    for (label, _), hi in zip(AGE_BANDS, bounds):
        out = out.when(a < hi, F.lit(label)) if hi is not None else out.otherwise(F.lit(label))
    return out


def age_band_distribution(table: DataFrame) -> DataFrame:
    """Rows per age band."""
    return table.groupBy(age_band("age").alias("age_band")).agg(rows().alias("headcount"))


AGE_BAND_DISTRIBUTION_SQL = """
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN 'under 25' WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' ELSE '55 and over' END AS age_band,
       count(*) AS headcount
FROM staff_table GROUP BY 1
"""


def hires_by_month(table: DataFrame) -> DataFrame:
    """Hires per month with a running total; the window runs over months only."""
    monthly = (
        table.where(F.col("hire_date").isNotNull())
        .groupBy(F.trunc("hire_date", "month").alias("hire_month"))
        .agg(rows().alias("hires"))
    )
    running = Window.orderBy("hire_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_hires", F.sum("hires").over(running))


HIRES_BY_MONTH_SQL = """
SELECT hire_month, hires, CAST(sum(hires) OVER (ORDER BY hire_month) AS BIGINT) AS cumulative_hires
FROM (SELECT CAST(date_trunc('month', hire_date) AS DATE) AS hire_month, count(*) AS hires
      FROM staff_table WHERE hire_date IS NOT NULL GROUP BY 1)
"""


def email_domain_summary(clean: DataFrame) -> DataFrame:
    """Clean employees and mean pay per email domain."""
    return clean.groupBy("email_domain").agg(
        rows().alias("employees"), mean_half_up("salary", 2, "decimal(11,2)").alias("avg_salary")
    )


# --- distributions -------------------------------------------------------------

def salary_percentiles_by_department(table: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of salary per department (linear interpolation).

    Each different salary of a department is counted once, and the counts are put in
    ranges of (department, salary).  A salary's position follows from the counts in its own
    range and the totals of the earlier ones, so no task ever holds a whole department.
    """
    counts = table.where(F.col("salary").isNotNull()).groupBy("department", "salary").agg(F.count(F.lit(1)).alias("_n"))
    ranged = stored(counts.repartitionByRange("department", "salary").withColumn("_range", F.spark_partition_id()))
    whole = Window.partitionBy("department")
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range", "department").agg(F.sum("_n").alias("_t")).select(
        F.col("_range").alias("_r"), F.col("department").alias("_d"),
        F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_before"), F.sum("_t").over(whole).alias("_all"))
    inside = F.sum("_n").over(Window.partitionBy("_range", "department").orderBy("salary"))
    placed = ranged.withColumn("_inside", inside).join(
        totals, (F.col("_range") == F.col("_r")) & F.col("department").eqNullSafe(F.col("_d"))
    ).withColumn("_end", F.col("_before") + F.col("_inside"))

    def percentile(p: float) -> Column:
        at = (F.col("_all") - 1) * F.lit(p)

        def value(place: Column) -> Column:
            return F.max(F.when((place >= F.col("_end") - F.col("_n")) & (place < F.col("_end")), F.col("salary").cast("double")))

        low, high = value(F.floor(at)), value(F.ceil(at))
        return low + (high - low) * F.max(at - F.floor(at))

    return placed.groupBy("department").agg(percentile(0.5).alias("p50"), percentile(0.9).alias("p90"))


SALARY_PERCENTILES_BY_DEPARTMENT_SQL = """
SELECT department, quantile_cont(CAST(salary AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(salary AS DOUBLE), 0.9) AS p90
FROM staff_table WHERE salary IS NOT NULL GROUP BY department
"""


def approx_salary_quantiles(table: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile of salary per department, estimated.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with
    ``accuracy`` 10,000 the rank error is at most n / 10,000.
    """
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        table.where(F.col("salary").isNotNull())
        .groupBy("department")
        .agg(q.alias("_q"))
        .select(
            "department",
            *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])],
        )
    )


def top_paid_per_department(table: DataFrame, k: int = 3) -> DataFrame:
    """Rows ranked in the top ``k`` salaries of their department, ties kept.

    A ``rank() <= k`` filter lets Spark insert a partial group limit before
    the shuffle, so each task sends only its local top rows per department.
    """
    w = Window.partitionBy("department").orderBy(F.desc("salary"))
    return (
        table.where(F.col("salary").isNotNull())
        .select("department", "employee_id", "full_name", "salary", F.rank().over(w).alias("pay_rank"))
        .where(F.col("pay_rank") <= k)
    )


TOP_PAID_PER_DEPARTMENT_SQL = """
SELECT department, employee_id, full_name, salary, CAST(pay_rank AS INTEGER) AS pay_rank FROM (
  SELECT department, employee_id, full_name, salary,
         rank() OVER (PARTITION BY department ORDER BY salary DESC) AS pay_rank
  FROM staff_table WHERE salary IS NOT NULL) WHERE pay_rank <= 3
"""


def salary_outliers(table: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose salary lies more than ``threshold`` population deviations from
    their department mean.

    The per-department statistics are a small aggregate joined back by
    department; adaptive execution broadcasts it once its real size is known.
    """
    paid = table.where(F.col("salary").isNotNull())
    x = F.col("salary").cast("double")
    stats = paid.groupBy("department").agg(F.avg(x).alias("_m"), F.stddev_pop(x).alias("_s"))
    joined = paid.join(stats, paid["department"].eqNullSafe(stats["department"])).drop(stats["department"])
    z = (F.col("salary").cast("double") - F.col("_m")) / F.col("_s")
    return joined.where(
        (F.col("_s") > 0) & (F.abs(F.col("salary").cast("double") - F.col("_m")) > F.lit(threshold) * F.col("_s"))
    ).select("employee_id", "department", "salary", z.alias("z"))


SALARY_OUTLIERS_SQL = """
WITH s AS (SELECT department, avg(CAST(salary AS DOUBLE)) AS m, stddev_pop(CAST(salary AS DOUBLE)) AS sd
           FROM staff_table WHERE salary IS NOT NULL GROUP BY department)
SELECT t.employee_id, t.department, t.salary, (CAST(t.salary AS DOUBLE) - s.m) / s.sd AS z
FROM staff_table t JOIN s ON t.department IS NOT DISTINCT FROM s.department
WHERE t.salary IS NOT NULL AND s.sd > 0 AND abs(CAST(t.salary AS DOUBLE) - s.m) > 3 * s.sd
"""


# --- audits of the loaded table ------------------------------------------------

def future_hire_audit(table: DataFrame, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Rows hired after the run date; a correct load gives zero."""
    return table.agg(F.count_if(F.col("hire_date") > F.lit(as_of)).alias("future_hires"))


FUTURE_HIRE_AUDIT_SQL = "SELECT count(*) FILTER (WHERE hire_date > DATE '2025-01-01') AS future_hires FROM staff_table"


def duplicate_id_audit(table: DataFrame) -> DataFrame:
    """Employee ids (NULL as one value) held by more than one row."""
    return table.groupBy("employee_id").agg(rows().alias("cnt")).where(F.col("cnt") > 1)


DUPLICATE_ID_AUDIT_SQL = """
SELECT employee_id, count(*) AS cnt FROM staff_table GROUP BY employee_id HAVING count(*) > 1
"""


def age_profile(table: DataFrame) -> DataFrame:
    """Least, greatest and half-up rounded mean of the non-NULL ages."""
    return table.agg(
        F.min("age").alias("min_age"), F.max("age").alias("max_age"), int_mean_half_up("age").alias("avg_age")
    )


AGE_PROFILE_SQL = """
SELECT min(age) AS min_age, max(age) AS max_age,
       CAST(CASE WHEN count(age) > 0 THEN sign(sum(age)) * ((2 * abs(sum(age)) + count(age)) // (2 * count(age))) END AS INTEGER) AS avg_age
FROM staff_table
"""


def tenure_profile(table: DataFrame) -> DataFrame:
    """Least, greatest and half-up mean (one place) of the non-NULL tenures."""
    return table.agg(
        F.min("tenure_years").alias("min_tenure"),
        F.max("tenure_years").alias("max_tenure"),
        mean_half_up("tenure_years", 1, "decimal(3,1)").alias("avg_tenure"),
    )


TENURE_PROFILE_SQL = f"""
SELECT min(tenure_years) AS min_tenure, max(tenure_years) AS max_tenure,
       {_sql_mean('tenure_years', 10, 'DECIMAL(3,1)')} AS avg_tenure
FROM staff_table
"""

SAMPLE_COLUMNS = [
    "employee_id", "full_name", "email", "email_domain", "salary", "salary_band",
    "age", "tenure_years", "department", "status",
]


def sample_clean_rows(table: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows with their key fields; sorted by id for a stable pick.

    Sort plus limit runs as a per-task top-n and one small merge.
    """
    return table.select(*SAMPLE_COLUMNS).orderBy(F.asc_nulls_last("employee_id"), "email").limit(n)


def post_load_verification(table: DataFrame, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Four pass/fail checks: no future hires, unique ids, ages within 18 to 80.

    One partial aggregate per employee id, then one global aggregate, answers
    all four checks in a single pass.
    """
    per_id = table.groupBy("employee_id").agg(
        rows().alias("n"),
        F.count_if(F.col("hire_date") > F.lit(as_of)).alias("future"),
        F.min("age").alias("lo"),
        F.max("age").alias("hi"),
    )
    totals = per_id.agg(
        F.coalesce(F.sum("future"), F.lit(0)).cast("long").alias("future"),
        F.count_if(F.col("n") > 1).cast("long").alias("dup"),
        F.min("lo").cast("long").alias("lo"),
        F.max("hi").cast("long").alias("hi"),
    )
    return totals.select(
        F.expr(
            "stack(4, "
            "'no_future_hires', future, future = 0, "
            "'unique_employee_ids', dup, dup = 0, "
            "'min_age_at_least_18', lo, coalesce(lo >= 18, true), "
            "'max_age_at_most_80', hi, coalesce(hi <= 80, true)"
            ") AS (check, observed, passed)"
        )
    )


POST_LOAD_VERIFICATION_SQL = """
WITH t AS (
  SELECT count(*) FILTER (WHERE hire_date > DATE '2025-01-01') AS future,
         (SELECT count(*) FROM (SELECT employee_id FROM staff_table GROUP BY employee_id HAVING count(*) > 1)) AS dup,
         CAST(min(age) AS BIGINT) AS lo, CAST(max(age) AS BIGINT) AS hi
  FROM staff_table)
SELECT 'no_future_hires' AS "check", future AS observed, future = 0 AS passed FROM t
UNION ALL SELECT 'unique_employee_ids', dup, dup = 0 FROM t
UNION ALL SELECT 'min_age_at_least_18', lo, coalesce(lo >= 18, true) FROM t
UNION ALL SELECT 'max_age_at_most_80', hi, coalesce(hi <= 80, true) FROM t
"""


def span_of_control(table: DataFrame) -> DataFrame:
    """Distinct employee ids citing each manager id (missing managers included)."""
    return (
        table.where(F.col("manager_id").isNotNull())
        .groupBy("manager_id")
        .agg(F.count_distinct("employee_id").alias("direct_reports"))
    )


SPAN_OF_CONTROL_SQL = """
SELECT manager_id, count(DISTINCT employee_id) AS direct_reports FROM staff_table
WHERE manager_id IS NOT NULL GROUP BY manager_id
"""


def manager_reference_audit(table: DataFrame) -> DataFrame:
    """Manager ids that match no employee id, with the rows citing them."""
    cited = table.where(F.col("manager_id").isNotNull()).groupBy("manager_id").agg(rows().alias("reports"))
    ids = table.select(F.col("employee_id").alias("manager_id")).where(F.col("manager_id").isNotNull())
    return cited.join(ids, "manager_id", "left_anti")


MANAGER_REFERENCE_AUDIT_SQL = """
SELECT manager_id, count(*) AS reports FROM staff_table
WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM staff_table WHERE employee_id IS NOT NULL)
GROUP BY manager_id
"""


def same_person_different_ids(table: DataFrame) -> DataFrame:
    """People (lower-cased full name and birth date) stored under several ids."""
    return (
        table.where(F.col("full_name").isNotNull() & F.col("birth_date").isNotNull())
        .groupBy(F.lower("full_name").alias("full_name"), "birth_date")
        .agg(
            F.count_distinct("employee_id").alias("ids"),
            F.min("employee_id").alias("min_id"),
            F.max("employee_id").alias("max_id"),
        )
        .where(F.col("ids") >= 2)
    )


SAME_PERSON_DIFFERENT_IDS_SQL = """
SELECT lower(full_name) AS full_name, birth_date, count(DISTINCT employee_id) AS ids,
       min(employee_id) AS min_id, max(employee_id) AS max_id
FROM staff_table WHERE full_name IS NOT NULL AND birth_date IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT employee_id) >= 2
"""


# --- query entry points: (session, folder of tables) -> DataFrame ------------

def clean_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """Clean count of the staff table in ``folder``."""
    return clean_count(staff_table(spark, folder))

def dept_salary_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Dept salary summary of the staff table in ``folder``."""
    return dept_salary_summary(staff_table(spark, folder))

def salary_band_distribution_query(spark: SparkSession, folder: str) -> DataFrame:
    """Salary band distribution of the staff table in ``folder``."""
    return salary_band_distribution(staff_table(spark, folder))

def headcount_by_status_department_query(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount by status department of the staff table in ``folder``."""
    return headcount_by_status_department(staff_table(spark, folder))

def department_band_rollup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Department band rollup of the staff table in ``folder``."""
    return department_band_rollup(staff_table(spark, folder))

def state_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """State summary of the staff table in ``folder``."""
    return state_summary(staff_table(spark, folder))

def tenure_cohorts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Tenure cohorts of the staff table in ``folder``."""
    return tenure_cohorts(staff_table(spark, folder))

def age_band_distribution_query(spark: SparkSession, folder: str) -> DataFrame:
    """Age band distribution of the staff table in ``folder``."""
    return age_band_distribution(staff_table(spark, folder))

def hires_by_month_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hires by month of the staff table in ``folder``."""
    return hires_by_month(staff_table(spark, folder))

def salary_percentiles_by_department_query(spark: SparkSession, folder: str) -> DataFrame:
    """Salary percentiles by department of the staff table in ``folder``."""
    return salary_percentiles_by_department(staff_table(spark, folder))

def approx_salary_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    """Approx salary quantiles of the staff table in ``folder``."""
    return approx_salary_quantiles(staff_table(spark, folder))

def top_paid_per_department_query(spark: SparkSession, folder: str) -> DataFrame:
    """Top paid per department of the staff table in ``folder``."""
    return top_paid_per_department(staff_table(spark, folder))

def salary_outliers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Salary outliers of the staff table in ``folder``."""
    return salary_outliers(staff_table(spark, folder))

def future_hire_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Future hire audit of the staff table in ``folder``."""
    return future_hire_audit(staff_table(spark, folder))

def duplicate_id_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate id audit of the staff table in ``folder``."""
    return duplicate_id_audit(staff_table(spark, folder))

def age_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """Age profile of the staff table in ``folder``."""
    return age_profile(staff_table(spark, folder))

def tenure_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """Tenure profile of the staff table in ``folder``."""
    return tenure_profile(staff_table(spark, folder))

def sample_clean_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sample clean rows of the staff table in ``folder``."""
    return sample_clean_rows(staff_table(spark, folder))

def post_load_verification_query(spark: SparkSession, folder: str) -> DataFrame:
    """Post load verification of the staff table in ``folder``."""
    return post_load_verification(staff_table(spark, folder))

def span_of_control_query(spark: SparkSession, folder: str) -> DataFrame:
    """Span of control of the staff table in ``folder``."""
    return span_of_control(staff_table(spark, folder))

def manager_reference_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Manager reference audit of the staff table in ``folder``."""
    return manager_reference_audit(staff_table(spark, folder))

def same_person_different_ids_query(spark: SparkSession, folder: str) -> DataFrame:
    """Same person different ids of the staff table in ``folder``."""
    return same_person_different_ids(staff_table(spark, folder))

def rejected_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected count of the reject log in ``folder``."""
    return rejected_count(reject_log(spark, folder))

def reject_breakdown_query(spark: SparkSession, folder: str) -> DataFrame:
    """Reject breakdown of the reject log in ``folder``."""
    return reject_breakdown(reject_log(spark, folder))

def daily_reject_trend_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily reject trend of the reject log in ``folder``."""
    return daily_reject_trend(reject_log(spark, folder))


# --- views and previews ----------------------------------------------------------

REPORT_VIEWS = {
    "dept_salary_summary": dept_salary_summary,
    "salary_band_distribution": salary_band_distribution,
}


def register_report_views(table: DataFrame) -> list[str]:
    """Name the department and band reports as replaceable temp views over ``table``.

    The views are plans, not copies: ``spark.sql("SELECT * FROM dept_salary_summary")``
    re-reads the table each time.
    """
    for name, fn in REPORT_VIEWS.items():
        fn(table).createOrReplaceTempView(name)
    return list(REPORT_VIEWS)


def preview_rows(df: DataFrame, n: int = 5, key: str = "employee_id") -> DataFrame:
    """Any ``n`` rows with all columns, picked by key for a stable preview."""
    return df.orderBy(F.asc_nulls_last(key)).limit(n)
