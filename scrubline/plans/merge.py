"""Merging a run into existing tables: upsert by id, append to the reject log, diff.

Per-id work is done with aggregations (``max`` of an arrival-ordered struct
picks the latest row) and joins on the id, which is spread evenly; nothing is
collected except scalar counts and the greatest existing id.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.config import DEFAULT_LOAD_TIME, RUN_DATE, scratch_path, stored_columns
from scrubline.functions.aggregates import rows
from scrubline.operators.joins import join_many
from scrubline.operators.quarantine import quarantine
from scrubline.operators.standardize import AUDIT_COLUMNS, CLEAN_COLUMNS, standardize
from scrubline.operators.verdicts import STAFF_ARRIVAL, clean_rows, with_verdicts
from scrubline.sources.sinks import read_latest_version, write_new_version
from scrubline.sources.tables import read_existing, reject_log, staff_raw, staff_table
from scrubline.plans.quality_load import STAFF_QUALITY_REJECTS_SQL

STAFF_TABLE_SCHEMA = (
    "employee_id int, first_name string, last_name string, full_name string, email string, "
    "email_domain string, hire_date date, job_title string, department string, salary decimal(10,2), "
    "salary_band string, manager_id int, address string, city string, state string, zip_code string, "
    "birth_date date, age int, tenure_years decimal(3,1), status string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz"
)

log = logging.getLogger(__name__)

# Columns compared by the load diff.
DIFF_COLUMNS = [
    "first_name", "last_name", "email", "hire_date", "job_title", "department", "salary",
    "manager_id", "address", "city", "state", "zip_code", "birth_date", "status",
]


def clean_with_arrival(raw: DataFrame, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Clean standardised rows of a run, keeping their arrival columns."""
    return standardize(clean_rows(raw, STAFF_ARRIVAL, as_of), as_of, keep=STAFF_ARRIVAL)


def latest_per_id(clean: DataFrame) -> DataFrame:
    """The latest-arriving clean row per non-NULL employee id (20 columns)."""
    rec = F.struct(*[F.col(c) for c in STAFF_ARRIVAL], F.struct(*[F.col(c) for c in CLEAN_COLUMNS]).alias("_row"))
    return (
        clean.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.max(rec).alias("_last"))
        .select(*[F.col("_last._row")[c].alias(c) for c in CLEAN_COLUMNS])
    )


def _with_load_times(new: DataFrame, existing: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """``new`` with created_at, the earliest existing one of the row's id (else the load time), and updated_at, the load time."""
    ts = F.lit(loaded_at).cast("timestamp_ntz")
    born = existing.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.min("created_at").alias("created_at")
    )
    return join_many(new, born, "employee_id").select(
        *new.columns, F.coalesce("created_at", ts).alias("created_at"), ts.alias("updated_at")
    )


def upsert_staff(existing: DataFrame, clean: DataFrame, loaded_at: _dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Merge a run's clean rows into the staff table by employee id, newest arrival winning.

    Existing rows whose id is NULL or absent from the run stay unchanged and as
    often as before.  Each id of the run gets its latest row, with created_at
    the earliest existing created_at of that id (else the load time) and
    updated_at the load time.
    """
    new = latest_per_id(clean)
    ids = new.select("employee_id")
    kept = existing.join(ids, existing["employee_id"] == ids["employee_id"], "left_anti")
    return kept.select(*CLEAN_COLUMNS, *AUDIT_COLUMNS).unionByName(_with_load_times(new, existing, loaded_at))


def upsert_staff_in_turn(
    existing: DataFrame, clean: DataFrame, runs: int, loaded_at: _dt.datetime = DEFAULT_LOAD_TIME
) -> tuple[DataFrame, list[str]]:
    """Merge several runs into the staff table one after the other, each as ``upsert_staff`` does, but move the table only once.

    ``clean`` has the number of each row's ``run``, from 0 in order of arrival.  Returned are all rows that the
    table holds after any of the ``runs``, and the scratch folders they are kept in.  A row is there after
    the runs from ``start`` up to, but without, ``end``, so the table after a run is a mere filter.
    """
    # rows that arrived at the same time are told apart by their values
    next_run = F.lead("run").over(Window.partitionBy("employee_id").orderBy(*STAFF_ARRIVAL, *CLEAN_COLUMNS))
    new = clean.where(F.col("employee_id").isNotNull()).select(
        F.col("run").alias("start"), F.coalesce(next_run, F.lit(runs)).alias("end"), *CLEAN_COLUMNS)
    came, came_place = stored_columns(_with_load_times(new.where("start < end"), existing, loaded_at))
    replaced = came.groupBy("employee_id").agg(F.min("start").alias("end"))
    old = join_many(existing, replaced, "employee_id").select(
        F.lit(0).alias("start"), F.coalesce("end", F.lit(runs)).alias("end"), *CLEAN_COLUMNS, *AUDIT_COLUMNS)
    stayed, stayed_place = stored_columns(old.where("start < end"))
    return stayed.unionByName(came), [came_place, stayed_place]


def null_id_rows(clean: DataFrame) -> int:
    """How many clean rows of a run are left out of an upsert for a NULL id."""
    return clean.where(F.col("employee_id").isNull()).count()


def upsert_versioned_table(raw: DataFrame, root: str, loaded_at: _dt.datetime = DEFAULT_LOAD_TIME,
                           as_of: _dt.date = RUN_DATE) -> int:
    """Merge a run into the versioned staff table under ``root``; return the new version.

    The merged rows are written as a new version, so the table is replaced in
    one step.  Clean rows left out for a NULL id are logged.
    """
    spark = raw.sparkSession
    existing = read_latest_version(spark, root)
    if existing is None:
        existing = spark.createDataFrame([], STAFF_TABLE_SCHEMA)
    clean = clean_with_arrival(raw, as_of)
    left_out = null_id_rows(clean)
    if left_out:
        log.info("upsert leaves out %d clean rows with a NULL employee_id", left_out)
    return write_new_version(upsert_staff(existing, clean, loaded_at), root)


def append_to_reject_log(log_path: str, flagged: DataFrame, loaded_at: _dt.datetime = DEFAULT_LOAD_TIME) -> int:
    """Append a run's new rejects to the Parquet reject log at ``log_path`` in one write.

    One Spark write is one job commit, so either every new row lands or none.
    Rows already appended for this load time are skipped, so a rerun adds
    nothing.  Returns the number of rows appended.
    """
    spark = flagged.sparkSession
    current = read_existing(spark, log_path)
    if current is None:
        current = spark.createDataFrame([], "reject_id long, raw_data string, reject_reason string, rejected_at timestamp_ntz")
    top = current.agg(F.max("reject_id")).first()[0] or 0
    ts = F.lit(loaded_at).cast("timestamp_ntz")
    done = current.where(F.col("rejected_at") == ts).select("raw_data", "reject_reason")
    fresh = quarantine(flagged, STAFF_ARRIVAL, loaded_at, first_id=top + 1, exclude=done).persist()
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(log_path)
    fresh.unpersist()
    return n


def append_rejects(
    log_table: DataFrame,
    flagged: DataFrame,
    loaded_at: _dt.datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """The reject log plus a run's rejected rows, ids continuing the greatest one.

    Rows already appended for this load time (same payload and reason) are not
    appended again, so rerunning a load adds nothing.
    """
    top = log_table.agg(F.max("reject_id")).first()[0] or 0
    ts = F.lit(loaded_at).cast("timestamp_ntz")
    done = log_table.where(F.col("rejected_at") == ts).select("raw_data", "reject_reason")
    fresh = quarantine(flagged, STAFF_ARRIVAL, loaded_at, first_id=top + 1, exclude=done)
    return log_table.select("reject_id", "raw_data", "reject_reason", "rejected_at").unionByName(fresh)


def load_diff(existing: DataFrame, clean: DataFrame) -> DataFrame:
    """Per employee id on either side: added, removed, ambiguous, changed or unchanged."""
    def side(df: DataFrame, tag: str) -> DataFrame:
        return (
            df.where(F.col("employee_id").isNotNull())
            .groupBy("employee_id")
            .agg(rows().alias(f"{tag}_n"), F.first(F.struct(*DIFF_COLUMNS)).alias(f"{tag}_row"))
        )

    old, new = side(existing, "old"), side(clean, "new")
    both = old.join(new, "employee_id", "full")
    same = None
    for c in DIFF_COLUMNS:
        eq = F.col(f"old_row.{c}").eqNullSafe(F.col(f"new_row.{c}"))
        same = eq if same is None else same & eq
    change = (
        F.when(F.col("old_n").isNull(), "added")
        .when(F.col("new_n").isNull(), "removed")
        .when((F.col("old_n") > 1) | (F.col("new_n") > 1), "ambiguous")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    return both.select("employee_id", change.alias("change"))


# --- query entry points ----------------------------------------------------------

def upsert_staff_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the run's clean rows into the staff table by employee id, as a new version of it, and read that back."""
    clean = clean_with_arrival(staff_raw(spark, folder))
    left_out = null_id_rows(clean)
    if left_out:
        log.info("upsert leaves out %d clean rows with a NULL employee_id", left_out)
    root = scratch_path(spark, "upsert-staff")
    write_new_version(upsert_staff(staff_table(spark, folder), clean), root)
    return read_latest_version(spark, root)


def append_reject_log_query(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of the reject log, to which the run's rejected rows were appended in one commit."""
    path = scratch_path(spark, "reject-log")
    reject_log(spark, folder).write.parquet(path)
    append_to_reject_log(path, with_verdicts(staff_raw(spark, folder)))
    return spark.read.parquet(path)


def load_diff_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-id comparison of the run's clean rows with the staff table."""
    from scrubline.plans.quality_load import staff_quality_load_query

    return load_diff(staff_table(spark, folder), staff_quality_load_query(spark, folder))


# --- the same results in DuckDB SQL over views named after the tables ------------

def _clean_with_arrival_sql() -> str:
    from scrubline.plans.quality_load import STAFF_VERDICTS_SQL, _sql_standardized

    return f"SELECT received_at, rec_id, {_sql_standardized()} FROM {STAFF_VERDICTS_SQL} WHERE reason IS NULL"


_COLS = ", ".join(CLEAN_COLUMNS)

UPSERT_STAFF_TABLE_SQL = f"""
WITH n AS ({_clean_with_arrival_sql()}),
latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY received_at DESC, rec_id DESC) AS _rn
    FROM n WHERE employee_id IS NOT NULL) WHERE _rn = 1),
born AS (SELECT employee_id, min(created_at) AS created_at FROM staff_table WHERE employee_id IS NOT NULL GROUP BY 1)
SELECT {_COLS}, created_at, updated_at FROM staff_table
WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM latest)
UNION ALL
SELECT {", ".join("l." + c for c in CLEAN_COLUMNS)},
       coalesce(b.created_at, TIMESTAMP '2025-01-01 02:00:00') AS created_at,
       TIMESTAMP '2025-01-01 02:00:00' AS updated_at
FROM latest l LEFT JOIN born b ON l.employee_id = b.employee_id
"""

LOAD_DIFF_SQL = f"""
WITH n AS ({_clean_with_arrival_sql()}),
o AS (SELECT employee_id, count(*) AS c, any_value(({", ".join(DIFF_COLUMNS)})) AS r
      FROM staff_table WHERE employee_id IS NOT NULL GROUP BY 1),
w AS (SELECT employee_id, count(*) AS c, any_value(({", ".join(DIFF_COLUMNS)})) AS r
      FROM n WHERE employee_id IS NOT NULL GROUP BY 1)
SELECT coalesce(o.employee_id, w.employee_id) AS employee_id,
  CASE WHEN o.c IS NULL THEN 'added' WHEN w.c IS NULL THEN 'removed'
       WHEN o.c > 1 OR w.c > 1 THEN 'ambiguous'
       WHEN {" AND ".join(f"o.r[{i + 1}] IS NOT DISTINCT FROM w.r[{i + 1}]" for i in range(len(DIFF_COLUMNS)))} THEN 'unchanged'
       ELSE 'changed' END AS change
FROM o FULL OUTER JOIN w ON o.employee_id = w.employee_id
"""


# --- the same results in DuckDB SQL over views named after the tables ------------


APPEND_REJECT_LOG_SQL = f"""
SELECT reject_id, raw_data, reject_reason, rejected_at FROM reject_log
UNION ALL
SELECT (SELECT coalesce(max(reject_id), 0) FROM reject_log) + reject_id, raw_data, reject_reason, rejected_at
FROM ({STAFF_QUALITY_REJECTS_SQL})
"""
