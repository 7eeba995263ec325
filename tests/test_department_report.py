"""The maintained department report against the full report after each load."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from scrubline.operators.reports import dept_salary_summary
from scrubline.plans.department_report import maintain_department_report
from scrubline.plans.merge import STAFF_TABLE_SCHEMA, clean_with_arrival, upsert_staff, upsert_staff_in_turn
from scrubline.sources.published import PublishedTables


def test_report_of_every_day_equals_the_full_one(spark, medium, scratch, monkeypatch):
    raw = spark.read.parquet(os.path.join(medium, "staff_raw.parquet"))
    staff = spark.read.parquet(os.path.join(medium, "staff_table.parquet"))
    some = raw.where(F.to_date("received_at") < F.lit(dt.date(2024, 1, 14)))
    tables = PublishedTables(spark, scratch)
    tables.publish({"staff": staff})
    real, calls = tables.publish, []

    def stop_on_second(changed):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")  # made-up failure between two commits
        return real(changed)

    monkeypatch.setattr(tables, "publish", stop_on_second)
    with pytest.raises(RuntimeError):
        maintain_department_report(some, tables, days_per_commit=5)
    monkeypatch.undo()
    done = tables.read("report").select("load_day").distinct().count()
    assert done == 5
    days = maintain_department_report(some, tables, days_per_commit=5)
    report = tables.read("report")
    assert len(days) + done == report.select("load_day").distinct().count() and maintain_department_report(some, tables) == []
    clean = clean_with_arrival(raw).checkpoint()
    for day in (days[0], days[3], days[-1]):
        whole = dept_salary_summary(upsert_staff(staff, clean.where(F.to_date("received_at") <= F.lit(day))))
        assert rows_of(report.where(F.col("load_day") == F.lit(day)).drop("load_day").collect()) == rows_of(whole.collect())
    # the views show the table as it is now
    assert rows_of(spark.table("dept_salary_summary").collect()) == rows_of(dept_salary_summary(tables.read("staff")).collect())


def test_publishing_more_often_does_not_move_the_staff_table_again(spark, small, scratch, monkeypatch):
    raw = spark.read.parquet(os.path.join(small, "staff_raw.parquet")).where(F.to_date("received_at") < F.lit(dt.date(2024, 1, 14)))
    staff = spark.read.parquet(os.path.join(small, "staff_table.parquet"))
    tables = PublishedTables(spark, scratch)
    tables.publish({"staff": staff})
    real, plans = tables.publish, []

    def publish(changed):
        plans.append(changed["staff"]._jdf.queryExecution().executedPlan().toString())
        return real(changed)

    monkeypatch.setattr(tables, "publish", publish)
    maintain_department_report(raw, tables, days_per_commit=5)
    assert len(plans) > 1 and not any("Exchange" in plan for plan in plans)
    whole = upsert_staff(staff, clean_with_arrival(raw))
    assert rows_of(tables.read("staff").collect()) == rows_of(whole.collect())


def test_runs_merged_in_turn_equal_one_upsert_after_the_other(spark):
    def staff(rows, schema):
        given = spark.createDataFrame(rows, schema)
        missing = [f for f in spark.createDataFrame([], STAFF_TABLE_SCHEMA).schema if f.name not in given.columns]
        return given.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing))

    born = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    existing = staff([(1, "a", born[1], born[1]), (1, "b", born[0], born[2]), (2, "c", born[3], born[3]), (None, "d", born[4], born[4]),
                      (None, "d", born[4], born[4])], "employee_id int, department string, created_at timestamp_ntz, updated_at timestamp_ntz")
    # an id in several runs, twice in one run, twice at the same time, without a value, and one in the last run only
    arrived = [(0, 1, "e"), (0, 1, "f"), (2, 1, "g"), (1, 3, "h"), (1, None, "i"), (2, 3, "j"), (3, 2, "k")]
    rows = [(run, dt.datetime(2024, 2, 1 + run), n, i, name) for n, (run, i, name) in enumerate(arrived)]
    rows += [(3, dt.datetime(2024, 2, 4), 9, 4, "l"), (3, dt.datetime(2024, 2, 4), 9, 4, "m")]
    clean = staff(rows, "run int, received_at timestamp_ntz, rec_id long, employee_id int, department string").drop("created_at", "updated_at")
    merged, _ = upsert_staff_in_turn(existing, clean, 5)
    for run in range(5):
        existing = upsert_staff(existing, clean.where(F.col("run") == run))
        there = merged.where((F.col("start") <= run) & (F.col("end") > run)).select(existing.columns)
        assert rows_of(there.collect()) == rows_of(existing.collect())


def test_reports_of_empty_tables_keep_their_rows(spark, small):
    from scrubline.operators.audits import approx_column_profile, column_profile
    from scrubline.operators.reports import department_band_rollup

    raw = spark.read.parquet(os.path.join(small, "staff_raw.parquet")).limit(0)
    for profile in (column_profile(raw), approx_column_profile(raw)):
        assert {tuple(r[1:]) for r in profile.collect()} == {(0, 0, 0, None)} and profile.count() == 15
    staff = spark.read.parquet(os.path.join(small, "staff_table.parquet")).limit(0)
    assert [tuple(r) for r in department_band_rollup(staff).collect()] == [("total", None, None, 0)]
