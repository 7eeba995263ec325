"""Reconciliation, samples, misspellings and period profiles against SQL or plain versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import duck, rows_of, same_as_sql
from scrubline.functions.parse import parse_money
from scrubline.operators import sampling, spellings
from scrubline.plans import period_profile, reconcile


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (reconcile.reject_log_reconciliation_query, reconcile.REJECT_LOG_RECONCILIATION_SQL),
    (sampling.stratified_audit_sample_query, sampling.STRATIFIED_AUDIT_SAMPLE_SQL),
    (spellings.fold_misspelt_categories_query, spellings.FOLD_MISSPELT_CATEGORIES_SQL),
], ids=["reconciliation", "sample", "misspellings"])
def test_query_matches_sql(spark, data_root, name, query, sql):
    folder = os.path.join(data_root, name)
    same_as_sql(query(spark, folder), folder, sql)


def test_repeated_rejects_need_as_many_partners(spark):
    # made-up rejects: three logged copies meet two rerun ones
    day, other = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    log = [(day, "a", "x")] * 3 + [(other, "a", "x"), (day, "b", "y")]
    rerun = [(day, "a", "x")] * 2 + [(day, "a", "y"), (day, "c", "z")]
    make = lambda rows: spark.createDataFrame(rows, "day date, reject_reason string, raw_data string")
    got = {r[0]: tuple(r[1:]) for r in reconcile.reconcile_rejects(make(log), make(rerun)).collect()}
    agreed = Counter(log) & Counter(rerun)
    assert sum(agreed.values()) == 2 and got == {"a": (4, 3, 2, 2, 1), "b": (1, 0, 0, 1, 0), "c": (0, 1, 0, 0, 1)}


def test_sample_is_the_same_at_any_partitioning(spark, small):
    raw = spark.read.parquet(os.path.join(small, "staff_raw.parquet"))
    sample = rows_of(sampling.stratified_audit_sample(raw, 3).collect())
    assert sample == rows_of(sampling.stratified_audit_sample(raw.repartition(5, "email"), 3).collect())
    assert round(sum(float(r[-1]) for r in sample), 3) == raw.count()


def test_planted_misspellings_are_folded_and_small_departments_stay(spark):
    # made-up departments: one frequent spelling, four misspellings, a small real department and a rare long one
    names = ["Engineering"] * 60 + ["Engneering ", "enginereing", "Enginneering", "Enginéering", "Legal", None, "", "mngineering"]
    raw = spark.createDataFrame([(n, "x") for n in names], "department string, job_title string")
    got = {r.spelling: r.correct for r in spellings.misspelt_categories(raw, ["department", "job_title"]).collect()}
    assert got == {s: "engineering" for s in ("engneering", "enginereing", "enginneering", "enginéering")}
    folded = Counter(r.department for r in spellings.fold_categories(raw, ["department"]).collect())
    assert folded == {"Engineering": 60, "engineering": 4, "Legal": 1, None: 1, "": 1, "mngineering": 1}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_period_profiles_stay_within_their_error(spark, data_root, name):
    folder = os.path.join(data_root, name)
    con = duck(folder)
    raw = spark.read.parquet(os.path.join(folder, "staff_raw.parquet"))
    con.register("pay", raw.select("rec_id", parse_money("salary").alias("pay")).toArrow())
    exact = con.execute("""
        WITH r AS (SELECT CAST(received_at AS DATE) AS day, nullif(trim(employee_id, ' '), '') AS id,
                          nullif(lower(trim(email, ' ')), '') AS email, pay FROM staff_raw JOIN pay USING (rec_id))
        SELECT e.day, count(*), count(DISTINCT id), count(DISTINCT email), list(pay ORDER BY pay) FILTER (WHERE pay IS NOT NULL)
        FROM (SELECT DISTINCT day FROM r) AS e JOIN r ON r.day BETWEEN e.day - 29 AND e.day GROUP BY e.day""").fetchall()
    got = {r[0]: r[1:] for r in period_profile.period_profile_query(spark, folder).collect()}
    assert len(got) == len(exact)
    for day, rows, ids, emails, pays in exact:
        found = got[day]
        assert found[0] == rows and abs(found[1] - ids) <= max(2, 0.05 * ids) and abs(found[2] - emails) <= max(2, 0.05 * emails)
        if not pays:
            assert found[3] is None
            continue
        places = [i + 1 for i, pay in enumerate(pays) if pay == found[3]]
        assert min(abs(p - -(-len(pays) // 2)) for p in places) <= max(1, len(pays) / 50)


def test_new_day_adds_its_summary_only(spark, small, scratch):
    raw = spark.read.parquet(os.path.join(small, "staff_raw.parquet"))
    path, first = os.path.join(scratch, "days"), F.to_date("received_at") < F.lit(dt.date(2024, 7, 1))
    days = raw.where(first).select(F.to_date("received_at")).distinct().count()
    assert period_profile.add_days(raw.where(first), path) == days
    before = set(spark.read.parquet(path).collect())
    assert period_profile.add_days(raw, path) == raw.select(F.to_date("received_at")).distinct().count() - days
    assert before < set(spark.read.parquet(path).collect()) and period_profile.add_days(raw, path) == 0
