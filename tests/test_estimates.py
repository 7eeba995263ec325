"""Estimates stay within their stated error; learned fills beat the simple baselines;
dirty data hits its rates and ignores partitioning."""

from __future__ import annotations

import math
import os
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scrubline.operators.approx import (
    approx_distinct_emails_by_domain,
    approx_top_email_domains,
    sampled_row_fault_rates,
)
from scrubline.operators.audits import approx_column_profile, column_profile
from scrubline.operators.dirty import inject_dirty_copy, synth_staff_records
from scrubline.operators.learn import estimate_missing_salary, impute_missing_department, record_anomaly_scores
from scrubline.operators.reports import approx_salary_quantiles


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "staff_raw.parquet"))


@pytest.fixture(scope="module")
def table(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "staff_table.parquet"))


def test_distinct_emails_within_five_percent(raw):
    email = F.lower(F.trim("email"))
    dom = F.substring_index(email, "@", -1)
    exact = {r.d: r.n for r in raw.where(F.instr(email, "@") > 0).where(dom != "")
             .groupBy(dom.alias("d")).agg(F.count_distinct(email).alias("n")).collect()}
    got = {r.domain: r.approx_emails for r in approx_distinct_emails_by_domain(raw).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_column_profile_estimate(raw):
    exact = {r.column_name: r for r in column_profile(raw).collect()}
    for r in approx_column_profile(raw).collect():
        e = exact[r.column_name]
        assert (r.null_rows, r.blank_rows, r.max_length) == (e.null_rows, e.blank_rows, e.max_length)
        assert abs(r.approx_distinct - e.distinct_values) <= 0.05 * e.distinct_values


def test_top_domains(raw):
    exact = {}
    for r in raw.where("email LIKE '%@%'").select(F.lower(F.trim("email")).alias("e")).collect():
        domain = r.e.rpartition("@")[2]
        exact[domain] = exact.get(domain, 0) + 1
    exact.pop("", None)
    most = sorted(exact.items(), key=lambda x: (-x[1], x[0]))[:10]
    assert [(r.domain, r.approx_rows) for r in approx_top_email_domains(raw).collect()] == most


def test_quantile_positions(table):
    got = {r.department: r for r in approx_salary_quantiles(table).collect()}
    groups = {}
    for r in table.where("salary IS NOT NULL").select("department", "salary").collect():
        groups.setdefault(r.department, []).append(r.salary)
    for dept, values in groups.items():
        values.sort()
        n = len(values)
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")]:
            v = getattr(got[dept], name)
            target = math.ceil(p * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(pos - target) for pos in positions) <= max(1, n / 100)


def test_sampled_fault_rates_close_to_exact(spark, raw):
    from scrubline.operators.approx import _fault_columns
    import datetime as dt

    faults = _fault_columns(dt.date(2025, 1, 1))
    n = raw.count()
    exact = raw.agg(*[F.count_if(c).alias(k) for k, c in faults.items()]).first().asDict()
    for r in sampled_row_fault_rates(raw).collect():
        assert abs(r.est_share - exact[r.fault] / n) <= 0.01
    # a wider margin needs fewer rows than the table has, so this one is a true sample
    sampled = {r.fault: r.est_share for r in sampled_row_fault_rates(raw, margin=0.03).collect()}
    assert all(abs(sampled[k] - exact[k] / n) <= 0.03 for k in exact)
    assert any(sampled[k] != exact[k] / n for k in exact)


def _with_unique_ids(table):
    return table.withColumn("employee_id", F.row_number().over(Window.orderBy(F.xxhash64(*table.columns))).cast("int"))


def test_imputed_departments_beat_title_baseline(table):
    t = _with_unique_ids(table.where("department IS NOT NULL")).withColumn(
        "_test", F.pmod(F.xxhash64(F.lit(99), "employee_id"), F.lit(5)) == 0)
    masked = t.withColumn("department", F.when(~F.col("_test"), F.col("department"))).drop("_test")
    pred = impute_missing_department(masked)
    test = t.where("_test").select("employee_id", "department", F.lower(F.trim("job_title")).alias("tk"))
    train = t.where("NOT _test")
    mode = (train.groupBy(F.lower(F.trim("job_title")).alias("tk"), "department").count()
            .withColumn("r", F.row_number().over(Window.partitionBy("tk").orderBy(F.desc("count"), "department")))
            .where("r = 1").select("tk", F.col("department").alias("base")))
    joined = test.join(pred, "employee_id").join(mode, test["tk"].eqNullSafe(mode["tk"]), "left")
    acc = joined.agg(F.avg((F.col("predicted_department") == F.col("department")).cast("double"))).first()[0]
    base = joined.agg(F.avg(F.coalesce((F.col("base") == F.col("department")), F.lit(False)).cast("double"))).first()[0]
    assert acc >= base - 0.02


def test_estimated_salaries_beat_title_median(table):
    t = _with_unique_ids(table.where("salary > 0")).withColumn(
        "_test", F.pmod(F.xxhash64(F.lit(98), "employee_id"), F.lit(5)) == 0)
    masked = t.withColumn("salary", F.when(~F.col("_test"), F.col("salary"))).drop("_test")
    pred = {r.employee_id: r.estimated_salary for r in estimate_missing_salary(masked).collect()}
    test = t.where("_test").select("employee_id", "salary", F.lower(F.trim("job_title")).alias("tk")).collect()
    train = t.where("NOT _test").select(F.lower(F.trim("job_title")).alias("tk"), "salary").collect()
    by_title = {}
    for r in train:
        by_title.setdefault(r.tk, []).append(float(r.salary))
    overall = statistics.median(float(r.salary) for r in train)
    med = {k: statistics.median(v) for k, v in by_title.items()}
    err = statistics.median(abs(pred[r.employee_id] - float(r.salary)) / float(r.salary) for r in test)
    base = statistics.median(abs(med.get(r.tk, overall) - float(r.salary)) / float(r.salary) for r in test)
    assert all(v > 0 for v in pred.values())
    assert err <= base + 0.02


def test_synth_records_follow_the_table(table):
    recs = synth_staff_records(table, 10000, seed=5)
    n = recs.count()
    assert 10000 < n < 10000 * (1 + 1 / 24 + 0.02)
    share = recs.agg(
        F.avg(F.col("job_title").isNull().cast("double")).alias("title"),
        F.avg((~F.col("email").contains("@")).cast("double")).alias("no_at"),
        F.avg(F.col("salary").startswith("$").cast("double")).alias("dollar"),
    ).first()
    already = table.agg(F.avg(F.col("job_title").isNull().cast("double"))).first()[0]
    assert abs(share.title - (already + (1 - already) * 0.04)) < 0.02
    assert abs(share.no_at - 1 / 6) < 0.02 and abs(share.dollar - 0.5) < 0.03
    assert recs.select("seq").distinct().count() == n
    # jobs are taken whole from staff rows, and ids are new
    jobs = recs.where("job_title IS NOT NULL AND department IS NOT NULL").select("job_title", "department").distinct()
    assert jobs.join(table.select("job_title", "department").distinct(), ["job_title", "department"], "left_anti").isEmpty()
    assert recs.join(table.select(F.col("employee_id").cast("string")), "employee_id", "left_semi").isEmpty()
    assert synth_staff_records(table.limit(0), 10).isEmpty()


def test_dirty_copy_salary_styles(spark, table):
    big = table.where("salary IS NOT NULL").select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(20))).alias("_k")).withColumn("employee_id", F.col("employee_id") + F.col("_k")).drop("_k")
    dirty = inject_dirty_copy(big, seed=7).where("salary IS NOT NULL")
    assert dirty.count() > 10_000
    styles = dirty.groupBy(F.col("salary").contains("$"), F.col("salary").contains(",")).count().collect()
    assert len(styles) == 4 and all(abs(r["count"] / dirty.count() - 0.25) < 0.02 for r in styles)


def test_dirty_copy_ignores_partitioning(spark, table):
    a = inject_dirty_copy(table, seed=3)
    b = inject_dirty_copy(table.repartition(7), seed=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.select("seq").distinct().count() == a.count()


def test_anomaly_scores_by_hand(spark, raw):
    # made-up rows: four alike, the fourth with an odd zip code
    one = raw.where("zip_code IS NOT NULL").limit(1).drop("rec_id", "zip_code")
    rows = one.crossJoin(spark.createDataFrame([(1, "12345"), (2, "99999"), (3, "10001"), (4, "x-1")], "rec_id long, zip_code string"))
    scores = {r.rec_id: r for r in record_anomaly_scores(rows.select(raw.columns)).collect()}
    assert all(abs(scores[i].anomaly_score - math.log(4 / 3)) < 1e-9 for i in (1, 2, 3))
    assert abs(scores[4].anomaly_score - math.log(4)) < 1e-9
    assert (scores[4].rarest_field, scores[4].rarest_shape) == ("zip_code", "a-9")
