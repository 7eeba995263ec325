"""Plan checks: no Python on the hot path, a bounded number of shuffles, skew-safe shapes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from scrubline.functions.parse import parse_date
from scrubline.llm.simhash import linked_groups
from scrubline.operators.clusters import _hook, _lift, duplicate_clusters
from scrubline.operators.joins import look_up
from scrubline.operators.reports import dept_salary_summary, top_paid_per_department
from scrubline.operators.standardize import standardize
from scrubline.operators.verdicts import clean_rows, with_verdicts
from scrubline.sources.tables import staff_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def static_plans(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


@pytest.fixture(scope="module")
def raw(spark, data_root):
    # many splits, as a large table would have
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "staff_raw.parquet")).repartition(16, "rec_id")


def test_verdicts_and_standardising_stay_in_the_jvm(spark, raw, static_plans):
    plan = plan_of(standardize(with_verdicts(raw).where("reason IS NULL")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Window" not in plan


def test_dedup_moves_wide_rows_once(spark, raw, static_plans):
    plan = plan_of(with_verdicts(raw))
    exchanges = plan.count("Exchange hashpartitioning")
    # one repartition of the input, two narrow key aggregates, the wide side once, two narrow sides
    assert exchanges <= 6
    wide = [line for line in plan.splitlines() if "Exchange hashpartitioning(received_at" in line]
    assert len(wide) <= 3


def test_top_k_limits_before_the_shuffle(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "staff_table.parquet"))
    plan = plan_of(top_paid_per_department(table))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_prune_columns_and_push_filters(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "staff_table.parquet"))
    plan = plan_of(dept_salary_summary(table.where(F.col("status") == "Active")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Active)]" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "email" not in scan and "department" in scan


def test_copies_of_a_looked_up_table_count_towards_its_size(spark):
    rows = spark.range(200_000).withColumn("key", F.col("id") % 100_000)
    table = rows.groupBy("key").agg(F.min("id").alias("least"))
    found = look_up(rows, table, ["key"], F.col("id"))
    assert "BroadcastHashJoin" not in plan_of(found)
    assert found.where("least = key").count() == 200_000


def test_fingerprint_groups_never_pass_through_the_driver(spark):
    prints = spark.range(100).select(F.col("id").alias("doc_id"), F.xxhash64("id").alias("print"))
    assert "BroadcastHashJoin" not in plan_of(linked_groups(prints))


def test_links_never_pass_through_the_driver(spark):
    edges = spark.range(1, 100).select(F.col("id").alias("v"), (F.col("id") - 1).alias("u"))
    assert "BroadcastHashJoin" not in plan_of(_hook(edges)) + plan_of(_lift(edges))


def test_cluster_labels_never_pass_through_the_driver(spark, raw):
    assert "BroadcastHashJoin" not in plan_of(duplicate_clusters(raw))


def test_first_arrivals_never_pass_through_the_driver(spark, raw):
    assert "BroadcastHashJoin" not in plan_of(with_verdicts(raw))


def test_a_filter_on_a_date_reads_its_text_once(spark):
    dated = spark.createDataFrame([("2020-01-05",)], "t string").select(F.reverse("t").alias("t"))
    plan = plan_of(dated.where(parse_date("t") > F.lit("2019-01-01")))
    assert sum(line.count("reverse(") for line in plan.splitlines() if "Filter" in line) == 1


def test_faulty_rows_are_left_out_before_clean_rows_are_joined(spark, small):
    raw = staff_raw(spark, small)
    clean = clean_rows(raw)
    assert "LeftSemi" in plan_of(clean)
    expected = with_verdicts(raw).where("reason IS NULL").select("rec_id")
    assert sorted(clean.select("rec_id").collect()) == sorted(expected.collect())
