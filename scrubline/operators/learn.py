"""Learned fills and scores: missing departments and salaries, and unusual rows.

The models are grouped statistics with back-off: the most common department,
or the median salary, of the most specific group that has enough training
rows, falling back to coarser groups.  Training is one partial aggregation
per group level, and prediction is a join on the group keys, so both scale
with the data and never gather a group in one place.  Which back-off chain to
use is chosen on a seeded held-out fifth of the labelled rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.functions.rules import RECORD_FIELDS
from scrubline.operators.joins import look_up
from scrubline.operators.verdicts import STAFF_ARRIVAL, with_verdicts
from scrubline.sources.tables import staff_raw, staff_table

MIN_SUPPORT = 5


def title_key(c: str = "job_title") -> Column:
    """Job title trimmed and without case, the common input of the models."""
    return F.lower(F.trim(F.col(c)))


def holdout(df: DataFrame, seed: int, key: Column) -> Column:
    """True for a seeded, partition-independent fifth of the rows."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(5)) == 0


def _row_key() -> Column:
    return F.xxhash64(*[F.col(c) for c in ["employee_id", "full_name", "email", "hire_date", "salary",
                                           "department", "job_title", "manager_id", "created_at"]])


# --- department ------------------------------------------------------------------

def _mode_table(train: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Most common label per key group (ties to the smallest label), with support."""
    counts = train.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(F.desc("_n"), F.asc(label))
    ranked = counts.withColumn("_r", F.row_number().over(w)).withColumn("_support", F.sum("_n").over(Window.partitionBy(*keys)))
    return ranked.where(F.col("_r") == 1).select(*keys, F.col(label).alias("_pred"), "_support")


def _attach(rows: DataFrame, table: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Left-join a per-group prediction table on its keys (NULL keys match NULL)."""
    t = table.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.col("_pred").alias(name))
    cond = [rows[k].eqNullSafe(t[f"{name}_{k}"]) for k in keys]
    return rows.join(t, cond, "left").drop(*[f"{name}_{k}" for k in keys])


def _predict_chain(rows: DataFrame, train: DataFrame, chain: list[list[str]], label: str, fallback) -> Column:
    out = rows
    preds = []
    for i, keys in enumerate(chain):
        table = _mode_table(train, keys, label).where(F.col("_support") >= MIN_SUPPORT)
        out = _attach(out, table, keys, f"_p{i}")
        preds.append(F.col(f"_p{i}"))
    return out, F.coalesce(*preds, F.lit(fallback))


DEPARTMENT_CHAINS = [
    [["_title"]],
    [["_title", "manager_id"], ["_title"], ["manager_id"]],
]


def impute_missing_department(table: DataFrame, seed: int = 7) -> DataFrame:
    """``(employee_id, predicted_department)`` for staff rows without a department.

    Candidates are back-off chains over the job title and the manager; the one
    with the best held-out accuracy is refitted on all labelled rows.
    """
    rows = table.withColumn("_title", title_key()).withColumn("_k", _row_key())
    labelled = rows.where(F.col("department").isNotNull())
    test_mask = holdout(labelled, seed, F.col("_k"))
    train, test = labelled.where(~test_mask), labelled.where(test_mask)
    best, best_acc = DEPARTMENT_CHAINS[0], -1.0
    for chain in DEPARTMENT_CHAINS:
        fallback = _global_mode(train, "department")
        scored, pred = _predict_chain(test, train, chain, "department", fallback)
        acc = scored.agg(F.avg((pred == F.col("department")).cast("double"))).first()[0]
        if acc is not None and acc > best_acc:
            best, best_acc = chain, acc
    fallback = _global_mode(labelled, "department")
    missing = rows.where(F.col("department").isNull())
    scored, pred = _predict_chain(missing, labelled, best, "department", fallback)
    return scored.select("employee_id", pred.alias("predicted_department"))


def _global_mode(train: DataFrame, label: str):
    row = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), F.asc(label)).first()
    return row[0] if row else None


# --- salary ----------------------------------------------------------------------

SALARY_CHAINS = [
    [["_title"]],
    [["_title", "department"], ["_title"], ["department"]],
    [["_title", "department", "_era"], ["_title", "department"], ["_title"], ["department"]],
]


def _median_table(train: DataFrame, keys: list[str]) -> DataFrame:
    return (
        train.groupBy(*keys)
        .agg(F.percentile_approx("_y", 0.5, 1000).alias("_pred"), F.count(F.lit(1)).alias("_support"))
        .where(F.col("_support") >= MIN_SUPPORT)
    )


def _predict_median(rows: DataFrame, train: DataFrame, chain: list[list[str]], fallback: float):
    out = rows
    preds = []
    for i, keys in enumerate(chain):
        out = _attach(out, _median_table(train, keys), keys, f"_p{i}")
        preds.append(F.col(f"_p{i}"))
    return out, F.coalesce(*preds, F.lit(fallback))


def estimate_missing_salary(table: DataFrame, seed: int = 11) -> DataFrame:
    """``(employee_id, estimated_salary)`` for staff rows without a salary.

    Predictions are group medians of positive salaries; the back-off chain with
    the least held-out median absolute relative error is refitted on all rows.
    """
    rows = (
        table.withColumn("_title", title_key())
        .withColumn("_era", (F.year("hire_date") / 5).cast("int"))
        .withColumn("_k", _row_key())
        .withColumn("_y", F.col("salary").cast("double"))
    )
    labelled = rows.where(F.col("_y") > 0)
    test_mask = holdout(labelled, seed, F.col("_k"))
    train, test = labelled.where(~test_mask), labelled.where(test_mask)
    best, best_err = SALARY_CHAINS[0], None
    for chain in SALARY_CHAINS:
        fallback = train.agg(F.percentile_approx("_y", 0.5, 1000)).first()[0] or 1.0
        scored, pred = _predict_median(test, train, chain, fallback)
        err = scored.agg(F.percentile_approx(F.abs(pred - F.col("_y")) / F.col("_y"), 0.5, 10000)).first()[0]
        if err is not None and (best_err is None or err < best_err):
            best, best_err = chain, err
    fallback = labelled.agg(F.percentile_approx("_y", 0.5, 1000)).first()[0] or 1.0
    missing = rows.where(F.col("salary").isNull())
    scored, pred = _predict_median(missing, labelled, best, fallback)
    return scored.select("employee_id", pred.cast("double").alias("estimated_salary"))


# --- unusual raw rows --------------------------------------------------------------

def value_shape(c: Column) -> Column:
    """The shape of a text: letter runs become ``a``, digit runs ``9``, other characters stay."""
    return F.regexp_replace(F.regexp_replace(c, r"\p{L}+", "a"), r"[0-9]+", "9")


def record_anomaly_scores(raw: DataFrame) -> DataFrame:
    """Score each raw row by how rare the shapes of its field values are.

    A field's surprise is ``-ln(share of rows with the same shape in that
    field)``, NULL counting as its own shape; the score is the sum over the 15
    fields.  Returns ``rec_id, anomaly_score, rarest_field, rarest_shape,
    passes_rules``, so reviewers can sort the rows the rules let through.
    """
    pairs = ", ".join(f"'{f}', coalesce(`{f}_shape`, '<null>')" for f in RECORD_FIELDS)
    shaped = raw.select("rec_id", *[value_shape(F.col(f)).alias(f"{f}_shape") for f in RECORD_FIELDS])
    long = shaped.select("rec_id", F.expr(f"stack({len(RECORD_FIELDS)}, {pairs}) AS (field, shape)"))
    counts = long.groupBy("field", "shape").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("field").agg(F.sum("_n").alias("_total"))
    share = counts.join(totals, "field").select("field", "shape", (-F.log(F.col("_n") / F.col("_total"))).alias("_s"))
    # most rows share the common shapes of a field
    scored = look_up(long, share, ["field", "shape"], F.col("rec_id"), "inner").groupBy("rec_id").agg(
        F.sum("_s").alias("anomaly_score"),
        F.max(F.struct("_s", "field", "shape")).alias("_top"),
    )
    verdicts = with_verdicts(raw, STAFF_ARRIVAL).select("rec_id", F.col("reason").isNull().alias("passes_rules"))
    return scored.join(verdicts, "rec_id").select(
        "rec_id", "anomaly_score",
        F.col("_top.field").alias("rarest_field"), F.col("_top.shape").alias("rarest_shape"),
        "passes_rules",
    )


# --- query entry points ----------------------------------------------------------

def impute_missing_department_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted departments for staff rows without one."""
    return impute_missing_department(staff_table(spark, folder))


def estimate_missing_salary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated salaries for staff rows without one."""
    return estimate_missing_salary(staff_table(spark, folder))


def record_anomaly_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly score of every raw staff row."""
    return record_anomaly_scores(staff_raw(spark, folder))
