"""Repeatable samples of every group of a table.

Each row gets a number that depends on its key alone, and the rows with the smallest
numbers of a group are taken.  So the sample is the same however the rows are partitioned,
and samples of parts can be merged into that of the whole: each task first keeps
only its own smallest numbers, and few rows are shuffled, however large a group is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.config import RUN_DATE, stored
from scrubline.functions.text import proper_case
from scrubline.operators.verdicts import STAFF_ARRIVAL, with_verdicts
from scrubline.plans.quality_load import STAFF_VERDICTS_SQL, _sql_proper
from scrubline.sources.tables import staff_raw

SAMPLE_ROWS = 30


def smallest_of_each(df: DataFrame, groups: list[str], number: Column, k: int) -> DataFrame:
    """The ``k`` rows of each group with the smallest ``number``, with ``stratum_rows`` and ``weight`` added.

    NULL is a group of its own.  ``number`` must differ within a group.  ``weight`` is how many rows of
    its group a row stands for, so the weights add up to the rows of ``df``.
    """
    in_group = Window.partitionBy(*groups)
    taken = df.withColumn("_number", number).withColumn("_place", F.row_number().over(in_group.orderBy("_number"))).where(
        F.col("_place") <= k)
    sizes = df.groupBy(*(F.col(g).alias(f"_{g}") for g in groups)).agg(F.count(F.lit(1)).alias("stratum_rows"))
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(k))
    return taken.join(sizes, same).select(*df.columns, "stratum_rows", weight.alias("weight"))


def stratified_audit_sample(raw: DataFrame, k: int = SAMPLE_ROWS, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """``k`` rows of each verdict and department, for people to check the quality rules by hand."""
    flagged = with_verdicts(raw, STAFF_ARRIVAL, as_of)
    rows = stored(flagged.select("rec_id", F.coalesce("reason", F.lit("Clean")).alias("verdict"), proper_case("department").alias("department")))
    return smallest_of_each(rows, ["verdict", "department"], F.md5(F.concat(F.lit("audit-"), F.col("rec_id")).cast("binary")), k)


def stratified_audit_sample_query(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable sample of every verdict and department over staff_raw."""
    return stratified_audit_sample(staff_raw(spark, folder))


STRATIFIED_AUDIT_SAMPLE_SQL = f"""
WITH v AS (SELECT rec_id, coalesce(reason, 'Clean') AS verdict, {_sql_proper("department")} AS department FROM {STAFF_VERDICTS_SQL}),
s AS (SELECT *, count(*) OVER (PARTITION BY verdict, department) AS stratum_rows,
             row_number() OVER (PARTITION BY verdict, department ORDER BY md5('audit-' || rec_id)) AS n FROM v)
SELECT rec_id, verdict, department, stratum_rows, stratum_rows / least(stratum_rows, {SAMPLE_ROWS}) AS weight FROM s WHERE n <= {SAMPLE_ROWS}
"""
