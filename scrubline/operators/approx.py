"""Estimated reports: sketches and samples whose cost does not grow with group size."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import RUN_DATE
from scrubline.functions.aggregates import rows
from scrubline.functions.parse import parse_date
from scrubline.functions.rules import invalid_email, missing_required
from scrubline.functions.text import is_blank, last_at_domain, normalize_email
from scrubline.sources.tables import staff_raw


def _domains(raw: DataFrame) -> DataFrame:
    email = normalize_email("email")
    return raw.select(email.alias("email"), last_at_domain(email).alias("domain")).where(
        F.col("domain").isNotNull()
    )


def approx_distinct_emails_by_domain(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalised emails per domain (HyperLogLog++ sketches).

    The domain list is exact; a hot domain costs one mergeable sketch per task.
    """
    return _domains(raw).groupBy("domain").agg(F.approx_count_distinct("email", rsd).alias("approx_emails"))


def approx_top_email_domains(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` domains with the most raw rows.

    Counting by domain aggregates map-side to one row per domain and task, so
    the counts are exact at the cost of an estimate; the top-k step then sorts
    only the small per-domain table.
    """
    counts = _domains(raw).groupBy("domain").agg(rows().alias("approx_rows"))
    return counts.orderBy(F.desc("approx_rows"), F.asc("domain")).limit(k)


# Faults checked one by one on each sampled row.
def _fault_columns(as_of: _dt.date):
    hire = parse_date("hire_date")
    present = ~is_blank("hire_date")
    return {
        "missing": missing_required(),
        "invalid_email": F.coalesce(invalid_email("email"), F.lit(False)),
        "future_hire": F.coalesce(hire > F.lit(as_of), F.lit(False)),
        "unparseable_hire": present & hire.isNull(),
    }


def sample_size(margin: float = 0.01, confidence: float = 0.99) -> int:
    """Rows needed for a share within ``margin`` at ``confidence`` (worst case p = 1/2)."""
    z = {0.9: 1.645, 0.95: 1.96, 0.99: 2.576, 0.999: 3.291}.get(confidence, 2.576)
    return int(math.ceil(z * z * 0.25 / (margin * margin)))


def sampled_row_fault_rates(
    raw: DataFrame,
    as_of: _dt.date = RUN_DATE,
    margin: float = 0.01,
    confidence: float = 0.99,
    seed: int = 17,
) -> DataFrame:
    """Estimated share of rows with each row-level fault, from a uniform sample.

    The sample fraction is chosen from the row count (read from Parquet
    metadata) so that the expected sample holds 1.5 times the rows the margin
    needs; small tables are read whole.
    """
    total = raw.count()
    need = 1.5 * sample_size(margin, confidence)
    fraction = 1.0 if total == 0 else min(1.0, need / total)
    sample = raw if fraction >= 1.0 else raw.sample(withReplacement=False, fraction=fraction, seed=seed)
    faults = _fault_columns(as_of)
    n = F.count(F.lit(1))
    agg = sample.agg(
        n.alias("_n"), *[F.count_if(c).alias(name) for name, c in faults.items()]
    )
    pairs = ", ".join(f"'{name}', CAST({name} AS DOUBLE) / _n" for name in faults)
    return agg.where(F.col("_n") > 0).select(F.expr(f"stack({len(faults)}, {pairs}) AS (fault, est_share)"))


# --- query entry points: (session, folder of tables) -> DataFrame ------------

def approx_distinct_emails_by_domain_query(spark: SparkSession, folder: str) -> DataFrame:
    """Approx distinct emails by domain over the staff_raw table in ``folder``."""
    return approx_distinct_emails_by_domain(staff_raw(spark, folder))

def approx_top_email_domains_query(spark: SparkSession, folder: str) -> DataFrame:
    """Approx top email domains over the staff_raw table in ``folder``."""
    return approx_top_email_domains(staff_raw(spark, folder))

def sampled_row_fault_rates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled row fault rates over the staff_raw table in ``folder``."""
    return sampled_row_fault_rates(staff_raw(spark, folder))
