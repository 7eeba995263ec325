"""Record verdicts: which raw rows are clean, and the one reason for each reject.

Duplicates are "every row after the first" for a raw employee id or for a
normalised email, where "first" follows an arrival order given as columns that
are unique together (for staff rows: ``received_at``, then ``rec_id``).

Plan shape.  A window ``row_number() over (partition by key)`` would put every
row of a hot key (a shared intake mailbox can hold a tenth of all rows) into a
single task.  Instead each key contributes one aggregate, the least arrival
position among its rows, computed with map-side partial aggregation, so a hot
key collapses before the shuffle.  The winners of both keys are then matched back to the
rows at once on the arrival columns, which are unique and spread evenly, so no join
partition is skewed.  Blank keys never enter the aggregation (their rows are
rejected as missing anyway), so NULL keys do not pile up either.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.config import RUN_DATE
from scrubline.functions.parse import parse_date
from scrubline.functions.rules import REQUIRED_FIELDS, invalid_email, missing_required, reason_column
from scrubline.functions.text import is_blank, normalize_email
from scrubline.operators.joins import join_many

STAFF_ARRIVAL = ["received_at", "rec_id"]


def _first_arrivals(df: DataFrame, id_key: Column, email_key: Column, order: list[str], within: list[str]) -> DataFrame:
    """The arrival columns of each row that is the earliest with its id or email, and on which of them it is."""
    keys = F.array(*(F.struct(F.lit(by_id).alias("_by_id"), key.alias("_key")) for by_id, key in ((True, id_key), (False, email_key))))
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    firsts = (
        df.select(*order, *(F.col(c).alias(f"_in_{c}") for c in within), F.inline(keys))
        .where(F.col("_key").isNotNull())
        .groupBy("_by_id", "_key", *(f"_in_{c}" for c in within))
        .agg(first)
    )
    return (
        firsts.select(*[F.col("_first")[c].alias(c) for c in order], "_by_id")
        .groupBy(*order)
        .agg(F.bool_or("_by_id").alias("_first_id"), F.bool_or(~F.col("_by_id")).alias("_first_email"))
    )


def _arrival_keys(id_col: str, email_col: str) -> tuple[Column, Column]:
    """The raw id and the normalised email, NULL where blank."""
    email_norm = normalize_email(email_col)
    return F.when(~is_blank(id_col), F.col(id_col)), F.when(email_norm != "", email_norm)


def first_arrival_flags(
    df: DataFrame,
    order: list[str],
    id_col: str = "employee_id",
    email_col: str = "email",
    within: list[str] | None = None,
) -> DataFrame:
    """Add ``_dup_id`` and ``_dup_email``: whether an earlier row has the same raw id or normalised email.

    ``order`` names columns that together are unique and define arrival order.
    Rows with a blank id (or email) are never duplicates on that key.  With ``within``,
    only earlier rows with equal values in these columns count.
    """
    id_key, email_key = _arrival_keys(id_col, email_col)
    joined = join_many(df, _first_arrivals(df, id_key, email_key, order, within or []), order)
    return joined.withColumns({
        "_dup_id": id_key.isNotNull() & ~F.coalesce("_first_id", F.lit(False)),
        "_dup_email": email_key.isNotNull() & ~F.coalesce("_first_email", F.lit(False)),
    }).drop("_first_id", "_first_email")


def with_verdicts(
    df: DataFrame,
    order: list[str] | None = None,
    as_of: _dt.date = RUN_DATE,
    within: list[str] | None = None,
) -> DataFrame:
    """Add ``reason``: NULL for a clean row, else the first matching reject reason.

    Reasons, in priority order: a blank required field; a duplicate id or email
    (every row counts, rejected or not); an email failing the pattern; a hire
    date after ``as_of``; a hire date that does not parse.  ``within`` names columns whose
    groups are judged apart, such as the load that read a row.
    """
    order = order or STAFF_ARRIVAL
    flagged = first_arrival_flags(df, order, within=within).withColumn("_hire", parse_date("hire_date"))
    hire = F.col("_hire") > F.lit(as_of)
    duplicate = F.col("_dup_id") | F.col("_dup_email")
    reason = reason_column(missing_required(), duplicate, invalid_email("email"), hire)
    return flagged.withColumn("reason", reason).drop("_dup_id", "_dup_email", "_hire")


def clean_rows(df: DataFrame, order: list[str] | None = None, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """The rows for which ``with_verdicts`` finds no reason to reject them.

    Rows with a fault of their own count as earlier arrivals of their id and email, but
    are left out before the others are moved.  What is left has both keys and
    is clean if it came first with both.
    """
    order = order or STAFF_ARRIVAL
    # a blank email fails the pattern, and a blank date does not parse
    named = ~missing_required([c for c in REQUIRED_FIELDS if c not in ("email", "hire_date")])
    sound = named & ~invalid_email("email") & (parse_date("hire_date") <= F.lit(as_of))
    firsts = _first_arrivals(df, *_arrival_keys("employee_id", "email"), order, []).where("_first_id AND _first_email")
    return join_many(df.where(sound), firsts.select(*order), order, "left_semi")


def record_verdicts(raw: DataFrame, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """``(rec_id, reason)`` for every staff_raw row; reason NULL when clean."""
    return with_verdicts(raw, STAFF_ARRIVAL, as_of).select("rec_id", "reason")


def verdict_counts(verdicts: DataFrame) -> DataFrame:
    """``(verdict, rows)``: 'Clean' or the reason, with its number of rows."""
    return (
        verdicts.select(F.coalesce(F.col("reason"), F.lit("Clean")).alias("verdict"))
        .groupBy("verdict")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
