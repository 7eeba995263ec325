"""Re-validate earlier rejects after a rule change and release those that now pass.

The reject log keeps only a pipe-joined payload with NULL fields skipped, and an
address may hold a bar itself.  So the parts of a payload are placed by what each
field may hold, and only payloads with exactly one placement are looked at again; the
others stay in the log and are counted.  The changed rule checks emails after trimming spaces
and lower-casing, so padded or upper-case addresses no longer fail.  Released
rows must not collide with the clean table: ids and emails already loaded, and
earlier released rows (by reject id), make a row a duplicate as before.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import RUN_DATE
from scrubline.functions.parse import parse_date
from scrubline.functions.rules import EMAIL_PATTERN, RECORD_FIELDS, missing_required, reason_column
from scrubline.functions.text import normalize_email
from scrubline.operators.standardize import CLEAN_COLUMNS, standardize
from scrubline.operators.verdicts import first_arrival_flags
from scrubline.sources.tables import reject_log, staff_table


# What each field may hold, without bars.  The first five must be there to pass the rules.
_WORDS, _MONEY = r"(?=[^|]*\p{L})[^|\d]++", r"(?:[A-Z]{3} )?+[$\d,. -]*+"
_SHAPES = {
    "employee_id": r"[^|]*+", "first_name": r"[^|]*+", "last_name": r"[^|]*+", "email": r"[^|@]*+@[^|]*+",
    "hire_date": r" *+\d{4}-[^|]*+", "job_title": _WORDS, "department": _WORDS, "salary": _MONEY,
    "manager_id": r"\d++(?:\.\d*+)?+|[A-Z]{3}", "city": r"(?=[^|]{3})" + _WORDS, "state": r"[A-Za-z]{2}",
    "zip_code": r"\d{4,5}+(?:-\d{4})?+", "birth_date": r"\d{4}-\d{1,2}-\d{1,2}[^|]*+", "status": r"(?=[^|]{3})" + _WORDS,
}


def _placement(lazy: str) -> str:
    """A pattern of a whole payload.  With ``lazy`` "?" it tries the same placements in the opposite order."""
    # an address has letters and digits, and so has its last part if it holds bars, such as a flat
    part = r"(?=[^|]*\p{L})(?=[^|]*\d)[^|]*+"
    between = rf"(?:[\s\S]*{lazy}\|)?{lazy}"
    address = rf"(?!{_MONEY}\|){part}(?:\|{between}{part})?{lazy}"
    shapes = {**_SHAPES, "address": address}
    needed = "".join(rf"({shapes[f]})\|" for f in RECORD_FIELDS[:5])
    return "^" + needed + "".join(rf"(?:({shapes[f]})\|)?{lazy}" for f in RECORD_FIELDS[5:]) + "$"


def _placed(log: DataFrame) -> DataFrame:
    """Add ``_p``, the fields of a payload that fits in exactly one way, else NULL.

    Trying all placements from either end finds the same one only if there is no other.
    """
    payload = F.concat(F.col("raw_data"), F.lit("|"))
    fields = F.lit("\x01".join(f"${i + 1}" for i in range(len(RECORD_FIELDS))))
    first, last = (F.regexp_replace(payload, F.lit(_placement(lazy)), fields) for lazy in ("", "?"))
    return log.withColumn("_p", F.when(payload.rlike(_placement("")) & (first == last), F.split(first, "\x01", -1)))


def payload_records(log: DataFrame) -> DataFrame:
    """Rejects whose payload fits the fields in exactly one way, as ``reject_id`` and the text fields."""
    full = _placed(log).where(F.size("_p") == len(RECORD_FIELDS))
    return full.select("reject_id", "reject_reason",
                       *[F.nullif(F.col("_p")[i], F.lit("")).alias(f) for i, f in enumerate(RECORD_FIELDS)])


def unplaced_payloads(log: DataFrame) -> int:
    """How many rejects stay in the log because their payload fits in no way or in several."""
    return _placed(log).where("_p IS NULL").count()


def reprocess_rejects(log: DataFrame, table: DataFrame, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """``reject_id`` and the 20 clean columns of earlier rejects that now pass."""
    records = payload_records(log)
    flagged = first_arrival_flags(records, ["reject_id"]).withColumn("_hire", parse_date("hire_date"))
    email_ok = normalize_email("email").rlike(EMAIL_PATTERN)
    hire = F.col("_hire") > F.lit(as_of)
    judged = flagged.withColumn("reason", reason_column(missing_required(), F.col("_dup_id") | F.col("_dup_email"), ~email_ok, hire))
    passing = judged.where(F.col("reason").isNull()).drop("_hire")
    clean = standardize(passing, as_of, keep=["reject_id"])
    ids = table.where(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    emails = table.where(F.col("email").isNotNull()).select(F.lower(F.trim("email")).alias("email")).distinct()
    fresh = clean.join(ids, "employee_id", "left_anti").join(emails, "email", "left_anti")
    return fresh.select("reject_id", *CLEAN_COLUMNS)


def reprocess_reject_log_query(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier rejects of the reject log in ``folder`` released under the changed email rule."""
    rejects = reject_log(spark, folder)
    logging.getLogger(__name__).info("%d rejects have no clear fields and stay", unplaced_payloads(rejects))
    return reprocess_rejects(rejects, staff_table(spark, folder))

