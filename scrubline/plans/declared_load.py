"""Loading records into the declared clean and rejected tables, whatever is wrong with them.

The checked batch load refuses everything if one clean row breaks a table rule.  This load
settles each record by itself.  A clean record whose values do not fit the clean table is
rejected, and of the records that fit with the same employee id only the earliest is loaded.
So every record ends up in exactly one table, and every rule of the clean table holds.

Both tables are published by one commit.  A rerun over the same records replaces their
rows by the same ones.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scrubline.config import DEFAULT_LOAD_TIME, RUN_DATE, scratch_path, stored
from scrubline.operators.contract import STAFF_CONTRACT, TableContract
from scrubline.operators.ordinals import sequence_number
from scrubline.operators.quarantine import REJECT_COLUMNS, pipe_payload
from scrubline.operators.standardize import CLEAN_COLUMNS, standardize
from scrubline.operators.verdicts import with_verdicts
from scrubline.plans.load import FILE_ARRIVAL, REJECTED_TABLE_SCHEMA
from scrubline.plans.merge import STAFF_TABLE_SCHEMA
from scrubline.plans.quality_load import _sql_standardized, _sql_verdicts
from scrubline.sources.export_files import parse_export_bodies
from scrubline.sources.published import PublishedTables
from scrubline.sources.tables import extract_files

log = logging.getLogger(__name__)

REASON_TABLE_RULE = "Breaks table rule"
# An export without a status column lists active staff.
FILE_DEFAULTS = {"status": "Active"}


def settled_records(
    records: DataFrame, order: list[str], as_of: _dt.date = RUN_DATE, contract: TableContract = STAFF_CONTRACT
) -> DataFrame:
    """Every record once: the ``order`` columns, ``reason`` (NULL if it is to be loaded), ``raw_data`` and the clean columns.

    The clean columns are NULL for records that the quality rules reject.  ``order`` names columns
    that are unique together and define which record came first.
    """
    flagged = with_verdicts(records, order, as_of).withColumn("raw_data", pipe_payload())
    typed = standardize(flagged, as_of, keep=[*order, "reason", "raw_data"])
    fits = F.col(contract.key).isNotNull()
    for column in contract.not_null:
        fits = fits & F.col(column).isNotNull()
    for column, width in contract.widths.items():
        fits = fits & (F.col(column).isNull() | (F.char_length(column) <= width))
    judged = stored(typed.withColumn("_fits", F.col("reason").isNull() & fits))
    first = judged.where("_fits").groupBy(contract.key).agg(F.min(F.struct(*order)).alias("_first")).select(
        "_first.*", F.lit(True).alias("_wins"))
    broken = F.col("reason").isNull() & F.col("_wins").isNull()
    return judged.join(first, order, "left").withColumn(
        "reason", F.when(broken, REASON_TABLE_RULE).otherwise(F.col("reason"))).drop("_fits", "_wins")


def declare_staff_tables(tables: PublishedTables, loaded_at: _dt.datetime) -> None:
    """Create the empty ``clean`` and ``rejected`` tables if they are absent."""
    time = loaded_at.isoformat(sep=" ")
    tables.declare("clean", StructType.fromDDL(STAFF_TABLE_SCHEMA), {"status": "Active", "created_at": time, "updated_at": time})
    tables.declare("rejected", StructType.fromDDL(REJECTED_TABLE_SCHEMA), {"rejected_at": time})


def load_declared_tables(
    records: DataFrame,
    tables: PublishedTables,
    order: list[str],
    as_of: _dt.date = RUN_DATE,
    loaded_at: _dt.datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load ``records`` into the ``clean`` and ``rejected`` tables and return the settled records.

    Absent tables are created; an existing one keeps its definition and gets new rows.  On
    a failure the error is logged and raised again, and both tables stay as they were.
    """
    try:
        declare_staff_tables(tables, loaded_at)
        settled = stored(settled_records(records, order, as_of))
        time = F.lit(loaded_at).cast("timestamp_ntz")
        clean = settled.where("reason IS NULL").select(*CLEAN_COLUMNS, time.alias("created_at"), time.alias("updated_at"))
        rejected = sequence_number(settled.where("reason IS NOT NULL"), order, "reject_id").select(
            "reject_id", "raw_data", F.col("reason").alias("reject_reason"), time.alias("rejected_at"))
        done = tables.publish({"clean": clean, "rejected": rejected.select(REJECT_COLUMNS)})["tables"]
        log.info("loaded %d clean and %d rejected rows", done["clean"]["rows"], done["rejected"]["rows"])
        return settled
    except Exception:
        log.exception("load failed; both tables are unchanged")
        raise


def load_declared_tables_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load all export files in ``folder`` into new tables; for each record, the table that holds it and why."""
    records = parse_export_bodies(extract_files(spark, folder), keep=["file_id", "received_at"], defaults=FILE_DEFAULTS)
    tables = PublishedTables(spark, scratch_path(spark, "declared-tables"))
    settled = load_declared_tables(records, tables, FILE_ARRIVAL)
    target = F.when(F.col("reason").isNull(), "clean").otherwise("rejected")
    return settled.select("file_id", "record_no", target.alias("target"), F.col("reason").alias("reject_reason"))


# --- the same verdicts in DuckDB SQL over a view named ``records`` (file_id, record_no, received_at and the 15 fields) ---

_FITS = " AND ".join([f"{STAFF_CONTRACT.key} IS NOT NULL", *(f"{c} IS NOT NULL" for c in STAFF_CONTRACT.not_null),
                      *(f"({c} IS NULL OR length({c}) <= {n})" for c, n in STAFF_CONTRACT.widths.items())])

LOAD_DECLARED_TABLES_SQL = f"""
WITH v AS {_sql_verdicts("records", ", ".join(FILE_ARRIVAL))},
typed AS (SELECT file_id, record_no, received_at, {_sql_standardized()} FROM v WHERE reason IS NULL),
fit AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY {", ".join(FILE_ARRIVAL)}) AS n FROM typed WHERE {_FITS})
SELECT v.file_id, v.record_no, CASE WHEN fit.n = 1 THEN 'clean' ELSE 'rejected' END AS target,
       CASE WHEN v.reason IS NOT NULL THEN v.reason WHEN fit.n = 1 THEN NULL ELSE '{REASON_TABLE_RULE}' END AS reject_reason
FROM v LEFT JOIN fit ON v.file_id = fit.file_id AND v.record_no = fit.record_no
"""
