"""Loading: the checked batch load, the load from whole export files, CSV export
and the reporting layout.

The batch load validates first and writes last: the clean and rejected tables
are computed, both table contracts are checked, and only then is either table
touched.  The flagged rows are persisted once and shared by the clean branch,
the quarantine branch and the checks, so the raw table is read and shuffled
once per run.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import logging
import os
import sys
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import DEFAULT_LOAD_TIME, RUN_DATE, scratch_path, stored
from scrubline.operators.contract import (
    REJECT_CONTRACT,
    STAFF_CONTRACT,
    ContractViolation,
    check_contract,
    column_defaults,
    primary_key_violations,
    unique_violations,
)
from scrubline.operators.quarantine import quarantine
from scrubline.operators.standardize import CLEAN_COLUMNS, standardize
from scrubline.operators.verdicts import STAFF_ARRIVAL, with_verdicts
from scrubline.plans.merge import STAFF_TABLE_SCHEMA
from scrubline.sources.export_files import parse_export_bodies
from scrubline.sources.sinks import (
    TableSink,
    read_csv_as_text,
    read_report_layout,
    replace_tables,
    write_csv,
    write_report_layout,
)
from scrubline.sources.tables import extract_files, read_raw_csv, staff_raw, staff_table, with_arrival_order

log = logging.getLogger(__name__)

FILE_ARRIVAL = ["received_at", "file_id", "record_no"]


@dataclass
class LoadResult:
    """What a load wrote: row counts of both tables."""

    clean_rows: int
    rejected_rows: int


def with_audit_columns(clean: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """Fill created_at and updated_at with the load time."""
    ts = F.lit(loaded_at).cast("timestamp_ntz")
    return clean.withColumns({"created_at": ts, "updated_at": ts})


def load_quality_tables(
    raw: DataFrame,
    clean_sink: TableSink,
    rejected_sink: TableSink,
    order: list[str] | None = None,
    as_of: _dt.date = RUN_DATE,
    loaded_at: _dt.datetime = DEFAULT_LOAD_TIME,
) -> LoadResult:
    """Validate, standardise and load both tables; write neither on a violation.

    Raises ``ContractViolation`` (after logging the report) when the clean or
    rejected rows break their table contract.  A rerun with the same inputs,
    ``as_of`` and ``loaded_at`` writes identical tables.  Published sinks in the same
    folder change at once; of other sinks, a failure between the two writes leaves the clean
    table new and the rejected table old.
    """
    order = order or STAFF_ARRIVAL
    flagged = with_verdicts(raw, order, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return load_verdicts(flagged, clean_sink, rejected_sink, order, as_of, loaded_at)
    finally:
        flagged.unpersist()


def load_verdicts(
    flagged: DataFrame,
    clean_sink: TableSink,
    rejected_sink: TableSink,
    order: list[str],
    as_of: _dt.date = RUN_DATE,
    loaded_at: _dt.datetime = DEFAULT_LOAD_TIME,
) -> LoadResult:
    """The same load for rows that already have their ``reason``."""
    clean = with_audit_columns(standardize(flagged.where(F.col("reason").isNull()), as_of), loaded_at)
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    rejected = quarantine(flagged, order, loaded_at)
    try:
        check_contract(clean, STAFF_CONTRACT)
        check_contract(rejected, REJECT_CONTRACT)
        return LoadResult(*replace_tables([(clean, clean_sink), (rejected, rejected_sink)]))
    finally:
        clean.unpersist()


def csv_files_records(files: DataFrame) -> DataFrame:
    """Records of whole export files with their file's arrival time."""
    return parse_export_bodies(files, keep=["file_id", "received_at"])


def csv_files_quality_load(files: DataFrame, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Clean records of whole export files: ``file_id, record_no`` and the 20 columns.

    Arrival order is the file's received_at, then file_id, then record_no.
    """
    flagged = with_verdicts(csv_files_records(files), FILE_ARRIVAL, as_of)
    return standardize(flagged.where(F.col("reason").isNull()), as_of, keep=["file_id", "record_no"])


def csv_files_rejects(files: DataFrame, loaded_at: _dt.datetime = DEFAULT_LOAD_TIME, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Quarantine rows of whole export files, numbered in file arrival order."""
    flagged = with_verdicts(csv_files_records(files), FILE_ARRIVAL, as_of)
    return quarantine(flagged, FILE_ARRIVAL, loaded_at)


def load_from_csv_files(
    files: DataFrame,
    clean_sink: TableSink,
    rejected_sink: TableSink,
    as_of: _dt.date = RUN_DATE,
    loaded_at: _dt.datetime = DEFAULT_LOAD_TIME,
) -> LoadResult:
    """The checked batch load, reading whole export files parsed by their own headers."""
    return load_quality_tables(csv_files_records(files), clean_sink, rejected_sink, FILE_ARRIVAL, as_of, loaded_at)


def export_clean_csv(clean: DataFrame, path: str) -> DataFrame:
    """Write clean rows as headed CSV files and return them read back as text.

    Decimals keep their full scale, dates are ``yyyy-MM-dd`` and NULL is an
    empty field, so an empty string returns as NULL.
    """
    rendered = clean.select(*[F.col(c).cast("string").alias(c) for c in CLEAN_COLUMNS])
    write_csv(rendered, path)
    return read_csv_as_text(clean.sparkSession, path, CLEAN_COLUMNS)


def rewrite_report_layout(table: DataFrame, path: str) -> DataFrame:
    """Rewrite the staff table in the reporting layout and read it back."""
    write_report_layout(table, path)
    return read_report_layout(table.sparkSession, path, table)


# --- query entry points ----------------------------------------------------------

def _loaded_clean_rows(raw: DataFrame, order: list[str], name: str, keep: list[str] | None = None) -> DataFrame:
    """Load both tables into a new folder and return the clean rows; verdicts are computed once.

    Rows that break the table contract are reported, and then neither table is written.
    """
    flagged, root = stored(with_verdicts(raw, order)), scratch_path(raw.sparkSession, name)
    try:
        load_verdicts(flagged, *(TableSink("published", root, table=t) for t in ("clean", "rejected")), order)
    except ContractViolation as fault:
        log.warning("neither table was written: %s", fault)
    return standardize(flagged.where(F.col("reason").isNull()), keep=keep)


def csv_files_quality_load_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole export files in ``folder`` into fresh tables and return the clean rows."""
    return _loaded_clean_rows(csv_files_records(extract_files(spark, folder)), FILE_ARRIVAL, "csv-files-load", ["file_id", "record_no"])


def staff_quality_load_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load staff_raw into fresh clean and rejected tables and return the clean rows."""
    return _loaded_clean_rows(staff_raw(spark, folder), STAFF_ARRIVAL, "staff-load")


def export_clean_csv_query(spark: SparkSession, folder: str) -> DataFrame:
    """The clean rows of staff_raw written as CSV and read back as text."""
    from scrubline.plans.quality_load import staff_quality_load_query

    clean = staff_quality_load_query(spark, folder)
    return export_clean_csv(clean, scratch_path(spark, "export-clean-csv"))


def write_report_layout_query(spark: SparkSession, folder: str) -> DataFrame:
    """The staff table rewritten in the reporting layout, read back."""
    return rewrite_report_layout(staff_table(spark, folder), scratch_path(spark, "report-layout"))


# --- command line --------------------------------------------------------------

REJECTED_TABLE_SCHEMA = "reject_id long, raw_data string, reject_reason string, rejected_at timestamp_ntz"


def _sink(target: str, schema: str) -> TableSink:
    """``table:NAME`` is a catalog table, anything else a published table: its folder, and its name in it."""
    if target.startswith("table:"):
        return TableSink("table", target.removeprefix("table:"), schema=schema)
    root, name = os.path.split(target.rstrip("/"))
    return TableSink("published", root or ".", table=name)


def load_files(spark: SparkSession, raw: str, clean: str, rejected: str, as_of: _dt.date, loaded_at: _dt.datetime) -> LoadResult:
    """Load a raw Parquet table, or headed CSV if the path ends in ``.csv``, into folders or ``table:NAME`` tables.

    CSV rows arrive in the order of files and of lines in them.  An export without a
    status column holds active staff.
    """
    order = STAFF_ARRIVAL
    if raw.endswith(".csv"):
        rows, order = with_arrival_order(read_raw_csv(spark, raw)), ["_seq"]
    else:
        rows = spark.read.parquet(raw)
    rows = column_defaults(rows, {"status": "Active"})
    sinks = _sink(clean, STAFF_TABLE_SCHEMA), _sink(rejected, REJECTED_TABLE_SCHEMA)
    return load_quality_tables(rows, *sinks, order, as_of, loaded_at)


def main(argv: list[str] | None = None) -> int:
    """Run the batch load: ``python -m scrubline.plans.load RAW CLEAN REJECTED``, as ``load_files`` takes them.

    On failure the error is logged and re-raised; the session always stops.
    """
    logging.basicConfig(level=logging.INFO, format="%(asctime)s [%(levelname)s] %(message)s")
    p = argparse.ArgumentParser(description="Validate raw staff rows and load the clean and rejected tables.")
    p.add_argument("raw")
    p.add_argument("clean")
    p.add_argument("rejected")
    p.add_argument("--as-of", default=RUN_DATE.isoformat())
    p.add_argument("--loaded-at", default=None)
    args = p.parse_args(argv)
    as_of = _dt.date.fromisoformat(args.as_of)
    loaded_at = _dt.datetime.fromisoformat(args.loaded_at) if args.loaded_at else _dt.datetime.now().replace(microsecond=0)
    spark = SparkSession.builder.appName("staff-quality-load").getOrCreate()
    try:
        result = load_files(spark, args.raw, args.clean, args.rejected, as_of, loaded_at)
        log.info("loaded %d clean and %d rejected rows", result.clean_rows, result.rejected_rows)
        return 0
    except Exception:
        log.exception("load failed")
        raise
    finally:
        spark.stop()


def load_precheck(clean: DataFrame) -> DataFrame:
    """``(check, column_name, violations)`` for every contract check of a load candidate.

    The same checks the load runs before writing, as a report: primary key
    groups, duplicated emails, NULLs in required columns and over-long values,
    zero rows included, so a data team sees what would stop the load.
    """
    key = primary_key_violations(clean, STAFF_CONTRACT.key).agg(F.count(F.lit(1)).alias("violations"))
    key = key.select(F.lit("primary_key").alias("check"), F.lit(STAFF_CONTRACT.key).alias("column_name"), "violations")
    parts = [key]
    for col in STAFF_CONTRACT.unique:
        u = unique_violations(clean, col).agg(F.count(F.lit(1)).alias("violations"))
        parts.append(u.select(F.lit("unique").alias("check"), F.lit(col).alias("column_name"), "violations"))
    exprs = [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in STAFF_CONTRACT.not_null]
    exprs += [F.count_if(F.char_length(F.col(c)) > F.lit(n)).alias(f"w_{c}") for c, n in STAFF_CONTRACT.widths.items()]
    pairs = [f"'not_null', '{c}', nn_{c}" for c in STAFF_CONTRACT.not_null]
    pairs += [f"'width', '{c}', w_{c}" for c in STAFF_CONTRACT.widths]
    counts = clean.agg(*exprs).select(
        F.expr(f"stack({len(pairs)}, {', '.join(pairs)}) AS (check, column_name, violations)")
    )
    out = parts[0]
    for p in parts[1:] + [counts]:
        out = out.unionByName(p)
    return out


def load_precheck_query(spark: SparkSession, folder: str) -> DataFrame:
    """Contract checks of the clean rows one quality run over staff_raw would load."""
    from scrubline.plans.quality_load import staff_quality_load_query

    return load_precheck(staff_quality_load_query(spark, folder))


# --- the same result in DuckDB SQL over a view named ``staff_raw`` ---------------

def _precheck_sql() -> str:
    from scrubline.plans.quality_load import STAFF_QUALITY_LOAD_SQL

    parts = [
        "SELECT 'primary_key' AS \"check\", 'employee_id' AS column_name, "
        "(SELECT count(*) FROM (SELECT employee_id FROM c GROUP BY employee_id "
        "HAVING employee_id IS NULL OR count(*) > 1)) AS violations",
        "SELECT 'unique', 'email', (SELECT count(*) FROM (SELECT email FROM c WHERE email IS NOT NULL "
        "GROUP BY email HAVING count(*) > 1))",
    ]
    parts += [f"SELECT 'not_null', '{col}', count(*) FILTER (WHERE {col} IS NULL) FROM c" for col in STAFF_CONTRACT.not_null]
    parts += [f"SELECT 'width', '{col}', count(*) FILTER (WHERE length({col}) > {n}) FROM c"
              for col, n in STAFF_CONTRACT.widths.items()]
    return f"WITH c AS ({STAFF_QUALITY_LOAD_SQL}) " + " UNION ALL ".join(parts)


LOAD_PRECHECK_SQL = _precheck_sql()


def _export_sql() -> str:
    from scrubline.plans.quality_load import STAFF_QUALITY_LOAD_SQL

    cols = ", ".join(f"nullif(CAST({c} AS VARCHAR), '') AS {c}" for c in CLEAN_COLUMNS)
    return f"SELECT {cols} FROM ({STAFF_QUALITY_LOAD_SQL})"


EXPORT_CLEAN_CSV_SQL = _export_sql()

WRITE_REPORT_LAYOUT_SQL = "SELECT * FROM staff_table"


if __name__ == "__main__":
    sys.exit(main())
