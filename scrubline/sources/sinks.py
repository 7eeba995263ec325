"""Writing tables: replace-in-place loads, headed CSV folders and report layouts."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scrubline.sources.published import PublishedTables


@dataclass(frozen=True)
class TableSink:
    """Where a load writes one table.

    ``kind`` is ``"path"`` (a versioned folder: each load adds a new complete
    version and readers take the newest, so nothing is deleted), ``"table"`` (a catalog
    table, created if absent, otherwise overwritten through ``insertInto`` so
    its definition stays), ``"published"`` (the table named ``table`` of the published tables
    under the folder ``target``; those of one folder change together) or ``"jdbc"`` (rows replaced by TRUNCATE then insert,
    keeping the table's DDL, indexes and views).  ``options`` go to the writer;
    for JDBC they carry ``url``, ``dbtable`` and the credentials, which the
    caller supplies (there are no defaults).  ``schema`` is the column list with which
    an absent catalog table is created; without one it takes the columns of its first load.
    """

    kind: str
    target: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)
    schema: str | None = None
    table: str | None = None


def replace_tables(loads: list[tuple[DataFrame, TableSink]]) -> list[int]:
    """Replace the rows of several sinks and return how many rows each got, counted as they are written.

    Published tables of one folder change at once; the other sinks change one after another.
    """
    counts, published = [0] * len(loads), {}
    for at, (df, sink) in enumerate(loads):
        if sink.kind == "published":
            published.setdefault(sink.target, {})[at] = (sink.table, df)
    for root, tables in published.items():
        written = PublishedTables(loads[0][0].sparkSession, root).publish(dict(tables.values()))["tables"]
        for at, (name, _) in tables.items():
            counts[at] = written[name]["rows"]
    for at, (df, sink) in enumerate(loads):
        if sink.kind != "published":
            counted = Observation()
            replace_rows(df.observe(counted, F.count(F.lit(1)).alias("rows")), sink)
            counts[at] = counted.get["rows"]
    return counts


def replace_rows(df: DataFrame, sink: TableSink) -> None:
    """Replace every row of the sink with ``df``, keeping the sink's definition.

    A path sink gets a new version; a catalog table is overwritten in place by
    ``insertInto``; a JDBC table is truncated and refilled.
    """
    spark = df.sparkSession
    if sink.kind == "path":
        write_new_version(df, sink.target)
    elif sink.kind == "table":
        if sink.schema:
            create_table(spark, sink.target, sink.schema, sink.fmt)
        if spark.catalog.tableExists(sink.target):
            cols = spark.table(sink.target).columns
            df.select(*cols).write.insertInto(sink.target, overwrite=True)
        else:
            df.write.format(sink.fmt).options(**sink.options).saveAsTable(sink.target)
    elif sink.kind == "jdbc":
        (
            df.write.format("jdbc")
            .options(**sink.options)
            .option("dbtable", sink.target)
            .option("truncate", "true")
            .mode("overwrite")
            .save()
        )
    else:
        raise ValueError(f"unknown sink kind {sink.kind!r}")


def read_sink(spark: SparkSession, sink: TableSink) -> DataFrame:
    """Read a sink back for reporting."""
    if sink.kind == "path":
        return read_latest_version(spark, sink.target)
    if sink.kind == "table":
        return spark.table(sink.target)
    if sink.kind == "published":
        return PublishedTables(spark, sink.target).read(sink.table)
    return spark.read.format("jdbc").options(**sink.options).option("dbtable", sink.target).load()


def create_table(spark: SparkSession, name: str, schema: str, fmt: str = "parquet", partitioned_by=None) -> None:
    """``CREATE TABLE IF NOT EXISTS`` from a DDL column list."""
    part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {fmt}{part}")


# CSV writer settings that keep text exactly: fields holding commas, quotes or
# line breaks are quoted with quotes doubled, spaces are kept, NULL is an empty
# field and an empty string a quoted empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write a folder of headed UTF-8 CSV files, one per task, columns in order."""
    out = df.select(*(columns or df.columns))
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rows of a folder that ``write_csv`` wrote, every column as text; an empty text comes back as NULL.

    Spark's reader streams through each file, whatever its size.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    rows = spark.read.schema(schema).options(**CSV_WRITE_OPTIONS).option("multiLine", "true").csv(path)
    return rows.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])


# Columns that name the folders of the report layout, and those by which single rows are looked up.
LAYOUT_KEYS = ["salary_band", "status"]
LOOKUP_COLUMNS = ["employee_id", "email"]


def write_report_layout(table: DataFrame, path: str, partitions: int | None = None) -> None:
    """Rewrite a staff table partitioned by salary band and status, rows in each
    file sorted by department, then hire date.

    Rows are range-partitioned on (band, status, department, hire date), so a
    band and status holding a third of the table is written by many tasks, each
    sorted already in partition order; NULL status gets its own folder.  A folder
    name cannot hold an empty string, so rows with an empty band or status lie in the
    NULL folder and an ordinary column, ``blank_keys``, tells which of the two is empty.

    Ids and emails are spread over all files.  Each row group has a Bloom filter of them, so a look-up of
    one id or email skips nearly all row groups that do not hold it.
    """
    spark = table.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = ["salary_band", "status", "department", "hire_date"]
    blank = F.concat_ws(",", *[F.when(F.col(c) == "", c) for c in LAYOUT_KEYS])
    laid = table.withColumn("blank_keys", blank).repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    blooms = {f"parquet.bloom.filter.{k}#{c}": v for c in LOOKUP_COLUMNS for k, v in (("enabled", "true"), ("adaptive.enabled", "true"))}
    laid.write.mode("errorifexists").options(**blooms).partitionBy(*LAYOUT_KEYS).parquet(path)


def read_report_layout(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a report layout back with the original column order and types.

    Only rows from NULL folders need their empty strings restored.  They are read
    apart, so a filter on band or status still skips folders in both reads.
    """
    rows = spark.read.schema(StructType([*like.schema, StructField("blank_keys", StringType())])).parquet(path)
    named = rows.where(" AND ".join(f"{c} IS NOT NULL" for c in LAYOUT_KEYS))
    unnamed = rows.where(" OR ".join(f"{c} IS NULL" for c in LAYOUT_KEYS)).withColumns(
        {c: F.when(F.find_in_set(F.lit(c), "blank_keys") > 0, "").otherwise(F.col(c)) for c in LAYOUT_KEYS})
    return named.unionByName(unnamed).select(*like.columns)


# --- versioned tables: swap a whole table in one step ---------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write finished (``_SUCCESS`` present)."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None when there is none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(root, f"version={versions[-1]}"))


def write_new_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table under ``root`` and return its number.

    Readers take the newest version with a ``_SUCCESS`` marker, which Spark writes
    only after every task has committed, so they see the old table or the whole
    new one, never a mix.  Old versions stay for readers still using them.
    """
    versions = committed_versions(df.sparkSession, root)
    number = (versions[-1] + 1) if versions else 1
    df.write.mode("errorifexists").parquet(os.path.join(root, f"version={number}"))
    return number
