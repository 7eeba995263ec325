"""Structured Streaming quality jobs.

``QualityStream`` validates raw rows as they land, in two streams.  The first stores each
micro-batch of raw rows.  The second groups their ids and emails in Spark's keyed state
store, which keeps the first arrival of every key.  A micro-batch reads and changes
the state of its own keys only, and gets back their first arrivals; a row is a duplicate
if it is not the first on both of its keys.  So verdicts after the last row equal the
batch job's over the whole table, however many keys were seen before.

Clean rows, quarantined rows and a small verdict log go to
separate sinks, one folder per batch id.  A batch that Spark replays after a
restart finds its folders committed (a ``_SUCCESS`` marker) and skips them.  Each
attempt writes to a folder of its own, which takes its place in the sink only when
it is complete.  A batch's progress is written last, so a stop at any
point neither loses nor repeats a row.

Downstream streams read the verdict log and the clean sink as file streams and
keep their aggregates in Spark's checkpointed state store.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.config import DEFAULT_LOAD_TIME, RUN_DATE, checkpoint_root, scratch_path
from scrubline.functions.text import is_blank, normalize_email
from scrubline.operators.ordinals import sequence_number
from scrubline.operators.quarantine import pipe_payload
from scrubline.operators.standardize import CLEAN_COLUMNS, standardize
from scrubline.operators.verdicts import STAFF_ARRIVAL
from scrubline.plans.incremental import verdicts_by_firsts
from scrubline.sources.export_files import parse_extract_files
from scrubline.sources.sinks import read_latest_version
from scrubline.sources.tables import read_existing, table_path
from scrubline.plans.quality_load import STAFF_QUALITY_LOAD_SQL, STAFF_VERDICTS_SQL, _STANDARDIZED

LATE_AFTER_HOURS = 24


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def parquet_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over a folder of Parquet files, or over one Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet"):
        folder, name = os.path.split(path)
        # A single file is read through a one-file pattern rooted at its folder.
        return reader.option("basePath", folder).parquet(os.path.join(folder, name[:-1] + "[" + name[-1] + "]"))
    return reader.parquet(path)


class QualityStream:
    """Streaming quality split under ``root``: landed rows, sinks and checkpoints.

    The state of the keys lies in the second stream's checkpoint.  Where there are more keys than fit
    in the executors' memory, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: _dt.date = RUN_DATE,
                 loaded_at: _dt.datetime = DEFAULT_LOAD_TIME):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.loaded_at = loaded_at
        checkpoint_root(spark)

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _publish(self, df: DataFrame, target: str) -> None:
        """Write ``df`` as the folder ``target``, unless a finished attempt already has.

        The attempt is written aside and moved into place in one step, so readers see all of
        it or nothing.  Unfinished data found in its place is set aside under a name that readers skip.
        """
        if _fs_exists(self.spark, os.path.join(target, "_SUCCESS")):
            return
        attempt = self.path("_attempts", uuid.uuid4().hex)
        df.write.parquet(attempt)
        jvm = self.spark.sparkContext._jvm
        place = jvm.org.apache.hadoop.fs.Path(target)
        fs = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.mkdirs(place.getParent())
        if fs.exists(place):
            fs.rename(place, jvm.org.apache.hadoop.fs.Path(place.getParent(), f"_unfinished-{uuid.uuid4().hex}"))
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(attempt), place):
            raise OSError(f"{attempt} could not be moved to {target}")

    def _write_once(self, df: DataFrame, sink: str, batch_id: int) -> None:
        """Write a batch's folder of a sink unless a finished attempt already wrote it."""
        self._publish(df, self.path(sink, f"batch_id={batch_id}"))

    def _prior(self, sink: str, batch_id: int, schema: str) -> DataFrame:
        found = read_existing(self.spark, self.path(sink))
        if found is None:
            return self.spark.createDataFrame([], schema)
        return found.where(F.col("batch_id") < batch_id).drop("batch_id")

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of raw rows."""
        self._write_once(batch, "landed", batch_id)

    def _first_arrivals(self) -> DataFrame:
        """A stream of the landed rows' keys with the first arrival of each among all rows so far.

        One more key, of kind ``batch``, tells up to which batch the rows have been read.
        """
        schema = self.spark.read.parquet(self.path("landed")).schema
        rows = self.spark.readStream.schema(schema).parquet(self.path("landed"))
        email = normalize_email("email")
        keys = {"id": F.when(~is_blank("employee_id"), F.col("employee_id")), "email": F.when(email != "", email), "batch": F.lit("")}
        entries = F.array(*(F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in keys.items()))
        keyed = rows.select(*STAFF_ARRIVAL, "batch_id", F.inline(entries)).where("key IS NOT NULL")
        return keyed.groupBy("kind", "key").agg(
            F.min(F.struct(*STAFF_ARRIVAL)).alias("first"), F.max("batch_id").alias("upto")).select("kind", "key", "first.*", "upto")

    def judge(self, firsts: DataFrame, batch_id: int) -> None:
        """Judge the rows landed since the last batch by the first arrivals of their keys, and write all sinks."""
        # the stateful part runs once in every attempt, also in a replayed one: only then is the keys' state kept
        attempt = self.path("_attempts", uuid.uuid4().hex)
        firsts.write.parquet(attempt)
        if _fs_exists(self.spark, self.path("progress", f"batch_id={batch_id}", "_SUCCESS")):
            return
        firsts = self.spark.read.parquet(attempt)
        upto = firsts.where("kind = 'batch'").agg(F.max("upto")).first()[0]
        if upto is None:
            return
        before = self._prior("progress", batch_id, "upto long, rejects long, keys long").agg(F.max("upto"), F.sum("rejects")).first()
        landed = self.spark.read.parquet(self.path("landed")).where(
            (F.col("batch_id") > (-1 if before[0] is None else before[0])) & (F.col("batch_id") <= upto)).drop("batch_id")

        flagged = verdicts_by_firsts(landed, firsts, self.as_of).persist(StorageLevel.MEMORY_AND_DISK)
        clean = standardize(flagged.where(F.col("reason").isNull()), self.as_of, keep=["rec_id"])
        self._write_once(clean, "clean", batch_id)

        rejected = flagged.where(F.col("reason").isNotNull()).select(
            *STAFF_ARRIVAL, pipe_payload().alias("raw_data"), F.col("reason").alias("reject_reason")
        )
        numbered = sequence_number(rejected, STAFF_ARRIVAL, name="reject_id", start=(before[1] or 0) + 1)
        quarantine = numbered.select(
            "reject_id", "raw_data", "reject_reason",
            F.lit(self.loaded_at).cast("timestamp_ntz").alias("rejected_at"),
        )
        self._write_once(quarantine, "quarantine", batch_id)

        verdicts = flagged.select("rec_id", "received_at", F.col("reason").alias("reject_reason"))
        self._write_once(verdicts, "verdicts", batch_id)
        rejects = flagged.where(F.col("reason").isNotNull()).count()
        done = self.spark.createDataFrame([(upto, rejects, firsts.count())], "upto long, rejects long, keys long")
        self._write_once(done, "progress", batch_id)
        flagged.unpersist()

    def _start(self, rows: DataFrame, step, name: str, mode: str, drain: bool):
        writer = rows.writeStream.outputMode(mode).foreachBatch(step).option("checkpointLocation", self.path("checkpoints", name))
        query = (writer.trigger(availableNow=True) if drain else writer).start()
        if drain:
            query.awaitTermination()
        return query

    def run(self, source: DataFrame, trigger_once: bool = True) -> list:
        """Start (or resume) both streams; with ``trigger_once`` drain what is there and stop."""
        if not trigger_once and not _fs_exists(self.spark, self.path("landed")):
            # an empty first batch, so that the second stream knows the columns
            self.land(self.spark.createDataFrame([], source.schema), -1)
        landing = self._start(source, self.land, "land", "append", trigger_once)
        return [landing, self._start(self._first_arrivals(), self.judge, "judge", "update", trigger_once)]

    def clean_rows(self) -> DataFrame:
        """The clean sink: ``rec_id`` and the 20 standardised columns."""
        return self.spark.read.parquet(self.path("clean")).select("rec_id", *CLEAN_COLUMNS)

    def quarantine_rows(self) -> DataFrame:
        """The quarantine sink: rows as in the batch job's rejected table."""
        return self.spark.read.parquet(self.path("quarantine")).select(
            "reject_id", "raw_data", "reject_reason", "rejected_at"
        )

    # --- downstream streams ------------------------------------------------

    def _snapshot(self, name: str):
        """Write each complete-mode result as a new version; readers take the newest."""
        target = self.path("results", name)

        def write(df: DataFrame, batch_id: int) -> None:
            self._publish(df, os.path.join(target, f"version={batch_id + 1}"))

        return write

    def hourly_rejects(self) -> DataFrame:
        """Rejected rows per arrival hour and reason, kept in the state store.

        There is no watermark: a late row still lands in its hour, and the
        number of (hour, reason) groups stays small.
        """
        schema = "rec_id long, received_at timestamp_ntz, reject_reason string, batch_id int"
        verdicts = self.spark.readStream.schema(schema).parquet(self.path("verdicts"))
        counts = (
            verdicts.where(F.col("reject_reason").isNotNull())
            .groupBy(F.window("received_at", "1 hour").alias("w"), "reject_reason")
            .agg(F.count(F.lit(1)).alias("rejects"))
            .select(F.col("w.start").alias("window_start"), "reject_reason", "rejects")
        )
        q = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(self._snapshot("hourly_rejects"))
            .option("checkpointLocation", self.path("checkpoints", "hourly"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return self._read_result("hourly_rejects", "window_start timestamp_ntz, reject_reason string, rejects long")

    def department_headcount(self) -> DataFrame:
        """Running count of clean rows per department, kept in the state store."""
        schema = self.spark.read.parquet(self.path("clean")).schema
        clean = self.spark.readStream.schema(schema).parquet(self.path("clean"))
        counts = clean.groupBy("department").agg(F.count(F.lit(1)).alias("employees"))
        q = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(self._snapshot("department_headcount"))
            .option("checkpointLocation", self.path("checkpoints", "departments"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return self._read_result("department_headcount", "department string, employees long")

    def _read_result(self, name: str, schema: str) -> DataFrame:
        latest = read_latest_version(self.spark, self.path("results", name))
        return latest if latest is not None else self.spark.createDataFrame([], schema)


def late_records(raw_stream: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Rows received more than ``hours`` after export, with their lag in hours."""
    lag = F.expr("timestampdiff(MICROSECOND, extracted_at, received_at)")
    return raw_stream.where(lag > F.lit(hours * 3600 * 1_000_000)).select(
        "rec_id", "extracted_at", "received_at", (lag / F.lit(3600.0 * 1_000_000)).alias("lag_hours")
    )


def run_to_sink(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append a stream to a Parquet file sink (exactly once with the checkpoint) and drain it."""
    q = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# --- query entry points ----------------------------------------------------------

def _raw_source(spark: SparkSession, folder: str) -> DataFrame:
    path = table_path(folder, "staff_raw")
    return parquet_stream(spark, path, spark.read.parquet(path).schema)


def _split(spark: SparkSession, folder: str) -> QualityStream:
    stream = QualityStream(spark, scratch_path(spark, "quality-stream"))
    stream.run(_raw_source(spark, folder))
    return stream


def stream_quality_split_query(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sink of the streaming quality split over staff_raw."""
    return _split(spark, folder).clean_rows()


def stream_quality_quarantine_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine sink of the streaming quality split over staff_raw."""
    return _split(spark, folder).quarantine_rows()


def stream_reject_counts_hourly_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly reject counts per reason from the streaming quality split."""
    return _split(spark, folder).hourly_rejects()


def stream_department_headcount_query(spark: SparkSession, folder: str) -> DataFrame:
    """Running clean headcount per department from the streaming quality split."""
    return _split(spark, folder).department_headcount()


def stream_late_records_query(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows of staff_raw routed to their own sink by a stream."""
    root = scratch_path(spark, "late-records")
    run_to_sink(late_records(_raw_source(spark, folder)), os.path.join(root, "late"), os.path.join(root, "checkpoint"))
    return spark.read.parquet(os.path.join(root, "late"))


def stream_extract_file_ingest_query(spark: SparkSession, folder: str) -> DataFrame:
    """Records of export files parsed by a stream as the files land."""
    path = table_path(folder, "extract_files")
    files = parquet_stream(spark, path, spark.read.parquet(path).schema, max_files=1)
    root = scratch_path(spark, "file-ingest")
    run_to_sink(parse_extract_files(files), os.path.join(root, "records"), os.path.join(root, "checkpoint"))
    return spark.read.parquet(os.path.join(root, "records"))


# --- the same results in DuckDB SQL over views named after the tables ------------


STREAM_QUALITY_SPLIT_SQL = f"SELECT rec_id, {_STANDARDIZED} FROM {STAFF_VERDICTS_SQL} WHERE reason IS NULL"

STREAM_DEPARTMENT_HEADCOUNT_SQL = f"""
SELECT department, count(*) AS employees FROM ({STAFF_QUALITY_LOAD_SQL}) GROUP BY department
"""

STREAM_REJECT_COUNTS_HOURLY_SQL = f"""
SELECT date_trunc('hour', received_at) AS window_start, reason AS reject_reason, count(*) AS rejects
FROM {STAFF_VERDICTS_SQL} WHERE reason IS NOT NULL GROUP BY 1, 2
"""

STREAM_LATE_RECORDS_SQL = """
SELECT rec_id, extracted_at, received_at,
       date_diff('microsecond', extracted_at, received_at) / 3600000000.0 AS lag_hours
FROM staff_raw WHERE date_diff('microsecond', extracted_at, received_at) > 86400000000
"""
