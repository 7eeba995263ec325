"""Incremental loading by arrival day, with the keys already seen kept as state.

A row is a duplicate when any earlier-arriving row, of any day, has its raw
employee id or normalised email.  The state is one row per key with the
arrival of its first row, so a day's verdicts need only that day's rows and
the state, never the earlier days' rows.  A run takes the pending days in order,
one or several at a time, writes each day's clean and rejected rows and
the keys not seen before into new folders of its own, and then commits by appending
the list of days it finished.  A run only counts once its commit rows exist.
After a stop the next run starts from the first day no commit names.

Because arrivals are totally ordered and the state holds, per key, the least
arrival of every row loaded so far, rerunning a finished day gives the same
verdicts as the first time.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.config import DEFAULT_LOAD_TIME, RUN_DATE, scratch_path
from scrubline.functions.parse import parse_date
from scrubline.functions.rules import invalid_email, missing_required, reason_column
from scrubline.functions.text import is_blank, normalize_email
from scrubline.operators.ordinals import sequence_number
from scrubline.operators.quarantine import REJECT_COLUMNS, pipe_payload
from scrubline.operators.standardize import CLEAN_COLUMNS, standardize
from scrubline.operators.verdicts import STAFF_ARRIVAL
from scrubline.sources.tables import read_existing, staff_raw
from scrubline.plans.quality_load import STAFF_VERDICTS_SQL, _STANDARDIZED

# Days of a backlog that are loaded and committed together.
DAYS_PER_COMMIT = 92
KEY_STATE_SCHEMA = "kind string, key string, received_at timestamp_ntz, rec_id long"


def _keys(raw: DataFrame) -> DataFrame:
    """``(kind, key, received_at, rec_id)`` for every non-blank id and email of the rows."""
    email = normalize_email("email")
    ids = raw.where(~is_blank("employee_id")).select(
        F.lit("id").alias("kind"), F.col("employee_id").alias("key"), *STAFF_ARRIVAL
    )
    emails = raw.where(email != "").select(F.lit("email").alias("kind"), email.alias("key"), *STAFF_ARRIVAL)
    return ids.unionByName(emails)


def first_arrivals(keys: DataFrame) -> DataFrame:
    """Per (kind, key), the arrival of its first row (a map-side partial aggregate)."""
    first = F.min(F.struct(*[F.col(c) for c in STAFF_ARRIVAL])).alias("_f")
    return keys.groupBy("kind", "key").agg(first).select("kind", "key", *[F.col("_f")[c].alias(c) for c in STAFF_ARRIVAL])


def verdicts_against_state(batch: DataFrame, state: DataFrame, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """``batch`` rows with ``reason``, duplicates judged against state and batch together.

    A batch row is first on a key only when it holds the least arrival among
    the state entry and the batch rows of that key.
    """
    return verdicts_by_firsts(batch, first_arrivals(_keys(batch).unionByName(state.select("kind", "key", *STAFF_ARRIVAL))), as_of)


def verdicts_by_firsts(batch: DataFrame, firsts: DataFrame, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """``batch`` rows with ``reason``, given the first arrival of each of their keys.

    Winners are matched back on the unique arrival columns.
    """
    winners = firsts.groupBy(*STAFF_ARRIVAL).agg(
        F.max(F.when(F.col("kind") == "id", True)).alias("_first_id"),
        F.max(F.when(F.col("kind") == "email", True)).alias("_first_email"),
    )
    flagged = batch.join(winners, STAFF_ARRIVAL, "left").withColumn("_hire", parse_date("hire_date"))
    email = normalize_email("email")
    dup = (~is_blank("employee_id") & F.col("_first_id").isNull()) | ((email != "") & F.col("_first_email").isNull())
    hire = F.col("_hire") > F.lit(as_of)
    reason = reason_column(missing_required(), dup, invalid_email("email"), hire)
    return flagged.withColumn("reason", reason).drop("_first_id", "_first_email", "_hire")


def _write_days(df: DataFrame, path: str, partitions: int) -> None:
    """Write rows into a new folder with one subfolder per ``load_day``.

    Range partitioning on (day, rec_id) keeps each task to a few neighbouring
    days, so a day becomes a few files rather than one per task, and a busy
    day is still split over several tasks.
    """
    laid = df.repartitionByRange(partitions, "load_day", "rec_id").sortWithinPartitions("load_day")
    laid.write.mode("errorifexists").partitionBy("load_day").parquet(path)


class IncrementalLoader:
    """Day-by-day loader keeping its state under ``root``.

    Each run writes new folders only, named by a run id: ``root/clean/run_id=R``
    and ``root/rejected/run_id=R`` (with one ``load_day`` subfolder per day),
    and ``root/state/run_id=R`` (the keys that the run saw first).  The run then
    appends one row per day it finished to ``root/commits``.  Readers take, for
    each day, the output of the latest committed run that wrote it, so a rerun
    of a day replaces that day alone, and a run that stopped before its commit
    is ignored.  Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: _dt.date = RUN_DATE,
                 loaded_at: _dt.datetime = DEFAULT_LOAD_TIME):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.loaded_at = loaded_at

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _commits(self) -> DataFrame | None:
        return read_existing(self.spark, self._path("commits"))

    def finished_days(self) -> list[_dt.date]:
        """Days named by a commit, in order."""
        commits = self._commits()
        if commits is None:
            return []
        return [r[0] for r in commits.select("load_day").distinct().orderBy("load_day").collect()]

    def _last_run(self) -> int:
        commits = self._commits()
        return 0 if commits is None else commits.agg(F.max("run")).first()[0] or 0

    def _state(self) -> DataFrame:
        """The keys seen by committed runs; a key that was loaded again may have several rows."""
        commits = self._commits()
        if commits is None:
            return self.spark.createDataFrame([], KEY_STATE_SCHEMA)
        rows = self.spark.read.parquet(self._path("state"))
        return rows.join(commits.select("run_id").distinct(), "run_id", "left_semi").drop("run_id")

    def run(self, raw: DataFrame, days: list[_dt.date] | None = None, days_per_commit: int = DAYS_PER_COMMIT) -> list[_dt.date]:
        """Load ``days`` (default: every arrival day no commit names yet); return them.

        Each ``days_per_commit`` days are committed together: a
        daily run has one, and a long backlog is cheaper in few large steps.  A stop keeps what
        was committed.  Arrival days are listed with one aggregate (one row per day).
        """
        day = F.to_date("received_at")
        if days is None:
            present = [r[0] for r in raw.select(day.alias("d")).distinct().orderBy("d").collect()]
            done = set(self.finished_days())
            days = [d for d in present if d not in done]
        days = sorted(days)
        for first in range(0, len(days), days_per_commit):
            self._load_days(raw, days[first : first + days_per_commit])
        return days

    def _load_days(self, raw: DataFrame, days: list[_dt.date]) -> None:
        """Load some days and commit them together."""
        day = F.to_date("received_at")
        run = self._last_run() + 1
        run_id = f"{run:08d}-{uuid.uuid4().hex[:8]}"
        # the range lets the reader skip files and row groups of other days
        time = lambda d: F.lit(d.isoformat()).cast("timestamp_ntz")
        during = (F.col("received_at") >= time(days[0])) & (F.col("received_at") < time(days[-1] + _dt.timedelta(days=1)))
        batch = raw.where(during & day.isin(days)).withColumn("load_day", day)
        state = self._state().join(_keys(batch).select("kind", "key"), ["kind", "key"], "left_semi")
        flagged = verdicts_against_state(batch, state, self.as_of).persist(StorageLevel.MEMORY_AND_DISK)
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        try:
            clean = standardize(flagged.where(F.col("reason").isNull()), self.as_of, keep=["load_day", "rec_id"])
            _write_days(clean, self._path("clean", f"run_id={run_id}"), n)
            rejected = flagged.where(F.col("reason").isNotNull()).select(
                "load_day", "rec_id", "received_at", pipe_payload().alias("raw_data"),
                F.col("reason").alias("reject_reason"),
                F.lit(self.loaded_at).cast("timestamp_ntz").alias("rejected_at"),
            )
            _write_days(rejected, self._path("rejected", f"run_id={run_id}"), n)
        finally:
            flagged.unpersist()

        mine, seen = first_arrivals(_keys(batch)).alias("mine"), state.alias("seen")
        earlier = " AND ".join(["mine.kind = seen.kind", "mine.key = seen.key",
                                "(seen.received_at, seen.rec_id) <= (mine.received_at, mine.rec_id)"])
        mine.join(seen, F.expr(earlier), "left_anti").write.mode("errorifexists").parquet(self._path("state", f"run_id={run_id}"))
        commit = self.spark.createDataFrame([(d, run, run_id) for d in days], "load_day date, run long, run_id string")
        commit.write.mode("append").parquet(self._path("commits"))

    def _latest(self, name: str) -> DataFrame:
        winners = self._commits().groupBy("load_day").agg(F.max(F.struct("run", "run_id")).alias("_w")).select(
            "load_day", F.col("_w.run_id").alias("run_id")
        )
        rows = self.spark.read.parquet(self._path(name))
        return rows.join(winners, ["run_id", "load_day"], "left_semi")

    def clean_rows(self) -> DataFrame:
        """Every committed day's clean rows, from the latest run of each day."""
        return self._latest("clean").select("load_day", *CLEAN_COLUMNS)

    def rejected_rows(self) -> DataFrame:
        """Every committed day's rejected rows, from the latest run of each day."""
        return self._latest("rejected").select("load_day", "rec_id", "raw_data", "reject_reason", "rejected_at")

    def versions(self) -> DataFrame:
        """``(version, load_day, clean_rows, rejected_rows)``: how many rows both tables held after each committed day.

        A commit makes the rows of both tables visible at once.  No later day changes a
        verdict, so the tables of an earlier version are the rows up to its day.
        """
        days = self._commits().select("load_day").distinct()
        for name in ("clean", "rejected"):
            days = days.join(self._latest(name).groupBy("load_day").agg(F.count(F.lit(1)).alias(name)), "load_day", "left")
        # one row per day
        so_far = Window.orderBy("load_day")
        total = lambda name: F.sum(F.coalesce(name, F.lit(0))).over(so_far).alias(f"{name}_rows")
        return days.select(F.row_number().over(so_far).cast("long").alias("version"), "load_day", total("clean"), total("rejected"))

    def read_version(self, version: int) -> tuple[DataFrame, DataFrame]:
        """The clean and the rejected table as they were after the day of ``version``."""
        day = self.finished_days()[version - 1]
        clean, rejected = (self._latest(name).where(F.col("load_day") <= F.lit(day)) for name in ("clean", "rejected"))
        return clean.select(CLEAN_COLUMNS), sequence_number(rejected, STAFF_ARRIVAL, "reject_id").select(REJECT_COLUMNS)


def incremental_daily_load(raw: DataFrame, root: str, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Load every pending arrival day of ``raw`` under ``root`` and return all clean rows."""
    loader = IncrementalLoader(raw.sparkSession, root, as_of)
    loader.run(raw)
    return loader.clean_rows()


def incremental_daily_load_query(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental load of staff_raw into a fresh folder, returning the clean rows by day."""
    return incremental_daily_load(staff_raw(spark, folder), scratch_path(spark, "incremental-load"))


def versioned_load_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load staff_raw day by day into a fresh folder; how many rows both tables held after each day."""
    loader = IncrementalLoader(spark, scratch_path(spark, "versioned-load"))
    loader.run(staff_raw(spark, folder))
    return loader.versions()


# --- the same results in DuckDB SQL over views named after the tables ------------


INCREMENTAL_DAILY_LOAD_SQL = (
    f"SELECT CAST(received_at AS DATE) AS load_day, {_STANDARDIZED} FROM {STAFF_VERDICTS_SQL} WHERE reason IS NULL"
)

VERSIONED_LOAD_SQL = f"""
WITH d AS (SELECT CAST(received_at AS DATE) AS load_day, count(*) FILTER (WHERE reason IS NULL) AS c,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS r FROM {STAFF_VERDICTS_SQL} GROUP BY 1)
SELECT row_number() OVER (ORDER BY load_day) AS version, load_day, CAST(sum(c) OVER (ORDER BY load_day) AS BIGINT) AS clean_rows,
       CAST(sum(r) OVER (ORDER BY load_day) AS BIGINT) AS rejected_rows FROM d
"""
