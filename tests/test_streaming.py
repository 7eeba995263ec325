"""Streams give the batch results, across micro-batches and after a restart."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from scrubline.functions.text import normalize_email
from scrubline.plans.quality_load import staff_quality_load_query, staff_quality_rejects_query
from scrubline.sources.export_files import parse_extract_files
from scrubline.streaming.quality_stream import QualityStream, late_records, parquet_stream, run_to_sink


def land(raw, folder, parts):
    """Write the raw rows as files in arrival order, one file per arrival-time slice."""
    bounds = raw.select(F.percentile_approx(F.unix_micros(F.col("received_at").cast("timestamp")),
                                            [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None] + list(bounds) + [None]
    micros = F.unix_micros(F.col("received_at").cast("timestamp"))
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (micros > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (micros <= edges[i + 1])
        raw.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))
        time.sleep(0.05)


def test_split_stream_with_restart_equals_batch(spark, small, scratch):
    raw = spark.read.parquet(os.path.join(small, "staff_raw.parquet"))
    source_dir = os.path.join(scratch, "landing")
    os.makedirs(source_dir)
    staged = os.path.join(scratch, "staged")
    land(raw, staged, 4)
    stream = QualityStream(spark, os.path.join(scratch, "stream"))
    parts = sorted(os.listdir(staged))
    for name in parts[:2]:
        for f in os.listdir(os.path.join(staged, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, name, f), os.path.join(source_dir, f"{name}-{f}"))
    stream.run(parquet_stream(spark, source_dir, raw.schema, max_files=1))
    for name in parts[2:]:
        for f in os.listdir(os.path.join(staged, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, name, f), os.path.join(source_dir, f"{name}-{f}"))
        time.sleep(0.05)
    stream = QualityStream(spark, os.path.join(scratch, "stream"))
    stream.run(parquet_stream(spark, source_dir, raw.schema, max_files=1))
    assert len(os.listdir(os.path.join(scratch, "stream", "clean"))) == 2
    # the second run only got the keys of its own rows back from the state store
    landed = spark.read.parquet(stream.path("landed"))
    keys = lambda rows: rows.where("trim(employee_id) != ''").select("employee_id").distinct().count() + rows.select(
        normalize_email("email").alias("email")).where("email != ''").distinct().count() + 1
    done = spark.read.parquet(stream.path("progress")).where("batch_id = 1").first()
    assert done["keys"] == keys(landed.where("batch_id >= 2")) < keys(landed)
    got = stream.clean_rows().drop("rec_id")
    assert rows_of(got.collect()) == rows_of(staff_quality_load_query(spark, small).collect())
    assert rows_of(stream.quarantine_rows().collect()) == rows_of(staff_quality_rejects_query(spark, small).collect())
    hourly = {(r.window_start, r.reject_reason): r.rejects for r in stream.hourly_rejects().collect()}
    assert sum(hourly.values()) == staff_quality_rejects_query(spark, small).count()
    depts = {r.department: r.employees for r in stream.department_headcount().collect()}
    want = {r.department: r["count"] for r in staff_quality_load_query(spark, small).groupBy("department").count().collect()}
    assert depts == want


def test_replayed_batch_is_skipped(spark, small, scratch):
    path = os.path.join(small, "staff_raw.parquet")
    stream = QualityStream(spark, os.path.join(scratch, "stream"))
    stream.run(parquet_stream(spark, path, spark.read.parquet(path).schema))
    first = rows_of(stream.clean_rows().collect())
    stream.land(spark.read.parquet(path), 0)
    stream.judge(spark.createDataFrame([], "kind string, key string, received_at timestamp_ntz, rec_id long, upto int"), 0)
    assert rows_of(stream.clean_rows().collect()) == first


def test_late_records_stream(spark, small, scratch):
    path = os.path.join(small, "staff_raw.parquet")
    raw = spark.read.parquet(path)
    sink, ck = os.path.join(scratch, "late"), os.path.join(scratch, "ck")
    run_to_sink(late_records(parquet_stream(spark, path, raw.schema)), sink, ck)
    run_to_sink(late_records(parquet_stream(spark, path, raw.schema)), sink, ck)
    got = spark.read.parquet(sink)
    lag = F.expr("timestampdiff(MICROSECOND, extracted_at, received_at)")
    assert got.count() == raw.where(lag > 24 * 3600 * 1_000_000).count()
    assert got.select("rec_id").distinct().count() == got.count()


def test_stop_between_sinks_then_replay(spark, small, scratch, monkeypatch):
    path = os.path.join(small, "staff_raw.parquet")
    source = parquet_stream(spark, path, spark.read.parquet(path).schema)
    stream = QualityStream(spark, os.path.join(scratch, "stream"))
    real = stream._write_once

    def stop_after_clean(df, sink, batch_id):
        if sink == "quarantine":
            raise RuntimeError("stopped")  # made-up failure between two sinks
        real(df, sink, batch_id)

    monkeypatch.setattr(stream, "_write_once", stop_after_clean)
    with pytest.raises(Exception, match="stopped"):
        stream.run(source)
    monkeypatch.undo()
    stream = QualityStream(spark, os.path.join(scratch, "stream"))
    stream.run(source)
    got = stream.clean_rows().drop("rec_id")
    assert rows_of(got.collect()) == rows_of(staff_quality_load_query(spark, small).collect())
    assert rows_of(stream.quarantine_rows().collect()) == rows_of(staff_quality_rejects_query(spark, small).collect())


def test_file_ingest_goes_on_after_a_restart(spark, small, scratch):
    """Files that land between two runs are parsed once each."""
    files = spark.read.parquet(os.path.join(small, "extract_files.parquet"))
    landing, sink, checkpoint = (os.path.join(scratch, n) for n in ("landing", "records", "checkpoint"))
    ids = [r.file_id for r in files.select("file_id").orderBy("file_id").collect()]
    for part in (ids[:1], ids[1:], []):
        if part:
            files.where(F.col("file_id").isin(part)).write.mode("append").parquet(landing)
        run_to_sink(parse_extract_files(parquet_stream(spark, landing, files.schema)), sink, checkpoint)
        done = files.where(F.col("file_id") <= ids[0]) if part == ids[:1] else files
        assert rows_of(spark.read.parquet(sink).collect()) == rows_of(parse_extract_files(done).collect())
