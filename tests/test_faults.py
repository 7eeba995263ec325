"""Damaged state, unfinished output and hard export files; all of it is made up for these tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from scrubline.functions.text import normalize_email
from scrubline.operators.dirty import inject_dirty_copy
from scrubline.plans.incremental import IncrementalLoader
from scrubline.plans.merge import append_to_reject_log
from scrubline.plans.quality_load import staff_quality_load_query, staff_quality_rejects_query
from scrubline.sources.export_files import parse_export_bodies
from scrubline.streaming.quality_stream import QualityStream


def process(stream, raw):
    """Land and judge ``raw`` as batch 0, as the two streams do."""
    stream.land(raw, 0)
    keys = F.inline(F.array(*(F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in (
        ("id", F.expr("if(trim(employee_id) != '', employee_id, NULL)")), ("email", F.nullif(normalize_email("email"), F.lit(""))),
        ("batch", F.lit(""))))))
    firsts = raw.select("received_at", "rec_id", keys).where("key IS NOT NULL").groupBy("kind", "key").agg(
        F.min(F.struct("received_at", "rec_id")).alias("first"), F.lit(0).alias("upto"))
    stream.judge(firsts.select("kind", "key", "first.*", "upto"), 0)


def damaged(*parts):
    os.makedirs(os.path.join(*parts))
    with open(os.path.join(*parts, "part-0.parquet"), "w") as f:
        f.write("this is not a Parquet file")


def test_unreadable_state_is_an_error(spark, scratch):
    damaged(scratch, "loader", "commits")
    with pytest.raises(Exception, match="(?i)parquet"):
        IncrementalLoader(spark, os.path.join(scratch, "loader")).finished_days()
    damaged(scratch, "stream", "progress", "batch_id=0")
    with pytest.raises(Exception, match="(?i)parquet"):
        QualityStream(spark, os.path.join(scratch, "stream"))._prior("progress", 1, "upto long").count()
    damaged(scratch, "log")
    with pytest.raises(Exception, match="(?i)parquet"):
        append_to_reject_log(os.path.join(scratch, "log"), spark.range(1))


def test_data_of_an_unfinished_attempt_is_never_read(spark, small, scratch):
    raw = spark.read.parquet(os.path.join(small, "staff_raw.parquet"))
    root = os.path.join(scratch, "stream")
    process(QualityStream(spark, root), raw)
    for sink in ("landed", "clean", "quarantine", "verdicts", "progress"):
        os.remove(os.path.join(root, sink, "batch_id=0", "_SUCCESS"))
    stream = QualityStream(spark, root)
    process(stream, raw)
    assert rows_of(stream.clean_rows().drop("rec_id").collect()) == rows_of(staff_quality_load_query(spark, small).collect())
    assert rows_of(stream.quarantine_rows().collect()) == rows_of(staff_quality_rejects_query(spark, small).collect())


def test_export_files_with_hard_fields(spark):
    quotes = '""' * 100_000
    body = f'employee_id,first_name,email\r\n1,An\ra,x\r\n2,"{quotes}","y"\r\n3,"a\r\nb",z\n4,\rb,w\r'
    rows = parse_export_bodies(spark.createDataFrame([(1, body), (2, " employee_id ,first_name\n5,b")], "file_id long, body string"))
    got = {(r.file_id, r.record_no): (r.employee_id, r.first_name, r.email) for r in rows.collect()}
    assert got == {(1, 1): ("1", "An\ra", "x"), (1, 2): ("2", '"' * 100_000, "y"), (1, 3): ("3", "a\r\nb", "z"),
                   (1, 4): ("4", "\rb", "w\r"), (2, 1): (None, "b", None)}


def test_salary_styles_are_even_and_copies_have_salaries(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "staff_table.parquet"))
    rows = [r.salary for r in inject_dirty_copy(table).select("salary").collect() if r.salary]
    for style in (lambda s: s.isdigit(), lambda s: s[0] == "$" and "," not in s, lambda s: s[0] != "$" and "," in s,
                  lambda s: s[0] == "$" and "," in s):
        assert abs(sum(map(style, rows)) / len(rows) - 0.25) < 0.02
