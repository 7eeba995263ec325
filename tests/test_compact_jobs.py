"""Jobs keep no uncompressed copies of wide rows."""

from __future__ import annotations

import os

from scrubline.plans import repairs
from scrubline.sources.published import PublishedTables
from scrubline.sources.tables import staff_raw


def bytes_under(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)


def kept(spark) -> int:
    return bytes_under(spark.sparkContext.getCheckpointDir().removeprefix("file:"))


def test_published_run_keeps_no_copy_of_its_rows(spark, medium, scratch):
    before = kept(spark)
    repairs.publish_run(staff_raw(spark, medium), PublishedTables(spark, os.path.join(scratch, "tables")))
    assert kept(spark) == before
