"""The declared load: every record in one table, both tables changed at once."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helpers import duck, rows_of
from scrubline.plans import declared_load
from scrubline.plans.declared_load import FILE_DEFAULTS, LOAD_DECLARED_TABLES_SQL, load_declared_tables, load_declared_tables_query
from scrubline.sources.export_files import parse_export_bodies
from scrubline.plans.load import load_quality_tables
from scrubline.sources.published import PublishedTables
from scrubline.sources.sinks import TableSink, read_sink
from test_rules import EDGE_ROWS, base, edge_frame

LOADED = dt.datetime(2025, 1, 2, 3, 4, 5)
# made-up rows that the quality rules pass and the table refuses: ids without a number, a long state, a second text for id 25
ODD = [base(25, employee_id="0025"), base(26, employee_id="25.0", email="z@example.com"), base(27, employee_id="abc", email="y@example.com"),
       base(28, employee_id="28", email="x@example.com", state="CAL")]


def records(spark):
    return edge_frame(spark, EDGE_ROWS + ODD)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    con = duck(folder)
    parsed = parse_export_bodies(spark.read.parquet(f"{folder}/extract_files.parquet"), keep=["file_id", "received_at"], defaults=FILE_DEFAULTS)
    con.register("records", parsed.toArrow())
    assert rows_of(load_declared_tables_query(spark, folder).collect()) == rows_of(con.execute(LOAD_DECLARED_TABLES_SQL).fetchall())


def test_every_record_lands_once_and_a_rerun_changes_nothing(spark, scratch):
    tables = PublishedTables(spark, scratch)
    settled = load_declared_tables(records(spark), tables, ["seq"], loaded_at=LOADED)
    clean, rejected = tables.read("clean"), tables.read("rejected")
    assert clean.count() + rejected.count() == settled.count() == len(EDGE_ROWS + ODD)
    assert clean.count() == clean.select("employee_id").distinct().count() == clean.select("email").distinct().count()
    assert rejected.where(F.col("reject_reason") == declared_load.REASON_TABLE_RULE).count() == 3
    assert {r.rows for r in spark.createDataFrame(tables.commit()["tables"].values()).collect()} == {clean.count(), rejected.count()}
    before = rows(clean), rows(rejected)
    load_declared_tables(records(spark), tables, ["seq"], loaded_at=LOADED)
    assert (rows(tables.read("clean")), rows(tables.read("rejected"))) == before
    assert rows(tables.read("clean", 1)) == before[0] and tables.versions() == [1, 2]


def test_stop_between_the_tables_leaves_the_old_pair(spark, scratch, monkeypatch):
    tables = PublishedTables(spark, scratch)
    load_declared_tables(records(spark), tables, ["seq"], loaded_at=LOADED)
    before = rows(tables.read("clean")), rows(tables.read("rejected"))
    real = tables._as_declared

    def stop(name, df):
        if name == "rejected":
            raise RuntimeError("stopped")  # made-up failure after the clean rows are written
        return real(name, df)

    monkeypatch.setattr(tables, "_as_declared", stop)
    with pytest.raises(RuntimeError):
        load_declared_tables(edge_frame(spark, [base(1)]), tables, ["seq"], loaded_at=LOADED)
    assert (rows(tables.read("clean")), rows(tables.read("rejected"))) == before
    monkeypatch.undo()
    load_declared_tables(edge_frame(spark, [base(1)]), tables, ["seq"], loaded_at=LOADED)
    assert tables.read("clean").count() == 1 and tables.read("rejected").count() == 0


def test_existing_table_keeps_its_definition_and_defaults(spark, scratch):
    tables = PublishedTables(spark, scratch)
    schema = spark.createDataFrame([], "employee_id long, email string, site string, level int").schema
    tables.declare("clean", StructType(schema.fields), {"site": "north"})
    load_declared_tables(edge_frame(spark, [base(1, employee_id="7")]), tables, ["seq"], loaded_at=LOADED)
    row = tables.read("clean").first()
    assert tables.read("clean").schema.fieldNames() == schema.fieldNames() and (row.employee_id, row.site, row.level) == (7, "north", None)


def test_checked_load_changes_both_tables_at_once(spark, scratch):
    sinks = [TableSink("published", scratch, table=t) for t in ("clean", "rejected")]
    done = load_quality_tables(edge_frame(spark), *sinks, order=["seq"], loaded_at=LOADED)
    assert (done.clean_rows, done.rejected_rows) == tuple(read_sink(spark, s).count() for s in sinks)
    assert PublishedTables(spark, scratch).versions() == [1]
