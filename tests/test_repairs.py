"""Recovered rejects in the published tables, and look-ups that read only what they need."""

from __future__ import annotations

import os

from helpers import rows_of
from scrubline.plans import repairs, review_dossier
from scrubline.sources.published import PublishedTables
from scrubline.sources.tables import staff_raw, staff_table


def test_recovered_rows_move_to_the_clean_table_once(spark, medium, scratch):
    tables = PublishedTables(spark, os.path.join(scratch, "tables"))
    raw = staff_raw(spark, medium)
    repairs.publish_run(raw, tables)
    clean, rejected = (tables.read(n).count() for n in ("clean", "rejected"))
    found = repairs.repair_rejected_rows(tables)
    n = found.count()
    assert n > 0 and tables.read("clean").count() == clean + n and tables.read("rejected").count() == rejected - n
    emails = [r.email for r in tables.read("clean").select("email").collect()]
    assert len(emails) == len(set(emails))

    old = {r.rec_id: r for r in raw.collect()}
    new = {r.rec_id: r for r in found.collect()}
    log = tables.read("repairs").collect()
    assert {r.rec_id for r in log} == set(new)
    assert all(old[r.rec_id][r.field] == r.old_value and str(new[r.rec_id][r.field]) == r.new_value for r in log)

    version = tables.versions()[-1]
    assert repairs.repair_rejected_rows(tables).count() == 0 and tables.versions()[-1] == version


def test_repairs_of_made_up_values(spark):
    # made-up addresses and dates
    rows = [(" ana@@x.org ", "5/1/2024"), ("a@b@c.org", "31/2/2024"), ("ana@x.org", "5/1/2024x"), (None, " 05/11/2023 ")]
    df = spark.createDataFrame(rows, "email string, hire string")
    got = df.select(repairs.repaired_email(df.email), repairs.repaired_date(df.hire)).collect()
    assert [tuple(r) for r in got] == [
        ("ana@x.org", "2024-01-05"), ("a@b@c.org", "31/2/2024"), ("ana@x.org", "5/1/2024x"), (None, "2023-11-05")]


def test_search_for_one_id_opens_one_part(spark, small, scratch):
    table = staff_table(spark, small)
    lookup = review_dossier.StaffLookup(os.path.join(scratch, "lookup"), parts=8)
    lookup.write(table)
    wanted = table.where("employee_id IS NOT NULL").select("employee_id").first()[0]
    found = lookup.find(spark.createDataFrame([(wanted,), (None,)], "id int"), "id", "employee_id", table.schema)
    assert rows_of(found.drop("id").collect()) == rows_of(table.where(table.employee_id == wanted).collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan or "PartitionFilters: [(part" in plan


def test_empty_tables(spark, small, scratch):
    table, raw = staff_table(spark, small).limit(0), staff_raw(spark, small)
    lookup = review_dossier.StaffLookup(os.path.join(scratch, "lookup"))
    lookup.write(table)
    reviews = spark.createDataFrame([(1, 1, -5, None), (2, 1, 2, True)], "review_id long, rec_id_a long, rec_id_b long, same_person boolean")
    got = review_dossier.open_review_dossier(reviews, raw, lookup, table.schema).collect()
    assert sorted(tuple(r)[:4] for r in got) == [(1, "a", 1, None), (1, "b", -5, None)]

    tables = PublishedTables(spark, os.path.join(scratch, "tables"))
    repairs.publish_run(raw.limit(0), tables)
    assert repairs.repair_rejected_rows(tables).count() == 0
