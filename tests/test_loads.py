"""The checked load, merges and the incremental load keep their laws."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from scrubline.operators.contract import ContractViolation
from scrubline.operators.standardize import CLEAN_COLUMNS, standardize
from scrubline.operators.verdicts import with_verdicts
from scrubline.plans.incremental import IncrementalLoader
from scrubline.functions.rules import RECORD_FIELDS
from scrubline.plans.load import load_files, load_quality_tables
from scrubline.plans.merge import append_rejects, clean_with_arrival, upsert_staff
from scrubline.plans.reprocess import payload_records, unplaced_payloads
from scrubline.plans.quality_load import staff_quality_load_query, staff_quality_rejects_query
from scrubline.sources.sinks import TableSink, read_sink
from test_rules import EDGE_ROWS, base, edge_frame

LOADED = dt.datetime(2025, 1, 2, 3, 4, 5)


def test_load_writes_both_tables_and_reruns_identically(spark, scratch):
    raw = edge_frame(spark)
    clean_path, rej_path = os.path.join(scratch, "clean"), os.path.join(scratch, "rejected")
    sinks = (TableSink("path", clean_path), TableSink("path", rej_path))
    first = load_quality_tables(raw, *sinks, order=["seq"], loaded_at=LOADED)
    clean = read_sink(spark, sinks[0])
    rejected = read_sink(spark, sinks[1])
    assert first.clean_rows == clean.count() and first.rejected_rows == rejected.count()
    assert clean.columns == CLEAN_COLUMNS + ["created_at", "updated_at"]
    assert {r.created_at for r in clean.select("created_at").collect()} == {LOADED}
    assert sorted(r.reject_id for r in rejected.collect()) == list(range(1, rejected.count() + 1))
    snapshot = (sorted(map(tuple, clean.collect()), key=str), sorted(map(tuple, rejected.collect()), key=str))
    load_quality_tables(raw, *sinks, order=["seq"], loaded_at=LOADED)
    again = (sorted(map(tuple, read_sink(spark, sinks[0]).collect()), key=str),
             sorted(map(tuple, read_sink(spark, sinks[1]).collect()), key=str))
    assert again == snapshot


@pytest.mark.parametrize("bad", [base(25, employee_id="001"), base(26, employee_id="abc"), base(27, state="CAL")])
def test_violation_writes_neither_table(spark, scratch, bad):
    raw = edge_frame(spark, EDGE_ROWS + [bad])
    clean_path, rej_path = os.path.join(scratch, "clean"), os.path.join(scratch, "rejected")
    with pytest.raises(ContractViolation):
        load_quality_tables(raw, TableSink("path", clean_path), TableSink("path", rej_path), order=["seq"])
    assert not os.path.exists(clean_path) and not os.path.exists(rej_path)


def test_upsert_laws(spark, medium):
    raw = spark.read.parquet(os.path.join(medium, "staff_raw.parquet"))
    existing = spark.read.parquet(os.path.join(medium, "staff_table.parquet"))
    clean = clean_with_arrival(raw)
    merged = upsert_staff(existing, clean, LOADED)
    new_ids = {r.employee_id for r in clean.where("employee_id IS NOT NULL").select("employee_id").distinct().collect()}
    counts = merged.where(F.col("employee_id").isin(list(new_ids))).groupBy("employee_id").count()
    assert counts.where("count > 1").count() == 0
    assert counts.count() == len(new_ids)
    kept_old = existing.where(F.col("employee_id").isNull() | ~F.col("employee_id").isin(list(new_ids)))
    assert merged.where(F.col("updated_at") != F.lit(LOADED)).count() + merged.where(
        F.col("updated_at") == F.lit(LOADED)).count() == merged.count()
    assert kept_old.count() + len(new_ids) == merged.count()
    again = upsert_staff(existing, clean, LOADED)
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0


def test_append_rerun_adds_nothing(spark, small):
    raw = spark.read.parquet(os.path.join(small, "staff_raw.parquet"))
    log = spark.read.parquet(os.path.join(small, "reject_log.parquet"))
    flagged = with_verdicts(raw)
    once = append_rejects(log, flagged, LOADED).checkpoint(eager=True)
    top = log.agg(F.max("reject_id")).first()[0]
    added = once.where(F.col("reject_id") > top)
    assert added.count() == staff_quality_rejects_query(spark, small).count()
    assert once.select("reject_id").distinct().count() == once.count()
    twice = append_rejects(once, flagged, LOADED)
    assert twice.count() == once.count()


def test_incremental_days_equal_whole_and_rerun_changes_nothing(spark, small, scratch):
    raw = spark.read.parquet(os.path.join(small, "staff_raw.parquet"))
    days = [r.d for r in raw.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    loader = IncrementalLoader(spark, os.path.join(scratch, "inc"))
    third = len(days) // 3
    assert loader.run(raw, days[:third]) == days[:third]
    assert loader.run(raw) == days[third:]
    assert loader.run(raw) == []
    got = loader.clean_rows()
    whole = staff_quality_load_query(spark, small).withColumn("load_day", F.lit(None).cast("date"))
    assert got.drop("load_day").exceptAll(whole.drop("load_day")).count() == 0
    assert whole.drop("load_day").exceptAll(got.drop("load_day")).count() == 0
    before = sorted(map(tuple, got.collect()), key=str)
    loader.run(raw, [days[third]])
    assert sorted(map(tuple, loader.clean_rows().collect()), key=str) == before


def test_versioned_upsert_and_one_commit_append(spark, small, scratch):
    from scrubline.plans.merge import append_to_reject_log, upsert_versioned_table
    from scrubline.sources.sinks import committed_versions, read_latest_version

    raw = spark.read.parquet(os.path.join(small, "staff_raw.parquet"))
    root = os.path.join(scratch, "staff")
    assert upsert_versioned_table(raw, root, LOADED) == 1
    first = read_latest_version(spark, root)
    assert upsert_versioned_table(raw, root, LOADED) == 2
    assert committed_versions(spark, root) == [1, 2]
    second = read_latest_version(spark, root)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0

    log_path = os.path.join(scratch, "log")
    spark.read.parquet(os.path.join(small, "reject_log.parquet")).write.parquet(log_path)
    flagged = with_verdicts(raw)
    added = append_to_reject_log(log_path, flagged, LOADED)
    assert added == staff_quality_rejects_query(spark, small).count()
    assert append_to_reject_log(log_path, flagged, LOADED) == 0
    log = spark.read.parquet(log_path)
    assert log.select("reject_id").distinct().count() == log.count()


def test_incremental_stop_before_commit_is_redone(spark, small, scratch):
    import scrubline.plans.incremental as inc

    raw = spark.read.parquet(os.path.join(small, "staff_raw.parquet"))
    loader = IncrementalLoader(spark, os.path.join(scratch, "inc"))
    real = inc.first_arrivals
    calls = []

    def stop_at_state(keys):
        calls.append(1)
        if len(calls) == 2:  # the state write comes after the day outputs
            raise RuntimeError("stopped")  # made-up failure before the commit
        return real(keys)

    inc.first_arrivals = stop_at_state
    try:
        with pytest.raises(RuntimeError):
            loader.run(raw)
    finally:
        inc.first_arrivals = real
    assert loader.finished_days() == []
    loader.run(raw)
    got = loader.clean_rows().drop("load_day")
    want = staff_quality_load_query(spark, small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_incremental_stop_keeps_the_days_before(spark, small, scratch, monkeypatch):
    raw = spark.read.parquet(os.path.join(small, "staff_raw.parquet"))
    days = [r[0] for r in raw.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").limit(4).collect()]
    loader = IncrementalLoader(spark, os.path.join(scratch, "inc"))
    real = loader._load_days

    def stop_on_third(rows, part):
        if part == [days[2]]:
            raise RuntimeError("stopped")  # made-up failure
        real(rows, part)

    monkeypatch.setattr(loader, "_load_days", stop_on_third)
    with pytest.raises(RuntimeError):
        loader.run(raw, days, days_per_commit=1)
    assert loader.finished_days() == days[:2]
    monkeypatch.undo()
    assert loader.run(raw)[0] == days[2]
    got, want = loader.clean_rows().drop("load_day"), staff_quality_load_query(spark, small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_headed_csv_loads_into_catalog_tables(spark, scratch):
    # made-up export without a status column; the second row repeats an id
    path = os.path.join(scratch, "export.csv")
    columns = RECORD_FIELDS[:-1]
    rows = [base(1, employee_id="7"), base(2, employee_id="7", email="b@example.com")]
    with open(path, "w", encoding="utf-8") as out:
        out.write(",".join(columns) + "\n")
        for row in rows:
            values = dict(zip(edge_frame(spark, [row]).columns, edge_frame(spark, [row]).first()))
            out.write(",".join('"' + (values[c] or "") + '"' for c in columns) + "\n")
    name = os.path.basename(scratch).replace("-", "_")
    clean, rejected = f"clean_{name}", f"rejected_{name}"
    try:
        for _ in range(2):  # a second load replaces the rows of the first
            done = load_files(spark, path, f"table:{clean}", f"table:{rejected}", dt.date(2025, 1, 1), LOADED)
            assert (done.clean_rows, done.rejected_rows) == (1, 1)
            row = spark.table(clean).first()
            assert (row.employee_id, row.status, row.created_at) == (7, "Active", LOADED)
            assert spark.table(rejected).first().reject_reason == "Duplicate employee_id or email"
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {clean}")
        spark.sql(f"DROP TABLE IF EXISTS {rejected}")


def test_payload_parts_go_to_the_fields_they_fit(spark):
    # made-up rejects
    full = ["12", "Ana", "Li", " A@example.com", "2020-01-02", "Clerk", "Sales", "$75,000", "1000001", "5 Elm St, Apt 2",
            "Boston", "MA", "02101", "1990-03-04", "Active"]
    def row(**changes):
        return [changes.get(f, v) for f, v in zip(RECORD_FIELDS, full)]

    records = [row(), row(manager_id=None), row(address="5 Elm St|Apt 2"), row(state=None, address="5 Elm St|Apt 2"),
               row(address="5 Elm St" + "|x" * 100 + "|Apt 2"),
               row(birth_date=None, zip_code=None), row(job_title=None), row(email="none"), row(address="|" * 50_000 + "1")]
    log = spark.createDataFrame([(i, "x", "|".join(v for v in r if v is not None)) for i, r in enumerate(records)],
                                "reject_id long, reject_reason string, raw_data string")
    got = {r.reject_id: list(r[2:]) for r in payload_records(log).collect()}
    assert got == dict(enumerate(records[:6]))  # without a job title, the department could be one
    assert unplaced_payloads(log) == 3


def test_versions_stay_readable(spark, small, scratch):
    raw = spark.read.parquet(os.path.join(small, "staff_raw.parquet"))
    loader = IncrementalLoader(spark, os.path.join(scratch, "inc"))
    days = loader.run(raw)
    versions = loader.versions().orderBy("version").collect()
    assert [(r.version, r.load_day) for r in versions] == list(enumerate(days, 1))
    middle = versions[len(days) // 2]
    so_far = raw.where(F.to_date("received_at") <= F.lit(middle.load_day))
    clean, rejected = loader.read_version(middle.version)
    assert (clean.count(), rejected.count()) == (middle.clean_rows, middle.rejected_rows)
    want = standardize(with_verdicts(so_far).where("reason IS NULL"))
    assert clean.exceptAll(want).count() == 0 and want.exceptAll(clean).count() == 0
    assert sorted(r.reject_id for r in rejected.collect()) == list(range(1, middle.rejected_rows + 1))


def test_single_ids_are_found_in_few_row_groups(spark, medium, scratch):
    from scrubline.sources.sinks import write_report_layout

    table = spark.read.parquet(os.path.join(medium, "staff_table.parquet")).where("employee_id IS NOT NULL")
    path = os.path.join(scratch, "layout")
    write_report_layout(table, path, partitions=8)
    some = table.orderBy(F.rand(1)).first()["employee_id"]
    found = spark.read.parquet(path).where(F.col("employee_id") == some)
    # without a filter above the scan, what the reader lets through are whole row groups
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = found.collect()
        plan = found._jdf.queryExecution().executedPlan()
        while plan.children().size():
            plan = plan.children().head()
        read = plan.metrics().get("numOutputRows").get().value()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert rows and read < table.count() / 4
