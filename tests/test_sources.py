"""Export-file parsing against Python's csv module, sequence numbers, CSV and layout round trips."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from scrubline.functions.rules import RECORD_FIELDS
from scrubline.operators.ordinals import sequence_number
from scrubline.plans.load import export_clean_csv, rewrite_report_layout
from scrubline.plans.quality_load import staff_quality_load_query
from scrubline.operators.standardize import CLEAN_COLUMNS
from scrubline.sources.export_files import parse_extract_files


def python_parse(files):
    out = []
    for fid, body in files:
        recs = list(csv.reader(io.StringIO(body, newline="")))
        header = [h.strip(" ") for h in recs[0]]
        n = 0
        for rec in recs[1:]:
            if rec == []:
                continue
            n += 1
            row = [fid, n]
            for f in RECORD_FIELDS:
                i = header.index(f) if f in header else None
                v = rec[i] if i is not None and i < len(rec) else None
                row.append(v if v not in ("", None) else None)
            out.append(tuple(row))
    return sorted(out, key=lambda r: (r[0], r[1]))


# made-up export bodies: CRLF, quoted commas, quotes and line breaks, short and long rows,
# another column order, an extra column, a leading empty field and a blank line
ODD_BODIES = [
    (1, "employee_id,first_name,last_name,email\r\n1,\"Ann, B\",\"O\"\"Neil\",a@x.com\r\n2,Bo\r\n"),
    (2, "email,employee_id,notes\n\"multi\nline@x.com\",7,\"n, \"\"q\"\"\"\n,8,x,y,z\n\n\"\",9,\n"),
    (3, "first_name,employee_id\n  spaced  ,10"),
]


def test_parse_matches_python_csv_on_odd_bodies(spark):
    files = spark.createDataFrame(ODD_BODIES, "file_id long, body string")
    got = sorted(tuple(r) for r in parse_extract_files(files).collect())
    assert got == python_parse(ODD_BODIES)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_parse_matches_python_csv_on_tables(spark, data_root, folder_name):
    files = spark.read.parquet(os.path.join(data_root, folder_name, "extract_files.parquet"))
    want = python_parse([(r.file_id, r.body) for r in files.collect()])
    got = sorted((tuple(r) for r in parse_extract_files(files).collect()), key=lambda r: (r[0], r[1]))
    assert got == want


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_sequence_numbers_are_dense_ordered_and_partition_free(spark, parts):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"), F.col("id")).repartition(parts)
    got = sequence_number(df, ["k", "id"], name="n", start=11, partitions=4).collect()
    pairs = sorted((r.k, r.id, r.n) for r in got)
    assert [p[2] for p in pairs] == list(range(11, 11 + 5000))


def test_clean_csv_round_trip(spark, medium, scratch):
    clean = staff_quality_load_query(spark, medium)
    back = export_clean_csv(clean, os.path.join(scratch, "csv"))
    rendered = clean.select(
        *[F.when(F.col(c).cast("string") != "", F.col(c).cast("string")).alias(c) for c in CLEAN_COLUMNS]
    )
    assert back.count() == clean.count()
    assert back.exceptAll(rendered).count() == 0 and rendered.exceptAll(back).count() == 0
    files = [f for f in os.listdir(os.path.join(scratch, "csv")) if f.endswith(".csv")]
    with open(os.path.join(scratch, "csv", files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(CLEAN_COLUMNS)


def test_report_layout_round_trip(spark, medium, scratch):
    table = spark.read.parquet(os.path.join(medium, "staff_table.parquet"))
    path = os.path.join(scratch, "layout")
    back = rewrite_report_layout(table, path)
    assert back.schema == table.schema
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    bands = {d for d in os.listdir(path) if d.startswith("salary_band=")}
    assert bands == {"salary_band=Junior", "salary_band=Mid", "salary_band=Senior"}
    null_status = table.where("status IS NULL").select("salary_band").distinct().collect()
    for r in null_status:
        assert "status=__HIVE_DEFAULT_PARTITION__" in os.listdir(os.path.join(path, f"salary_band={r.salary_band}"))
    folder = os.path.join(path, "salary_band=Senior", "status=Active")
    for name in [f for f in os.listdir(folder) if f.endswith(".parquet")]:
        import pyarrow.parquet as pq

        t = pq.read_table(os.path.join(folder, name), columns=["department", "hire_date"]).to_pylist()
        keys = [(r["department"] is not None, r["department"] or "", r["hire_date"] is not None, r["hire_date"] or 0)
                for r in t]
        assert keys == sorted(keys)


def test_raw_csv_reader_keeps_text_and_quoted_breaks(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    # made-up export with a quoted comma, a doubled quote, a line break and a short row
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write('employee_id,first_name,address\n001,"Ann, B","1 ""Main""\nSt"\n2,Bo\n')
    from scrubline.sources.tables import read_raw_csv, with_arrival_order

    df = with_arrival_order(read_raw_csv(spark, path))
    rows = sorted(df.collect(), key=lambda r: r._seq.pos)
    assert [r.employee_id for r in rows] == ["001", "2"]
    assert rows[0].first_name == "Ann, B" and rows[0].address == '1 "Main"\nSt'
    assert rows[1].address is None
    assert dict(df.dtypes)["employee_id"] == "string"


def test_report_views(spark, medium):
    from scrubline.operators.reports import preview_rows, register_report_views

    table = spark.read.parquet(os.path.join(medium, "staff_table.parquet"))
    assert register_report_views(table) == ["dept_salary_summary", "salary_band_distribution"]
    total = spark.sql("SELECT sum(employee_count) AS n FROM salary_band_distribution").first().n
    assert total == table.count()
    assert preview_rows(table).count() == 5


def test_csv_files_load_equals_rules_over_python_parsed_records(spark, medium):
    from scrubline.operators.standardize import standardize
    from scrubline.operators.verdicts import with_verdicts
    from scrubline.plans.load import FILE_ARRIVAL, csv_files_quality_load, csv_files_rejects

    files = spark.read.parquet(os.path.join(medium, "extract_files.parquet"))
    arrivals = {r.file_id: r.received_at for r in files.select("file_id", "received_at").collect()}
    parsed = python_parse([(r.file_id, r.body) for r in files.collect()])
    schema = "file_id long, record_no int, " + ", ".join(f"{f} string" for f in RECORD_FIELDS) + ", received_at timestamp_ntz"
    records = spark.createDataFrame([(*r, arrivals[r[0]]) for r in parsed], schema)
    flagged = with_verdicts(records, FILE_ARRIVAL)
    want = standardize(flagged.where("reason IS NULL"), keep=["file_id", "record_no"])
    got = csv_files_quality_load(files)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    rejects = csv_files_rejects(files)
    assert got.count() + rejects.count() == len(parsed)
    assert sorted(r.reject_id for r in rejects.collect()) == list(range(1, rejects.count() + 1))


def test_json_payload_round_trips(spark, medium):
    from scrubline.plans.quality_load import rejects_with_json_payload_query

    raw = spark.read.parquet(os.path.join(medium, "staff_raw.parquet"))
    rejected = rejects_with_json_payload_query(spark, medium)
    back = rejected.select("reject_id", F.from_json("raw_json", "map<string,string>").alias("m"))
    ordered = rejected.select(F.regexp_extract_all("raw_json", F.lit('"([a-z_]+)":'), 1).alias("keys")).collect()
    for r in ordered[:200]:
        assert r.keys == [f for f in RECORD_FIELDS if f in r.keys]
    # every non-NULL field of a rejected row comes back exactly
    from scrubline.operators.verdicts import with_verdicts

    flagged = with_verdicts(raw).where("reason IS NOT NULL")
    fields = flagged.select(F.map_from_entries(F.filter(F.array(*[
        F.struct(F.lit(f).alias("k"), F.col(f).alias("v")) for f in RECORD_FIELDS]), lambda e: e["v"].isNotNull())).alias("m"))
    want = sorted(tuple(sorted(r.m.items())) for r in fields.collect())
    got = sorted(tuple(sorted(r.m.items())) for r in back.collect())
    assert got == want


def test_report_layout_keeps_empty_statuses(spark, medium, scratch):
    table = spark.read.parquet(os.path.join(medium, "staff_table.parquet")).limit(60)
    # made-up gaps: empty, NULL and ordinary values in both folder columns
    table = table.withColumns({c: F.when(F.xxhash64("email", F.lit(c)) % 3 == 0, "").when(
        F.xxhash64("email", F.lit(c)) % 3 == 1, None).otherwise(F.col(c)) for c in ["status", "salary_band"]}).cache()
    back = rewrite_report_layout(table, os.path.join(scratch, "layout"))
    assert back.schema == table.schema and table.where("status = \'\'").count() > 0
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    assert back.where("status = \'\'").count() == table.where("status = \'\'").count()
    table.unpersist()
