"""Edge cases of the quality rules and the standardisation, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scrubline.functions.parse import parse_date, parse_id, parse_money, salary_format
from scrubline.functions.rules import RECORD_FIELDS
from scrubline.functions.text import email_domain, proper_case
from scrubline.operators.contract import STAFF_CONTRACT, contract_report
from scrubline.operators.quarantine import pipe_payload
from scrubline.operators.standardize import standardize
from scrubline.operators.verdicts import with_verdicts

AS_OF = dt.date(2025, 1, 1)


def base(n: int, **change):
    row = {f: None for f in RECORD_FIELDS}
    row.update(
        employee_id=str(n), first_name="ana", last_name="okafor", email=f"u{n}@example.com",
        hire_date="2020-01-05", salary="60000", birth_date="1990-06-15", department="IT", status="ACTIVE",
    )
    row.update(change)
    return (n, *[row[f] for f in RECORD_FIELDS])


EDGE_ROWS = [
    base(1),
    base(2, first_name="  "),
    base(3, email=None),
    base(4, employee_id="1"),
    base(5, email="U1@EXAMPLE.COM"),
    base(6, email="u6@@example.com"),
    base(7, employee_id="6"),
    base(8, email=" u8@example.com"),
    base(9, hire_date="2025-01-02"),
    base(10, hire_date="2025-01-01"),
    base(11, hire_date="n/a"),
    base(12, hire_date="2020-1-5"),
    base(13, email="u13@", hire_date="2026-01-01"),
    base(14, salary="$49,999.99"),
    base(15, salary="50,000"),
    base(16, salary="$80 000"),
    base(17, salary="80000.01"),
    base(18, salary=None),
    base(19, salary="100000000"),
    base(20, last_name="O'NEIL-SMITH"),
    base(22, hire_date="1920-01-01"),
    base(23, status=None),
    base(24, address='1 Main St, "Rear"\nUnit 2'),
]

EXPECTED_REASON = {
    2: "Missing critical field", 3: "Missing critical field", 4: "Duplicate employee_id or email",
    5: "Duplicate employee_id or email", 6: "Invalid email format", 7: "Duplicate employee_id or email",
    8: "Invalid email format", 9: "Future hire date", 11: "Unparseable hire date", 13: "Invalid email format",
}


def edge_frame(spark, rows=EDGE_ROWS):
    schema = "seq long, " + ", ".join(f"{f} string" for f in RECORD_FIELDS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_reasons_follow_priority(spark, ansi):
    flagged = with_verdicts(edge_frame(spark), ["seq"], AS_OF)
    got = {r.seq: r.reason for r in flagged.select("seq", "reason").collect()}
    for seq, reason in got.items():
        assert reason == EXPECTED_REASON.get(seq), seq


def test_payload_skips_null_fields(spark):
    df = edge_frame(spark).where("seq = 3").select(pipe_payload().alias("p"))
    assert df.first().p == "3|ana|okafor|2020-01-05|IT|60000|1990-06-15|ACTIVE"


def test_standardised_values(spark, ansi):
    flagged = with_verdicts(edge_frame(spark), ["seq"], AS_OF)
    clean = {r.seq: r for r in standardize(flagged.where("reason IS NULL"), AS_OF, keep=["seq"]).collect()}
    one = clean[1]
    assert (one.first_name, one.last_name, one.full_name) == ("Ana", "Okafor", "Ana Okafor")
    assert (one.email_domain, one.department, one.status, one.salary_band) == ("example.com", "It", "Active", "Mid")
    assert (one.age, one.tenure_years, one.employee_id) == (34, Decimal("5.0"), 1)
    assert clean[10].tenure_years == Decimal("0.0")
    assert clean[12].hire_date == dt.date(2020, 1, 5)
    assert clean[14].salary_band == "Junior" and clean[14].salary == Decimal("49999.99")
    assert clean[15].salary_band == "Mid"
    assert clean[16].salary_band == "Mid" and clean[16].salary == Decimal("80000.00")
    assert clean[17].salary_band == "Senior"
    assert clean[18].salary is None and clean[18].salary_band == "Senior"
    assert clean[19].salary is None and clean[19].salary_band == "Senior"
    assert clean[20].last_name == "O'neil-smith"
    assert clean[22].tenure_years is None
    assert clean[23].status is None
    assert clean[24].address == '1 Main St, "Rear"\nUnit 2'


def test_age_uses_days_over_365_25(spark):
    df = spark.createDataFrame([("2001-01-01",)], "b string")
    from scrubline.functions.rules import age_years

    assert df.select(age_years(parse_date("b"), dt.date(2023, 1, 1)).alias("a")).first().a == 21


def test_contract_catches_id_clash_null_key_and_width(spark):
    rows = [base(1), base(25, employee_id="001"), base(26, employee_id="abc"), base(27, state="CAL")]
    flagged = with_verdicts(edge_frame(spark, rows), ["seq"], AS_OF)
    assert flagged.where("reason IS NOT NULL").count() == 0
    clean = standardize(flagged, AS_OF)
    report = {(c, col): n for c, col, n in contract_report(clean, STAFF_CONTRACT)}
    assert report[("primary_key", "employee_id")] == 2  # the clash on 1 and the NULL key
    assert report[("width", "state")] == 1


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2020-01-05", dt.date(2020, 1, 5)),
        ("2020-1-5", dt.date(2020, 1, 5)),
        (" 2020-01-05", dt.date(2020, 1, 5)),
        ("2020-01-05T09:00:00", dt.date(2020, 1, 5)),
        ("2020-01-051", None),
        ("2020-02-30", None),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2023-02-29", None),
        ("05/01/2020", None),
        ("2020/01/05", None),
        ("n/a", None),
        ("", None),
        ("2020-13-01", None),
    ],
)
def test_parse_date(spark, ansi, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_date("s").alias("d")).first().d == expected


@pytest.mark.parametrize(
    "text, expected",
    [("1000123", 1000123), ("001000123", 1000123), (" 1000123 ", 1000123), ("1000123.0", 1000123),
     ("12.7", 12), ("E1000123", None), ("n/a", None), ("   ", None), ("99999999999", None)],
)
def test_parse_id(spark, ansi, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_id("s").alias("i")).first().i == expected


@pytest.mark.parametrize(
    "text, expected, fmt",
    [("75000", Decimal("75000.00"), "plain"), ("$75,000", Decimal("75000.00"), "dollar_grouped"),
     ("75,000.50", Decimal("75000.50"), "grouped"), ("$75000", Decimal("75000.00"), "dollar"),
     ("75 000", Decimal("75000.00"), "other"), ("N/A", None, "other"), ("USD 75000", None, "other"),
     ("-5000", Decimal("-5000.00"), "other"), ("100000000", None, "plain"), ("  ", None, "blank"),
     ("12.345", Decimal("12.35"), "other")],
)
def test_money(spark, ansi, text, expected, fmt):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(parse_money("s").alias("m"), salary_format("s").alias("f")).first()
    assert row.m == expected and row.f == fmt


@pytest.mark.parametrize(
    "text, expected",
    [("ANA b", "Ana B"), ("  mary jo ", "Mary Jo"), ("o'NEIL", "O'neil"), ("MARY-JANE", "Mary-jane"),
     ("van der BERG", "Van Der Berg"), ("élodie ŁUKASZ", "Élodie Łukasz"), ("ana ", "Ana "),
     ("a  b", "A  B")],
)
def test_proper_case(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(proper_case("s").alias("p")).first().p == expected


def test_email_domain_after_first_at(spark):
    df = spark.createDataFrame([("u@example.com",), ("nodomain",), ("a@@b.com",)], "e string")
    got = [r.d for r in df.select(email_domain(F.col("e")).alias("d")).collect()]
    assert got == ["example.com", "", "@b.com"]
