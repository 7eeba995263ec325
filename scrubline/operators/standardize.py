"""Standardise raw staff records into the typed columns of the clean table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.config import RUN_DATE
from scrubline.functions.parse import parse_date, parse_id, parse_money
from scrubline.functions.rules import age_years, tenure_years, value_band
from scrubline.functions.text import email_domain, full_name, normalize_email, proper_case

# Columns of a standardised staff row, in table order.
CLEAN_COLUMNS = [
    "employee_id", "first_name", "last_name", "full_name", "email", "email_domain",
    "hire_date", "job_title", "department", "salary", "salary_band", "manager_id",
    "address", "city", "state", "zip_code", "birth_date", "age", "tenure_years", "status",
]

# Audit columns the stored table adds after the standardised ones.
AUDIT_COLUMNS = ["created_at", "updated_at"]


def _parsed_columns() -> dict:
    """First stage: every value read from its raw text once."""
    return {
        "employee_id": parse_id("employee_id"),
        "first_name": proper_case("first_name"),
        "last_name": proper_case("last_name"),
        "email": normalize_email("email"),
        "hire_date": parse_date("hire_date"),
        "job_title": F.col("job_title"),
        "department": proper_case("department"),
        "salary": parse_money("salary"),
        "manager_id": parse_id("manager_id"),
        "address": F.col("address"),
        "city": F.col("city"),
        "state": F.col("state"),
        "zip_code": F.col("zip_code"),
        "birth_date": parse_date("birth_date"),
        "status": proper_case("status"),
    }


def _derived_columns(as_of: _dt.date) -> dict:
    """Second stage: values computed from the parsed columns."""
    return {
        "full_name": full_name("first_name", "last_name"),
        "email_domain": email_domain("email"),
        "salary_band": value_band("salary"),
        "age": age_years("birth_date", as_of),
        "tenure_years": tenure_years("hire_date", as_of),
    }


def standardize(df: DataFrame, as_of: _dt.date = RUN_DATE, keep: list[str] | None = None) -> DataFrame:
    """Project raw text records to the 20 clean columns, after any ``keep`` columns.

    Parsing and derivation are two projections, so each regular expression
    runs once per value even where a parsed value feeds several columns.
    """
    keep = keep or []
    parsed = _parsed_columns()
    stage = df.select(*[F.col(c) for c in keep], *[e.alias(c) for c, e in parsed.items()])
    derived = _derived_columns(as_of)
    cols = [derived[c].alias(c) if c in derived else F.col(c) for c in CLEAN_COLUMNS]
    return stage.select(*[F.col(c) for c in keep], *cols)
