"""Row-level quality rules and the derived values of a clean staff record."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.parse import parse_date
from scrubline.functions.text import _col, is_blank

# Accepted email shape, checked on the address exactly as received.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$"

# Reject reasons, highest priority first.
REASON_MISSING = "Missing critical field"
REASON_DUPLICATE = "Duplicate employee_id or email"
REASON_INVALID_EMAIL = "Invalid email format"
REASON_FUTURE = "Future hire date"
REASON_UNPARSEABLE = "Unparseable hire date"
REASONS = [REASON_MISSING, REASON_DUPLICATE, REASON_INVALID_EMAIL, REASON_FUTURE, REASON_UNPARSEABLE]

# Fields that must be present in a raw record.
REQUIRED_FIELDS = ["employee_id", "first_name", "last_name", "email", "hire_date"]

# The 15 fields of a raw export record, in export order.
RECORD_FIELDS = [
    "employee_id", "first_name", "last_name", "email", "hire_date", "job_title",
    "department", "salary", "manager_id", "address", "city", "state", "zip_code",
    "birth_date", "status",
]


@dataclass(frozen=True)
class Band:
    """A salary band: values up to ``upper`` (``inclusive`` or not) get ``label``."""

    label: str
    upper: float
    inclusive: bool


# Salary bands: Junior below 50,000; Mid from 50,000 to 80,000 inclusive; else Senior.
SALARY_BANDS = [Band("Junior", 50000, False), Band("Mid", 80000, True)]
SALARY_BAND_ELSE = "Senior"


def missing_required(fields: list[str] | None = None) -> Column:
    """True when any required field is blank; never NULL."""
    cols = [is_blank(f) for f in (fields or REQUIRED_FIELDS)]
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def invalid_email(c: Column | str, pattern: str = EMAIL_PATTERN) -> Column:
    """True when the untrimmed address fails ``pattern``; NULL for a NULL email."""
    return ~_col(c).rlike(pattern)


def hire_after(c: Column | str, as_of: _dt.date) -> Column:
    """True when the date parses and lies after ``as_of``; NULL when it does not parse."""
    return parse_date(c) > F.lit(as_of)


def value_band(c: Column | str, bands=None, otherwise: str = SALARY_BAND_ELSE) -> Column:
    """Band a number by thresholds; NULL falls to ``otherwise`` like the last band."""
    c = _col(c)
    bands = SALARY_BANDS if bands is None else bands
    out = None
    for b in bands:
        cond = (c <= b.upper) if b.inclusive else (c < b.upper)
        out = F.when(cond, F.lit(b.label)) if out is None else out.when(cond, F.lit(b.label))
    return out.otherwise(F.lit(otherwise))


def age_years(birth: Column | str, as_of: _dt.date) -> Column:
    """Whole years since birth: days to ``as_of`` divided by 365.25, floored."""
    days = F.datediff(F.lit(as_of), _col(birth))
    return F.floor(days / F.lit(365.25)).cast("int")


def tenure_years(hire: Column | str, as_of: _dt.date) -> Column:
    """Years since hire to one place (days / 365.25, half up); NULL from 100.0 up."""
    days = F.datediff(F.lit(as_of), _col(hire))
    return F.round(days / F.lit(365.25), 1).try_cast("decimal(3,1)")


def reason_column(missing: Column, duplicate: Column, bad_email: Column, hire: Column) -> Column:
    """The first matching reason in priority order, or NULL for a clean row.

    ``hire`` is the parsed hire date compared with the run date: True means a
    future date and NULL an unparseable one.
    """
    return (
        F.when(missing, F.lit(REASON_MISSING))
        .when(duplicate, F.lit(REASON_DUPLICATE))
        .when(F.coalesce(bad_email, F.lit(False)), F.lit(REASON_INVALID_EMAIL))
        .when(hire, F.lit(REASON_FUTURE))
        .when(hire.isNull(), F.lit(REASON_UNPARSEABLE))
    )
