"""Dirty test data: turn clean staff rows into raw text records with seeded damage,
or generate fresh records by recombining the rows of a table.

Every random choice is a hash of the seed, a tag naming the choice and the
row's identity, so the output does not depend on partitioning or task order
and is the same on every run with the same seed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.config import RUN_DATE
from scrubline.functions.rules import RECORD_FIELDS
from scrubline.operators.ordinals import sequence_number
from scrubline.sources.tables import staff_raw, staff_table

_MASK = (1 << 53) - 1

# Blanking rates of optional fields.
BLANK_RATES = {
    "job_title": 0.04, "department": 0.03, "salary": 0.02, "manager_id": 0.10, "address": 0.05,
    "city": 0.04, "state": 0.04, "zip_code": 0.04, "birth_date": 0.03,
}
FUTURE_HIRE_RATE = 0.05
UPPER_FIRST_NAME_RATE = 0.15
LOWER_FIRST_NAME_RATE = 0.15
COPY_RATE = 1.0 / 24


def draw(seed: int, tag: str, key: Column) -> Column:
    """A uniform number in [0, 1) from the seed, a choice tag and a row key."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), key)
    return h.bitwiseAND(F.lit(_MASK)).cast("double") / F.lit(float(1 << 53))


def _money_text(amount: Column, u: Column) -> Column:
    whole = amount.cast("long")
    plain = whole.cast("string")
    grouped = F.format_number(whole, 0)
    return (
        F.when(u < 0.25, plain)
        .when(u < 0.5, F.concat(F.lit("$"), plain))
        .when(u < 0.75, grouped)
        .otherwise(F.concat(F.lit("$"), grouped))
    )


def _email_text(email: Column, u: Column) -> Column:
    local = F.substring_index(email, "@", 1)
    domain = F.substring_index(email, "@", -1)
    return (
        F.when(u < 2 / 6, F.lower(email))
        .when(u < 3 / 6, F.concat(F.initcap(local), F.lit("@"), F.upper(domain)))
        .when(u < 4 / 6, F.regexp_replace(email, "@", ""))
        .when(u < 5 / 6, F.concat(local, F.lit("@")))
        .otherwise(F.concat(local, F.lit("@@"), domain))
    )


def damage(clean: DataFrame, key: Column, seed: int, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Render typed staff rows as dirty text records (the 15 fields plus ``_key``).

    ``key`` must identify rows; every damage draw hashes it with the seed.
    """
    def d(tag: str) -> Column:
        return draw(seed, tag, key)

    first = F.col("first_name")
    first = F.when(d("upper") < UPPER_FIRST_NAME_RATE, F.upper(first)).when(
        d("lower") < LOWER_FIRST_NAME_RATE, F.lower(first)
    ).otherwise(first)
    future = F.date_add(F.lit(as_of), (30 + F.floor(d("future_days") * 701)).cast("int"))
    hire = F.when(d("future") < FUTURE_HIRE_RATE, future).otherwise(F.col("hire_date"))
    fields = {
        "employee_id": F.col("employee_id").cast("string"),
        "first_name": first,
        "last_name": F.col("last_name"),
        "email": _email_text(F.col("email"), d("email")),
        "hire_date": F.date_format(hire, "yyyy-MM-dd"),
        "job_title": F.col("job_title"),
        "department": F.col("department"),
        "salary": _money_text(F.col("salary"), d("money")),
        "manager_id": F.col("manager_id").cast("string"),
        "address": F.col("address"),
        "city": F.col("city"),
        "state": F.col("state"),
        "zip_code": F.col("zip_code"),
        "birth_date": F.date_format(F.col("birth_date"), "yyyy-MM-dd"),
        "status": F.col("status"),
    }
    for name, rate in BLANK_RATES.items():
        fields[name] = F.when(d(f"blank_{name}") >= rate, fields[name])
    return clean.select(key.alias("_key"), *[fields[n].alias(n) for n in RECORD_FIELDS])


def _with_copies(records: DataFrame, seed: int) -> DataFrame:
    """Add a copy of about one row in 24 with a new salary; copies get key ``-key - 1``.

    A copy's salary is written in one of the four styles like any other, also where the row itself has none.
    """
    pick = draw(seed, "copy", F.col("_key")) < COPY_RATE
    bump = (1000 + F.floor(draw(seed, "bump", F.col("_key")) * 9000)).cast("long")
    salary = F.coalesce(F.regexp_replace(F.col("salary"), "[$,]", "").try_cast("long"), F.lit(50_000)) + bump
    text = _money_text(salary, draw(seed, "copy_style", F.col("_key")))
    copies = records.where(pick).withColumn("salary", text).withColumn("_key", -F.col("_key") - 1)
    return records.unionByName(copies)


def _permute(records: DataFrame, seed: int) -> DataFrame:
    """Number rows 1..n in a seeded random order (``seq``)."""
    shuffled = records.withColumn("_order", F.xxhash64(F.lit(seed), F.lit("seq"), F.col("_key")))
    numbered = sequence_number(shuffled, ["_order", "_key"], name="seq")
    return numbered.select("seq", *RECORD_FIELDS)


def inject_dirty_copy(table: DataFrame, seed: int = 42, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Dirty raw records from a clean staff table: ``seq`` and the 15 text fields.

    Rows repeated byte for byte are told apart by their position among the
    identical copies (a window over each small group of copies), so each row
    has an identity that no partitioning changes.
    """
    content = F.xxhash64(*[F.col(c) for c in table.columns])
    ident = table.withColumn("_content", content)
    w = Window.partitionBy(*table.columns).orderBy("_content")
    ident = ident.withColumn("_copy", F.row_number().over(w))
    key = F.xxhash64(F.col("_content"), F.col("_copy"))
    records = damage(ident, key, seed, as_of)
    return _permute(_with_copies(records, seed), seed)


# Fields of generated records that are drawn from one staff row together, so that they fit each other.
DRAWN_TOGETHER = {
    "first": ["first_name"],
    "last": ["last_name", "email"],
    "job": ["job_title", "department", "salary", "hire_date", "manager_id", "status"],
    "home": ["address", "city", "state", "zip_code", "birth_date"],
}


def synth_staff_records(table: DataFrame, n: int, seed: int = 42, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """``n`` fresh dirty records, recombined from the rows of a staff table.

    Each record takes its first name, last name, job and home from four rows drawn at random,
    so values are as frequent as in the table.  Employee ids follow the table's greatest
    one, and emails are made from the new names.  An empty table gives no records.
    """
    fields = [f for group in DRAWN_TOGETHER.values() for f in group]
    content = F.xxhash64(*[F.col(f) for f in fields])
    pool = sequence_number(table.select("employee_id", *fields).withColumn("_content", content), ["_content"], "_at", 0)
    size, greatest = pool.agg(F.count(F.lit(1)), F.coalesce(F.max("employee_id"), F.lit(0))).first()
    records = table.sparkSession.range(n).withColumnRenamed("id", "_i")
    for name, group in DRAWN_TOGETHER.items():
        drawn = F.floor(draw(seed, name, F.col("_i")) * size)
        records = records.withColumn("_at", drawn).join(pool.select("_at", *group), "_at").drop("_at")
    user = F.lower(F.regexp_replace(F.concat_ws(".", "first_name", "last_name"), "[^A-Za-z.]", ""))
    domain = F.coalesce(F.substring_index("email", "@", -1), F.lit("example.com"))
    typed = records.withColumns({
        "employee_id": F.col("_i") + 1 + greatest,
        "email": F.concat(user, F.col("_i").cast("string"), F.lit("@"), domain),
    })
    return _permute(_with_copies(damage(typed, F.col("_i"), seed, as_of), seed), seed)


# --- query entry points ----------------------------------------------------------

def inject_dirty_copy_query(spark: SparkSession, folder: str) -> DataFrame:
    """Dirty raw records made from the staff table in ``folder``."""
    return inject_dirty_copy(staff_table(spark, folder))


def synth_staff_records_query(spark: SparkSession, folder: str) -> DataFrame:
    """As many fresh dirty records as staff_raw in ``folder`` has rows."""
    return synth_staff_records(staff_table(spark, folder), staff_raw(spark, folder).count())
