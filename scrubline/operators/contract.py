"""Table contract checks run before a load: key, uniqueness, NOT NULL, widths.

File tables do not enforce constraints, so the load checks them as DataFrame
operators and refuses to write when any is broken.  Each check is one
aggregation with map-side partial aggregation; the NULL key group and a hot
email collapse before the shuffle.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.aggregates import rows
from scrubline.sources.tables import staff_table

log = logging.getLogger(__name__)

# Declared character limits of the clean staff table.
STAFF_WIDTHS = {
    "first_name": 50, "last_name": 50, "full_name": 100, "email": 100, "email_domain": 50,
    "job_title": 100, "department": 50, "salary_band": 20, "city": 50, "state": 2,
    "zip_code": 10, "status": 20,
}

# Declared character limit of the rejected-rows table.
REJECT_WIDTHS = {"reject_reason": 255}


@dataclass(frozen=True)
class TableContract:
    """Constraints of one table: a primary key, unique and NOT NULL columns, widths."""

    key: str | None = None
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    widths: dict = field(default_factory=dict)


STAFF_CONTRACT = TableContract(
    key="employee_id",
    unique=("email",),
    not_null=("first_name", "last_name", "full_name", "email", "hire_date"),
    widths=STAFF_WIDTHS,
)

REJECT_CONTRACT = TableContract(key="reject_id", widths=REJECT_WIDTHS)


class ContractViolation(Exception):
    """Raised when a table breaks its contract; ``report`` lists the broken checks."""

    def __init__(self, report: list[tuple]):
        self.report = report
        super().__init__("table contract violated: " + "; ".join(f"{c} {col}: {n}" for c, col, n in report))


def primary_key_violations(table: DataFrame, key: str = "employee_id") -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row count."""
    return (
        table.groupBy(key)
        .agg(rows().alias("cnt"))
        .where(F.col(key).isNull() | (F.col("cnt") > 1))
    )


def unique_violations(table: DataFrame, column: str = "email") -> DataFrame:
    """Non-NULL values of ``column`` used by more than one row."""
    return (
        table.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(rows().alias("cnt"))
        .where(F.col("cnt") > 1)
    )


def not_null_violations(table: DataFrame, columns=STAFF_CONTRACT.not_null) -> DataFrame:
    """One row per required column with its number of NULLs, zero included."""
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)"))


def width_violations(table: DataFrame, widths: dict = STAFF_WIDTHS) -> DataFrame:
    """One row per bounded column: its limit and the values longer than it."""
    counts = table.agg(
        *[F.count_if(F.char_length(F.col(c)) > F.lit(n)).alias(c) for c, n in widths.items()]
    )
    pairs = ", ".join(f"'{c}', {n}, `{c}`" for c, n in widths.items())
    return counts.select(
        F.expr(f"stack({len(widths)}, {pairs}) AS (column_name, max_length, over_rows)")
    ).select("column_name", F.col("max_length").cast("int"), "over_rows")


def contract_report(table: DataFrame, contract: TableContract) -> list[tuple]:
    """``(check, column, violations)`` for every broken check; empty when the table holds.

    Only aggregates reach the driver: the number of offending key groups, and
    one count per column.
    """
    report = []
    checks = []
    if contract.key:
        checks.append(("primary_key", contract.key, primary_key_violations(table, contract.key)))
    for col in contract.unique:
        checks.append(("unique", col, unique_violations(table, col)))
    for name, col, df in checks:
        n = df.count()
        if n:
            report.append((name, col, n))
    if contract.not_null or contract.widths:
        exprs = [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in contract.not_null]
        exprs += [F.count_if(F.char_length(F.col(c)) > F.lit(n)).alias(f"w_{c}") for c, n in contract.widths.items()]
        counts = table.agg(*exprs).first().asDict()
        for c in contract.not_null:
            if counts[f"nn_{c}"]:
                report.append(("not_null", c, counts[f"nn_{c}"]))
        for c in contract.widths:
            if counts[f"w_{c}"]:
                report.append(("width", c, counts[f"w_{c}"]))
    return report


def check_contract(table: DataFrame, contract: TableContract) -> None:
    """Raise ``ContractViolation`` when ``table`` breaks ``contract``."""
    report = contract_report(table, contract)
    if report:
        log.error("contract violated: %s", report)
        raise ContractViolation(report)


def column_defaults(table: DataFrame, defaults: dict) -> DataFrame:
    """Add columns the writer omitted, with their default values (present columns stay)."""
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in table.columns}
    return table.withColumns(missing) if missing else table


# --- query entry points: (session, folder of tables) -> DataFrame ------------

def primary_key_violations_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the staff table that break the primary key on employee_id."""
    return primary_key_violations(staff_table(spark, folder))


def email_unique_violations_query(spark: SparkSession, folder: str) -> DataFrame:
    """Emails that more than one staff table row uses."""
    return unique_violations(staff_table(spark, folder), "email")


def not_null_violations_query(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the staff table's required columns."""
    return not_null_violations(staff_table(spark, folder))


def width_violations_query(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the staff table longer than their column's width."""
    return width_violations(staff_table(spark, folder))


PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT employee_id, count(*) AS cnt FROM staff_table GROUP BY employee_id
HAVING employee_id IS NULL OR count(*) > 1
"""

EMAIL_UNIQUE_VIOLATIONS_SQL = """
SELECT email, count(*) AS cnt FROM staff_table WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM staff_table"
    for c in STAFF_CONTRACT.not_null
)

WIDTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {n} AS max_length, count(*) FILTER (WHERE length({c}) > {n}) AS over_rows FROM staff_table"
    for c, n in STAFF_WIDTHS.items()
)
