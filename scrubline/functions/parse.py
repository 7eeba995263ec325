"""Lenient parsing of exported text into typed values.

Every parser returns NULL for text it cannot read instead of failing the job,
so the functions behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.text import _col

# Leading spaces, then a four-digit year from 0001 on, one or two month digits and up to nine
# day digits before the next non-digit; anything after that is ignored.
DATE_PREFIX = r"^ *((?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,9})(?![0-9])"
# Zeros before the day, of which a date may have one only.
DAY_ZEROS = r"-0+(?=[0-9]+$)"

# Characters removed from money text before it is read as a number.
MONEY_NOISE = r"[$,\s]"

# A trailing fraction and spaces dropped from ids before the integer cast.
ID_FRACTION = r"[.][0-9]* *$"


def parse_date(c: Column | str) -> Column:
    """Read ``yyyy-m-d`` at the start of the text (after optional spaces) as a date.

    The year has four digits, the month one or two, and the day all digits up to
    the next non-digit; later text such as ``T09:00:00`` is ignored.  Text that
    does not start that way, or names no real calendar day, gives NULL.  The
    value is named once, since filters compute an expression anew wherever it stands.
    """
    return F.regexp_replace(F.regexp_extract(_col(c), DATE_PREFIX, 1), DAY_ZEROS, "-").try_cast("date")


def parse_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Remove every ``$``, comma and whitespace character, then read the number
    rounded half up to ``scale`` places.  Junk or a value too wide for
    ``decimal(precision, scale)`` gives NULL."""
    cleaned = F.regexp_replace(_col(c), MONEY_NOISE, "")
    return cleaned.try_cast(f"decimal({precision},{scale})")


def parse_id(c: Column | str) -> Column:
    """Drop a trailing ``.digits`` and spaces, trim, and read a 32-bit integer.

    ``001000123`` and `` 1000123 `` give 1000123; ``E1000123``, ``n/a`` and
    out-of-range numbers give NULL.
    """
    stripped = F.trim(F.regexp_replace(_col(c), ID_FRACTION, ""))
    return F.when(stripped.rlike(r"^[+-]?[0-9]+$"), stripped.try_cast("int"))


# Money text shapes, in the order they are tested.
SALARY_FORMATS = [
    ("plain", r"^[0-9]+([.][0-9]{2})?$"),
    ("dollar", r"^[$][0-9]+([.][0-9]{2})?$"),
    ("grouped", r"^[0-9]{1,3}(,[0-9]{3})+([.][0-9]{2})?$"),
    ("dollar_grouped", r"^[$][0-9]{1,3}(,[0-9]{3})+([.][0-9]{2})?$"),
]


def salary_format(c: Column | str) -> Column:
    """Classify money text as blank, plain, dollar, grouped, dollar_grouped or other."""
    c = _col(c)
    out = F.when(c.isNull() | (F.trim(c) == ""), F.lit("blank"))
    for name, pattern in SALARY_FORMATS:
        out = out.when(c.rlike(pattern), F.lit(name))
    return out.otherwise(F.lit("other"))
