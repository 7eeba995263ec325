"""Text standardisation as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.trim(_col(c))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL, empty, or only U+0020 spaces; never NULL."""
    return F.coalesce(F.trim(_col(c)) == "", F.lit(True))


def proper_case(c: Column | str) -> Column:
    """Trim spaces, then upper-case the first letter of each space-separated word
    and lower-case the rest, with Unicode case rules.

    Only U+0020 separates words, so ``O'NEIL`` becomes ``O'neil``, ``MARY-JANE``
    becomes ``Mary-jane`` and a no-break space stays inside its word.
    """
    words = F.split(F.trim(_col(c)), " ", -1)
    cased = F.transform(
        words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
    )
    return F.array_join(cased, " ")


def normalize_email(c: Column | str) -> Column:
    """Trim spaces and lower-case an email address."""
    return F.lower(F.trim(_col(c)))


def email_domain(normalized_email: Column | str) -> Column:
    """The text after the first ``@`` of an address; empty when there is no ``@``."""
    e = _col(normalized_email)
    pos = F.instr(e, "@")
    return F.when(pos > 0, e.substr(pos + 1, F.lit(1 << 30))).when(e.isNotNull(), F.lit(""))


def last_at_domain(normalized_email: Column | str) -> Column:
    """The text after the last ``@``, or NULL when there is none or nothing follows."""
    e = _col(normalized_email)
    d = F.substring_index(e, "@", -1)
    return F.when(F.instr(e, "@") > 0, F.when(d != "", d))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space (NULL parts are skipped)."""
    return F.concat_ws(" ", _col(first), _col(last))
