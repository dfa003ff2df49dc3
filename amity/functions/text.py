"""Column expressions for parsing and rendering the raw text formats.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
expressions, so parsing runs inside whole-stage code generation and never
touches a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space around ids and dates: space, tab, CR, LF.
WHITE_SPACE = " \t\r\n"

# An id text: one or more ASCII digits after trimming white space.
ID_PATTERN = "^[0-9]+$"

# A birth date: one- or two-digit month and day, four-digit year.
DATE_PATTERN = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim spaces, tabs, CR and LF from both ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


_trim = trim_ws


def is_blank(c: Column | str) -> Column:
    """True for an empty line or one made only of white space."""
    return F.length(_trim(c)) == 0


def parse_id(c: Column | str) -> Column:
    """The id value of an id text, leading zeros ignored; null otherwise.

    Texts too long for a 64-bit id are null rather than an error.
    """
    t = _trim(c)
    return F.when(t.rlike(ID_PATTERN), t.try_cast("bigint"))


def parse_mdy_date(c: Column | str) -> Column:
    """Parse ``month/day/year`` (one- or two-digit month and day, four-digit
    year) after trimming white space. Impossible days, other forms and year
    0000 give null; future dates are kept."""
    t = _trim(c)
    parsed = F.try_to_date(t, "M/d/yyyy")
    return F.when(t.rlike(DATE_PATTERN) & (F.year(parsed) >= 1), parsed)


def format_avg(c: Column | str) -> Column:
    """Four decimals, rounded half to even, without thousands separators."""
    return F.call_function("format_number", _col(c), F.lit("0.0000"))


def join_ids(c: Column | str, sep: str) -> Column:
    """Render an array of ids as text joined by ``sep``; empty array gives ''."""
    return F.array_join(_col(c).cast("array<string>"), sep)


def render_details(c: Column | str) -> Column:
    """Render ``array<struct<user_id,name,city>>`` as ``[name:city,name:city]``."""
    items = F.transform(_col(c), lambda s: F.concat_ws(":", s["name"], s["city"]))
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))
