"""Scalar parsing and arithmetic as native Column expressions.

Everything here stays inside whole-stage codegen: regular expressions guard the
``try_*`` casts so that Spark's lenient casts (``'1d'``, ``'NaN'``) and ANSI
errors never leak into results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A plain decimal number, optionally signed, optionally with an exponent as
# JSON number text may carry (``1.5E20``).
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# The locale rule's final form: sign, digits, optional fraction.
LOCALE_NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?\z"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
ISO_MONTH_PATTERN = r"^\d{4}-\d{2}\z"
DMY_DATE_PATTERN = r"^\d{1,2}-\d{1,2}-\d{4}\z"
# Day zero of spreadsheet serial dates (1900 date system).
SPREADSHEET_EPOCH = "1899-12-30"
# The serial number of 9999-12-31, with room for a time of day.
LAST_SERIAL = 2958465.99999


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: ColumnOrName) -> Column:
    """Trim Unicode white space on both ends (``trim`` strips only spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def nan_to_null(c: ColumnOrName) -> Column:
    """One representation for missing numbers: NaN becomes NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_number(c: ColumnOrName) -> Column:
    """Number text (or JSON number text) to double; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_locale_number(c: ColumnOrName) -> Column:
    """``1.234,56`` to 1234.56: trim, drop every ``.``, read ``,`` as the point."""
    s = F.regexp_replace(F.regexp_replace(strip_ws(c), r"\.", ""), ",", ".")
    return F.when(s.rlike(LOCALE_NUMBER_PATTERN), s.try_cast("double"))


def parse_iso_date(c: ColumnOrName) -> Column:
    """Strict ``yyyy-MM-dd``; impossible calendar dates give NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def parse_dmy_date(c: ColumnOrName) -> Column:
    """Day-month-year with one- or two-digit day and month and a 4-digit year."""
    c = _col(c)
    return F.when(c.rlike(DMY_DATE_PATTERN), F.try_to_date(c, "d-M-yyyy"))


def parse_month_or_date(c: ColumnOrName) -> Column:
    """``yyyy-MM`` or ``yyyy-MM-dd`` to a date (the first of the month for months)."""
    c = _col(c)
    return F.when(
        c.rlike(ISO_MONTH_PATTERN), F.concat(c, F.lit("-01")).try_cast("date")
    ).otherwise(parse_iso_date(c))


def month_key(c: ColumnOrName) -> Column:
    """The ``yyyy-MM`` key of a date."""
    return F.substring_index(_col(c).cast("string"), "-", 2)


def excel_serial_to_date(c: ColumnOrName) -> Column:
    """Spreadsheet serial day number to a date up to the year 9999; other numbers give NULL."""
    day = F.when(_col(c).between(1, LAST_SERIAL), F.floor(_col(c)).cast("int"))
    return F.date_add(F.lit(SPREADSHEET_EPOCH).cast("date"), day)


def parse_json(body: ColumnOrName, schema: str) -> Column:
    """The value of a JSON text; NULL unless the text is one complete value and nothing else.

    ``from_json`` ignores what follows a value.  As the first of two elements of a list, the
    value has to be followed by the second.  Parts of another type than ``schema`` has are NULL.
    """
    values = F.from_json(F.concat(F.lit("["), _col(body), F.lit(",null]")), f"array<{schema}>")
    return F.get(F.transform(F.array(values), lambda found: F.when(F.size(found) == 2, F.get(found, 0))), 0)


def normalize_label(c: ColumnOrName) -> Column:
    """Header label: trimmed and lower-cased; accents are kept."""
    return F.lower(strip_ws(c))


def order_key(date_col: ColumnOrName, ord_col: ColumnOrName) -> Column:
    """Pack (date, position) into one sortable long so grouped ``max_by`` stays a hash aggregate.

    Positions must be below 2**32, which holds for list positions within one landed body.
    """
    return F.unix_date(_col(date_col)).cast("long") * F.lit(4294967296) + _col(ord_col).cast("long")


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` with NULL for a zero or missing divisor (never infinity)."""
    return F.try_divide(_col(num), F.when(_col(den) != 0, _col(den)))


def spread_pct(quote: ColumnOrName, base: ColumnOrName) -> Column:
    """Gap of a quote over a base rate in percent: ``(quote / base - 1) * 100``."""
    return (ratio(quote, base) - 1) * 100


def pct_change_expr(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Percentage change ``(x / p - 1) * 100``; NULL when p is 0 or missing."""
    return (ratio(current, previous) - 1) * 100
