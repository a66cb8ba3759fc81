"""Parsing rules that turn export text into typed values.

Every rule is a native Spark expression, so typing runs inside whole-stage
code generation with no Python on the executors. An unparsable value
becomes NULL and the row is kept; Spark's ANSI mode is on by default, which
is why every conversion is a ``try_cast``.

Timestamps follow the session time zone; the library runs its sessions in
UTC (see :func:`tenderlake.session.use_utc`), so a bare date means 00:00 UTC
and an explicit offset is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A cast alone would also take a time without a date, as one of today.
_ISO_DATE = r"^\s*[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[T ].*)?)?)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """ISO date or date-time text (``2015``, ``2015-07-21``,
    ``2015-07-21T23:30:00-02:00``) as a timestamp; other forms
    (``15``, ``21.07.2015``, ``15:30``, ``201507``, ``n/a``) are NULL."""
    return F.when(_col(c).rlike(_ISO_DATE), _col(c).try_cast("timestamp"))


def parse_year(c: str | Column) -> Column:
    """Calendar year of :func:`parse_timestamp`, as an int."""
    return F.year(parse_timestamp(c))


def parse_date(c: str | Column) -> Column:
    """UTC calendar date of :func:`parse_timestamp`."""
    return F.to_date(parse_timestamp(c))


def parse_money(c: str | Column) -> Column:
    """Money text as exact cents, ``decimal(18,2)``.

    Surrounding blanks are ignored, ``.`` is the decimal point and an
    exponent is allowed; cents are rounded half up. Comma decimals, ``NaN``,
    empty text and amounts of 10^16 or more are NULL.
    """
    return F.trim(_col(c)).try_cast("decimal(18,2)")


def parse_money_float(c: str | Column) -> Column:
    """Money text as a 32-bit float, the export's declared type.

    Floats round large amounts (123456789.12 reads as 123456792) and sums
    of floats depend on the order of addition, so exact cents
    (:func:`parse_money`) are the default everywhere.
    """
    return parse_money(c).cast("float")


def parse_int(c: str | Column) -> Column:
    """Plain integer text as an int; ``3.0`` and out-of-range values are NULL."""
    return _col(c).try_cast("int")


def yes_no(c: str | Column) -> Column:
    """Exactly ``yes`` is true, exactly ``no`` is false, anything else is NULL.

    Casting to boolean would also accept ``YES``, ``y``, ``1`` and ``true``,
    so the mapping is spelled out.
    """
    c = _col(c)
    return F.when(c == F.lit("yes"), F.lit(True)).when(c == F.lit("no"), F.lit(False))


def parse_declared(c: str | Column, sql_type: str, money: str = "decimal") -> Column:
    """Parse text into one of the export's declared types; ``money`` is
    ``"decimal"`` (exact cents) or ``"float"``."""
    if sql_type == "timestamp":
        return parse_timestamp(c)
    if sql_type == "int":
        return parse_int(c)
    if sql_type.startswith("decimal"):
        return parse_money_float(c) if money == "float" else parse_money(c)
    return _col(c)


def cpv_division(c: str | Column) -> Column:
    """First two digits of a main product (CPV) code that is exactly eight
    ASCII digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"\A[0-9]{8}\z"), F.substring(c, 1, 2))
