"""Date text as vendors send it (``yyyyMMdd``), converted strictly.

Only exactly eight ASCII digits that form a real calendar date convert; nothing is trimmed.
All functions are built-in column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of the vendor's calendar: default run dates are taken here.
MARKET_TZ = "Asia/Shanghai"
DATE_TEXT_FORMAT = "yyyyMMdd"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _eight_digits(c: Column) -> Column:
    return (F.length(c) == 8) & c.rlike("^[0-9]{8}$")


def parse_date(col: Column | str) -> Column:
    """DATE of valid ``yyyyMMdd`` text, else null (null, empty, ``20240101.0``, seven digits,
    dashed forms and impossible days such as ``20240230`` all give null)."""
    c = _c(col)
    return F.when(_eight_digits(c), F.try_to_date(c, DATE_TEXT_FORMAT))


def is_date_text(col: Column | str) -> Column:
    """True when the text is a valid ``yyyyMMdd`` date; false otherwise, null included."""
    return F.coalesce(parse_date(col).isNotNull(), F.lit(False))


def parse_date_lenient(col: Column | str) -> Column:
    """Like :func:`parse_date`, but first repairs the ``.0`` suffix of old CSV imports."""
    return parse_date(repair_legacy_date(col))


def format_date(col: Column | str) -> Column:
    """``yyyyMMdd`` text of a DATE; null stays null."""
    return F.date_format(_c(col), DATE_TEXT_FORMAT)


def repair_legacy_date(col: Column | str) -> Column:
    """Strip the ``.0`` that float inference appended to eight-digit date text; other values,
    null and empty included, pass unchanged. Repairing twice equals repairing once."""
    c = _c(col)
    legacy = (F.length(c) == 10) & c.rlike("^[0-9]{8}[.]0$")
    return F.when(legacy, F.substring(c, 1, 8)).otherwise(c)


def date_text_reason(col: Column | str) -> Column:
    """Why date text is malformed: ``empty``, ``legacy_float`` (a real date followed by ``.0``)
    or ``other``; null for null and for valid text."""
    c = _c(col)
    legacy = (F.length(c) == 10) & c.rlike("^[0-9]{8}[.]0$") & parse_date(F.substring(c, 1, 8)).isNotNull()
    return (
        F.when(c.isNull() | parse_date(c).isNotNull(), F.lit(None).cast("string"))
        .when(c == "", F.lit("empty"))
        .when(legacy, F.lit("legacy_float"))
        .otherwise(F.lit("other"))
    )


def text_range_prefilter(col: Column | str, start: dt.date, end: dt.date) -> Column:
    """A string range that every valid date text in [start, end] satisfies.

    ``yyyyMMdd`` text sorts like the dates it encodes, so this comparison can be pushed down to
    the Parquet scan; the strict parse still decides which rows count.
    """
    c = _c(col)
    return (c >= start.strftime("%Y%m%d")) & (c <= end.strftime("%Y%m%d"))


def add_years(col: Column | str, years: Column | int) -> Column:
    """The same month and day ``years`` later (negative: earlier); Feb 29 falls to Feb 28."""
    n = F.lit(years) if isinstance(years, int) else years
    return F.add_months(_c(col), n * 12)


def local_date(col: Column | str, tz: str = MARKET_TZ) -> Column:
    """Calendar date of an instant in time zone ``tz``, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit(tz), _c(col).cast("timestamp")))


def today_in(tz: str = MARKET_TZ) -> dt.date:
    """Today's date in ``tz``, the default run date."""
    return dt.datetime.now(ZoneInfo(tz)).date()
