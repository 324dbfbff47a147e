"""Strict text parsers for numbers and wall-clock times.

Raw trip and weather fields arrive as text.  Spark's own casts are lenient
in ways that change results (``'12d'`` casts to 12.0, a time cast accepts
several layouts, ``date_trunc`` on a zone-free time returns a zoned one), so
every parser here first checks the exact layout and only then casts, or
builds the value from its parts.  Numbers and trip times are checked with one
regular expression each, the other times with digit masks (``translate`` every
digit to 9 and compare).  Text that does not match becomes NULL; nothing
throws, even with ANSI mode on.
All of it compiles to JVM expressions inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A plain decimal number is an optional sign, digits with an optional point
# (or a point and digits), optionally padded with blanks: '40.75',
# ' -73.9857 ', '12', '.5'.  Exponents, suffixes ('12.8s', '12d'), letters
# ('4O.75') and empty text are rejected; the cast rejects text without digits.
DECIMAL = r"\A[+-]?[0-9]*[.]?[0-9]*\z"
# 'yyyy-MM-dd HH:mm:ss', every field zero padded (taxi trip times).
ISO_SECOND = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Layout masks: the text with every digit replaced by 9 must equal one of them.
# 'yyyy-MM-dd HH:mm' (station report times).
ISO_MINUTE_MASK = "9999-99-99 99:99"
# 'M/d/yyyy H:mm:ss', month, day and hour with or without a leading zero
# (bike-share and ride-hail times).
US_SECOND_MASKS = tuple(
    f"{m}/{d}/9999 {h}:99:99" for m in ("9", "99") for d in ("9", "99") for h in ("9", "99")
)

DIGITS = "0123456789"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _mask(c: Column) -> Column:
    return F.translate(c, DIGITS, "9" * len(DIGITS))


def is_decimal_text(c: ColumnOrName) -> Column:
    """True when the text is a plain decimal number (NULL stays NULL)."""
    t = F.trim(_col(c))
    return t.rlike(DECIMAL) & t.try_cast("double").isNotNull()


def parse_decimal(c: ColumnOrName) -> Column:
    """Read text as a double; anything but a plain decimal number gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))


def parse_iso_second(c: ColumnOrName) -> Column:
    """'yyyy-MM-dd HH:mm:ss' to TIMESTAMP_NTZ; other text (or an impossible date) to NULL.

    The pattern fixes the exact layout; the cast then reads the fields
    without any time zone and gives NULL for dates such as Feb 30.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_SECOND), c.try_cast("timestamp_ntz"))


def parse_iso_minute(c: ColumnOrName) -> Column:
    """'yyyy-MM-dd HH:mm' to TIMESTAMP_NTZ; other text to NULL."""
    c = _col(c)
    return F.when(_mask(c) == ISO_MINUTE_MASK, c.try_cast("timestamp_ntz"))


def parse_us_second(c: ColumnOrName) -> Column:
    """'M/d/yyyy H:mm:ss' (leading zeros optional) to TIMESTAMP_NTZ; other text to NULL."""
    c = _col(c)
    parts = F.split(c, "[/ :]")
    month, day, year, hour, minute, second = [parts.getItem(i).cast("int") for i in range(6)]
    # A second of 60 would otherwise become the next minute.
    valid = _mask(c).isin(*US_SECOND_MASKS) & (parts.getItem(5).try_cast("int") < 60)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def hour_start(ts: ColumnOrName) -> Column:
    """Floor a zone-free time to its hour.

    Built from calendar parts rather than ``date_trunc``, which converts to
    the session zone and would move hours around daylight-saving changes.
    """
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def _year_zero() -> Column:
    return F.lit("0000-01-01").cast("timestamp_ntz")


def hour_key(ts: ColumnOrName) -> Column:
    """The clock hour of a zone-free time as the number of hours since year 0: equal for two times of the same hour.

    One reference to ``ts`` (unlike a key built from year, month, day and
    hour), so the time text behind it is parsed once wherever the key is
    used, including the not-NULL filter Catalyst adds below a join.  The
    difference of two zone-free times never consults the session time zone,
    unlike ``date_trunc`` or ``timestamp_diff``, which move hours around
    daylight-saving changes.
    """
    return F.call_function("div", _col(ts) - _year_zero(), F.make_dt_interval(hours=F.lit(1)))


def hour_from_key(key: ColumnOrName) -> Column:
    """The hour start (zone-free) of an ``hour_key``."""
    return add_hours(_year_zero(), key)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole clock hours from ``start`` to ``end`` (zone-free times), from calendar day and hour."""
    def index(c: Column) -> Column:
        return F.unix_date(c.cast("date")).cast("bigint") * 24 + F.hour(c)

    return index(_col(end)) - index(_col(start))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-free times) on the wall clock, across midnight too."""
    def index(c: Column) -> Column:
        seconds = F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
        return F.unix_date(c.cast("date")).cast("bigint") * 86400 + seconds

    return index(_col(end)) - index(_col(start))


def add_hours(ts: ColumnOrName, hours: ColumnOrName) -> Column:
    """A zone-free time moved by whole ``hours`` (wall clock, no time zone involved)."""
    return _col(ts) + F.make_dt_interval(F.lit(0), _col(hours).cast("int"))


def day_of_week(ts: ColumnOrName) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(ts))
