"""Value normalization for sale documents: category leaf, price and sale time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import FIRST_UNSUPPORTED_YEAR

# Sale times as the source writes them: year, month, day, hour, minute and
# second separated by '-', ' ' and ':', followed by ' UTC'. Month, day and
# time fields may be one or two digits.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} UTC$"
EVENT_TIME_PATTERN = "yyyy-M-d H:m:s 'UTC'"

# A decimal number, perhaps with spaces around it. A cast alone would also
# take suffixed and hexadecimal literals such as 12f and 0x1p3.
PRICE_SHAPE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A JSON number token as it is written in the document text.
_JSON_NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_leaf(path: Column | str) -> Column:
    """Last level of a dotted category path.

    The text after the last dot; the whole text when there is no dot and the
    empty string after a trailing dot. No trimming. Null stays null.
    """
    return F.substring_index(_col(path), ".", -1)


def price_amount(text: Column | str) -> Column:
    """Price text (a JSON number or numeric string) as ``decimal(10,2)``.

    The value is read as a double and rounded half away from zero to two
    places from its shortest decimal form, so 1.005 gives 1.01. Non-numeric
    text, NaN, infinities and amounts whose rounding reaches 100,000,000 in
    absolute value give null.
    """
    number = F.when(_col(text).rlike(PRICE_SHAPE), _col(text))
    return number.try_cast("double").try_cast("decimal(10,2)")


def sale_time(text: Column | str) -> Column:
    """Parse ``Y-M-D H:M:S UTC`` into a timestamp; null when it is not one.

    Fields may be padded or not, the year must have four digits and the
    date and time must exist. Years from 2148 on are refused because the
    integer hour key cannot hold them. Requires the session time zone UTC.
    """
    t = _col(text)
    ts = F.try_to_timestamp(t, F.lit(EVENT_TIME_PATTERN))
    # The shape makes the first four characters the year.
    ok = t.rlike(EVENT_TIME_SHAPE) & (F.substring(t, 1, 4) < F.lit(str(FIRST_UNSUPPORTED_YEAR)))
    return F.when(ok, ts)


def json_number_text(doc: Column | str, key: str) -> Column:
    """Literal digits of a top-level JSON number under ``key``, else null.

    Spark's JSON reader re-renders numbers when it reads them as text
    (``100000000.0`` becomes ``1.0E8``); this keeps them exactly as written.
    """
    pattern = '"' + key + r'"\s*:\s*' + _JSON_NUMBER + r"\s*[,}]"
    found = F.regexp_extract(_col(doc), pattern, 1)
    return F.when(found != "", found)
