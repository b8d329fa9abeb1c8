"""Key expressions: the text product key and the insert time inside document ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 100 symbols of the product key, symbol v standing for the two-digit
# value v: A-Z (0-25), a-z (26-51), 0-9 (52-61), 29 ASCII punctuation marks
# (62-90) and nine further signs (91-99).
PRODUCT_KEY_SYMBOLS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    "abcdefghijklmnopqrstuvwxyz"
    "0123456789"
    "!\"#$%&()*+,-.:;<=>?@[]^_`{|}~"
    "©®§¶€£¥™•"
)

# A non-negative 64-bit integer has at most 19 digits, so at most 10 pairs.
_MAX_PAIRS = 10


def product_key(product_id: Column | str) -> Column:
    """Text key of a product id: base 100, most significant pair first.

    The id is written in decimal, a ``0`` is put in front when the number of
    digits is odd, and each two-digit pair v becomes symbol v of
    :data:`PRODUCT_KEY_SYMBOLS`. The mapping is one-to-one on non-negative
    integers, case-sensitive and at most ten characters long. A null or
    negative id has no key and gives null.
    """
    pid = F.col(product_id) if isinstance(product_id, str) else product_id
    symbols = F.array(*map(F.lit, PRODUCT_KEY_SYMBOLS))
    parts = []
    for i in reversed(range(_MAX_PAIRS)):
        unit = F.lit(100**i).cast("long")
        symbol = F.get(symbols, (F.call_function("div", pid, unit) % 100).cast("int"))
        # Leading pairs that the id does not reach are left out; the last pair always stands.
        parts.append(F.when(pid >= unit, symbol) if i else symbol)
    return F.when(pid >= 0, F.concat_ws("", *parts))


def insert_seconds(object_id: Column | str) -> Column:
    """Epoch seconds held in the first eight hex digits of a document id."""
    oid = F.col(object_id) if isinstance(object_id, str) else object_id
    return F.conv(F.substring(oid, 1, 8), 16, 10).cast("long")


def insert_time(object_id: Column | str) -> Column:
    """Insert time (UTC) of a document, read from its id."""
    return F.timestamp_seconds(insert_seconds(object_id))


def insert_day(object_id: Column | str) -> Column:
    """UTC date on which a document was inserted, read from its id."""
    return F.to_date(insert_time(object_id))
