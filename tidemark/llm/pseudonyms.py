"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A value that passes its format's validation is replaced by another valid
value of the same format. The replacement is a keyed permutation (a Feistel
network over the format's own range), so equal values get equal pseudonyms
in every document, different values stay different, and whoever holds the
key can undo it.
"""

from __future__ import annotations

import datetime
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.tables import map_arrow, read_table

ROUNDS = 8
_FIRST_DAY, _LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

_EMAIL = re.compile(r"(?<![\w.+-])(?P<email>[\w.+-]+)(?=@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})")
_END = r"(?!\w|[.-]\d)"
_OTHERS = rf"""
      (?P<date>\d{{4}}-\d{{2}}-\d{{2}}(?:(?=[Tt]\d{{2}})|{_END})|\d{{1,2}}(?P<mark>[./])\d{{1,2}}(?P=mark)\d{{4}}{_END})
    | (?P<ip>\d{{1,3}}(?:\.\d{{1,3}}){{3}}){_END}
    | (?P<insurance>\d{{3}}-\d{{2}}-\d{{4}}){_END}
    | (?P<phone>(?:\+\d{{1,3}}[ .-]?)?\(\d{{2,4}}\)[ .-]?\d{{3,4}}[ .-]?\d{{3,4}}|\+\d{{1,3}}(?:[ .-]?\d{{2,4}}){{3,4}}|\d{{3}}[.-]\d{{3}}[.-]\d{{4}}){_END}
"""
#: Groups of digits, 13 digits or more in all, that may hold card numbers.
_DIGITS = r"(?P<digits>(?=\d(?:[ -]?\d){12})\d++(?!\w|\.\d)(?:[ -]\d++(?!\w|\.\d))*+)"
_NUMBER = re.compile(rf"(?<![\w.])(?:{_OTHERS} | {_DIGITS})", re.VERBOSE)
_NO_CARD = re.compile(rf"(?<![\w.])(?:{_OTHERS})", re.VERBOSE)

#: First digits and lengths of the card numbers that issuers give out.
_ISSUED = re.compile(
    r"""4\d{12}(?:\d{3}){0,2}                                              # Visa
      | (?:5[1-5]\d\d|222[1-9]|22[3-9]\d|2[3-6]\d\d|27[01]\d|2720)\d{12} # Mastercard
      | 3[47]\d{13}                                                        # American Express
      | 3(?:0[0-5]|[689]\d)\d{11,16}                                       # Diners Club
      | 35(?:2[89]|[3-8]\d)\d{12,15}                                       # JCB
      | 6(?:011|4[4-9]\d|5\d\d|2\d\d)\d{12,15}                            # Discover, UnionPay
      | (?:5018|5020|5038|5893|6304|6759|676[1-3])\d{9,15}                 # Maestro
    """,
    re.VERBOSE,
)


def permute(value: int, size: int, key: bytes, kind: str, undo: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``, another one for each ``kind``."""
    high = isqrt(size - 1) + 1
    low = -(-size // high)

    def mix(turn: int, part: int) -> int:
        return int.from_bytes(blake2b(f"{kind}:{size}:{turn}:{part}".encode(), key=key[:64], digest_size=16).digest())

    sign = -1 if undo else 1
    while True:
        a, b = divmod(value, low)
        for turn in reversed(range(ROUNDS)) if undo else range(ROUNDS):
            if turn % 2:
                b = (b + sign * mix(turn, a)) % low
            else:
                a = (a + sign * mix(turn, b)) % high
        value = a * low + b
        # The network covers a few numbers more; walking on returns to the range.
        if value < size:
            return value


def _permute_characters(text: str, key: bytes, kind: str, undo: bool) -> str:
    """Permute the ASCII letters and digits of a text within their classes; others stay."""
    alphabets = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    classes = [next((a for a in alphabets if c in a), None) for c in text]
    used = [a for a in classes if a]
    if not used:
        return text
    number = 0
    for c, alphabet in zip(text, classes):
        if alphabet:
            number = number * len(alphabet) + alphabet.index(c)
    number = permute(number, prod(map(len, used)), key, kind + "".join(a[0] for a in used), undo)
    out = []
    for c, alphabet in zip(reversed(text), reversed(classes)):
        if alphabet:
            number, place = divmod(number, len(alphabet))
            c = alphabet[place]
        out.append(c)
    return "".join(reversed(out))


def _refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced one by one."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in pattern)


def check_digit(payload: str) -> str:
    """The last digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


def is_card(digits: str) -> bool:
    """Whether an issuer may have given out this number, and its check digit is right."""
    return check_digit(digits[:-1]) == digits[-1] and _ISSUED.fullmatch(digits) is not None


def _card(found: str, key: bytes, undo: bool) -> str | None:
    digits = re.sub(r"\D", "", found)
    if not is_card(digits):
        return None
    while True:
        payload = digits[0] + _permute_characters(digits[1:-1], key, "card", undo)
        digits = payload + check_digit(payload)
        if is_card(digits):
            return _refill(found, digits)


def card_spans(run: str) -> list[tuple[int, int]]:
    """(start, end) of the card numbers in groups of digits, which may stand next to a security code or a date.

    The longest valid ones count. A card number that is only part of the run
    has at least four digits in each group but its last, as cards are printed;
    otherwise one would be found by chance in most columns of small numbers.
    """
    groups = [m.span() for m in re.finditer(r"\d+", run)]
    found = []
    for i, (start, _) in enumerate(groups):
        n, printed = 0, True
        for j in range(i, len(groups)):
            n += groups[j][1] - groups[j][0]
            if n > 19:
                break
            if n >= 13 and (printed or j - i + 1 == len(groups)):
                digits = re.sub(r"\D", "", run[start : groups[j][1]])
                if is_card(digits):
                    found.append((-n, start, groups[j][1]))
            printed = printed and groups[j][1] - groups[j][0] >= 4
    chosen: list[tuple[int, int]] = []
    for _, start, end in sorted(found):
        if all(end <= a or b <= start for a, b in chosen):
            chosen.append((start, end))
    return sorted(chosen)


def _phone(found: str, key: bytes, undo: bool) -> str | None:
    country = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d|", found).group()
    return country + _permute_characters(found[len(country) :], key, "phone", undo)


def _address(found: str, key: bytes, undo: bool) -> str | None:
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, key, "ip", undo).to_bytes(4)))


def _insurance(found: str, key: bytes, undo: bool) -> str | None:
    def valid(digits: str) -> bool:
        return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"

    digits = found.replace("-", "")
    if not valid(digits):
        return None
    while True:
        digits = f"{permute(int(digits), 10**9, key, 'insurance', undo):09}"
        if valid(digits):
            return _refill(found, digits)


def _date(found: str, key: bytes, undo: bool) -> str | None:
    parts = [int(p) for p in re.split(r"[./-]", found)]
    orders = [(0, 1, 2)] if "-" in found else [(2, 1, 0), (2, 0, 1)]
    for year, month, day in orders:
        try:
            date = datetime.date(parts[year], parts[month], parts[day]).toordinal()
        except ValueError:
            continue
        if _FIRST_DAY <= date <= _LAST_DAY:
            while True:
                date = permute(date - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key, "date", undo) + _FIRST_DAY
                new = datetime.date.fromordinal(date)
                # A month written first is only seen as one before a day after the 12th.
                if (year, month, day) != (2, 0, 1) or new.day > 12:
                    break
            values = {year: f"{new.year}", month: f"{new.month:02}", day: f"{new.day:02}"}
            mark = re.search(r"[./-]", found).group()
            return mark.join(values[i] for i in range(3))
    return None


_FORMATS: dict[str, Callable[[str, bytes, bool], str | None]] = {
    "card": _card,
    "phone": _phone,
    "ip": _address,
    "insurance": _insurance,
    "date": _date,
    "email": lambda found, key, undo: _permute_characters(found, key, "email", undo),
}


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, found: str, key: bytes, undo: bool = False) -> str | None:
    """The replacement of a value, or None if it fails its format's validation."""
    return _FORMATS[kind](found, key, undo)


def pseudonymise(text: str, key: bytes, undo: bool = False) -> tuple[str, list[str]]:
    """The text with every validated value replaced, and the kinds of the values.

    A pseudonym of a card number may by chance be valid together with the
    digits beside it; then ``undo`` takes both for one number.
    """
    kinds: list[str] = []

    def replace(match: re.Match) -> str:
        kind = next(k for k in _FORMATS if match.groupdict().get(k) is not None)
        new = pseudonym(kind, match.group(), key, undo)
        if new is None:
            return match.group()
        kinds.append(kind)
        return new

    def replace_number(match: re.Match) -> str:
        run = match["digits"]
        if run is None:
            return replace(match)
        out, done = [], 0
        for start, end in card_spans(run):
            out.append(_NO_CARD.sub(replace, run[done:start]))
            out.append(pseudonym("card", run[start:end], key, undo))
            kinds.append("card")
            done = end
        return "".join(out) + _NO_CARD.sub(replace, run[done:])

    text = _NUMBER.sub(replace_number, text)
    return (_EMAIL.sub(replace, text) if "@" in text else text), kinds


def pseudonymise_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``replaced``, the kinds of the values found, in order.

    Covers card numbers as issuers give them out, phone numbers, IPv4
    addresses, social insurance numbers, dates from 1900 to 2099 and the
    local part of e-mail addresses. Anything else, a null text included,
    stays as it is. A column named ``replaced`` is overwritten.
    """
    columns = [c for c in docs.columns if c not in ("text", "replaced")]
    found = [T.StructField("text", T.StringType()), T.StructField("replaced", T.ArrayType(T.StringType()))]
    schema = T.StructType([docs.schema[c] for c in columns] + found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(columns)).to_pylist()
            results = [(None, []) if t is None else pseudonymise(t, key) for t in texts]
            new = [pa.array([r[0] for r in results], pa.string()), pa.array([r[1] for r in results], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + new, schema.names)

    return map_arrow(docs.select(*columns, F.col("text")), run, schema)


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal values; set PSEUDONYM_KEY to a secret of your own."""
    key = os.environ.get("PSEUDONYM_KEY", "not a secret").encode()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise_documents(docs, key).select("doc_id", "text", "replaced")
