"""Replace personal data by pseudonyms of the same format.

Numbers count as personal data only if they are valid: cards by their check digit, bank accounts by
theirs, addresses and dates by their ranges. Each value is permuted by a keyed Feistel network
within its own format, so that equal values get equal pseudonyms in every document, different
values different ones, and nobody without the key can undo it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplake.llm.textbatch import Texts, add_columns, free_name

ROUNDS = 8
#: Characters that stand for one another in a pseudonym.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyzßàáâäçèéêëíîïñóôöùúûü", "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÙÚÛÜ")
ALPHABET_OF = {c: a for a in ALPHABETS for c in a}
ASCII_ALPHABET_OF = {c: a for a in (ALPHABETS[0], ALPHABETS[1][:26], ALPHABETS[2][:26]) for c in a}
HEX = ("0123456789abcdef", "0123456789ABCDEF")
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)


def permute(value: int, left: int, right: int, key: bytes) -> int:
    """A keyed permutation of 0 .. left * right - 1."""
    a, b = divmod(value, right)
    for k in range(ROUNDS):
        if k % 2:
            b = (b + _noise(a, k, key)) % right
        else:
            a = (a + _noise(b, k, key)) % left
    return a * right + b


def _noise(value: int, turn: int, key: bytes) -> int:
    return int.from_bytes(blake2b(b"%d %d" % (turn, value), key=key, digest_size=32).digest(), "big")


def permute_text(text: str, key: bytes, alphabets: dict[str, str] | None = None) -> str:
    """Every character of an alphabet becomes one of the same alphabet; the others stay.

    Text in plain ASCII stays so, unless other `alphabets` are given.
    """
    alphabets = alphabets or (ASCII_ALPHABET_OF if text.isascii() else ALPHABET_OF)
    places = [i for i, c in enumerate(text) if c in alphabets]
    value, sizes = 0, [1, 1]
    for n, i in enumerate(places):
        letters = alphabets[text[i]]
        value = value * len(letters) + letters.index(text[i])
        sizes[2 * n >= len(places)] *= len(letters)
    value = permute(value, *sizes, key)
    out = list(text)
    for i in reversed(places):
        value, digit = divmod(value, len(alphabets[text[i]]))
        out[i] = alphabets[text[i]][digit]
    return "".join(out)


def luhn_digit(digits: str) -> int:
    """The check digit that follows `digits`."""
    total = sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
    return -total % 10


def _in_shape(shape: str, digits: str) -> str:
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def _card(found: re.Match, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found[0])
    if len(set(digits)) == 1 or luhn_digit(digits[:-1]) != int(digits[-1]):
        return None
    body = permute_text(digits[:-1], key)
    return _in_shape(found[0], f"{body}{luhn_digit(body)}")


def _account(found: re.Match, key: bytes) -> str | None:
    compact = found[0].replace(" ", "")
    checksum = lambda text: int("".join(str(int(c, 36)) for c in text)) % 97
    if not 15 <= len(compact) <= 34 or checksum(compact[4:] + compact[:4]) != 1:
        return None
    body = permute_text(compact[4:], key)
    new = iter(f"{compact[:2]}{98 - checksum(body + compact[:2] + '00'):02d}{body}")
    return "".join(c if c == " " else next(new) for c in found[0])


def _phone(found: re.Match, key: bytes) -> str:
    # The country's prefix stays.
    return found["country"] + permute_text(found[0][len(found["country"]) :], key)


def _social(found: re.Match, key: bytes) -> str | None:
    valid = lambda x: x[:3] not in ("000", "666") and x[0] != "9" and x[4:6] != "00" and x[7:] != "0000"
    if not valid(found[0]):
        return None
    new = permute_text(found[0], key)
    while not valid(new):  # walking along the permutation's cycle keeps it one to one
        new = permute_text(new, key)
    return new


def _address(found: re.Match, key: bytes) -> str | None:
    parts = [int(x) for x in found[0].split(".")]
    if max(parts) > 255 or found[0] != ".".join(map(str, parts)):
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 16, 1 << 16, key)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(found: re.Match, key: bytes) -> str | None:
    first, mark, second, third = found.groups()
    # Year first, else the day or the month, whichever is possible; the month where both are.
    order = (0, 1, 2) if len(first) == 4 else (2, 0, 1) if int(first) <= 12 else (2, 1, 0)
    parts = (first, second, third)
    try:
        day = date(*(int(parts[k]) for k in order))
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY or len(first) != 4 and len(third) != 4:
        return None
    days = (LAST_DAY - FIRST_DAY).days + 1
    value = (day - FIRST_DAY).days
    while (value := permute(value, 271, 271, key)) >= days or order == (2, 1, 0) and (FIRST_DAY + timedelta(value)).day <= 12:
        pass  # the next value on the cycle that the format can tell
    new = FIRST_DAY + timedelta(value)
    out = [""] * 3
    for k, x in zip(order, (new.year, new.month, new.day), strict=True):
        out[k] = f"{x:0{len(parts[k])}d}" if len(parts[k]) > 1 else str(x)
    return mark.join(out)


def _mail(found: re.Match, key: bytes) -> str:
    name, _, host = found[0].rpartition("@")
    host, _, top = host.rpartition(".")
    return f"{permute_text(name, key)}@{permute_text(host, key)}.{top}"


def _secret(found: re.Match, key: bytes) -> str:
    letters = HEX[found["value"] == found["value"].upper()] if re.fullmatch("[0-9a-f]+|[0-9A-F]+", found["value"]) else None
    return found["name"] + permute_text(found["value"], key, dict.fromkeys(letters, letters) if letters else None)


#: In this order: what one kind has replaced is not looked at again.
KINDS: dict[str, tuple[re.Pattern, Callable[[re.Match, bytes], str | None]]] = {
    "mail": (re.compile(r"[\w.+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"), _mail),
    "secret": (re.compile(r"(?P<name>\b(?i:token|secret|password|api[_-]?key|access[_-]?key)\s?[=:]\s?[\"'])(?P<value>[\w+/=.-]{8,512})(?=[\"'])"), _secret),
    "account": (re.compile(r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), _account),
    "phone": (re.compile(r"(?P<country>\+\d{1,3})[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\d+(])(?=\(?\d{3}\)?[ .-])(?P<none>)\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}(?!\d)"), lambda m, key: _phone(m, key) if m["country"] else permute_text(m[0], key)),
    "card": (re.compile(r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d)"), _card),
    "social": (re.compile(r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"), _social),
    "address": (re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"), _address),
    "date": (re.compile(r"(?<![\d/.-])(\d{4}|\d\d?)([/.-])(\d\d?)\2(\d{4}|\d\d?)(?![\d/-])"), _date),
}

#: Lists of numbers hold many runs of digits with a right check digit. So a part of a longer run counts as
#: a card only if it starts like one and all its groups but the last have four digits or more.
PARTS = {"card": re.compile(r"(?=[3-6]|2[2-7])(?:\d{4,}[ -])*\d+")}


def _values(kind: str, text: str, key: bytes) -> Iterator[tuple[int, int, str]]:
    """Start, end and pseudonym of each valid value of a kind.

    A match may take in a number beside the value, such as a card's security code. If it is invalid as a
    whole, its beginnings up to a gap are tried, longest first, and then what follows its first group.
    """
    pattern, make = KINDS[kind]
    part = PARTS.get(kind)
    start = tried = 0
    while found := pattern.search(text, start):
        first, end = found.span()
        gaps = [first + gap.start() for gap in re.finditer("[ -]", found[0])]
        start = gaps[0] if gaps else end
        for stop in (end, *reversed(gaps)):
            value = found if stop == end else pattern.fullmatch(text, first, stop)
            if value is None or part and (stop < end or first < tried) and not part.fullmatch(value[0]):
                continue
            new = make(value, key)
            if new is not None:
                yield first, stop, new
                start = stop
                break
        if first >= tried:
            tried = end


def _pieces(text: str, key: bytes) -> tuple[str, list[str]]:
    kinds: list[str] = []
    done: list[str | None] = [text]  # texts still to search at even places, pseudonyms at odd ones
    for kind in KINDS:
        out: list[str] = []
        for n, piece in enumerate(done):
            if n % 2:
                out.append(piece)
                continue
            end = 0
            for first, stop, new in _values(kind, piece, key):
                out += [piece[end:first], new]
                kinds.append(kind)
                end = stop
            out.append(piece[end:])
        done = out
    return "".join(done), kinds


def pseudonymise(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with pseudonyms, and the kind of each value replaced, sorted."""
    new, kinds = _pieces(text, key)
    return new, sorted(kinds)


def _candidates(batch: Texts) -> Iterator[bool]:
    """Whether a text has a digit, @ or quotation mark; others can't hold any kind."""
    marks = np.isin(np.arange(256), list(b"0123456789@\"'"))
    sums = np.concatenate([[0], np.cumsum(marks[batch.data])])
    return iter((sums[batch.offsets[1:]] > sums[batch.offsets[:-1]]).tolist())


def replace_private(docs: DataFrame, key: bytes, keep: list[str] | None = None, kinds: str = "private_kinds") -> DataFrame:
    """Every row with its text rewritten and the column `kinds`, the kinds of the values replaced.

    NULL and empty texts become empty; texts without personal data stay as they are. `key`: up to
    64 bytes; keep it secret and the same for all corpora whose values should stay linked.
    """

    def compute(batch: Texts) -> list[pa.Array]:
        data, offsets = batch.data.tobytes(), batch.offsets.tolist()
        new = []
        for i, candidate in enumerate(_candidates(batch)):
            text = data[offsets[i] : offsets[i + 1]].decode()
            new.append(pseudonymise(text, key) if candidate else (text, []))
        return [pa.array([x for x, _ in new], pa.string()), pa.array([k for _, k in new], pa.list_(pa.string()))]

    columns = [c for c in (docs.columns if keep is None else keep) if c != kinds]
    text = free_name("_new_text", [*columns, kinds])
    fields = [T.StructField(text, T.StringType()), T.StructField(kinds, T.ArrayType(T.StringType()))]
    made = add_columns(docs, fields, compute, keep=[c for c in columns if c != "text"])
    return made.withColumnRenamed(text, "text").select(*columns, kinds)
