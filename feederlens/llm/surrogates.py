"""Replacement of personal data and secrets by surrogates of the same kind.

Each detected value is mapped by a keyed permutation of all values of its format:
letters stay letters of the same case and script, digits stay digits, addresses
stay valid addresses, card numbers keep a right check digit. A permutation can't
map two values to one, so distinct people stay distinct without a table of what
was given out, and the same value gets the same surrogate in every document.
Names are mapped word by word, so "Ms. Anna Berg" and "Ms. Berg" still match;
title and last letter stay, and with them the gender. The words of a name found
after a title are replaced wherever else they stand in the same document.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederlens.llm.text import map_columns

_TITLES = "Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Mme|Señora|Señor|Sra|Sr|Господин|Госпожа"
_IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)"
# Usual spellings of a card number; whatever number follows one isn't part of it.
_CARD = r"(?<![\d.])(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4} \d{6} \d{5}|\d{4}-\d{6}-\d{5})(?!\d)"
# A phone number ends before an address, card or local phone number, and once parted by dashes or dots, at a space.
_NEXT = rf" (?:{_IP}|{_CARD}(?![ -]\d)|\d{{3}}-\d{{3}}-\d{{4}}(?!\d)|\d{{3}}-\d{{2}}-\d{{4}}(?!\d))"
_SPACED, _PARTED, _MORE = rf"(?:(?!{_NEXT}) ?\d{{2,4}})", r"[.-]\d{2,4}", r"(?:[.-]?\d{2,4})"
# Two to four groups of digits.
_GROUPS = (rf"(?:{_PARTED}{_MORE}{{1,3}}|{_SPACED}{_PARTED}{_MORE}{{0,2}}|{_SPACED}{{2}}{_PARTED}{_MORE}?"
           rf"|{_SPACED}{{3}}{_PARTED}|{_SPACED}{{2,4}})")
# A capitalised word, also with an apostrophe inside, but without the 's of a genitive.
_NAME = r"[^\W\d_a-zà-ÿ](?:\w|['’](?!s\b)(?=\w))+"
_PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)+",
    "key": r"\bAKIA[0-9A-Z]{16}\b",
    "secret": r"(?i:\b(?:password|passwd|secret|token|api[_-]?key)\b)\s*[=:]\s*[\"']?[^\s\"']{6,}",
    "ip": _IP,
    "phone": r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
             rf"|\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}}){_GROUPS}(?!\d)"
             r"|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])",
    "card": rf"{_CARD}|(?<![\d.])\d(?:(?! {_IP})[ -]?\d){{12,18}}(?!\d)",
    "national_id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "person": rf"\b(?:(?:{_TITLES})\b\.? )+(?!(?:{_TITLES})\b){_NAME}(?:[ -]{_NAME})?",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items()))
_TITLED = re.compile(rf"(?:(?:{_TITLES})\b\.? )+")
# Texts without any of these hold nothing to replace.
_HINT = re.compile(rf"\d|@|[=:]|\b(?:{_TITLES})\b")

# Alphabets that letters stay in; vowels and consonants apart, so names stay readable.
_SETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "äöüéèêáíóú", "ÄÖÜÉÈÊÁÍÓÚ", "ßçñ", "ÇÑ",
         "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ"]
_SET = {c: s for s in _SETS for c in s}


@lru_cache(maxsize=None)
def alphabet(c: str) -> str:
    """What may stand for ``c``: letters of the same script and case near it in Unicode; other characters stay."""
    if c in _SET or not c.isalpha():
        return _SET.get(c, c)
    alike = lambda x: x not in _SET and unicodedata.category(x) == unicodedata.category(c) and _script(x) == _script(c)
    start = ord(c) // 64 * 64
    return "".join(filter(alike, map(chr, range(start, start + 64))))


def _script(c: str) -> str:
    return unicodedata.name(c, "").split(" ")[0]


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of 0 to size - 1 that leaves no value (of two or more) where it was."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1

    def turn(right: int, n: int) -> int:
        data = n.to_bytes(1, "big") + size.to_bytes(size.bit_length() // 8 + 1, "big") + right.to_bytes(half // 8 + 1, "big")
        return int.from_bytes(blake2b(data, key=key, digest_size=min(64, half // 8 + 1)).digest(), "big") & mask

    def walk(x: int, back: bool) -> int:
        while True:
            left, right = x >> half, x & mask
            for n in (range(7, -1, -1) if back else range(8)):
                left, right = (right ^ turn(left, n), left) if back else (right, left ^ turn(right, n))
            x = left << half | right
            if x < size:
                return x

    return walk((walk(value, True) + 1) % size, False)


def reshape(text: str, key: bytes, keep: Callable[[int], bool] = lambda i: False, hexadecimal: bool = False) -> str:
    """Another text of the same format: each character comes from the alphabet of the old one."""
    sets = ["0123456789abcdef" if hexadecimal else alphabet(c) if not keep(i) else c for i, c in enumerate(text)]
    value, size = 0, 1
    for c, s in zip(text, sets, strict=True):
        value, size = value * len(s) + s.index(c), size * len(s)
    value = permute(value, size, key)
    out = []
    for s in reversed(sets):
        value, at = divmod(value, len(s))
        out.append(s[at])
    return "".join(reversed(out))


def _check_digit(digits: str) -> str:
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _is_card(text: str) -> bool:
    """Whether digits are a card number: undivided ones need a right check digit, as any long number looks like them."""
    return not text.isdigit() or _check_digit(text[:-1]) == text[-1]


def _card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    body = digits[0] + reshape(digits[1:-1], key)
    last = _check_digit(body)
    if _check_digit(digits[:-1]) != digits[-1]:
        last = str((int(last) + int(digits[-1]) - int(_check_digit(digits[:-1]))) % 10)
    new = iter(body + last)
    return re.sub(r"\d", lambda _: next(new), text)


def _name(word: str, key: bytes) -> str:
    """Another name with the same last letter, unless only that letter can change."""
    last = len(word) - 1
    fixed = all(len(alphabet(c)) == 1 for c in word[:last])
    return reshape(word, key, lambda i: i == last and not fixed)


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one detected value; the key decides which."""
    key = blake2b(kind.encode(), key=key[:64], digest_size=32).digest()
    if kind == "email":
        fixed = text.rindex(".")
        return reshape(text, key, lambda i: i >= fixed)
    if kind == "key":
        return text[:4] + reshape(text[4:], key)
    if kind == "secret":
        name, value = re.fullmatch(r"(\w+(?:-\w+)?\s*[=:]\s*[\"']?)(.*)", text, re.S).groups()
        return name + reshape(value, key, hexadecimal=not value.strip("0123456789abcdef"))
    if kind == "ip":
        new = permute(int.from_bytes(bytes(map(int, text.split("."))), "big"), 1 << 32, key)
        return ".".join(map(str, new.to_bytes(4, "big")))
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=\D)|", text).end()
        return text[:country] + reshape(text[country:], key)
    if kind == "card":
        return _card(text, key)
    if kind == "person":
        titled = _TITLED.match(text)
        start = titled.end() if titled else 0
        return text[:start] + "".join(w if w in " -" else _name(w, key) for w in re.split(r"([ -])", text[start:]))
    return reshape(text, key)


@lru_cache(maxsize=100_000)
def _remembered(kind: str, text: str, key: bytes) -> str:
    return surrogate(kind, text, key)


def _values(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each value, in order."""
    found = [(m.start(), m.end(), m.lastgroup) for m in _ANY.finditer(text) if m.lastgroup != "card" or _is_card(m[0])]
    names = {w for a, b, kind in found if kind == "person" for w in re.split("[ -]", text[_TITLED.match(text, a).end():b])}
    if not names:
        return found
    mention = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(names)))})\b(?:[ -](?:{'|'.join(map(re.escape, sorted(names)))})\b)*")
    more, at = [], 0
    for a, b, _ in [*found, (len(text), len(text), "")]:
        more += [(m.start(), m.end(), "person") for m in mention.finditer(text, at, a)]
        at = b
    return sorted(found + more)


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace every detected value in ``text`` by its surrogate, the same one everywhere.

    Adds ``found``: kind, place in the old text and surrogate of each value, in
    order. Other columns pass through; null and empty texts stay as they are.
    Not detected: names of people who have no title anywhere in the document,
    third and later words of a titled name, names in lower case, undivided card
    numbers with a wrong check digit, bank account numbers (IBAN) and IPv6 addresses.
    Keep ``key`` (16 bytes or more) secret: who has it can undo the replacement.
    """
    if len(key) < 16:
        raise ValueError("the key needs 16 bytes or more")

    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, lists = [], []
        for text in batch["text"].to_pylist():
            found: list[dict] = []
            if text and _HINT.search(text):
                out, at = [], 0
                for start, end, kind in _values(text):
                    new = _remembered(kind, text[start:end], key)
                    found.append({"kind": kind, "start": start, "end": end, "surrogate": new})
                    out += [text[at:start], new]
                    at = end
                text = "".join([*out, text[at:]])
            texts.append(text)
            lists.append(found)
        value = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("surrogate", pa.string())])
        return [pa.array(texts, pa.string()), pa.array(lists, pa.list_(value))]

    return map_columns(docs, work, "text string, found array<struct<kind: string, start: int, end: int, surrogate: string>>")


def collisions(docs: DataFrame, replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one value: a check that should return no row."""
    values = (replaced.select("doc_id", F.explode("found").alias("f")).join(docs.select("doc_id", F.col("text").alias("_old")), "doc_id")
                      .select("f.kind", "f.surrogate", F.expr("substring(_old, f.start + 1, f.end - f.start)").alias("value")).distinct())
    return values.groupBy("kind", "surrogate").agg(F.count("value").alias("n_values")).where("n_values > 1")
