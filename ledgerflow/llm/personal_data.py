"""Personal data in texts: cues are found in one pass, local parsers then settle the boundaries.

An Aho-Corasick automaton reports at-signs, digits, colons and the beginnings of account numbers. Around
each, the text is widened to the characters such a value can hold, and
only that stretch is parsed, so a long text without cues costs one scan.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.columns import blocks, id_and_text, strings

#: The base kinds, in the order in which spans with the same start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "login", "ipv6", "tel")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_NUMBER = frozenset("0123456789 ().+-")
_NUMBER_RUN = re.compile(r"[0-9 ().+-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30}(?![A-Za-z0-9])")
_LOGIN = re.compile(r"://([^\s/@:]++:[^\s/@]++)@")
_TEL = re.compile(r"tel: ?([0-9(](?:[ ().-]{0,2}[0-9]){5,14})(?![0-9])", re.ASCII | re.IGNORECASE)
_IPV6 = re.compile(r"[0-9A-Fa-f]{0,4}:[0-9A-Fa-f:.]*+(?![0-9A-Za-z])")
_HEX = frozenset("0123456789ABCDEFabcdef")

#: Letters and digits of an account number in each country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _iban_end(text: str, begin: int, end: int) -> int | None:
    """Where the account number ends, if there is one. Up to `end`, words in capitals or numbers may follow it."""
    length = _IBAN_LENGTHS[text[begin : begin + 2].upper()]
    for at in range(end, begin, -1):
        if at == end or text[at] == " ":
            if at - begin - text.count(" ", begin, at) == length and _is_iban(text[begin:at]):
                return at
    return None


def build_cues() -> ahocorasick.Automaton:
    """The automaton of cues, each with what it announces."""
    cues = ahocorasick.Automaton()
    # An account number shows by its country and check digits, in either case.
    pairs = {a + b for c in _IBAN_LENGTHS for a in (c[0], c[0].lower()) for b in (c[1], c[1].lower())}
    accounts = [pair + digit for pair in sorted(pairs) for digit in "0123456789"]
    phones = [a + b + c for a in "Tt" for b in "Ee" for c in ("l:", "L:")]
    kinds = {"email": "@", "number": "+0123456789", "iban": accounts, "login": ["://"], "ipv6": ":", "tel": phones}
    for kind, texts in kinds.items():
        for text in texts:
            cues.add_word(text, (kind, len(text)))
    cues.make_automaton()
    return cues


def _numbers(text: str, begin: int, end: int) -> Iterator[tuple[str, int, int]]:
    for m in _IP.finditer(text, begin, end):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text, begin, end):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text, begin, end):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            yield "phone", *m.span()


def _ipv6(text: str, at: int) -> tuple[int, int] | None:
    """The network address whose first colon is at `at`, if there is one."""
    begin = at
    while begin and at - begin < 4 and text[begin - 1] in _HEX:
        begin -= 1
    if begin and (text[begin - 1].isalnum() or text[begin - 1] == ":") or not (m := _IPV6.match(text, begin)):
        return None
    value = m[0].rstrip(".")
    if len(value) < 6 or "::" not in value and value.count(":") < 6:
        return None
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    return begin, begin + len(value)


def find_personal_data(text: str, cues: ahocorasick.Automaton) -> list[dict]:
    """Spans (kind, start, end) in code points, by start and then in the order of KINDS."""
    found = []
    email_end = number_end = 0
    for last, (kind, length) in cues.iter(text):
        at = last - length + 1
        if kind == "number":
            if at < number_end:
                continue
            begin = at
            while begin > number_end and text[begin - 1] in _NUMBER:
                begin -= 1
            number_end = _NUMBER_RUN.match(text, at).end()
            if number_end - at >= 7:  # the shortest value is an address such as 1.1.1.1
                found += _numbers(text, begin, number_end)
        elif kind == "email":
            begin = at
            while begin > email_end and text[begin - 1] in _LOCAL:
                begin -= 1
            if begin < at and (domain := _DOMAIN.match(text, at + 1)):
                email_end = domain.end()
                found.append(("email", begin, email_end))
        elif kind == "iban" and (m := _IBAN.match(text, at)) and (end := _iban_end(text, *m.span())):
            found.append(("iban", at, end))
        elif kind == "ipv6" and (span := _ipv6(text, at)):
            found.append(("ipv6", *span))
        elif kind == "tel" and (m := _TEL.match(text, at)):
            found.append(("tel", *m.span(1)))
        elif kind == "login" and (m := _LOGIN.match(text, at)):
            found.append(("login", *m.span(1)))
    found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in found]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, spans) per document. Null and empty texts have no spans; repeated rows each come back."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cues = build_cues()
        for batch in blocks(batches, "text"):
            spans = pa.array([find_personal_data(t, cues) for t in strings(batch["text"])], _SPANS)
            yield pa.record_batch([batch["doc_id"], spans], ["doc_id", "spans"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        scanned, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )
