"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh in.

Every span gets a score. E-mail addresses, IP addresses, payment cards (Luhn) and international phone
numbers are certain enough by their form. Bank accounts must pass the mod-97 check, and a phone number
without a country code counts only near a word such as "phone".
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libroflow.llm.columns import column_function, with_result

KINDS = ("email", "ip", "card", "phone", "local_phone", "iban")
# Those that their form alone makes certain.
FORMS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "local_phone": 0.3, "iban": 0.7}
PLACEHOLDERS = {kind: f"<{kind.upper()}>" for kind in KINDS} | {"local_phone": "<PHONE>"}

PHONE_WORDS = re.compile(r"\b(?:phone|tel|telephone|telefon|teléfono|téléphone|mobile|call|fax)\b", re.I)
# Words that make a span nearby more likely to be of the kind.
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server)\b", re.I),
    "card": re.compile(r"\b(?:card|credit|debit|visa|mastercard|payment)\b", re.I),
    "phone": PHONE_WORDS,
    "local_phone": PHONE_WORDS,
    "iban": re.compile(r"\b(?:iban|bank|account|konto|compte|cuenta)\b", re.I),
}
# Length of an IBAN by country, for all of the IBAN registry.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28,
    "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20,
    "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28,
    "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24,
    "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26,
    "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?[0-9]{2,5}\)?[ ./-]{1,2}[0-9]{3,4}[ -]?[0-9]{3,4}(?![\w-])")
IBAN_HEAD = re.compile(r"([A-Z]{2})[0-9]{2}")
IBAN_START = re.compile(rf"(?<![A-Za-z0-9]){IBAN_HEAD.pattern}")
IBANS = {country: re.compile(rf"{country}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}") for country, length in IBAN_LENGTHS.items()}
DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    kind: str
    start: int
    end: int
    score: float


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN without spaces has right check digits (ISO 7064)."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses that don't overlap, in time linear in the text: from each @, the
    local part is read backwards and the domain forwards."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            found.append((start, free := domain.end()))
        at = text.find("@", max(at + 1, free))
    return found


def ips(text: str) -> list[tuple[int, int]]:
    """Four numbers of at most 255 each, joined by dots; longer chains are read four by four."""
    found = []
    for chain in DOTTED.finditer(text):
        parts, start = chain.group().split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in four):
                found.append((start, end))
            start = end + 1
    return found


def ibans(text: str) -> list[tuple[int, int]]:
    """Accounts with right check digits. Each possible start is tried on its own, since a code or another
    account may stand right before one."""
    found, head = [], IBAN_START.search(text)
    while head:
        form = IBANS.get(head.group(1))
        account = form and form.match(text, head.start())
        if account and mod97(account.group().replace(" ", "")):
            found.append(account.span())
            head = IBAN_HEAD.match(text, account.end()) or IBAN_START.search(text, account.end())
        else:
            head = IBAN_START.search(text, head.start() + 1)
    return found


def outside(matches: Iterable[re.Match], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans of those ``matches`` (in order) that overlap none of ``taken``."""
    found, reach, i, taken = [], 0, 0, sorted(taken)
    for m in matches:
        while i < len(taken) and taken[i][0] < m.end():
            reach, i = max(reach, taken[i][1]), i + 1
        if reach <= m.start():
            found.append(m.span())
    return found


def find_spans(text: str | None, min_score: float = MIN_SCORE) -> list[Span]:
    """All spans of personal data that score ``min_score`` or more, by kind and then start. Spans
    of one kind don't overlap. A null text counts as empty."""
    text = text or ""
    proposed: list[tuple[str, int, int, float]] = [("email", a, b, SCORES["email"]) for a, b in emails(text)]
    if DIGIT.search(text):
        proposed += [("ip", a, b, SCORES["ip"]) for a, b in ips(text)]
        proposed += [("card", *m.span(), SCORES["card"]) for m in CARD.finditer(text)
                     if m.end() - m.start() >= 13 and 13 <= len(d := digits_of(m.group())) <= 19 and luhn(d)]
        phones = [m.span() for m in PHONE.finditer(text) if 9 <= len(digits_of(m.group())) <= 15] if "+" in text else []
        proposed += [("phone", *span, SCORES["phone"]) for span in phones]
        accounts = ibans(text)
        taken = [(a, b) for _, a, b, _ in proposed] + accounts
        proposed += [("local_phone", *span, SCORES["local_phone"]) for span in outside(LOCAL_PHONE.finditer(text), taken)]
        proposed += [("iban", a, b, SCORES["iban"]) for a, b in accounts]
    spans = []
    for kind, start, end, score in proposed:
        near = f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}"
        score = min(1.0, score + CONTEXT_SCORE * bool(CONTEXT[kind].search(near)))
        if score >= min_score:
            spans.append(Span(kind, start, end, round(score, 2)))
    return sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def redact(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with each span replaced by its kind's placeholder; of overlapping spans,
    the one that starts first names them all."""
    if not text or not spans:
        return text
    out, done = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= done:
            out += [text[done:s.start], PLACEHOLDERS[s.kind]]
        done = max(done, s.end)
    return "".join([*out, text[done:]])


SPANS = "spans array<struct<kind: string, start: int, end: int, score: double>>"


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans``, one row for each row of ``docs``; other columns are ignored."""
    find = column_function(lambda texts: [[[s._asdict() for s in find_spans(t)] for t in texts]], SPANS)
    found, name = with_result(docs.select(id_col, text_col), find, text_col)
    return found.select(id_col, f"{name}.*")


def redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by placeholders such as ``<EMAIL>``;
    a null text stays null."""
    clean = column_function(lambda texts: [[redact(t, find_spans(t)) for t in texts]], "text string")
    found, name = with_result(docs, clean, text_col)
    return found.withColumn(text_col, F.col(name)["text"]).drop(name)
