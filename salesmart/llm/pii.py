"""Personal data in texts: patterns propose spans, checksums confirm, context scores.

Every kind has a pattern and a confirming check: Luhn for payment cards, mod-97
for bank accounts, the range of its parts for IP addresses and the number of
digits for phone numbers. Each confirmed span starts with its kind's own score,
raised when a word nearby names the kind ("card", "call", ...) and lowered when
one speaks against it ("order", "version", ...).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<kind:string,start:long,end:long,score:double>>"

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_IBAN_SIZES = (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 "
    "FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 "
    "LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 "
    "SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20"
)
_SIZE_OF = {entry[:2]: int(entry[2:]) for entry in _IBAN_SIZES.split()}
_WORD = re.compile(r"[^\W\d_]+")
_NEAR = 40

#: Score without context, words that support the kind, words that speak against it.
KINDS = {
    "email": (0.95, {"mail", "email", "contact", "write"}, set()),
    "ip": (0.7, {"ip", "address", "host", "server", "login"}, {"version", "release", "section"}),
    "card": (0.8, {"card", "credit", "visa", "mastercard", "payment", "pay"}, {"order", "invoice", "tracking", "isbn"}),
    "phone": (0.8, {"phone", "call", "tel", "mobile", "fax", "whatsapp"}, {"order", "invoice", "tracking"}),
    "iban": (0.9, {"iban", "bank", "account", "transfer"}, set()),
}


class Span(NamedTuple):
    """A confirmed piece of personal data; offsets count characters, ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """True when the last digit is the Luhn check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """True when an account number without spaces has valid check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(piece: str) -> str:
    return "".join(c for c in piece if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Work outwards from each @, so that long words without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts; capital words and numbers that follow one match its pattern too and are cut off.

    An end at the country's own length goes first, then the longest.
    """
    m = _IBAN.search(text)
    while m:
        size, best = _SIZE_OF.get(m[0][:2]), None
        for end in (len(m[0]), *(i for i in range(len(m[0]) - 1, 0, -1) if m[0][i] == " ")):
            account = m[0][:end].replace(" ", "")
            fits = len(account) == size
            if (fits or best is None and (size is None or end == len(m[0]))) and 15 <= len(account) <= 34 and mod97(account):
                best = end
        if best:
            yield m.start(), m.start() + best
        m = _IBAN.search(text, m.start() + (best or 1))


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", *span) for span in _emails(text))
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    yield from (("iban", *span) for span in _accounts(text))


def find_spans(text: str | None) -> list[Span]:
    """All confirmed spans of ``text`` by start, then kind in the order of ``KINDS``.

    Null and empty texts have none. Spans of one kind never overlap; spans of
    different kinds may.
    """
    spans = []
    for kind, start, end in _confirmed(text or ""):
        score, support, against = KINDS[kind]
        near = {w.lower() for w in _WORD.findall(text[max(0, start - _NEAR) : start] + " " + text[end : end + _NEAR])}
        score += 0.2 * bool(near & support) - 0.3 * bool(near & against)
        spans.append(Span(kind, start, end, round(min(1.0, max(0.0, score)), 2)))
    order = list(KINDS)
    return sorted(spans, key=lambda s: (s.start, order.index(s.kind)))


def redact(text: str | None, spans: list[Span]) -> str | None:
    """Replace every span by its kind in brackets; where spans overlap, the first one names both."""
    if not spans:
        return text
    pieces, done = [], 0
    for span in spans:
        if span.start >= done:
            pieces += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*pieces, text[done:]])


def detect(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col, spans`` for every row of ``docs``, with an empty array where nothing is found."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(t)] for t in batch["text"]]
            yield pd.DataFrame({id_col: batch["id"], "spans": pd.Series(spans, dtype=object)})

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(search, f"`{id_col}` {id_type}, spans {SPAN_TYPE}")


def redacted(docs: DataFrame, text_col: str = "text", least_score: float = 0.0) -> DataFrame:
    """``docs`` with the spans that score at least ``least_score`` replaced in ``text_col``; null texts stay null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, [s for s in find_spans(t) if s.score >= least_score]))

    return docs.withColumn(text_col, clean(F.col(text_col)))
