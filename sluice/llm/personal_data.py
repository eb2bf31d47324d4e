"""Personal data in texts: patterns propose, checksums confirm, context words adjust the score."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import map_batches

# Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id")

# A digit run is entered only at its first digit: from a later one the rest reads the same.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IBAN_START = re.compile(r"\b([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])0[0-9](?:[ ()./-]?[0-9]){6,10}(?![0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile("[0-9]")

# Characters of a bank account number by country code.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|adresse)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|karte|carte|tarjeta|credit)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telefon|call|mobile|fax|t[ée]l[ée]phone|tel[ée]fono|handy)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.I),
    "national_id": re.compile(r"\b(?:ssn|social security|national id)\b", re.I),
}
CONTEXT_REACH = 48
CONTEXT_WEIGHT = 0.3


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    base: bool


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from each @ outwards, which takes linear time on any text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


@cache
def _iban_rest(country: str) -> re.Pattern[str]:
    """What follows the check digits; for a country without a known length, all that could belong to it."""
    size = IBAN_LENGTHS[country] - 4 if country in IBAN_LENGTHS else "11,30"
    return re.compile(rf"(?: ?[A-Z0-9]){{{size}}}\b")


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Each cut to the length of its country, as capitals or digits may follow."""
    free = 0
    for m in _IBAN_START.finditer(text):
        rest = _iban_rest(m[1]).match(text, m.end()) if m.start() >= free else None
        if rest and passes_mod_97(text[m.start():rest.end()].replace(" ", "")):
            free = rest.end()
            yield m.start(), free


def find_spans(text: str, least_score: float = 0.6) -> list[Span]:
    """All personal data in a text by start and kind; ends are exclusive.

    E-mail and IP addresses, card and international phone numbers need only
    their pattern and check.  Bank accounts, phone numbers without a country
    code and national ids also need ``least_score``, which context words before
    them raise.
    """
    found: list[Span] = []

    def add(kind: str, start: int, end: int, score: float, base: bool) -> None:
        if CONTEXT[kind].search(text, max(0, start - CONTEXT_REACH), start):
            score = min(1.0, score + CONTEXT_WEIGHT)
        if base or score >= least_score:
            found.append(Span(kind, start, end, score, base))

    for start, end in _emails(text):
        add("email", start, end, 0.7, True)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [part.lstrip("0") for part in m[0].split(".")]
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                add("ip", *m.span(), 0.6, True)
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                add("card", *m.span(), 0.7, True)
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                add("phone", *m.span(), 0.7, True)
        for start, end in _ibans(text):
            add("iban", start, end, 0.9, False)
        taken = sorted((s.start, s.end) for s in found)
        starts, ends = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
        for kind, pattern in (("phone", _LOCAL_PHONE), ("national_id", _NATIONAL_ID)):
            for m in pattern.finditer(text):
                if ends[bisect_left(starts, m.end())] <= m.start():  # no span that starts before its end reaches into it
                    add(kind, *m.span(), 0.4, False)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def personal_data(docs: DataFrame, least_score: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id and ``found``, an array of (kind, start, end, score, base) in code points.

    Null and empty texts have no spans.  Every row gets its own result, so
    repeated rows and ids give repeated results.
    """

    def work(batch: pa.RecordBatch) -> dict:
        found = [[s._asdict() for s in find_spans(t.as_py() or "", least_score)] for t in batch.column(1)]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("base", pa.bool_())]))
        return {"doc_id": batch.column(0), "found": pa.array(found, kind)}

    return map_batches(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), work,
        f"doc_id {docs.schema[id_col].dataType.simpleString()}, found array<struct<kind:string,start:long,end:long,score:double,base:boolean>>",
    )


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digest(found: DataFrame) -> DataFrame:
    """Counts of the spans that pattern and check alone decide, their hash, and all spans as text."""
    base = F.filter("found", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    return found.select(
        "doc_id",
        *((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:4]),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )
