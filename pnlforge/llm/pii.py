"""Personal data: patterns propose spans, checksums confirm them, context words adjust their score."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge.llm.spans import Span, apart, replace_spans, sha256_hex, span_list

#: Kinds that are reported on their pattern and checksum alone, in reporting order.
KINDS = ("email", "ip", "card", "phone")
#: Kinds whose score must also reach the threshold.
SCORED_KINDS = ("iban", "account")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits matches from its start or not at all, so later starts need no attempt.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
ACCOUNT = re.compile(r"(?<![0-9A-Za-z.+-])[0-9]{8,12}(?![0-9A-Za-z.-])")
#: Length of an account number by its country code.
IBAN_LENGTHS = {code: size for size, codes in {
    15: "NO", 16: "BE", 18: "DK FO FI FK GL NL SD", 19: "MK SI", 20: "AT BA EE KZ XK LT LU MN", 21: "HR LV LI CH",
    22: "BH BG CR GE DE IE ME RS GB VA", 23: "GI IQ IL OM SO AE TL", 24: "AD CZ MD PK RO SA SK ES SE TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MR MC SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for code in codes.split()}
NOT_DIGIT = re.compile(r"[^0-9]")
DIGIT = re.compile(r"[0-9]")

#: Words near a span that make personal data likelier, by kind.
CONTEXT = {
    "iban": re.compile(r"\b(?:iban|bank|transfer|konto|compte|cuenta|account)\b", re.I),
    "account": re.compile(r"\b(?:account|konto|compte|cuenta|passport|ssn|tax id|customer no)\b", re.I),
}
BASE_SCORE = {"iban": 0.8, "account": 0.2}
CONTEXT_SCORE, CONTEXT_CHARS, MIN_SCORE = 0.4, 40, 0.6


def luhn(digits: str) -> bool:
    """Checksum of payment card numbers."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """Checksum of international bank account numbers."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> list[Span]:
    """Addresses around each ``@``, which takes linear time on any text."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", at + 1)
    return found


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping spans per kind that pass their check, by kind and start."""
    found = emails(text)
    if not DIGIT.search(text):
        return found
    found += [("ip", m.start(), m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := NOT_DIGIT.sub("", m.group())) <= 19 and luhn(d):
            found.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m.group())) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def ibans(text: str) -> list[tuple[int, int]]:
    """Account numbers that pass their checksum, without the capitals and digits that may follow them."""
    found, m = [], IBAN.search(text)
    while m:
        ends = [m.end(), *(n for n in range(m.end() - 1, m.start(), -1) if text[n] == " ")]
        values = [(end, text[m.start():end].replace(" ", "")) for end in ends]
        values.sort(key=lambda v: len(v[1]) != IBAN_LENGTHS.get(m.group()[:2]))
        end = next((end for end, value in values if 15 <= len(value) <= 34 and mod97(value)), None)
        if end:
            found.append((m.start(), end))
        m = IBAN.search(text, end or m.start() + 1)
    return found


def scored_spans(text: str, taken: list[Span]) -> list[Span]:
    """Further spans whose score, raised by context words close by, reaches the threshold."""
    found: list[Span] = []
    if not DIGIT.search(text):
        return found
    for kind, places in (("iban", ibans(text)), ("account", [m.span() for m in ACCOUNT.finditer(text)])):
        likely = []
        for start, end in places:
            near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
            if BASE_SCORE[kind] + (CONTEXT_SCORE if CONTEXT[kind].search(near) else 0) >= MIN_SCORE:
                likely.append((kind, start, end))
        found += apart(likely, [*taken, *found])
    return found


RESULT = ("n_email long, n_ip long, n_card long, n_phone long, n_scored long, base_sha256 string, spans string, "
          "redacted string")


def _scan(text: str | None, redact: bool) -> tuple:
    text = text or ""
    base = base_spans(text)
    more = scored_spans(text, base)
    counts = [sum(s[0] == kind for s in base) for kind in KINDS]
    redacted = replace_spans(text, [*base, *more]) if redact and (base or more) else None
    return *counts, len(more), sha256_hex(span_list(base)), span_list([*base, *more]), redacted


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Add the struct column ``pii`` to ``docs``: counts, spans and, on request, the redacted text.

    Every whole ``text`` is scanned; NULL counts as empty. Spans read
    ``kind:start:end`` in code points. ``pii.redacted`` is NULL where nothing
    was found or ``redact`` is off. An existing column ``pii`` is replaced.
    """

    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in RESULT.split(", ")]
        return pd.DataFrame([_scan(t, redact) for t in texts], columns=names)

    return docs.withColumn("pii", scan("text"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets and ``n_chars`` adjusted; no document is dropped."""
    found = find_personal_data(docs, redact=True)
    text = F.coalesce(F.col("pii.redacted"), F.col("text"))
    length = F.when(F.col("pii.redacted").isNull(), F.col("n_chars")).otherwise(F.length("pii.redacted"))
    return found.withColumns({"text": text, "n_chars": length.cast("long")}).select(docs.columns)
