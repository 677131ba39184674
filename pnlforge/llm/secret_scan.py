"""Secrets in texts: fixed patterns, and literals assigned to names that sound secret.

Source code and configuration are read as names and the literals assigned to
them: quoted, in triple quotes, with escaped quotes, joined from several parts
or bare. A name in a value stands for the literals it was assigned earlier, so
``k = "x9..."`` followed by ``password = k`` reports the literal of ``k``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge.llm.spans import Span, sha256_hex, span_list, uncovered

#: Kinds found by pattern, in reporting order; ``literal`` comes from the lexer.
KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12

#: What stands before a value: ``name =``, ``name:``, ``"name": `` and the like.
TARGET = re.compile(r"""(?<![\w.-])([A-Za-z_][\w.-]*+)["']?[ \t]*+(?::=|=>|=(?!=)|:)[ \t]*+""", re.A)
#: A further name before the same value, as in ``a = b = 1`` or ``a: str = ""``.
NEXT_TARGET = re.compile(r"([A-Za-z_][\w.-]*+)[ \t]++=(?!=)[ \t]*+", re.A)
#: A string literal; the group that matched holds its contents.
STRING = re.compile(
    r'''[bBfFrRuU]{0,2}(?:"""((?:[^"\\]|\\.|"(?!""))*+)"""|"((?:[^"\\\n]|\\.)*+)"'''
    r"""|'''((?:[^'\\]|\\.|'(?!''))*+)'''|'((?:[^'\\\n]|\\.)*+)'|`((?:[^`\\]|\\.)*+)`)""", re.S)
BARE = re.compile(r"""[^\s"'`,;(){}\[\]]++""")
#: What joins two parts of one value: a plus sign, a continued line, or only blanks between two strings.
JOINT = re.compile(r"""\s*+\+\s*+|[ \t]*+\\\r?\n\s*+|[ \t]*+(?=[bBfFrRuU]{0,2}["'])""")
JOINT_IN_BRACKETS = re.compile(r"""\s*+\+\s*+|\s*+(?=[bBfFrRuU]{0,2}["'])""")
#: Parts of a name and how strongly they suggest a secret value.
NAME_SCORES = {
    "password": 0.6, "passwd": 0.6, "pwd": 0.5, "passphrase": 0.6, "secret": 0.6, "token": 0.5, "apikey": 0.6,
    "key": 0.3, "credential": 0.5, "credentials": 0.5, "auth": 0.4, "private": 0.3, "access": 0.2, "signature": 0.3,
}
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
MIN_SCORE, MIN_LITERAL = 0.8, 8


def entropy(literal: str) -> float:
    """Bits per character."""
    n = len(literal)
    return -sum(c / n * math.log2(c / n) for c in Counter(literal).values())


def name_score(name: str) -> float:
    parts = [p.lower() for p in NAME_PART.findall(name)]
    return min(0.8, sum(NAME_SCORES.get(p, 0.0) for p in {*parts, "".join(parts)}))


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches per kind, by start, then kind."""
    found = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@dataclass
class Value:
    """What a name was assigned: literals of its own, and values of other names."""

    places: list[tuple[int, int]]
    uses: list[Value]
    strength: float


def strength(literal: str) -> float:
    """Entropy of what can be a secret; 0 without both letters and digits, minus infinity for prose and short values."""
    if len(literal) < MIN_LITERAL or (len(literal.split()) > 1 and "-----BEGIN" not in literal):
        return -math.inf
    mixed = any(c.isdigit() for c in literal) and any(c.isalpha() for c in literal)
    return entropy(literal) if mixed else 0.0


def read_value(text: str, at: int, names: dict[str, Value]) -> tuple[Value, int]:
    """The value that starts at ``at``, and where it ends."""
    joint = JOINT
    if text.startswith("(", at):
        at, joint = at + 1, JOINT_IN_BRACKETS
        while at < len(text) and text[at].isspace():
            at += 1
    places, uses, end = [], [], at
    while part := STRING.match(text, at) or BARE.match(text, at):
        end = part.end()
        if part.re is STRING:
            places.append(part.span(part.lastindex))
        elif part[0] in names:
            uses.append(names[part[0]])
        elif not places and not uses:
            places.append(part.span())
        more = joint.match(text, end)
        if not more or (part.re is BARE and "+" not in more[0]):
            break
        at = more.end()
    own = strength("".join([text[s:e] for s, e in places]))
    return Value(places, uses, max([own, *(u.strength for u in uses)])), end


def literal_spans(text: str) -> list[Span]:
    """Literals whose target name, or a name they reach by assignment, marks them as secret.

    Each part of a joined literal has a span of its own. The time is linear in the text.
    """
    if ":" not in text and "=" not in text:
        return []
    names: dict[str, Value] = {}
    secret: list[Value] = []
    target = TARGET.search(text)
    while target:
        targets, at = [target[1]], target.end()
        while target := NEXT_TARGET.match(text, at):
            targets.append(target[1])
            at = target.end()
        value, at = read_value(text, at, names)
        if value.places or value.uses:
            names.update(dict.fromkeys(targets, value))
            if max(map(name_score, targets)) + 0.1 * value.strength >= MIN_SCORE:
                secret.append(value)
        target = TARGET.search(text, at)
    seen, found = set(), set()
    while secret:
        value = secret.pop()
        if id(value) not in seen:
            seen.add(id(value))
            found.update(value.places)
            secret += value.uses
    return [("literal", *place) for place in sorted(found) if place[0] < place[1]]


RESULT = "n_assign long, n_access long, n_hex long, n_literal long, base_sha256 string, spans string"


def _scan(text: str | None) -> tuple:
    text = text or ""
    base = base_spans(text)
    more = uncovered(literal_spans(text), base)
    order = [*KINDS, "literal"]
    every = sorted([*base, *more], key=lambda s: (s[1], order.index(s[0])))
    return *(sum(s[0] == kind for s in base) for kind in KINDS), len(more), sha256_hex(span_list(base)), span_list(every)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add the struct column ``secrets`` to ``docs``: counts per kind and all spans.

    Every whole ``text`` is scanned; NULL counts as empty. Spans read
    ``kind:start:end`` in code points. Of a literal that overlaps spans found by
    pattern, only the rest is reported. An existing column ``secrets`` is replaced.
    """

    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in RESULT.split(", ")]
        return pd.DataFrame([_scan(t) for t in texts], columns=names)

    return docs.withColumn("secrets", scan("text"))
