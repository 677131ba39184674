"""Character spans found in texts: their text form, digests and removal."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable

Span = tuple[str, int, int]  # kind, start, end (exclusive), in code points


def span_list(spans: Iterable[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def merged(spans: Iterable[Span]) -> list[tuple[int, int]]:
    """The places that ``spans`` cover, in order and apart from each other."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s[1], s[2]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def uncovered(spans: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """What ``taken`` leaves of ``spans``, which are in order and do not overlap each other."""
    covers, at, out = merged(taken), 0, []
    for kind, start, end in spans:
        while at < len(covers) and covers[at][1] <= start:
            at += 1
        n = at
        while n < len(covers) and covers[n][0] < end:
            if start < covers[n][0]:
                out.append((kind, start, covers[n][0]))
            start = covers[n][1]
            n += 1
        if start < end:
            out.append((kind, start, end))
    return out


def apart(spans: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """Those of ``spans`` that touch no place in ``taken``; both are in any order."""
    covers = merged(taken)
    ends = [end for _, end in covers]
    place = lambda s: bisect_right(ends, s[1])  # the first cover that ends behind the span's start
    return [s for s in spans if place(s) == len(covers) or covers[place(s)][0] >= s[2]]


def replace_spans(text: str, spans: Iterable[Span]) -> str:
    """``text`` with every span replaced by ``[kind]``; overlapping spans merge under the first one's kind."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
