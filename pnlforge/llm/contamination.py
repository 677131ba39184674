"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton holds every word sequence of every item. Reading a document word
by word, it tracks the longest sequence ending here that some item contains.
Where that length reaches the window, the words of the window are hit. A word
that no item uses resets the match, so only runs of item words are walked.

The items are split into shards of bounded size. Each shard has an automaton
and a pass over the documents of its own; nearly all sets of items need one.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlforge.llm.spans import sha256_hex
from pnlforge.llm.tables import stored

WINDOW = 10
#: Bytes of test items that one automaton holds; every task keeps about ten to twenty times as much in memory.
SHARD_BYTES = 32_000_000

#: ASCII letters in lower case, digits and all non-ASCII bytes stay; other bytes part words.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")


def normalised(text: str | None) -> bytes:
    """UTF-8 text in which single words stand between spaces, byte for byte as long as the original."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS)


class ItemAutomaton:
    """Suffix automaton over the word sequences of several items.

    Most states have one following word. That word and its state are kept in
    arrays; only states with several have a dictionary in ``more``.
    """

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW) -> None:
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.length, self.link = array("i", [0]), array("i", [-1])
        self.word, self.target = array("i", [-1]), array("i", [0])
        self.more: dict[int, dict[int, int]] = {}
        sequences: dict[tuple[int, ...], list[str | None]] = {}
        for name, text in items:
            if words := tuple(self.ids.setdefault(w, len(self.ids)) for w in normalised(text).split()):
                sequences.setdefault(words, []).append(name)
        for words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._label(sequences)

    def _step(self, state: int, word: int) -> int:
        """The state after ``word``, or 0 if no item goes on like that."""
        if self.word[state] == word:
            return self.target[state]
        return self.more[state].get(word, 0) if state in self.more else 0

    def _set_step(self, state: int, word: int, target: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.target[state] = word, target
        else:
            self.more.setdefault(state, {})[word] = target

    def _extend(self, last: int, word: int) -> int:
        known = self._step(last, word)
        if known:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._add(self.length[last] + 1, 0)
        at = last
        while at >= 0 and not self._step(at, word):
            self._set_step(at, word, state)
            at = self.link[at]
        if at >= 0:
            target = self._step(at, word)
            self.link[state] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return state

    def _add(self, length: int, link: int) -> int:
        for column, value in ((self.length, length), (self.link, link), (self.word, -1), (self.target, 0)):
            column.append(value)
        return len(self.length) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """A state for the shorter sequences of ``target``, which now end in more places than the longer ones."""
        clone = self._add(self.length[at] + 1, self.link[target])
        self.word[clone], self.target[clone] = self.word[target], self.target[target]
        if target in self.more:
            self.more[clone] = dict(self.more[target])
        self.link[target] = clone
        while at >= 0 and self._step(at, word) == target:
            self._set_step(at, word, clone)
            at = self.link[at]
        return clone

    def _label(self, sequences: dict[tuple[int, ...], list[str | None]]) -> None:
        """Note in which states windows end, and for every state the nearest of these among its endings."""
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        ending = array("i", range(len(self.length)))  # the state of the last ``window`` words
        for state in order:
            if self.length[self.link[state]] >= self.window:
                ending[state] = ending[self.link[state]]
        self.names = list(sequences.values())
        #: By state: an item text with a full window that ends there, further such texts, and shorter texts by length.
        self.owner = array("i", [-1]) * len(self.length)
        self.others: dict[int, list[int]] = {}
        self.short: dict[int, dict[int, int]] = {}
        for number, words in enumerate(sequences):
            state, ends = 0, set()
            for at, word in enumerate(words, 1):
                state = self._step(state, word)
                if at >= self.window:
                    ends.add(ending[state])
            if len(words) < self.window:
                self.short.setdefault(state, {})[len(words)] = number
            for end in ends:
                if self.owner[end] < 0:
                    self.owner[end] = number
                else:
                    self.others.setdefault(end, []).append(number)
        self.nearest = array("i", [0]) * len(self.length)
        for state in order:
            end = ending[state]
            self.nearest[state] = end if self.owner[end] >= 0 or end in self.short else self.nearest[self.link[end]]

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Merged ranges of hit words, and the items of which a window occurs."""
        ranges: list[tuple[int, int]] = []
        full: set[int] = set()
        found: set[int] = set()
        state = matched = 0
        for at, word in enumerate(map(self.ids.get, words)):
            if word is None:
                state = matched = 0
                continue
            following = self._step(state, word)
            while state and not following:
                state = self.link[state]
                matched = self.length[state]
                following = self._step(state, word)
            state, matched = following, matched + 1
            reach, end = 0, self.nearest[state]
            while end:
                if self.owner[end] >= 0 and matched >= self.window:
                    reach = self.window
                    full.add(end)
                for size, number in self.short.get(end, {}).items():
                    if size <= matched:
                        reach = max(reach, size)
                        found.add(number)
                end = self.nearest[self.link[end]]
            if reach:
                start = at + 1 - reach
                while ranges and ranges[-1][1] >= start:
                    start = min(start, ranges.pop()[0])
                ranges.append((start, at + 1))
        for end in full:
            found.add(self.owner[end])
            found.update(self.others.get(end, ()))
        return ranges, {name for number in found for name in self.names[number]}


def joined_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """``ranges`` in order, with those that touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_words(text: str, ranges: list[tuple[int, int]]) -> str:
    """``text`` without the given ranges of words; what stands between kept words stays."""
    raw = text.encode("utf-8", "surrogatepass")
    at = [m.span() for m in _WORD.finditer(normalised(text))]
    out, end = [], 0
    for first, last in ranges:
        out.append(raw[end:at[first][0]])
        end = at[last - 1][1]
    return b"".join([*out, raw[end:]]).decode("utf-8", "surrogatepass")


RESULT = ("n_words long, n_hit long, n_items long, items_sha256 string, cleaned string, "
          "ranges array<int>, items array<string>")


def _scan_with(shared: Broadcast[ItemAutomaton], clean: bool) -> Callable:
    """A function of texts, and of the ranges and items that other shards have found in them."""

    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series, ranges: pd.Series, items: pd.Series) -> pd.DataFrame:
        automaton = shared.value

        def row(text: str | None, before: Sequence[int] | None, names: Sequence[str | None] | None) -> tuple:
            words = normalised(text).split()
            hit, found = automaton.match(words)
            if before is not None:
                hit = joined_ranges([*hit, *zip(before[::2].tolist(), before[1::2].tolist())])
                found |= {*names}
            named = sorted(x for x in found if x is not None)
            cleaned = cut_words(text, hit) if clean and hit else None
            every = named + [None] * (len(found) - len(named))
            return len(words), sum(e - s for s, e in hit), len(found), sha256_hex(",".join(named)), cleaned, [n for r in hit for n in r], every

        return pd.DataFrame([row(*r) for r in zip(texts, ranges, items)], columns=[part.split()[0] for part in RESULT.split(", ")])

    return scan.asNondeterministic()  # so that a filter on the result does not make Spark scan every text a second time


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, clean: bool = False,
                       shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add the struct column ``contamination`` to ``docs``.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window``
    consecutive words of an item, or all words of a shorter one. The struct
    counts the document's words, those inside an occurring window, and the
    items concerned, with a digest of their sorted ids; items without an id
    count as one but are not in the digest. ``cleaned`` is the text without the
    hit words, NULL unless ``clean`` is set and something was hit. ``ranges``
    has the first word of each hit range and the one after its last, ``items``
    the ids. NULL texts have no words. An existing column ``contamination`` is
    replaced.

    Items of more than ``shard_bytes`` in all are searched shard by shard, with
    a pass over ``docs`` for each, whose result is stored in the checkpoint folder.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    shards = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes + 1
    before = [F.lit(None).cast("array<int>"), F.lit(None).cast("array<string>")]
    for shard in range(shards):
        own = items if shards == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard)
        scan = _scan_with(spark.sparkContext.broadcast(ItemAutomaton(map(tuple, own.toLocalIterator()), window)), clean and shard == shards - 1)
        docs = docs.withColumn("contamination", scan("text", *before))
        if shard < shards - 1:
            docs = stored(docs)
            before = [F.col("contamination.ranges"), F.col("contamination.items")]
    return docs


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = 0.5) -> DataFrame:
    """Cut hit words out of every document; drop documents of which more than ``max_coverage`` is hit."""
    found = find_contamination(docs, benchmark, window, clean=True)
    hit = F.col("contamination")
    text = F.coalesce(hit["cleaned"], F.col("text"))
    length = F.when(hit["cleaned"].isNull(), F.col("n_chars")).otherwise(F.length(hit["cleaned"]))
    kept = found.where((hit["n_hit"] == 0) | (hit["n_hit"] <= max_coverage * hit["n_words"]))
    return kept.withColumns({"text": text, "n_chars": length.cast("long")}).select(docs.columns)
