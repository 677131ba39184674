"""Token counts by dynamic programming over prefixes, for BPE vocabularies with word ends.

In byte-pair encoding, a sequence of tokens is the encoding of its text exactly
if each pair of neighbours is the encoding of theirs. So the encoding of a
prefix ends in the one token that fits what the shorter prefix ends in. Keeping
that last token and the count for every prefix of a word gives the count at
every cut, and the table is linear in the word's length. Words are encoded
apart, so a text's count at any place is the sum over its whole words plus the
entry of the cut one.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "</w>"
#: Words kept per worker with their counts; beyond it the memory is emptied, which costs time only.
CACHED_WORDS = 1_000_000

#: Texts of these characters are split here; any other text takes the library's own rules.
_CHUNK = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_PLAIN = re.compile(r"[^\t\n\r -~À-ÖØ-öø-ÿ]")
_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")


@cache
def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(256 + n) for n, b in enumerate(spare)}


def letters(piece: str) -> str:
    """The byte-level form of a piece; printable ASCII stands for itself."""
    return piece if piece.isascii() else piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(byte_letters())


class PrefixCounter(dict):
    """Counts tokens of words; as a dictionary, it maps a plain word without white space to its count."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.special = [t["content"] for t in model["added_tokens"]]
        model = model["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != END:
            raise ValueError("a BPE vocabulary with word ends is needed")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ranks = {pair: n for n, pair in enumerate(merges)}
        self.parts = {left + right: (n, left, right) for n, (left, right) in reversed([*enumerate(merges)])}
        self.vocab = {t for t in model["vocab"] if self.whole(t)}
        self.final = {t.removesuffix(END): t for t in self.vocab if t.endswith(END)}
        self.longest = max(len(t.removesuffix(END)) for t in self.vocab)
        self.pairs: dict[tuple[str, str], bool] = {}

    def whole(self, token: str) -> bool:
        """Whether a token's own text is encoded as that one token."""
        if token not in self.parts:
            return True
        rank, left, right = self.parts[token]
        return self.whole(left) and self.whole(right) and self.stay_apart(left, right, rank)

    def stay_apart(self, left: str, right: str, until: float = math.inf) -> bool:
        """Whether no merge joins two neighbouring tokens while they form, before rank ``until``.

        Merges happen in the order of their ranks. Going back in time, the
        later made of the two is taken apart, and what then touched the
        boundary must not have been joined before that merge.
        """
        ranks, parts, base = self.ranks, self.parts, (-1, "", "")
        while True:
            if ranks.get((left, right), until) < until:
                return False
            made_left, made_right = parts.get(left, base), parts.get(right, base)
            if made_left[0] > made_right[0]:
                until, left = made_left[0], made_left[2]
            elif made_right[0] >= 0:
                until, right = made_right[0] + 1, made_right[1]
            else:
                return True

    def fits(self, left: str, right: str) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            known = self.pairs[left, right] = self.stay_apart(left, right)
        return known

    def extend(self, word: str, last: list[str], count: list[int]) -> None:
        """Continue the table of a word's prefixes, which holds the last token and count of each so far."""
        vocab, pairs, longest = self.vocab, self.pairs, self.longest
        for end in range(len(last), len(word)):
            for start in range(end - longest if end > longest else 0, end):
                token = word[start:end]
                if token in vocab:
                    before = last[start]
                    fits = not start or pairs.get((before, token))
                    if fits or fits is None and self.fits(before, token):
                        last.append(token)
                        count.append(count[start] + 1)
                        break

    def closed(self, word: str, end: int, last: list[str], count: list[int]) -> int:
        """Tokens of ``word[:end]`` as a word of its own."""
        final, pairs, longest = self.final, self.pairs, self.longest
        for start in range(end - longest if end > longest else 0, end):
            token = final.get(word[start:end])
            if token:
                before = last[start]
                fits = not start or pairs.get((before, token))
                if fits or fits is None and self.fits(before, token):
                    return count[start] + 1
        raise ValueError(f"no encoding of {word[:end]!r}")

    def word_tokens(self, words: Iterable[str]) -> dict[str, int]:
        """Tokens of each byte-level word. In sorted order, a word takes over the table of the prefix it shares."""
        totals, before, last, count = {"": 0}, "", [""], [0]
        for word in sorted(words):
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            keep = min(shared + 1, len(word))
            del last[keep:], count[keep:]
            if word:
                self.extend(word, last, count)
                totals[word] = self.closed(word, len(word), last, count)
            before = word
        return totals

    def prefix_tokens(self, word: str) -> list[int]:
        """Exact count of every prefix of a byte-level word, the empty one first."""
        last, count = [""], [0]
        self.extend(word, last, count)
        return [0, *(self.closed(word, end, last, count) for end in range(1, len(word) + 1))]

    def learn(self, chunks: Iterable[str]) -> None:
        """Count plain lower-case chunks together, so that they share their prefixes."""
        pieces = {chunk: [letters(p) for p in _PIECE.findall(chunk)] for chunk in chunks}
        totals = self.word_tokens({p for own in pieces.values() for p in own})
        self.update((chunk, sum(map(totals.__getitem__, own))) for chunk, own in pieces.items())

    def __missing__(self, chunk: str) -> int:
        self.learn([chunk])
        return self[chunk]

    def words(self, text: str) -> Iterator[tuple[int, int]]:
        """End offset and token count of each word or special token, in order."""
        at = 0
        for m in re.finditer("|".join(map(re.escape, self.special)) or r"(?!)", text):
            yield from self._ordinary(text[at:m.start()], at)
            yield m.end(), 1
            at = m.end()
        yield from self._ordinary(text[at:], at)

    def _ordinary(self, text: str, offset: int) -> Iterator[tuple[int, int]]:
        if not _PLAIN.search(text):
            for m in _CHUNK.finditer(text):
                yield offset + m.end(), self[m.group().lower()]
            return
        # Normalising may move characters, so each stretch without white space keeps its own end.
        for m in _CHUNK.finditer(text):
            chunk = self.library.normalizer.normalize_str(m.group())
            pieces = self.library.pre_tokenizer.pre_tokenize_str(chunk)
            totals = self.word_tokens(p for p, _ in pieces)
            yield offset + m.end(), sum(totals[p] for p, _ in pieces)

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if "<|" in text or _PLAIN.search(text):
            return sum(n for _, n in self.words(text))
        chunks = text.lower().split()
        if new := [c for c in {*chunks} if c not in self]:
            self.learn(new)
        return sum(map(self.__getitem__, chunks))

    def counts(self, texts: Iterable[str]) -> list[int]:
        """Tokens of each text, after learning their new words together."""
        if len(self) > CACHED_WORDS:
            self.clear()
        new: set[str] = set()
        for text in texts:
            if not _PLAIN.search(text):
                new.update(text.lower().split())
        self.learn([c for c in new if c not in self])
        return list(map(self.count, texts))

    def fitting_chars(self, text: str, limit: int) -> int:
        """Characters up to the end of the last word that keeps the count within ``limit``."""
        total = fitting = 0
        for end, tokens in self.words(text):
            total += tokens
            if total > limit:
                return fitting
            fitting = end
        return len(text)


@cache
def counter(path: str) -> PrefixCounter:
    """One counter per worker process, so its words serve all tasks that follow."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Add the struct column ``tokens``: ``n_tokens``, ``over_limit`` and ``fitting_chars``.

    ``tokenizer_path`` names a vocabulary file that every executor has. Counts
    cover whole texts without added begin or end tokens; NULL counts as empty.
    ``fitting_chars`` says how many characters, up to a word's end, stay within
    ``limit`` tokens. An existing column ``tokens`` is replaced.
    """

    @F.pandas_udf("n_tokens long, over_limit boolean, fitting_chars long")
    def count(texts: pd.Series) -> pd.DataFrame:
        own = counter(tokenizer_path)
        totals = own.counts([t or "" for t in texts])
        fitting = [len(t or "") if n <= limit else own.fitting_chars(t, limit) for t, n in zip(texts, totals, strict=True)]
        return pd.DataFrame({"n_tokens": totals, "over_limit": [n > limit for n in totals], "fitting_chars": fitting})

    return docs.withColumn("tokens", count("text"))
