"""A byte-pair vocabulary read from a ``tokenizers`` JSON file, and the shared splitting rules.

The file is read once by the caller; the model then travels to the executors
inside the function that uses it.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
import unicodedata
from functools import lru_cache
from itertools import groupby

import regex
from tokenizers.pre_tokenizers import ByteLevel

#: contractions, letters, numbers, other signs, white space (a run leaves its last character to the next word)
SPACED_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[LETTER]+| ?[NUMBER]+| ?[^SPACELETTERNUMBER]+|[SPACE]+(?![^SPACE])|[SPACE]+"
#: the same without white space, numbers digit by digit
BARE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[LETTER]+|[NUMBER]|[^SPACELETTERNUMBER]+"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _ranges(codes: list[int]) -> str:
    """Code points as the inside of a character class."""
    runs = [[c for _, c in run] for _, run in groupby(enumerate(codes), lambda x: x[1] - x[0])]
    return "".join(f"\\U{r[0]:08x}-\\U{r[-1]:08x}" for r in runs)


def signs_of_the_vocabulary(codes: list[int]) -> list[int]:
    """Which of these letters and numbers the vocabularies' own splitter takes for signs: it parts them from both."""
    words = ByteLevel(add_prefix_space=False)
    return [c for c in codes if all(len(words.pre_tokenize_str(known + chr(c))) > 1 for known in "a1")]


@lru_cache
def recent_characters() -> re.Pattern:
    """Finds characters that Python's own tables do not know, so that it can neither compose nor lower-case them."""
    codes = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Cn"]
    return re.compile(f"[{_ranges(codes)}]")


class Splitter:
    """Finds the words of a text by a pattern with letters, numbers, white space and other signs.

    Whether characters of the newest Unicode versions count as letters or numbers
    differs between libraries, so the vocabularies' own splitter is asked. Texts without characters from the first such
    letter on, nearly all in European languages, take the standard engine,
    which is faster but has no classes for letters and numbers: it gets them
    as ranges.
    """

    def __init__(self, pattern: str):
        self.pattern = pattern
        every = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
        letters, numbers, spaces = (list(map(ord, regex.findall(c, every))) for c in (r"\p{L}", r"\p{N}", r"\s"))
        recent = sorted(c for c in letters + numbers if unicodedata.category(chr(c)) == "Cn")
        self.limit = recent[0] if recent else 0x500
        new = signs_of_the_vocabulary(recent)
        self.high = re.compile(f"[{chr(self.limit)}-{chr(sys.maxunicode)}]")
        self.low = re.compile(self._fill(*(_ranges([c for c in x if c < self.limit]) for x in (letters, numbers, spaces))))
        self.usual = regex.compile(self._fill(r"\p{L}", r"\p{N}", r"\s"))
        self.new = regex.compile(f"[{_ranges(new)}]") if new else None
        skip = set(new)
        old = (_ranges([c for c in x if c not in skip]) for x in (letters, numbers))
        self.exact = regex.compile(self._fill(*old, r"\s")) if new else self.usual

    def _fill(self, letter: str, number: str, space: str) -> str:
        return self.pattern.replace("LETTER", letter).replace("NUMBER", number).replace("SPACE", space)

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or not self.high.search(text):
            return self.low.findall(text)
        if self.new and self.new.search(text):
            return self.exact.findall(text)
        return self.usual.findall(text)


@lru_cache
def splitter(pattern: str) -> Splitter:
    """The splitter of a pattern, made once in each Python process."""
    return Splitter(pattern)


class BytePairs:
    """Tokens, merge ranks and special tokens of a byte-level BPE vocabulary."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            content = file.read()
        spec = json.loads(content)
        self.digest = hashlib.sha256(content).hexdigest()
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges: dict[tuple[str, str], int] = {pair: rank for rank, pair in enumerate(pairs)}
        self.symbols = {b: c for c, b in byte_characters().items()}

    def spell(self, word: str) -> str:
        """The word's UTF-8 bytes as vocabulary characters."""
        return word.encode("utf-8").decode("latin-1").translate(self.symbols)

    def merge(self, word: str) -> list[str]:
        """Tokens of one spelled word by applying the lowest-ranked merge until none applies."""
        parts = list(word)
        if self.word_end and parts:
            parts[-1] += self.word_end
        none, merges = sys.maxsize, self.merges
        ranks = [merges.get(pair, none) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) != none:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = merges.get((parts[i - 1], parts[i]), none)
            if i < len(ranks):
                ranks[i] = merges.get((parts[i], parts[i + 1]), none)
        return parts

    def split_special(self, text: str) -> list[str]:
        """Alternately plain text and special strings, leftmost first."""
        if not any(s in text for s in self.special):
            return [text]
        return regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
